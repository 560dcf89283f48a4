"""JSON report formats and the versioned store that publishes tables and reports together."""
