"""Business logic as DataFrame transformations, with one module per domain."""
