"""Batch jobs that read deliveries or tables and publish their results to a store."""
