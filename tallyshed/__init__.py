"""PySpark ingestion, change log processing and reporting for catalogue, sales and stock data."""

__version__ = "0.1.0"
