"""Models for imputation, clustering and forecasting."""
