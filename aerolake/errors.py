"""Exceptions that callers are expected to handle."""


class DataQualityError(ValueError):
    """Raised when a data quality check fails, stopping the job before it publishes the data."""
