"""Exceptions for data quality failures, as opposed to API misuse."""


class DataCheckError(RuntimeError):
    """Raised when a blocking data quality check fails and the data must not be used downstream."""
