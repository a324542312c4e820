"""Errors raised when a job's input data is invalid or insufficient."""


class SchemaError(ValueError):
    """A required column is missing or has the wrong data type."""


class ConstraintError(ValueError):
    """Rows violate a constraint that the caller asked to enforce."""


class NotEnoughDataError(ValueError):
    """A model cannot be fitted because the required rows or tuning trials are missing."""
