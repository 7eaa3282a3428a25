"""Exceptions that callers may want to handle separately."""


class MissingBatchError(LookupError):
    """A requested batch is not in the landing folder or in the stored table."""


class TableConflictError(ValueError):
    """A table with the requested name exists but does not match the job's target table."""


class ReconciliationError(RuntimeError):
    """A job's output does not reconcile with its input."""
