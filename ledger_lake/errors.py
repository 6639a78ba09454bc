"""Exceptions that jobs raise to fail fast instead of processing unreliable data."""


class LakeError(RuntimeError):
    """Base class for this library's exceptions."""


class IncompleteTableError(LakeError):
    """A table is missing, or its last write did not finish."""


class CheckpointMismatchError(LakeError):
    """A table contains loads that are not recorded in the checkpoint."""


class OutputValidationError(LakeError):
    """A job's output failed validation."""
