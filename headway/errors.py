"""Exceptions that abort a job."""


class HeadwayError(Exception):
    """Base class for errors that the user can fix by changing the input or configuration."""


class InputError(HeadwayError):
    """An input table is missing, lacks a column, or violates the job's assumptions."""


class OverlappingBandsError(InputError):
    """Two score bands overlap, so the growth target for a shared score is ambiguous."""


class ReportCheckError(HeadwayError):
    """A result is inconsistent with itself or its input, and must not be published."""


class StorageError(HeadwayError):
    """No shared working directory is available, or a concurrent writer modified a table first."""
