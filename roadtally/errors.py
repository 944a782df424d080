"""Exceptions for job failures that the user can resolve."""


class JobError(Exception):
    """Base class for job failures; the message explains what to fix."""


class MissingInput(JobError):
    """A required table, file or upstream step output is missing."""


class SchemaMismatch(JobError):
    """A declared column is missing from an input or has the wrong type."""


class InvalidRequest(JobError):
    """The requested step, region, month or setting does not exist."""


class LicenceConflict(JobError):
    """Continuing could expose purchased coordinates."""


class ConcurrentWrite(JobError):
    """Another job modified a table while this job was updating it."""
