"""Exceptions that abort a job. None of them leaves a table partially updated."""


class JobError(Exception):
    """Base class for errors that abort a job to avoid publishing incorrect data."""


class ConfigurationError(JobError):
    """A required setting or input is missing or unknown."""


class IncompleteListing(JobError):
    """A listing was interrupted or never ran, so links missing from it cannot be treated as unlinked."""


class InvalidRowsError(JobError):
    """Rows are missing a required value or have duplicate keys."""


class NoCostCoverageError(JobError):
    """No cost matches any link, so merging would set every link's cost to zero."""


class StaleBatchError(JobError):
    """The ledger already contains a newer listing or a newer batch of the same type."""


class ConcurrentPublishError(JobError):
    """Another writer published the table after this job read it."""


class InvalidTemplateError(JobError):
    """A rule's SQL template has an unknown placeholder or an unmatched brace."""


class InvalidQueryError(JobError):
    """A rule's SQL is not a single read-only query."""


class ScanTooLarge(JobError):
    """A query would read more bytes than the scan budget allows."""
