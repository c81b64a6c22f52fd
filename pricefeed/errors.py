"""Exception types that callers can handle separately."""


class LoadError(Exception):
    """The load cannot proceed with the given input. Nothing has been published."""


class EmptyFactTableError(LoadError):
    """The fact table has no loaded date for a catch-up load to start from."""


class MissingArchiveError(LoadError):
    """No archive has landed for a requested day or year."""


class InvalidArchiveError(LoadError):
    """A requested archive is unreadable, has no observations or contains a malformed observation."""


class DownloadError(LoadError):
    """A requested archive could not be downloaded intact from its source."""


class UnfinishedBackfillError(LoadError):
    """A backfill stopped before its last year. Rerun it to resume."""


class ConcurrentWriteError(Exception):
    """A concurrent writer modified the rows that a rewrite had read. The rewrite was not committed."""
