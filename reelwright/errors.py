"""Custom exceptions raised by jobs."""


class ReelwrightError(Exception):
    """Base class for Reelwright exceptions."""


class MissingColumnsError(ReelwrightError):
    """A source is missing required columns."""


class ChangedInputError(ReelwrightError):
    """A previously recorded run or batch was resubmitted with different content."""


class TableExistsError(ReelwrightError):
    """The table to be created already exists."""


class NoSuchTableError(ReelwrightError):
    """The requested table has never been published."""


class RowCountError(ReelwrightError):
    """The target row count differs from the source or is below the expected minimum."""


class ConcurrentModificationError(ReelwrightError):
    """Another job published to the same warehouse first."""
