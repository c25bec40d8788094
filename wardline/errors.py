"""User-correctable errors, which the CLI reports as one-line messages."""


class UsageError(ValueError):
    """Raised when a job cannot run because of invalid input, configuration or command order."""


class MappingFileError(UsageError):
    """Raised when the three lookup tables cannot be built from the latest mapping file."""


class DeliveryError(UsageError):
    """Raised when a delivery is empty or has files missing columns required for silver and the summaries.

    In the latter case, ``unusable_files`` is a persisted table of each ``file_id`` and its ``missing_columns``.
    """

    def __init__(self, message: str, unusable_files=None):
        super().__init__(message)
        self.unusable_files = unusable_files


class StageOrderError(UsageError):
    """Raised when a stage is started before an upstream stage has finished."""
