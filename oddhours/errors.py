"""Errors that callers are expected to handle."""


class NoUsableRowsError(ValueError):
    """The input contains no rows that the job can process."""


class UnreadableFileError(ValueError):
    """A file cannot be read without dropping or misaligning rows."""
