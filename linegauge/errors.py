"""Failures that a job reports on purpose, before it has changed anything readers can see."""

from collections.abc import Iterable


class LineGaugeError(Exception):
    """Base of every failure that the library raises itself."""


class MissingInputError(LineGaugeError, FileNotFoundError):
    def __init__(self, location: str):
        super().__init__(f"There is no input at {location}")


class MissingColumnsError(LineGaugeError, ValueError):
    def __init__(self, columns: Iterable[str], source: str = "The input"):
        self.columns = sorted(columns)
        super().__init__(f"{source} lacks required columns: {', '.join(self.columns)}")


class MissingTablesError(LineGaugeError):
    def __init__(self, tables: Iterable[str], location: str):
        self.tables = sorted(tables)
        super().__init__(f"{location} lacks tables: {', '.join(self.tables)}")


class ConstraintError(LineGaugeError, ValueError):
    """Rows, or a change to a table, break a rule of the warehouse."""


class ConcurrentWriteError(LineGaugeError):
    """Another job changed a table after this one read it. Running again is safe."""


class ConfigurationError(LineGaugeError):
    """The session lacks a setting that the job needs."""
