"""Input table locations and read options."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from canvass.functions.names import CASE_ACCENT_INSENSITIVE

# Marks a location as a database or table in the session catalog rather than a path.
CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Inputs:
    """Configuration for a job's input tables.

    ``home`` is a directory containing ``NAME.parquet`` for each table, or ``catalog:DATABASE``.
    ``tables`` overrides individual table locations with a path or ``catalog:DATABASE.TABLE``.
    ``columns`` maps declared column names to source names where a table differs, as in
    ``{"ts": "Timestamp"}``.

    If ``collation`` is set, e.g. to ``UTF8_LCASE`` or ``CASE_ACCENT_INSENSITIVE``, jobs use it to
    compare precinct and county names. Tables are not rewritten, and rows keep their spelling.
    """

    home: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    collation: str | None = None

    @classmethod
    def of(cls, source: "Source") -> "Inputs":
        """Convert any supported source to ``Inputs``."""
        if isinstance(source, cls):
            return source
        return cls(tables=source) if isinstance(source, Mapping) else cls(str(source))

    def location(self, name: str) -> str:
        """Return a table's Parquet file or directory path, or its ``catalog:``-prefixed name."""
        if name in self.tables or self.home is None:
            return str(self.tables[name]).rstrip("/")
        if self.home.startswith(CATALOG_PREFIX):
            return f"{self.home}.{name}"
        return f"{self.home}/{name}.parquet"

    def with_table(self, name: str, location: str) -> "Inputs":
        """Return a copy with one table's location overridden."""
        return replace(self, tables={**self.tables, name: location})


# A string is shorthand for ``Inputs.home``, and a mapping for ``Inputs.tables``.
Source = str | Mapping[str, str] | Inputs


def any_spelling(source: Source) -> Inputs:
    """Return the source with a case- and accent-insensitive collation, unless one is already set."""
    inputs = Inputs.of(source)
    return replace(inputs, collation=inputs.collation or CASE_ACCENT_INSENSITIVE)
