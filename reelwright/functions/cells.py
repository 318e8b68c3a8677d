"""Access values in semi-structured JSON records.

A record is a ``map<string,variant>`` and a *cell* is one of its values. Unlike a struct or a map of
strings, this type distinguishes keys that differ only in case, a missing key (SQL null) from a key
set to JSON null (a variant), and a list from a string that looks like one.

A cell has one of four *types*: ``string``, ``list`` (a possibly empty array of strings only),
``null`` (JSON null) or ``other``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS = "fields"
CELL_TYPES = ("string", "list", "null", "other")
LIST_SEPARATOR = "|"


def cell(*keys: str) -> Column:
    """Return the cell for the first of ``keys`` present in the record, even if it is JSON null."""
    cells = [F.try_element_at(FIELDS, F.lit(key)) for key in keys]
    return cells[0] if len(cells) == 1 else F.coalesce(*cells)


def has_any_key(keys: Iterable[str]) -> Column:
    """Check whether the record contains any of ``keys``, regardless of value."""
    return cell(*keys).isNotNull()


def is_non_null(value: Column) -> Column:
    """Check whether the cell is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_array(value: Column) -> Column:
    """Check whether the cell is a JSON array of any element type."""
    return F.schema_of_variant(value).startswith("ARRAY")


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _is_list(value: Column) -> Column:
    # Null elements do not affect the inferred element type, so check for them separately.
    has_only_strings_or_nulls = F.schema_of_variant(value).isin(
        "ARRAY<STRING>", "ARRAY<VOID>"
    )
    return has_only_strings_or_nulls & F.forall(
        value.try_cast("array<string>"), F.isnotnull
    )


def cell_type(value: Column) -> Column:
    """Return the cell's type, or null for a missing key."""
    return (
        F.when(_is_string(value), "string")
        .when(_is_list(value), "list")
        .when(F.is_variant_null(value), "null")
        .when(value.isNotNull(), "other")
    )


def json_kind(value: Column) -> Column:
    """Return the cell's type, with ``other`` split into mixed_list, object, boolean and number."""
    schema = F.schema_of_variant(value)
    base_type = cell_type(value)
    return (
        F.when(base_type != "other", base_type)
        .when(is_array(value), "mixed_list")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def cell_string(value: Column) -> Column:
    """Return the value of a string cell, or null for other types."""
    return F.when(_is_string(value), value.cast("string"))


def cell_items(value: Column) -> Column:
    """Return a list's items, a string as a single-element array, or null for other types."""
    return F.when(_is_string(value), F.array(value.cast("string"))).when(
        _is_list(value), value.try_cast("array<string>")
    )


def flatten_text(value: Column, separator: str = LIST_SEPARATOR) -> Column:
    """Return a string unchanged, a list joined by ``separator``, or null for other types."""
    return F.array_join(cell_items(value), separator)
