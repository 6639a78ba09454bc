"""Expressions for identifiers and free text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column or column name to a ``Column``, as built-in Spark functions do."""
    return F.col(column) if isinstance(column, str) else column


def trim_to_null(column: Column | str) -> Column:
    """Trim spaces and return null if the result is empty. Tabs and other whitespace are kept."""
    return F.nullif(F.trim(column), F.lit(""))


def digits_only(column: Column | str) -> Column:
    """Remove all characters except 0-9, preserving leading zeros."""
    return F.regexp_replace(column, "[^0-9]", "")


def surrogate_key(column: Column | str) -> Column:
    """Hash a natural key into a stable join key. The hash is unkeyed, so it does not anonymise."""
    return F.sha2(column, 256)


def first_matching_label(
    rules: Iterable[tuple[str, Column]], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``otherwise`` if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in rules), F.lit(otherwise)
    )
