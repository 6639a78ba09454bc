"""Exact decimal arithmetic on amounts and balances.

Spark's built-in operators round maximum-precision decimals: ``+``, ``-`` and ``*`` reduce the scale
to allow for a carry, and negation and ``abs`` keep 34 digits. These functions cast operands to a
lower precision instead, falling back to unscaled integer arithmetic for amounts that do not fit.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_lake.functions.text import as_column

MONEY_TYPE = "decimal(38,22)"

_CARRY_SAFE_TYPE = "decimal(37,22)"
_FULL_PRECISION_FORMAT = f"S{'0' * 16}.{'0' * 22}"


def coalesce_zero(column: Column | str) -> Column:
    """Replace a null amount with zero, preserving the decimal type."""
    return F.coalesce(column, F.lit(0).cast(MONEY_TYPE))


def add(left: Column | str, right: Column | str) -> Column:
    """Add two amounts without rounding."""
    return _apply_exact(operator.add, as_column(left), as_column(right))


def subtract(left: Column | str, right: Column | str) -> Column:
    """Subtract ``right`` from ``left`` without rounding."""
    return _apply_exact(operator.sub, as_column(left), as_column(right))


def negate(amount: Column | str) -> Column:
    """Negate an amount without rounding."""
    return subtract(F.lit(0).cast(MONEY_TYPE), amount)


def abs_amount(column: Column | str) -> Column:
    """Return the absolute value of an amount without rounding."""
    amount = as_column(column)
    return F.when(amount < 0, negate(amount)).otherwise(amount)


def multiply(amount: Column, factor: int) -> Column:
    """Multiply an amount by an integer, returning null on overflow."""
    digits = len(str(abs(factor)))
    product = amount.try_cast(f"decimal({37 - digits},22)") * F.lit(factor).cast(
        f"decimal({digits})"
    )
    unscaled_product = F.try_multiply(_to_units(amount), F.lit(factor))
    return F.coalesce(product, _from_units(unscaled_product).try_cast(MONEY_TYPE))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles (decimal division keeps only 6 places). Return null on division by zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def total(column: Column | str) -> Column:
    """Sum the amounts in a group exactly, returning zero for empty or all-null input."""
    return coalesce_zero(F.sum(column))


def money_in(column: Column | str) -> Column:
    """Sum the positive amounts in a group."""
    amount = as_column(column)
    return total(F.when(amount > 0, amount))


def money_out(column: Column | str) -> Column:
    """Sum the negative amounts in a group and return the absolute value."""
    amount = as_column(column)
    return negate(total(F.when(amount < 0, amount)))


def _apply_exact(
    op: Callable[[Column, Column], Column], left: Column, right: Column
) -> Column:
    result = op(left.try_cast(_CARRY_SAFE_TYPE), right.try_cast(_CARRY_SAFE_TYPE))
    return F.coalesce(
        result, _from_units(op(_to_units(left), _to_units(right))).cast(MONEY_TYPE)
    )


def _to_units(amount: Column) -> Column:
    return F.replace(F.to_char(amount, F.lit(_FULL_PRECISION_FORMAT)), F.lit(".")).cast(
        "decimal(38,0)"
    )


def _from_units(unscaled: Column) -> Column:
    return F.concat(unscaled.cast("string"), F.lit("E-22"))
