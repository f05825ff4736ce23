"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"


def to_money(amount: Column) -> Column:
    """Cast to ``MONEY``, rounding half up. Returns null for NaN, infinity and amounts of 100 million or more."""
    return amount.try_cast(MONEY)


def double_to_money(amount: Column) -> Column:
    """Convert a double like ``to_money``, with a fast path for whole cents that avoids the cast's string round trip."""
    cents = F.rint(amount * 100)
    exact_amount = (
        cents.try_cast("bigint").try_cast("decimal(10,0)") * F.lit(Decimal("0.01"))
    ).try_cast(MONEY)
    return F.when(
        (cents / 100 == amount) & (F.abs(amount) < 1e8), exact_amount
    ).otherwise(to_money(amount))


def line_total(quantity: Column, price: Column) -> Column:
    """Multiply quantity by an already rounded price, so 3 units at 1.005 total 3.03. Returns null on overflow."""
    return to_money(quantity * price)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def sum_money(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Dividing decimals directly would lose precision."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
