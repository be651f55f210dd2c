"""The money rule used by every revenue figure.

Amounts are doubles on the wire. Summing doubles depends on the order of the
rows, so a distributed sum would not be reproducible. Each amount is therefore
turned into an exact decimal of cents first, and the exact sum is rounded half
up to two places. Finite amounts too large for such a decimal are summed as
doubles and added to it. NaN and infinite amounts are left out. A group with
nothing to add is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cents with room for 10^18 currency units per amount; sums widen automatically.
CENTS = "DECIMAL(20,2)"


def cents(amount: Column | str) -> Column:
    """An amount as an exact decimal of cents; null if it is not finite or too large for one."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return c.try_cast(CENTS)


def oversized(amount: Column | str) -> Column:
    """A finite amount too large for :func:`cents`, as a double; null for any other."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.when(cents(c).isNull() & (F.abs(c) < F.lit(float("inf"))), c)


def money(exact: Column, large: Column) -> Column:
    """The total as a double, from the sums of :func:`cents` and of :func:`oversized`."""
    rounded = round_half_up(exact)
    return F.when(large.isNull(), rounded).otherwise(F.coalesce(rounded, F.lit(0.0)) + large)


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round half up and return a double (Spark's round is half up on decimals)."""
    return F.round(value, places).cast("double")


def money_sum(amount: Column | str) -> Column:
    """Aggregate: the money-rule total of the amounts, as a double."""
    return money(F.sum(cents(amount)), F.sum(oversized(amount)))
