"""Exact money arithmetic.

Amounts arrive as binary doubles with residue such as 207.54000000000002.
Summing doubles gives order-dependent results, so every total here is an
exact decimal sum of the amounts at six decimal places, returned as double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"
#: A trillion amounts of this size still fit a decimal total.
EXACT_BELOW = 1e20


def split_amount(amount: Column) -> tuple[Column, Column]:
    """An amount as a decimal if it is below ``EXACT_BELOW``, else as a double; the other part is null."""
    fits = F.abs(amount) < EXACT_BELOW
    return F.when(fits, amount.try_cast(MONEY)), F.when(~fits, amount.cast("double"))


def sum_parts(amount: Column) -> tuple[Column, Column]:
    """Sums of the amounts below ``EXACT_BELOW``, as a decimal, and of all others, as a double.

    The others would overflow a decimal total. A part without amounts is null.
    """
    exact, large = split_amount(amount)
    return F.sum(exact), F.sum(large)


def add_parts(one: Column, other: Column) -> Column:
    """The sum of two partial totals, either of which may be null."""
    return F.coalesce(one + other, one, other)


def exact_difference(one: Column, other: Column) -> Column:
    """``one`` minus ``other`` at six places, as double; for huge amounts the difference of the doubles."""
    (exact, _), (less, _) = split_amount(one), split_amount(other)
    return F.coalesce((exact - less).cast("double"), one.cast("double") - other.cast("double"))


def join_parts(exact: Column, large: Column) -> Column:
    """One total, as double, from both parts."""
    exact = exact.cast("double")
    return F.coalesce(exact + large, exact, large)


def exact_sum(amount: Column) -> Column:
    """Sum of the amounts as exact decimals, returned as double; huge amounts are added as doubles."""
    return join_parts(*sum_parts(amount))


def at_six_places(amount: Column) -> Column:
    """An amount rounded as totals are, as double."""
    return join_parts(*split_amount(amount))
