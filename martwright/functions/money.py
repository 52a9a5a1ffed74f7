"""Exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    isnotnull,
    lit,
    nullifzero,
    raise_error,
    try_divide,
    when,
    zeroifnull,
)

MONEY_TYPE = "decimal(10,2)"
MONEY_TOTAL_TYPE = "decimal(20,2)"


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning zero if there are none."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def quotient(dividend: Column, divisor: Column) -> Column:
    """Divide and round to two decimal places, half away from zero; null if the divisor is 0.

    Decimal division rounds at its own scale first, which can cause double-rounding errors.
    Truncating the quotient to three decimal places avoids this.
    """
    thousandths = call_function("div", dividend * Decimal(1000), nullifzero(divisor))
    return (thousandths * Decimal("0.001")).cast(MONEY_TOTAL_TYPE)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is 0."""
    return try_divide(call_function("double", dividend), divisor)


def gross_amount(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price. Decimal overflow fails the job, regardless of ANSI mode."""
    amount = quantity * price
    overflow_error = raise_error(
        concat(lit(f"gross amount does not fit {MONEY_TYPE}: "), amount)
    )
    return coalesce(
        amount.try_cast(MONEY_TYPE), when(isnotnull(amount), overflow_error)
    )
