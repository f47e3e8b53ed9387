"""Exact monetary arithmetic. Amounts stay decimal, and an overflow fails the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmart.schema.star import LINE_REVENUE

TOTAL_TYPE = "decimal(22,2)"


def checked_cast(amount: Column, data_type: str = TOTAL_TYPE) -> Column:
    """Cast an amount to `data_type`, raising on overflow even when ANSI mode is off."""
    overflow_error = F.raise_error(F.lit(f"an amount is too large for {data_type}"))
    return F.coalesce(
        amount.try_cast(data_type), F.when(amount.isNotNull(), overflow_error)
    )


def line_amount() -> Column:
    """Return quantity times the unit price paid, at full precision."""
    return F.col("quantity") * F.col("unit_price")


def line_revenue() -> Column:
    """Return the line amount cast to the fact table's revenue type."""
    return checked_cast(line_amount(), LINE_REVENUE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount over a group."""
    return checked_cast(F.sum(amount))


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null total, such as a sum over no rows, with 0."""
    return F.coalesce(amount, F.lit(0).cast(TOTAL_TYPE))
