"""Numeric column expressions for price calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faremart.schemas import AMOUNT


def mean(column_name: str) -> Column:
    """Return the unrounded mean as a double. Spark's decimal average keeps only six places."""
    return F.avg(F.col(column_name).cast("double"))


def fraction_where(condition: Column | str) -> Column:
    """Return the fraction of rows in a group that satisfy `condition`; null counts as false."""
    return F.count_if(condition) / F.count("*")


def price_per_minute(price: Column | str, minutes: Column | str) -> Column:
    """Divide price by minutes and round to cents, half away from zero; null for zero minutes."""
    return F.round(F.try_divide(price, minutes), 2).cast(AMOUNT)
