"""Sort keys for selecting a row with `min` or `max`, using map-side aggregation and no window."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(*column_names: str) -> Column:
    """Build a struct sort key that compares the given columns in order, with nulls last.

    Each column is available as a struct field under its original name.
    """
    fields = []
    for name in column_names:
        fields += [F.isnull(name).alias(f"{name}_is_null"), name]
    return F.struct(*fields)
