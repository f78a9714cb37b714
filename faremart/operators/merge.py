"""Insert-only, upsert and SCD Type 2 merges, implemented as joins.

Each returns the full table. Inserted rows have no surrogate key yet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.operators.skew import join_many_to_one


def distinct_ignore_case(df: DataFrame, column: str) -> DataFrame:
    """Deduplicate a column's non-null values case-insensitively, keeping the minimum variant."""
    variants = df.select(column).dropna().distinct()
    return (
        variants.groupBy(F.upper(column))
        .agg(F.min(column).alias(column))
        .select(column)
    )


def insert_if_not_matched(
    target: DataFrame,
    source: DataFrame,
    merge_key: str,
    matchable: Column | None = None,
) -> DataFrame:
    """Insert the source rows whose `merge_key` has no case-insensitive match in `target`.

    If given, `matchable` restricts which target rows can match.
    """
    existing = target if matchable is None else target.where(matchable)
    existing = existing.select(F.upper(merge_key).alias("_known"))
    unmatched = source.join(
        existing, F.upper(merge_key) == F.col("_known"), "left_anti"
    )
    return target.unionByName(unmatched, allowMissingColumns=True)


def upsert(target: DataFrame, source: DataFrame, merge_key: str) -> DataFrame:
    """Update matched target rows with the source values, including nulls, and insert the rest.

    `source` must have one row per non-null `merge_key`.
    """
    value_cols = [name for name in source.columns if name != merge_key]
    updates = source.select(merge_key, F.struct(*value_cols).alias("_update"))
    is_unmatched = F.isnull("_update")
    updated = join_many_to_one(target, updates, [merge_key], "left").withColumns(
        {
            name: F.when(is_unmatched, F.col(name)).otherwise(F.col("_update")[name])
            for name in value_cols
        }
    )
    inserted = join_many_to_one(
        source, target.select(merge_key).distinct(), [merge_key], "left_anti"
    )
    return updated.drop("_update").unionByName(inserted, allowMissingColumns=True)


def scd2_close_or_insert(
    target: DataFrame, source: DataFrame, merge_key: str, tracked_col: str, now: Column
) -> DataFrame:
    """Run one SCD Type 2 merge: close current rows that changed and insert unmatched keys.

    `source` must have one row per non-null `merge_key`. Null and the empty string compare equal in
    `tracked_col`. A closed row's new version is inserted by the next merge that includes its key.
    """
    incoming = source.select(
        F.col(merge_key).alias("_identity"), F.col(tracked_col).alias("_value")
    )
    join_condition = (F.col(merge_key) == F.col("_identity")) & F.col("is_current")
    is_new = F.isnull(merge_key)
    is_changed = F.isnotnull("_identity") & (
        F.nvl(tracked_col, F.lit("")) != F.nvl("_value", F.lit(""))
    )
    merged = target.join(incoming, join_condition, "full").withColumns(
        {
            merge_key: F.coalesce(merge_key, "_identity"),
            tracked_col: F.when(is_new, F.col("_value")).otherwise(F.col(tracked_col)),
            "effective_ts": F.when(is_new, now).otherwise(F.col("effective_ts")),
            "end_ts": F.when(is_new, None)
            .when(is_changed, now)
            .otherwise(F.col("end_ts")),
            "is_current": is_new | (F.col("is_current") & ~is_changed),
        }
    )
    return merged.select(*target.columns)
