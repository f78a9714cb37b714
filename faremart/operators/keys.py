"""Surrogate key generation without a global sort, and surrogate key lookups.

Except for `DerivedKeys`, generated keys depend on partitioning. They are unique but
non-deterministic until the rows are written, so always read them back from the written table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from faremart.operators.skew import join_many_to_one, get_parallelism
from faremart.sources.scratch import materialize
from faremart.sources.table_set import TableSet

# Hash keys use every bit except the sign bit, reserving negative values for collisions.
HASH_BITS = 63

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1
# Up to this many tasks can assign keys to a large table without being coalesced into larger ones.
_NUMBERING_TASKS = 1 << 14


class DerivedKeys:
    """Unique surrogate keys derived from a natural key, so other tables get them without a join.

    Each key is a hash of the natural key and is therefore stable across loads. A few hashes
    collide among billions of rows; those rows get negative keys from a collision table instead.
    """

    def __init__(
        self, df: DataFrame, natural_key: Sequence[str], taken: DataFrame
    ) -> None:
        """Resolve the keys for `df`, a scan with one row per natural key.

        `taken` has a single column, named after the surrogate key, with the keys already in use.
        """
        self._identity = list(natural_key)
        [self._key] = taken.columns
        # Spark's hash skips nulls, so add null flags to distinguish (a, null) from (null, a).
        hashed = F.xxhash64(*natural_key, *map(F.isnull, natural_key))
        self._hash = F.shiftrightunsigned(hashed, 64 - HASH_BITS)

        all_keys = taken.union(df.select(self._hash))
        duplicate_keys = all_keys.groupBy(self._key).count().where("count > 1")
        self._listed = None
        if not duplicate_keys.isEmpty():
            colliding = df.join(
                materialize(duplicate_keys), self._hash == F.col(self._key), "semi"
            )
            max_collision_id = taken.select(
                F.greatest(F.max(-F.col(self._key)), F.lit(0))
            ).scalar()
            collision_ids = with_keys_above(
                colliding.select(*natural_key), "_listed", max_collision_id
            )
            self._listed = materialize(collision_ids)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Prepend the key column to `df`, whose natural keys must be among those already resolved."""
        if self._listed is None:
            return df.select(self._hash.alias(self._key), "*")
        key = F.coalesce(-F.col("_listed"), self._hash).alias(self._key)
        return join_many_to_one(df, self._listed, self._identity, "left").select(
            key, *df.columns
        )


def with_new_keys(df: DataFrame, key: str) -> DataFrame:
    """Prepend a column of unique positive keys to a table that is written in a single batch."""
    return df.select((F.monotonically_increasing_id() + 1).alias(key), "*")


def max_key(table: DataFrame, key: str) -> Column:
    """Return the table's maximum key, or 0 if it is empty, as a scalar subquery."""
    return table.select(F.zeroifnull(F.max(key))).scalar()


def fill_missing_keys(
    df: DataFrame, key: str, offset: Column, num_tasks: int = 1
) -> DataFrame:
    """Fill each null `key` with a unique value greater than `offset`.

    Keys are interleaved across n tasks (task 0 assigns 1, n + 1, ...; task 1 assigns 2,
    n + 2, ...), so they grow with the row count and repeated loads don't overflow a bigint.
    n is the larger of `num_tasks` and the cluster's parallelism.
    """
    num_tasks = max(num_tasks, get_parallelism(df.sparkSession))
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    numbered = df.coalesce(num_tasks).withColumn(
        "_turn", position * num_tasks + F.spark_partition_id()
    )
    return numbered.withColumn(key, F.coalesce(key, offset + F.col("_turn") + 1)).drop(
        "_turn"
    )


def with_keys_above(
    df: DataFrame, key: str, offset: Column, num_tasks: int = 1
) -> DataFrame:
    """Prepend a column of unique keys greater than `offset`."""
    return fill_missing_keys(
        df.select(F.lit(None).cast("bigint").alias(key), "*"), key, offset, num_tasks
    )


def write_with_surrogate_keys(
    tables: TableSet, df: DataFrame, key: str, write: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write `df`, filling missing keys with values above all previous keys of the same name.

    The high-water mark is tracked in `tables.notes`, which avoids a table scan.
    """
    metadata_key = f"highest_{key}"
    observation = Observation()
    high_water_mark = tables.notes.get(metadata_key, 0)
    if key in df.columns:
        keyed = fill_missing_keys(df, key, F.lit(high_water_mark), _NUMBERING_TASKS)
    elif high_water_mark:
        keyed = with_keys_above(df, key, F.lit(high_water_mark), _NUMBERING_TASKS)
    else:
        keyed = with_new_keys(df, key)
    written = write(keyed.observe(observation, F.max(key).alias("highest")))
    tables.notes[metadata_key] = max(observation.get["highest"] or 0, high_water_mark)
    return written


def with_lookups(df: DataFrame, lookup: DataFrame, **lookup_keys: Column) -> DataFrame:
    """Add one column per lookup key, with the `found` value of the row whose `match` equals it.

    Lookups never add or drop rows. A null or unmatched key yields null. If several rows of
    `lookup` match, the maximum value is used, which is the most recent surrogate key.
    """
    deduplicated = (
        lookup.dropna(subset="match")
        .groupBy("match")
        .agg(F.max("found").alias("found"))
    )
    for name, lookup_key in lookup_keys.items():
        joined = join_many_to_one(
            df.withColumn("match", lookup_key), deduplicated, ["match"], "left"
        )
        df = joined.withColumn(name, F.col("found")).drop("match", "found")
    return df
