"""Read and write Parquet tables. Schemas are always explicit, never inferred."""

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faremart.schemas import TABLES
from faremart.sources import files


def table_locations(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return a table's paths under `folder`: `<name>.parquet`, `<name>`, or both.

    A compacted zone stores compacted rows in the first and rows from later runs in the second.
    """
    candidates = [files.join(folder, f"{name}.parquet"), files.join(folder, name)]
    return [
        location for location in candidates if files.exists(spark, location)
    ] or candidates[1:]


def table_location(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a table stored in a single location under `folder`."""
    return table_locations(spark, folder, name)[0]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema from a data folder or a cleansed zone.

    Partition folders such as `arrival_city=NSI` become columns that support partition pruning.
    """
    dfs = map(
        spark.read.schema(TABLES[name]).parquet, table_locations(spark, folder, name)
    )
    return reduce(DataFrame.unionByName, dfs)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `folder`, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession,
    location: str,
    name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at `location` as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(TABLES[name])
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(location)


def write_and_count(
    df: DataFrame,
    location: str,
    partition_by: str | None = None,
    compression: str = "snappy",
) -> int:
    """Write `df` as Parquet to a new folder and return the number of rows written."""
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write
    writer.parquet(location, partitionBy=partition_by, compression=compression)
    return observation.get["rows"]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame whose plan lets the optimizer eliminate joins against it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).where("false")


def repartition_for_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its partition count is below half the core count.

    Responses compress so well that a single input split can take minutes to parse. Scans with
    enough splits, which includes all large ones, are not shuffled.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if 2 * scan_df.rdd.getNumPartitions() < num_cores
        else scan_df
    )
