"""Persistent star schema and staging views, available to any session that shares the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faremart.functions.times import EPOCH_RANGE, ISO_TIME
from faremart.plans.warehouse import staging
from faremart.plans.warehouse.facts import OFFER_KEY
from faremart.plans.warehouse.star import FACTS, STAR_TABLES, Star
from faremart.schemas import (
    AMOUNT,
    CLEANSED_PARTITION_COLUMNS,
    CLEANSED_TABLES,
    ITINERARY_KEY,
)
from faremart.sources import files
from faremart.sources.table_set import TableSet
from faremart.sources.tables import table_locations

_PUBLISHED_SCHEMA_KEY = "published_as"
_EPOCH_TO_TIMESTAMP_SQL = (
    f"CASE WHEN `timestamp` BETWEEN {EPOCH_RANGE[0]} AND {EPOCH_RANGE[1]}"
    " THEN timestampadd(SECOND, `timestamp`, TIMESTAMP_NTZ '1970-01-01 00:00:00') END"
)
_TEXT_TO_TIMESTAMP_SQL = (
    f"try_cast(regexp_extract(date_time, r'{ISO_TIME}', 1) AS TIMESTAMP_NTZ)"
)


def _observations_sql(table: str, timestamp_sql: str) -> str:
    return (
        f"SELECT search_id, {timestamp_sql} AS snapshot_ts,"
        f" try_cast(price AS {AMOUNT.simpleString()}) AS price_amount,"
        f" '{table.upper()}' AS source FROM {table}"
    )


def _itineraries() -> str:
    def nulls_last_key_sql(columns: tuple[str, ...]) -> str:
        return f"struct({', '.join(f'{name} IS NULL AS {name}_is_null, {name}' for name in columns)})"

    select_exprs = (
        *ITINERARY_KEY,
        f"min({nulls_last_key_sql(staging.FIRST_LEG_COLUMNS)}) AS first_leg",
        f"max({nulls_last_key_sql(staging.LAST_LEG_COLUMNS)}) AS last_leg",
        "count(*) AS legs",
        *(f"max({name}) AS {name}" for name in staging.ITINERARY_LEVEL_COLUMNS),
    )
    return (
        f"SELECT {', '.join(staging.ITINERARY_COLUMNS)}"
        f" FROM (SELECT {', '.join(select_exprs)} FROM flights GROUP BY {', '.join(ITINERARY_KEY)})"
    )


# Maps each staging view to its cleansed source table and its query.
STAGING_VIEWS = {
    "vw_stg_flight_legs": (
        "flights",
        f"SELECT {', '.join(staging.LEG_COLUMNS)} FROM flights",
    ),
    "vw_stg_itineraries": ("flights", _itineraries()),
    "vw_stg_layovers": (
        "layovers",
        f"SELECT {', '.join(staging.LAYOVER_COLUMNS)} FROM layovers",
    ),
    "vw_stg_price_history": (
        "price_history",
        _observations_sql("price_history", _EPOCH_TO_TIMESTAMP_SQL),
    ),
    "vw_stg_search_parameters": (
        "search_parameters",
        _observations_sql(
            "search_parameters",
            f"coalesce({_TEXT_TO_TIMESTAMP_SQL}, {_EPOCH_TO_TIMESTAMP_SQL})",
        ),
    ),
}


def publish_views(
    spark: SparkSession, cleansed: str, warehouse: str, schema: str
) -> None:
    """Create the eleven star schema views and the five staging views in a catalog schema.

    The schema name is saved in the warehouse metadata, so every later load refreshes the views.
    """
    tables = TableSet(spark, warehouse)
    view_config = {"schema": schema, "cleansed": files.qualify_path(spark, cleansed)}
    if tables.notes.get(_PUBLISHED_SCHEMA_KEY) != view_config:
        tables.publish(**{_PUBLISHED_SCHEMA_KEY: view_config})
    refresh_views(tables)


def refresh_views(tables: TableSet) -> None:
    """Point the warehouse's published views, if any, at its current version."""
    if _PUBLISHED_SCHEMA_KEY not in tables.notes:
        return
    spark = tables.spark
    cleansed = tables.notes[_PUBLISHED_SCHEMA_KEY]["cleansed"]
    schema = _quote_identifier(tables.notes[_PUBLISHED_SCHEMA_KEY]["schema"])
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    source_queries = {
        name: _register_external_table(spark, schema, cleansed, name)
        for name in staging.STAGED_TABLES
    }
    views = {
        name: _current_version_sql(tables, name)
        for name in STAR_TABLES
        if name in tables
    }
    for name, (table, query) in STAGING_VIEWS.items():
        views[name] = f"WITH {table} AS ({source_queries[table]}) {query}"
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query}")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _register_external_table(
    spark: SparkSession, schema: str, cleansed: str, table: str
) -> str:
    """Register a cleansed table's locations as external tables and return SQL that unions them.

    The tables are declared unpartitioned, so new partition directories need no catalog update.
    """
    data_schema = StructType(
        [f for f in CLEANSED_TABLES[table] if f.name not in CLEANSED_PARTITION_COLUMNS]
    )
    table_names = []
    for index, location in enumerate(table_locations(spark, cleansed, table), 1):
        table_names.append(name := f"{schema}.ext_{table}" + f"_{index}" * (index > 1))
        quoted_path = "'" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({data_schema.toDDL()}) USING parquet"
            f" OPTIONS (recursiveFileLookup true) LOCATION {quoted_path}"
        )
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted_path}")
    return " UNION ALL ".join(f"SELECT * FROM {name}" for name in table_names)


def _current_version_sql(tables: TableSet, name: str) -> str:
    """Return SQL that selects a table's declared columns from its current version's directories."""
    fields = Star(tables).table(name).schema
    if data_dirs := tables.folders(name):
        path_glob = files.join(
            files.qualify_path(tables.spark, tables.folder),
            f"{{{','.join(data_dirs)}}}",
        )
        return f"SELECT {', '.join(fields.names)} FROM parquet.{_quote_identifier(path_glob)}"
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    )
    return f"SELECT {', '.join(null_exprs)} WHERE false"


def catalog_inventory(spark: SparkSession, schema: str) -> DataFrame:
    """Count rows and distinct searches in each published view, using only the catalog."""
    quoted_schema = _quote_identifier(schema)
    count_queries = []
    for name in (*STAR_TABLES, *STAGING_VIEWS):
        source = f"{quoted_schema}.{name}"
        if name in FACTS[1:]:
            source = f"(SELECT {OFFER_KEY}, count(*) AS copies FROM {source} GROUP BY {OFFER_KEY})"
            source += f" LEFT JOIN {quoted_schema}.{FACTS[0]} USING ({OFFER_KEY})"
        row_count_sql = "nvl(sum(copies), 0)" if name in FACTS[1:] else "count(*)"
        has_search_id = name == "dim_search" or not name.startswith("dim_")
        search_count_sql = (
            "count(DISTINCT search_id)" if has_search_id else "CAST(NULL AS BIGINT)"
        )
        columns = f"'{name}' AS object_name, {row_count_sql} AS row_count, {search_count_sql} AS searches"
        count_queries.append(f"SELECT {columns} FROM {source}")
    return spark.sql(" UNION ALL ".join(count_queries))
