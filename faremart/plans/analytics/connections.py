"""Count one-stop connections between dated flights without a pairwise self-join.

Each hub's arrivals are bucketed by consecutive days, and each bucket receives only the departures
in the hours after its arrivals. Within a bucket, two binary searches per destination count each
arrival's connecting flights. This splits a busy hub into many tasks of similar size.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.operators.skew import (
    join_many_to_one,
    get_skew_threshold,
    get_parallelism,
)
from faremart.plans.analytics.entities import dated_flights
from faremart.sources.scratch import materialize

MIN_TRANSFER_MINUTES = 60
MAX_TRANSFER_MINUTES = 360

# Times in this module are integer microseconds.
_MINUTE = 60_000_000
_BUCKET_WIDTH = 12 * 60 * _MINUTE

_BUCKET_KEY = ["hub", "tile"]
_COUNT_COLUMNS = {
    "origin": "string",
    "hub": "string",
    "destination": "string",
    "connections": "bigint",
    "travel_days": "bigint",
    "shortest_wait_minutes": "bigint",
}


def self_transfer_connections(
    flights: DataFrame,
    min_wait: int = MIN_TRANSFER_MINUTES,
    max_wait: int = MAX_TRANSFER_MINUTES,
) -> DataFrame:
    """Return the connection count, travel days and shortest wait per origin, hub and destination."""
    bucketed = materialize(
        _assign_time_buckets(
            materialize(_count_flight_events(flights)), min_wait, max_wait
        )
    )

    # Salt buckets with many departures by destination, and replicate their arrivals to every salt.
    departure_counts = materialize(
        bucketed.where("NOT is_landing").groupBy(*_BUCKET_KEY).count()
    )
    num_salts = F.ceil(F.col("count") / get_skew_threshold(flights.sparkSession))
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    destination_salt = F.pmod(F.xxhash64("airport"), num_salts)
    row_salts = F.when(F.col("is_landing"), all_salts).otherwise(
        F.array(destination_salt)
    )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _COUNT_COLUMNS.items()
    )
    return (
        join_many_to_one(bucketed, departure_counts, _BUCKET_KEY)
        .select(*bucketed.columns, F.explode(row_salts).alias("slice"))
        .repartition(get_parallelism(flights.sparkSession), *_BUCKET_KEY, "slice")
        .groupBy(*_BUCKET_KEY, "slice")
        .applyInPandas(
            lambda bucket: _count_bucket_connections(bucket, min_wait, max_wait), schema
        )
        .where("origin != destination")
        .groupBy("origin", "hub", "destination")
        .agg(
            F.sum("connections").alias("connections"),
            F.sum("travel_days").alias("travel_days"),
            F.min("shortest_wait_minutes").alias("shortest_wait_minutes"),
        )
    )


def _count_flight_events(flights: DataFrame) -> DataFrame:
    """Count the `flights` arriving from or departing to each `airport`, per hub and `time`.

    Arrivals also carry the `day` on which the flight departed.
    """
    dated = dated_flights(flights).withColumns(
        {"leaves": times.to_micros("departure"), "lands": times.to_micros("arrival")}
    )
    events = dated.selectExpr(
        "stack(2, destination, true, origin, lands, unix_date(date(departure)),"
        " origin, false, destination, leaves, 0) AS (hub, is_landing, airport, time, day)"
    )
    return events.groupBy(*events.columns).agg(F.count("*").alias("flights"))


def _assign_time_buckets(events: DataFrame, min_wait: int, max_wait: int) -> DataFrame:
    """Assign each arrival to one bucket (`tile`), and each departure to all it may connect from."""

    def get_period(offset_minutes: int) -> Column:
        return F.expr(f"(time + {offset_minutes * _MINUTE}) DIV {_BUCKET_WIDTH}")

    arrivals = events.where("is_landing")
    origin_day_keys = ["hub", "day", "airport"]
    periods = F.sequence(get_period(min_wait), get_period(max_wait)).alias("periods")
    # Arrivals with the same origin and day share a bucket, so day counts are additive across buckets.
    running_count = F.sum("count").over(
        Window.partitionBy("hub").orderBy("day", "airport")
    )
    bucket_id = F.floor(running_count / get_skew_threshold(events.sparkSession))
    buckets = materialize(
        arrivals.groupBy(*origin_day_keys, periods)
        .count()
        .withColumn("tile", bucket_id)
    )

    bucket_periods = buckets.select(
        *_BUCKET_KEY, F.explode("periods").alias("period")
    ).distinct()
    departures = events.where("NOT is_landing").withColumn("period", get_period(0))
    arrivals = join_many_to_one(
        arrivals, buckets.select(*origin_day_keys, "tile").distinct(), origin_day_keys
    )
    return arrivals.unionByName(
        departures.join(bucket_periods, ["hub", "period"]).drop("period")
    )


def _count_bucket_connections(
    bucket: pd.DataFrame, min_wait: int, max_wait: int
) -> pd.DataFrame:
    arrivals = bucket[bucket["is_landing"]].sort_values(["airport", "day", "time"])
    arrival_times = arrivals["time"].to_numpy()
    arrival_counts = arrivals["flights"].to_numpy()
    origin_starts = np.flatnonzero(~arrivals.duplicated("airport"))
    day_starts = np.flatnonzero(~arrivals.duplicated(["airport", "day"]))
    first_day_indices = np.searchsorted(day_starts, origin_starts)

    def aggregate_per_origin(
        departure_times: np.ndarray, departure_counts: np.ndarray
    ) -> list[np.ndarray]:
        start = np.searchsorted(departure_times, arrival_times + min_wait * _MINUTE)
        end = np.searchsorted(
            departure_times, arrival_times + max_wait * _MINUTE, side="right"
        )
        prefix_sums = np.append(0, departure_counts.cumsum())
        connections = arrival_counts * (prefix_sums[end] - prefix_sums[start])
        waits = (departure_times.take(start, mode="clip") - arrival_times) // _MINUTE
        return [
            np.add.reduceat(connections, origin_starts),
            np.add.reduceat(
                np.add.reduceat(connections, day_starts) > 0, first_day_indices
            ),
            np.minimum.reduceat(
                np.where(connections > 0, waits, max_wait), origin_starts
            ),
        ]

    departures = bucket[~bucket["is_landing"]].sort_values("time")
    timetable = departures[["time", "flights"]].to_numpy().T
    rows_by_destination = departures.groupby("airport").indices
    metrics = np.zeros(
        (3, len(origin_starts), len(rows_by_destination)), dtype=np.int64
    )
    for i, row_indices in enumerate(rows_by_destination.values()):
        metrics[:, :, i] = aggregate_per_origin(*timetable[:, row_indices])

    origin_indices, destination_indices = np.nonzero(metrics[0])
    origins = arrivals["airport"].to_numpy()[origin_starts[origin_indices]]
    destinations = np.array(list(rows_by_destination), dtype=object)[
        destination_indices
    ]
    columns = [
        origins,
        bucket["hub"].iloc[0],
        destinations,
        *metrics[:, origin_indices, destination_indices],
    ]
    return pd.DataFrame(dict(zip(_COUNT_COLUMNS, columns, strict=True)))
