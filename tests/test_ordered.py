"""Tests comparing order-dependent operators with plain Python. One hot key has a third of the rows."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from faremart.operators import ordered
from faremart.operators.skew import (
    join_many_to_one,
    join_many_to_many,
    split_skewed_groups,
)
from faremart.operators.skyline import pareto_front
from tests.builders import make_df
from tests.comparing import assert_same_rows, rows_of

KEYS = ["hot"] * 6 + [None] * 2 + list("abcdefghij")


def generate_random_rows(count, *value_ranges, seed=1):
    rng = random.Random(seed)
    return [(rng.choice(KEYS), *map(rng.choice, value_ranges)) for _ in range(count)]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


@pytest.mark.usefixtures("small_crowds")
def test_only_groups_above_threshold_are_skewed(spark):
    df = make_df(
        spark, "key string", [("hot",)] * 21 + [(None,)] * 30 + [("calm",)] * 20
    )
    regular_df, skewed_df = split_skewed_groups(df, ["key"])
    assert rows_of(regular_df) == [("calm",)] * 20
    assert skewed_df.count() == 51
    assert split_skewed_groups(regular_df, ["key"])[1] is None


@pytest.mark.usefixtures("any_group_size")
def test_duplicate_rows_get_distinct_window_positions(spark):
    rows = generate_random_rows(300, range(2))
    one = F.lit(1)
    result_df = ordered.with_window_aggregates(
        make_df(spark, "key string, step int", rows),
        ["key"],
        ["step"],
        before=ordered.sum_before(one),
        size=ordered.group_sum(one),
    )
    expected = [
        (key, step, position or None, len(group))
        for key, group in group_by_key(rows).items()
        for position, (step,) in enumerate(sorted(group))
    ]
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.usefixtures("any_group_size")
def test_with_previous_preserves_null_values(spark):
    rows = [
        (key, step, value)
        for step, (key, value) in enumerate(generate_random_rows(300, [None, 1, 2]))
    ]
    lagged_df = ordered.with_previous(
        make_df(spark, "key string, step int, value int", rows[::-1]),
        ["key"],
        ["step"],
        ["value"],
    )
    expected = [
        (current[0], *previous)
        for group in group_by_key(rows).values()
        for current, previous in zip(group, [(None, None), *group], strict=False)
    ]
    assert_same_rows(
        rows_of(lagged_df, "step", "previous.step", "previous.value"), expected
    )


@pytest.mark.usefixtures("any_group_size")
def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    left = generate_random_rows(200, range(50))
    right = [
        (key, time, time * 10)
        for key, time in set(generate_random_rows(40, range(5, 50), seed=2))
    ]
    joined_df = ordered.as_of_join(
        make_df(spark, "key string, time int", left),
        make_df(spark, "key string, time int, price int", right),
        ["key"],
        "time",
    )
    expected = [
        (
            key,
            time,
            max((p for k, t, p in right if k == key and t <= time), default=None),
        )
        for key, time in left
    ]
    assert_same_rows(rows_of(joined_df, "key", "time", "point.price"), expected)


@pytest.mark.usefixtures("any_group_size")
def test_exact_quantiles_use_nearest_rank(spark):
    rows = [*generate_random_rows(400, [None, *range(60)]), ("only nulls", None)]
    levels = {"median": ordered.MEDIAN, "p95": Fraction(95, 100)}
    result_df = ordered.exact_quantiles(
        make_df(spark, "key string, v int", rows), ["key"], "v", **levels
    )
    groups = group_by_key(row for row in rows if row[1] is not None)
    expected = [
        (
            key,
            len(group),
            *[sorted(group)[math.ceil(q * len(group)) - 1][0] for q in levels.values()],
        )
        for key, group in groups.items()
    ]
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.usefixtures("any_group_size")
def test_many_to_many_join_returns_each_pair_once(spark):
    left = [*generate_random_rows(60, range(2)), *[("left only", 0)] * 9]
    right = generate_random_rows(90, range(3), seed=3)
    joined_df = join_many_to_many(
        make_df(spark, "key string, a int", left),
        make_df(spark, "key string, b int", right),
        "key",
    )
    expected = [
        (k, a, b)
        for k, a in left
        for right_key, b in right
        if k is not None and k == right_key
    ]
    assert_same_rows(rows_of(joined_df), expected)


def test_many_to_one_join_matches_null_keys(spark):
    df = make_df(spark, "key string", [("a",), (None,), ("",)])
    labels = make_df(spark, "key string, label int", [("a", 1), (None, 2)])
    joined_df = join_many_to_one(df, labels, ["key"], "left")
    assert_same_rows(rows_of(joined_df), [("a", 1), (None, 2), ("", None)])


@pytest.mark.usefixtures("any_group_size")
@pytest.mark.parametrize("trade_off", [False, True], ids=["small front", "large front"])
def test_pareto_front_matches_brute_force(spark, trade_off):
    rows = generate_random_rows(600, range(12), range(17), range(3))
    if trade_off:
        rows = [(key, a, b, 40 - a - b + c) for key, a, b, c in rows]
    points = make_df(spark, "key string, a int, b bigint, c int", rows)
    front_df = pareto_front(points, ["key"], ("a", "b", "c"))

    def dominates(other, point):
        return other != point and all(x <= y for x, y in zip(other, point, strict=True))

    groups = group_by_key(rows)
    expected = [
        row
        for row in rows
        if not any(dominates(other, row[1:]) for other in groups[row[0]])
    ]
    assert_same_rows(rows_of(front_df), expected)
