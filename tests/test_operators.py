"""Compare operators with brute-force results, sizing inputs to cover every distributed code path."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tallymart.operators.frames import repeat_rows
from tallymart.operators.graph import connected_components, pagerank
from tallymart.operators.joins import null_safe_join, skew_join
from tallymart.operators.ranking import (
    top_per_group,
    with_running_totals,
    with_surrogate_key,
)
from tallymart.operators.temporal import (
    join_effective_versions,
    explode_into_slices,
    intersect_periods,
    asof_join,
    build_slice_boundaries,
    with_preceding_max,
    with_next_timestamp,
)
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_same,
    make_df,
    rows_of,
    settings,
    sorted_rows,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    shuffle_config = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with settings(spark, shuffle_config):
        yield


@pytest.fixture
def rng() -> random.Random:
    return random.Random(5)


def hour(number: int | None) -> datetime | None:
    return None if number is None else datetime(2024, 1, 1) + timedelta(hours=number)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    left_df = make_df(
        spark, [(key, n) for n, key in enumerate([1, 1, 2, 3, None])], "key int, a int"
    )
    right_df = make_df(
        spark, [(key, n) for n, key in enumerate([1, 2, 2, 4, None])], "key long, b int"
    )
    assert_same(
        skew_join(left_df, right_df, "key", how), left_df.join(right_df, "key", how)
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, [(1,), (2,), (None,)], "key int")
    right_df = make_df(spark, [(1, "one"), (None, "none")], "key int, name string")
    joined_df = null_safe_join(left_df, right_df, ["key"], "left")
    assert sorted_rows(joined_df) == [(None, "none"), (1, "one"), (2, None)]
    assert rows_of(null_safe_join(left_df, right_df, ["key"], "anti")) == [(2,)]


def test_skew_join_distributes_null_keys_across_partitions(spark):
    left_df = spark.range(3_000).selectExpr("id", "if(id % 10 = 0, id, null) AS key")
    right_df = spark.range(100).selectExpr("id AS key", "true AS found")
    with settings(spark, NO_BROADCAST_CONFIG):
        joined_df = skew_join(left_df, right_df, "key", "left", spread_nulls_by="id")
        assert_same(joined_df, left_df.join(right_df, "key", "left"))
        partition_sizes = Counter(
            row[-1] for row in rows_of(joined_df.select("*", spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 700


def test_repeat_rows_across_chunks(spark):
    df = make_df(spark, [(-1,), (0,), (1,), (3,), (7,)], "times long")
    repeated_df = repeat_rows(df, col("times"), chunk_size=3)
    assert sorted_rows(repeated_df) == [(n, i + 1) for n in (1, 3, 7) for i in range(n)]


def test_top_per_group_breaks_ties_at_limit(spark):
    df = make_df(
        spark, [(1, 5, 1), (1, 5, 2), (1, 9, 3), (None, 0, 4)], "key int, v int, id int"
    )
    top_df = top_per_group(df, ["key"], [desc("v"), "id"], 2)
    assert sorted_rows(top_df.select("id", "rank")) == [(1, 2), (3, 1), (4, 1)]


def test_running_totals_with_skewed_sort_key(spark, rng):
    rows = [(0 if n % 3 == 0 else rng.randint(-50, 50), n) for n in range(600)]
    df = make_df(spark, rows, "value long, id long")
    totals_df = with_running_totals(df, [desc("value"), "id"], {"sum": col("value")})
    ordered_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    expected_totals = accumulate(value for value, _ in ordered_rows)
    assert sorted_rows(totals_df) == sorted(
        (*row, total) for row, total in zip(ordered_rows, expected_totals)
    )


def test_surrogate_keys_have_no_gaps_and_ignore_input_order(spark, rng):
    ids = rng.sample(range(10**12), 300)
    keyed_df = with_surrogate_key(
        make_df(spark, [(n,) for n in ids], "id long"), ["id"], "key", 210
    )
    assert sorted_rows(keyed_df) == [(n, key) for key, n in enumerate(sorted(ids), 210)]


@pytest.mark.parametrize(
    ("per_slice", "max_broadcast"), [(1, 99), (4, 99), (4, 0), (1000, 9)]
)
def test_join_effective_versions_matches_versions_valid_at_event_time(
    spark, rng, monkeypatch, per_slice, max_broadcast
):
    monkeypatch.setattr(
        "tallymart.operators.temporal.MAX_BROADCAST_CUTS", max_broadcast
    )
    monkeypatch.setattr("tallymart.operators.temporal.CUTS_PER_GRID", 8)
    starts = [rng.choice([None, *range(100)]) for _ in range(80)]
    ends = [
        None if rng.random() < 0.1 else (n or 0) + rng.randint(-2, 9) for n in starts
    ]
    versions = [
        (rng.choice([1, 1, 1, 2, 3]), hour(a), hour(b)) for a, b in zip(starts, ends)
    ]
    events = [(key, hour(n)) for key in (1, 2, 4, None) for n in range(-3, 115)]
    result_df = join_effective_versions(
        make_df(spark, events, "key int, at timestamp_ntz"),
        make_df(spark, versions, "key int, start timestamp_ntz, end timestamp_ntz"),
        *("key", "at", "start", "end"),
        versions_per_slice=per_slice,
    )
    expected = []
    for key, ts in events:
        effective_periods = [
            (a, b) for k, a, b in versions if k == key and a and a <= ts <= (b or ts)
        ]
        expected += [
            (key, ts, *period) for period in effective_periods or [(None, None)]
        ]
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_asof_join_with_long_history(spark, rng):
    starts = rng.sample(range(2000), 700)
    versions = [(1, None), *[(1, hour(n)) for n in starts]]
    event_hours = [-1, *rng.sample(range(2100), 300)]
    result_df = asof_join(
        make_df(
            spark, [(1, hour(n)) for n in event_hours], "key int, at timestamp_ntz"
        ),
        make_df(spark, versions, "key int, start timestamp_ntz"),
        *("key", "at", "start"),
    )
    latest_starts = {
        n: max((start for start in starts if start <= n), default=None)
        for n in event_hours
    }
    assert sorted_rows(result_df) == [
        (1, hour(n), hour(latest_starts[n])) for n in sorted(event_hours)
    ]


def test_outlier_start_date_does_not_skew_slices(spark):
    starts = [datetime(1900, 1, 1), *map(hour, range(2_900))]
    periods = [(1, *period) for period in zip(starts, [*starts[1:], None])]
    versions_df = make_df(
        spark, periods, "key int, start timestamp_ntz, end timestamp_ntz"
    )
    sliced_df = explode_into_slices(
        versions_df,
        build_slice_boundaries(versions_df, "key", "start", 128),
        "key",
        "start",
        "end",
    )
    assert (
        max(count for _, count in rows_of(sliced_df.groupBy("_slice").count())) <= 129
    )


@pytest.mark.parametrize("per_slice", [3, 1000])
def test_intersect_periods_returns_each_overlap_once(spark, rng, per_slice):
    starts = sorted(rng.sample(range(60), 25))
    history = list(zip(starts, [*starts[1:], None]))
    intervals = [
        (n, rng.choice([None, n + 1, n + rng.randint(1, 20)])) for n in range(-5, 65)
    ]

    def make_periods_df(periods: list[tuple]):
        rows = [(1, hour(start), hour(end)) for start, end in periods]
        return make_df(
            spark, rows, "key int, valid_from timestamp_ntz, valid_to timestamp_ntz"
        )

    overlaps = [
        (max(a, c), min({b, d} - {None}, default=None))
        for a, b in intervals
        for c, d in history
    ]
    expected_df = make_periods_df(
        [(start, end) for start, end in overlaps if end is None or start < end]
    )
    assert_same(
        intersect_periods(
            make_periods_df(intervals), make_periods_df(history), "key", per_slice
        ),
        expected_df,
    )


def test_preceding_max_and_next_timestamp_within_and_across_days(spark, rng):
    histories = {
        key: [
            (n, rng.choice([None, *range(30)]))
            for n in sorted(rng.sample(range(200), size))
        ]
        for key, size in {1: 60, 2: 3, 3: 1}.items()
    }
    rows = [
        (key, hour(n), value)
        for key, events in histories.items()
        for n, value in events
    ]
    df = make_df(spark, rows, "key int, at timestamp_ntz, value int")
    df = with_preceding_max(df, "key", "at", {"highest": col("value")})
    expected = []
    for key, events in histories.items():
        for n, value in events:
            preceding_values = [v for m, v in events if m < n and v is not None]
            next_hour = min((m for m, _ in events if m > n), default=None)
            expected.append(
                (
                    key,
                    hour(n),
                    value,
                    max(preceding_values, default=None),
                    hour(next_hour),
                )
            )
    assert sorted_rows(with_next_timestamp(df, "key", "at", "next")) == expected


def test_connected_components_on_chain_star_and_cycle_graphs(spark, rng):
    nodes = rng.sample(range(-500, 500), 160)
    chain = nodes[:100]
    star = nodes[100:150]
    cycle = nodes[150:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star * 2],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    result_df = connected_components(make_df(spark, edges, "a long, b long"), "a", "b")
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert sorted_rows(result_df) == sorted(expected)


def test_pagerank_when_hub_adjacency_list_spans_multiple_rows(spark):
    num_spokes = 1000
    edges_df = spark.range(1, num_spokes + 1).selectExpr(
        "0L AS node", "id AS target", "2L AS weight"
    )
    hub_rank = 1 / (num_spokes + 1)
    for _ in range(3):
        hub_rank = 0.15 / (num_spokes + 1) + 0.85 * (1 - hub_rank)
    assert sorted_rows(pagerank(edges_df, 3, 0.85)) == [
        (0, num_spokes, pytest.approx(hub_rank)),
        *[
            (spoke + 1, 1, pytest.approx((1 - hub_rank) / num_spokes))
            for spoke in range(num_spokes)
        ],
    ]
