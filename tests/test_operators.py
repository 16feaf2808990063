"""Tests that compare the generic operators with brute-force results on skewed data."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetmart.operators import (
    dedup,
    first_come,
    intervals,
    joins,
    key_filter,
    ordering,
)
from fleetmart.operators.components import find_connected_components
from fleetmart.operators.first_come import select_non_overlapping_periods
from fleetmart.operators.pagerank import pagerank
from fleetmart.operators.rows import with_merge_action, repeat_rows
from fleetmart.operators.skew import MAX_UNSPLIT_ROWS_SETTING
from fleetmart.sources.scratch import materialize, scratch_scope
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("tiny_hot_keys")

PERIODS_SCHEMA = "key string, id long, start long, end long"


def generate_random_periods(
    seed: int, size: int = 600, span: int = 400, longest: int = 30
) -> list[tuple]:
    rng = random.Random(seed)
    starts = [rng.randrange(-span, span) for _ in range(size)]
    keys = ["hot"] * 30 + list("abcdefghij")
    return [
        (rng.choice(keys), n, start, start + rng.randint(1, longest))
        for n, start in enumerate(starts)
    ]


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_ordered_scans_match_window_functions(spark):
    rng = random.Random(0)
    keys = ["hot"] * 12 + [None] * 8 + list("abcdefgh")
    times = [None, *range(9)]
    df = spark.createDataFrame(
        [
            (rng.choice(keys), rng.choice(times), n, rng.choice([None, n % 97]))
            for n in range(2000)
        ],
        "key string, at int, id long, value long",
    )
    result_df = ordering.scan_in_order(
        df,
        ["key"],
        ["at", "id"],
        previous=ordering.previous_row("value"),
        so_far=ordering.running_sum("id"),
        in_all=ordering.key_total("id"),
        highest=ordering.max_before("value"),
        lowest=ordering.min_after("value"),
    )
    window = Window.partitionBy("key").orderBy("at", "id")
    expected_df = df.select(
        "*",
        F.lag(F.struct("value")).over(window),
        F.sum("id").over(window),
        F.sum("id").over(Window.partitionBy("key")),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("value").over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_rows_equal(result_df, expected_df)


def test_hot_key_is_split_even_with_identical_timestamps(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key")
    df = materialize(spark.range(30_000).select(key, F.lit(7).alias("at"), "id"))
    bucketed_df = ordering.SkewAwareOrdering(df, ["key"], ["at", "id"]).pieces()
    bucket_sizes = bucketed_df.groupBy("key", ordering.BUCKET_COLUMN).count().collect()
    assert max(row["count"] for row in bucket_sizes) < 30_000 / 16
    assert len({row.key for row in bucket_sizes if row.key >= 0}) == sum(
        row.key >= 0 for row in bucket_sizes
    )


@pytest.mark.parametrize("size", [50_000, 500_000])
def test_bucket_size_stays_bounded_as_table_grows(spark, settings, size):
    settings({MAX_UNSPLIT_ROWS_SETTING: 4000, "spark.sql.shuffle.partitions": 2})
    df = spark.range(size).withColumn("key", F.col("id") % 2)
    bucketed_df = ordering.SkewAwareOrdering(df, ["key"], ["id"]).pieces()
    assert (
        bucketed_df.groupBy("key", ordering.BUCKET_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 5000
    )


def test_scan_without_hot_keys_avoids_joins(spark):
    df = materialize(spark.range(5000).withColumn("key", F.col("id") % 1000))
    result_df = ordering.SkewAwareOrdering(df, ["key"], ["id"]).scan(
        total=ordering.running_sum("id")
    )
    assert "Join" not in get_executed_plan(result_df)


@pytest.mark.parametrize("position", ["src_seq", "other"])
def test_dedup_keeps_one_copy_of_first_row_per_key(spark, position):
    rows = (
        [(5, "a", None)] * 3 + [(9, "a", "x")] * 2 + [(2, None, "y"), (1, None, None)]
    )
    df = spark.createDataFrame(rows, f"{position} long, key string, note string")
    first_rows = [(5, "a", None), (1, None, None)]
    duplicates = (Counter(rows) - Counter(first_rows)).elements()
    expected = [(*row, False) for row in first_rows] + [
        (*row, True) for row in duplicates
    ]
    assert_rows_equal(dedup.flag_duplicates(df, ["key"], "is_repeat"), expected)
    assert_rows_equal(dedup.first_per_key(df, ["key"]), first_rows)


def test_flag_duplicates_does_not_aggregate_payload_columns(spark):
    sequence_df = spark.range(9000).selectExpr("least(id, 100) AS src_seq")
    df = materialize(
        sequence_df.selectExpr("src_seq", "src_seq % 7 AS key", "'x' AS note")
    )
    plan = get_executed_plan(dedup.flag_duplicates(df, ["key"], "is_repeat"))
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregates and not [line for line in aggregates if "note" in line]


@pytest.mark.parametrize(
    ("keys", "most_strangers"), [(0, 0), (1000, 0), (3_000_000, 600)]
)
def test_bloom_filter_is_bounded_with_no_false_negatives_and_few_false_positives(
    spark, keys, most_strangers
):
    bloom_filter_df = materialize(
        key_filter.build_bloom_filter(spark.range(keys), F.col("id"))
    )
    assert bloom_filter_df.count() <= min(keys, key_filter.MAX_WORDS)
    flagged_df = key_filter.probe_bloom_filter(
        spark.range(-100_000, keys), F.col("id"), bloom_filter_df, "passes"
    )
    match_counts_df = flagged_df.filter("passes").selectExpr(
        "count_if(id >= 0)", "count_if(id < 0)"
    )
    true_positives, false_positives = match_counts_df.first()
    assert true_positives == keys and false_positives <= most_strangers


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = [("hot", 400_001), ("one", 1), ("none", 0)]
    repeated_df = repeat_rows(
        spark.createDataFrame(counts, "key string, n long"), F.col("n")
    )
    assert_rows_equal(
        repeated_df.groupBy("key").count(), [("hot", 400_001), ("one", 1)]
    )
    max_partition_rows = (
        repeated_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < 100_000


def test_lookup_join_on_aggregate_allows_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).withColumn("key", F.expr("if(id % 3 = 0, id, 0)"))
    totals_df = spark.range(1000).groupBy((F.col("id") % 100).alias("key")).count()
    assert "skew=true" in get_executed_plan(joins.lookup_join(df, totals_df, ["key"]))


def test_lookup_join_does_not_match_null_keys(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("", 1), (None, 2)], "key string, value int")
    assert_rows_equal(
        joins.lookup_join(df, lookup_df, ["key"]), [("a", None), ("", 1), (None, None)]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    df = spark.range(0, 6000, 1, 8).selectExpr(key_expr)
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.salted_join(df, lookup_df, ["key"], how)
    assert_rows_equal(joined_df, df.join(lookup_df, "key", how))
    partition_counts_df = joined_df.groupBy("key", F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 1000


def test_group_totals_are_joined_to_large_and_small_groups(spark):
    rows = [("hot", n) for n in range(5, 500)] + [
        ("pair", 3),
        ("pair", 3),
        ("alone", 1),
    ]
    df = spark.createDataFrame([*rows, (None, 0), (None, 1)], "key string, member long")
    totals = {"hot": (495, 5), "pair": (2, 3)}
    assert_rows_equal(
        joins.with_group_totals(df, ["key"], min_rows=2, least=F.min("member")),
        [(key, member, *totals[key]) for key, member in rows if key in totals],
    )


def test_group_totals_keep_identical_hot_key_rows_distributed(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(0, 9000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS key")
    result_df = joins.with_group_totals(df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert result_df.filter("key = 0").select("task").distinct().count() == 8


def test_merge_action_uses_null_safe_comparison(spark):
    before_df = spark.createDataFrame(
        [(1, None), (2, None), (3, "x")], "id int, value string"
    )
    after_df = spark.createDataFrame(
        [(1, None), (2, "x"), (3, None), (4, None)], before_df.schema
    )
    actions_df = with_merge_action(before_df, after_df, ["id"]).select(
        "id", "merge_action"
    )
    assert_rows_equal(
        actions_df, [(1, "unchanged"), (2, "updated"), (3, "updated"), (4, "inserted")]
    )


def test_disjoint_periods_cover_each_instant_once(spark):
    periods = generate_random_periods(1, span=4000) + [("hot", -1, -3000, 500)]
    disjoint_periods = intervals.to_disjoint_periods(
        spark.createDataFrame(periods, PERIODS_SCHEMA), ["key"]
    ).collect()
    covered = [
        (key, instant)
        for key, start, end in disjoint_periods
        for instant in range(start, end)
    ]
    assert sorted(covered) == sorted(
        {(k, t) for k, _, s, e in periods for t in range(s, e)}
    )


def test_peak_overlap(spark):
    periods = generate_random_periods(2)
    overlap_counts = Counter(
        (key, ts) for key, _, start, end in periods for ts in range(start, end)
    )
    peaks = {}
    for (key, instant), count in sorted(
        overlap_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        peaks.setdefault(key, (key, count, instant))
    periods_df = spark.createDataFrame(periods, PERIODS_SCHEMA)
    assert_rows_equal(
        intervals.compute_peak_overlap(periods_df, ["key"]), peaks.values()
    )


def test_overlap_totals(spark):
    left_periods = generate_random_periods(3)
    right_periods = generate_random_periods(4) * 2
    expected = []
    for key, period_id, start, end in left_periods:
        overlaps = [
            min(end, e) - max(start, s) for k, _, s, e in right_periods if k == key
        ]
        overlaps = [length for length in overlaps if length > 0]
        expected.append((key, period_id, start, end, len(overlaps), sum(overlaps)))
    left_df, right_df = (
        spark.createDataFrame(rows, PERIODS_SCHEMA)
        for rows in (left_periods, right_periods)
    )
    assert_rows_equal(
        intervals.with_overlap_totals(left_df, right_df, ["key"]), expected
    )


def test_range_sums_use_inclusive_bounds(spark):
    ranges = generate_random_periods(5)
    points = [
        (key, start, weight) for key, weight, start, _ in generate_random_periods(6)
    ]
    expected = [
        (
            key,
            n,
            start,
            end,
            sum(w for k, ts, w in points if k == key and start <= ts <= end),
        )
        for key, n, start, end in ranges
    ]
    result_df = intervals.with_range_sums(
        spark.createDataFrame(ranges, PERIODS_SCHEMA),
        spark.createDataFrame(points, "key string, at long, weight long"),
        ["key"],
        ["weight"],
    )
    assert_rows_equal(result_df, expected)


def test_asof_join_matches_across_buckets_without_right_rows(spark):
    left_rows = [
        (key, row_id, start)
        for key, row_id, start, _ in generate_random_periods(7, span=50)
    ]
    right_rows = sorted(
        {
            (key, start)
            for key, _, start, _ in generate_random_periods(8, size=12, span=50)
        }
    )
    expected = [
        (
            row_id,
            max((t for k, t in right_rows if k == key and t <= ts), default=None),
            min((t for k, t in right_rows if k == key and t > ts), default=None),
        )
        for key, row_id, ts in left_rows
    ]
    joined_df = intervals.bidirectional_asof_join(
        spark.createDataFrame(left_rows, "key string, id long, at long"),
        spark.createDataFrame(right_rows, "key string, at long"),
        ["key"],
    )
    assert_rows_equal(
        joined_df.selectExpr("id", "before.at AS before", "after.at AS after"), expected
    )


@pytest.mark.parametrize(
    "periods",
    [
        pytest.param(generate_random_periods(9, size=1500, span=2000), id="short"),
        pytest.param(
            generate_random_periods(10, size=1500, span=2000, longest=900),
            id="spanning_pieces",
        ),
        pytest.param(
            [("hot", n, n, n + 7) for n in range(2000)], id="sweeps_never_meet"
        ),
        pytest.param([], id="none"),
    ],
)
def test_non_overlapping_selection_matches_sequential_greedy_sweep(spark, periods):
    expected, last_end_by_key = [], {}
    for key, start, end in sorted((key, start, end) for key, _, start, end in periods):
        if start >= last_end_by_key.get(key, start):
            expected.append((key, start, end))
            last_end_by_key[key] = end
    assert_rows_equal(
        select_non_overlapping_periods(
            spark.createDataFrame(periods, PERIODS_SCHEMA), "key"
        ),
        expected,
    )


def test_connected_components_on_path_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(1000, 1200), 200)
    chains = [list(range(200)), shuffled, [-5, 5000]]
    edges = [
        (max(pair), min(pair)) for c in chains for pair in zip(c, c[1:], strict=False)
    ]
    star = range(2000, 2500)
    edges += [(star[-1], node) for node in star[:-1]]
    expected = [(node, min(c)) for c in [*chains, star] for node in c if node != min(c)]
    assert_rows_equal(
        find_connected_components(
            spark.createDataFrame(edges, "node long, parent long")
        ),
        expected,
    )


@pytest.mark.parametrize("damping", [0.85, 0.3])
def test_pagerank_matches_stationary_distribution(spark, damping):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 2), (2, 3, 5), (4, 0, 1)]
    transition_matrix = np.zeros((5, 5))
    for source, target, weight in edges:
        transition_matrix[source, target] = weight
    transition_matrix[3] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(5) - damping * transition_matrix.T, np.full(5, (1 - damping) / 5)
    )
    edges_df = materialize(
        spark.createDataFrame(edges, "source int, target int, weight long")
    )
    with scratch_scope(spark):
        scores_df = pagerank(edges_df, damping)
        assert_rows_equal(scores_df, enumerate(expected.tolist()))
        scope_dir = Path(scores_df.inputFiles()[0].removeprefix("file://")).parents[2]
        assert len(list(scope_dir.rglob("_SUCCESS"))) == 3


def test_rows_with_unique_keys_are_not_materialized_or_shuffled(spark):
    df = spark.range(1000).select(
        F.col("id").alias("src_seq"), F.expr("least(id, 995) AS key")
    )
    flagged_df = dedup.flag_duplicates(df, ["key"], "is_repeat")
    assert_rows_equal(
        flagged_df.filter("is_repeat").select("src_seq"), zip(range(996, 1000))
    )
    materialized_df = spark.read.schema("src_seq long").parquet(
        *flagged_df.inputFiles()
    )
    assert_rows_equal(materialized_df.dropna(), zip(range(995, 1000)))


def test_sweep_processes_only_overlapping_periods_across_arrow_batches(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    sweep_inputs = []
    original_sweep = first_come._sweep
    monkeypatch.setattr(
        first_come,
        "_sweep",
        lambda *args: sweep_inputs.append(args[0]) or original_sweep(*args),
    )
    spans = [(0, 1), (1, 9), (2, 3), (3, 4), (4, 10), (9, 11), (11, 12)]
    periods_df = spark.createDataFrame(
        [("a", 0, *span) for span in spans], PERIODS_SCHEMA
    )
    assert_rows_equal(
        select_non_overlapping_periods(periods_df, "key").select("start"),
        zip([0, 1, 9, 11]),
    )
    assert_rows_equal(sweep_inputs[0].select("start"), zip([1, 2, 3, 4, 9]))
