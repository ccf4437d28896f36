"""Tests for code paths used only by large or skewed tables, triggered on small inputs by lowering thresholds."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from blotter.operators.ranking import take_first_rows
from blotter.operators.sampling import stratified_sample
from blotter.operators.sketches import find_heavy_hitters
from blotter.operators.skew import SLICE, assign_slices, join_lookup, split_heavy_keys
from tests.helpers import physical_plan, table_to_rows


def test_duplicate_rows_are_distributed_across_slices(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(0, 8000, 1, 8).selectExpr(
        "id div 8000 AS key", "id div 8000 AS value"
    )
    assert (
        max(
            count
            for _, count in table_to_rows(
                assign_slices(df, ["key"], ["value"]).groupBy(SLICE).count()
            )
        )
        <= 4000
    )


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_slices_are_bounded_and_ordered(spark, settings, monkeypatch, broadcast_keys):
    monkeypatch.setattr("blotter.operators.skew.MAX_BROADCAST_KEYS", broadcast_keys)
    settings({"spark.blotter.sliceRows": 1000})
    df = spark.range(30_000).selectExpr(
        "if(id < 10000, -1, id) AS key", "hash(id) AS value"
    )
    unskewed_df, skewed_df = split_heavy_keys(df, ["key"])
    sliced_df = assign_slices(skewed_df, ["key"], ["value"])
    slices = sorted(
        table_to_rows(
            sliced_df.groupBy(SLICE).agg(F.count("*"), F.min("value"), F.max("value"))
        )
    )
    assert (
        unskewed_df.count() == 20_000
        and sum(s[1] for s in slices) == 10_000
        and max(s[1] for s in slices) <= 1000
    )
    assert all(
        previous[3] <= current[2] for previous, current in zip(slices, slices[1:])
    )


def test_lookup_too_large_to_broadcast_uses_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    df = spark.range(0, 50_000, 1, 8).selectExpr("id", "if(id < 45000, 0, id) AS key")
    joined_df = join_lookup(df, df.groupBy("key").count(), "key")
    assert len(joined_df.toArrow()) == 50_000 and "skew=true" in physical_plan(
        joined_df
    )


@pytest.mark.parametrize(
    ("n_without_id", "kept"), [(100, "true"), (19_990, "true"), (100, "id > 900")]
)
def test_take_first_rows_is_exact_despite_approximate_cutoff(spark, n_without_id, kept):
    df = spark.range(20_000).selectExpr(
        "id AS place",
        f"if(id < {n_without_id}, NULL, greatest(hash(id) % 1000, 0)) AS id",
    )
    result_df = take_first_rows(
        df, ["id", "place"], 50, accept=lambda candidates_df: candidates_df.filter(kept)
    )
    expected = sorted(
        table_to_rows(df.filter(kept)), key=lambda row: (row[1] is None, row[1], row[0])
    )[:50]
    assert table_to_rows(result_df) == [
        (*row, row_number) for row_number, row in enumerate(expected, start=1)
    ]


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(20_000).selectExpr("id", "nullif(int(log2(id + 1)), 9) AS stratum")

    def collect_sample(source_df, seed):
        return set(
            table_to_rows(stratified_sample(source_df, "stratum", "id", 0.25, seed))
        )

    sample = collect_sample(df, 1)
    assert sample == collect_sample(df.repartition(7), 1) != collect_sample(df, 2)
    assert [
        sum(stratum == target for _, stratum in sample) for target in (0, 2, None, 13)
    ] == [0, 1, 128, 2048]


def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark):
    n = 400_000
    key_expr = "CASE WHEN n < 100000 THEN -1 WHEN n < 104000 THEN n div 400 WHEN n < 110000 THEN n div 199 ELSE n END"
    df = (
        spark.range(n)
        .selectExpr(f"id * 7919 % {n} AS n")
        .selectExpr(f"string({key_expr}) AS key")
    )
    actual = dict(table_to_rows(find_heavy_hitters(df, "key", 0.001)))
    expected = {"-1": 100_000} | dict.fromkeys(map(str, range(250, 260)), 400)
    assert actual.keys() == expected.keys() and all(
        abs(actual[key] - expected[key]) <= n / 2000 for key in actual
    )
