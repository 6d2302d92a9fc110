"""Test physical plans and code paths that only run on large datasets."""

import re
from types import SimpleNamespace

import pytest

from shelfcast import cluster
from shelfcast.operators.selection import with_global_position
from shelfcast.plans import ingest, ingest_sql, panel, panel_sql, scoring
from shelfcast.schema import InputError
from shelfcast.sources import deliveries
from tests.support import assert_same_rows, get_physical_plan, run_sql


def test_lookup_join_salts_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(cluster, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(cluster, "ROWS_PER_SALT", 50)
    skewed_df = spark.range(1000).selectExpr(
        "id", "if(id < 900, 0, nullif(id % 7, 1)) as k"
    )
    lookup_df = spark.range(5).selectExpr("id as k", "-id as v")
    joined_df = cluster.lookup_join(skewed_df, lookup_df, ["k"], "id", "left")
    assert re.search(r"hashpartitioning\(k#\d+L, .*_salt", get_physical_plan(joined_df))
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", "left"))


def test_headers_too_large_to_broadcast_use_salted_join(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(deliveries, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(cluster, "ROWS_PER_SALT", 2)
    expected = run_sql(ingest_sql.INGESTED_PRICES, awkward_dir)
    assert_same_rows(ingest.ingest_prices_csv(spark, awkward_dir), expected)


def test_task_count_scales_with_input_size(spark):
    for size_bytes in (1 << 30, 1 << 40, 100 << 40):
        assert (
            cluster.estimate_task_count(spark, size_bytes)
            >= size_bytes / cluster.WIDE_BYTES_PER_TASK
        )


def test_trial_slice_allows_partial_last_day(spark, awkward_dir):
    expected = run_sql(
        f"FROM ({panel_sql.TRIAL_SLICE}) ORDER BY d, id LIMIT 1002", awkward_dir
    )
    assert_same_rows(panel.trial_slice(spark, awkward_dir, rows=1002), expected)


def test_global_positions_are_consecutive_across_partitions(spark):
    df = spark.range(200_000).selectExpr(
        "199999 - id as n", "sha2(string(id), 256) as ballast"
    )
    numbered_df = with_global_position(df, ["n"])
    assert numbered_df.selectExpr("count(*)", "count_if(n = position)").first() == (
        200_000,
        200_000,
    )


def test_holdout_view_prunes_unused_day_columns(spark, sample_dir):
    plan = get_physical_plan(panel.holdout_wide_view(spark, sample_dir))
    assert "d_1914#" in plan and "d_1#" not in plan


def test_scoring_avoids_cartesian_product(spark, sample_dir):
    plan = get_physical_plan(scoring.top_error_groups(spark, sample_dir))
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_only_small_tables_are_broadcast_or_collected(spark):
    large_df = spark.range(cluster.BROADCAST_ROWS + 1)
    assert cluster.broadcast_if_small(large_df) is large_df
    with pytest.raises(InputError, match="more than 5 values of id"):
        cluster.distinct_values(large_df, "id", limit=5)


def test_shared_dir_comes_from_session_config(spark):
    assert spark.conf.get("spark.checkpoint.dir") in cluster.new_staging_path(spark)


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
