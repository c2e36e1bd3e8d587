"""Tests for checkpoints, skew-resistant joins, prefix sums and graph partitioning."""

from __future__ import annotations

from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from skylattice.plans.background import alongside
from skylattice.plans.checkpoints import discarding, keep_result_only, save, save_table
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import (
    top_n_per_group,
    with_row_number,
    with_exclusive_prefix_sum,
)
from skylattice.plans.sizing import (
    BROADCAST_BYTES,
    TASK_ROWS,
    settings,
    sized_for,
    tasks_for,
)
from skylattice.sources.folders import has_match, remove_scratch, get_checkpoint_dir
from tests.support import assert_same_rows, create_weighted_graph, collect_rows


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and a sixth have a null key."""
    return spark.range(6000).selectExpr(
        "id", "if(id % 3 = 0, 7, if(id % 6 = 1, NULL, id)) AS key"
    )


@pytest.mark.parametrize("store", [save, save_table])
def test_checkpoint_collects_metrics_during_write(spark, store):
    checkpoint = store(
        spark.range(10).selectExpr("id", "repeat('x', 1000) AS text"), top=F.max("id")
    )
    assert (checkpoint.rows, checkpoint.stats, checkpoint.frame.count()) == (
        10,
        {"top": 9},
        10,
    )
    assert 10_000 < checkpoint.bytes < 11_000
    assert checkpoint.folders[0].startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_broadcast_threshold_accounts_for_row_width(spark):
    with settings(spark, {BROADCAST_BYTES: "5000"}):
        assert save(spark.range(10)).small
        assert not save(
            spark.range(10).selectExpr("array(repeat('x', 1000)) AS wide")
        ).small


def test_cleanup_removes_only_checkpoints_created_in_scope(spark):
    outer_checkpoint = save(spark.range(3))
    with discarding():
        inner_checkpoints = [
            save(outer_checkpoint.frame),
            save_table(outer_checkpoint.frame),
        ]
    assert [
        has_match(spark, checkpoint.folders[0]) for checkpoint in inner_checkpoints
    ] == [False, False]
    assert outer_checkpoint.frame.count() == 3


def test_result_is_readable_after_intermediate_checkpoint_cleanup(spark):
    checkpoints = []

    @keep_result_only
    def run_query():
        checkpoints.append(save(spark.range(4)))
        return checkpoints[0].frame.filter("id > 0")

    assert run_query().count() == 3
    assert not has_match(spark, checkpoints[0].folders[0])


def test_remove_scratch_rejects_non_scratch_directories(spark, tmp_path):
    with pytest.raises(ValueError, match="not a scratch folder"):
        remove_scratch(spark, str(tmp_path))
    assert tmp_path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_spark_conf_is_restored_after_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), sized_for(spark, 10):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_task_count_scales_with_rows_and_large_inputs_keep_aqe_enabled(spark):
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = tasks_for(spark, 10**10 + 1)
    assert tasks_for(spark, 0) == 1
    assert 10_000 < num_tasks <= 10_000 + num_cores and num_tasks % num_cores == 0
    with sized_for(spark, 10**10):
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_background_job_uses_isolated_copy_of_spark_conf(spark):
    def algorithm(graph):
        inherited_task_rows = graph.spark.conf.get(TASK_ROWS)
        graph.spark.conf.set(TASK_ROWS, "5")
        return graph.edges.select(lit(inherited_task_rows))

    input_graph = create_weighted_graph(spark, "A>B")
    with settings(spark, {TASK_ROWS: "77"}), alongside(input_graph, algorithm) as job:
        assert collect_rows(job.result()) == [("77",)]
        assert spark.conf.get(TASK_ROWS) == "77"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, either_way, how):
    lookup_df = spark.range(2000).selectExpr("id div 2 AS key", "id AS value")
    result_df = lookup_join(skewed, save(lookup_df), ["key"], how)
    assert_same_rows(
        collect_rows(result_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(
    spark, skewed, as_if_large
):
    lookup = save(spark.range(6000).selectExpr("id AS key", "id AS value"))
    with sized_for(spark, 800):
        assert (
            largest_partition_fraction(
                save(lookup_join(skewed, lookup, ["key"], "left")).frame
            )
            < 0.2
        )


def test_edge_join_handles_hub_skew_on_both_sides(spark, as_if_large):
    star = Graph(
        spark.range(800).selectExpr("if(id % 3 = 0, 0, id) AS src", "id + 1 AS dst")
    )
    frontier_df = spark.range(300).selectExpr(
        "id AS traveller", "if(id % 3 = 0, 0, id) AS node"
    )
    with star.sized():
        joined = save(star.follow(frontier_df, crowd=300))
    assert joined.rows == 100 * 267 + 200 == joined.frame.distinct().count()
    assert largest_partition_fraction(joined.frame) < 0.2


def test_small_graph_broadcast_is_reused_across_iterations(spark, capsys):
    graph = create_weighted_graph(spark, "A>B B>C")
    state_df = graph.edges.selectExpr("src AS node", "length > 0 AS fresh")
    with graph.sized():
        for _ in range(3):
            state_df = graph.offers(state_df).selectExpr("dst AS node", "fresh")
        assert get_query_plan(state_df, capsys).count("ReusedExchange") == 2


def test_edge_join_does_not_reshuffle_large_graph(spark, as_if_large, capsys):
    ring = Graph(spark.range(400).selectExpr("id AS src", "(id + 1) % 400 AS dst"))
    with ring.sized():
        plan = get_query_plan(ring.follow(spark.range(400).toDF("node")), capsys)
    assert plan.count("Exchange hashpartitioning") == 1


def test_large_graph_without_hubs_shuffles_once_per_iteration(
    spark, as_if_large, capsys
):
    ring = Graph(spark.range(400).selectExpr("id AS src", "(id + 1) % 400 AS dst"))
    state_df = spark.range(400).selectExpr("id AS node", "1d AS rank")
    with ring.sized():
        for _ in range(3):
            state_df = (
                ring.follow(state_df)
                .groupBy(expr("dst AS node"))
                .agg(expr("sum(rank) rank"))
            )
        assert (
            get_query_plan(state_df, capsys).count("Exchange hashpartitioning") == 1 + 3
        )


@pytest.mark.parametrize("keys", [[], ["third"]])
def test_exclusive_prefix_sum(spark, either_way, keys):
    df = spark.range(450).selectExpr("id", "id % 3 = 0 AS third", "id % 7 AS amount")
    totals_df = with_exclusive_prefix_sum(
        df, "before", col("amount"), keys, [desc("id")], 450
    )
    actual = dict(collect_rows(totals_df.select("id", "before")))
    ids = range(449, -1, -1)
    groups = (
        [[n for n in ids if n % 3 == 0], [n for n in ids if n % 3]] if keys else [ids]
    )
    for group in groups:
        assert [actual[n] for n in group] == list(
            accumulate((n % 7 for n in group), initial=0)
        )[:-1]


def test_row_numbering_distributes_large_input_across_partitions(spark, as_if_large):
    with sized_for(spark, 800):
        numbered_df = save(
            with_row_number(spark.range(2000), "place", [], ["id"], 2000)
        ).frame
    assert numbered_df.filter("place = id + 1").count() == 2000
    assert largest_partition_fraction(numbered_df) < 0.4


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    assert "Partial" in get_query_plan(
        top_n_per_group(skewed, ["key"], ["id"], 5), capsys
    )
