"""Tests for query plan and execution properties that affect scalability on a large cluster."""

import pickle
import re
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pytest import approx

from dwellfit.dataset import Dataset
from dwellfit.models import blocks, support_vectors, training
from dwellfit.models.blocks import BlockedTable
from dwellfit.models.support_vectors import SupportVectorRegressor
from dwellfit.operators import joins
from dwellfit.operators.diagnostics import join_predictions_to_labels
from dwellfit.plans import (
    comparables,
    explanations,
    features,
    known_truth,
    linear_models,
    splits,
    tuning,
    valuers,
    valuers_sql,
)
from dwellfit.runtime import get_shared_folder
from dwellfit.streaming import feed, feed_sql
from tests.helpers import assert_same_rows, fetch, settings


def capture_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        features.prepare_linear,
        features.one_hot,
        known_truth.inject_nulls,
        tuning.out_of_fold_predictions,
    ],
)
def test_applying_fitted_state_avoids_shuffles_and_python_udfs(
    spark, sample, capsys, job
):
    assert not re.search(
        r"\bExchange|Python|Arrow", capture_query_plan(job(spark, sample.path), capsys)
    )


@pytest.mark.parametrize(
    "job",
    [
        splits.kfold_assign,
        valuers.residual_histogram,
        linear_models.coefficient_recovery,
        comparables.neighbor_report,
        explanations.shap_distribution,
        explanations.permutation_importance,
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_shuffles(
    spark, sample, capsys, job
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        capture_query_plan(job(spark, sample.path), capsys),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample, capsys):
    plan = capture_query_plan(valuers.regression_metrics(spark, sample.path), capsys)
    assert (
        "ReadSchema: struct<listing_id:bigint,price:bigint>" in plan
        and "IsNotNull(price)" in plan
    )


def test_skewed_join_key_is_split_across_partitions(spark):
    labels = Dataset.of(spark.range(100_000).selectExpr("id", "id AS y"), "id", "y")
    estimates_df = spark.range(300_000).selectExpr(
        "id AS n", "IF(id % 3 = 0, 7, id % 100000) AS id", "1D AS estimate"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_join_conf):
        partition_sizes = fetch(
            join_predictions_to_labels(estimates_df, "n", "estimate", labels)
            .groupBy(spark_partition_id())
            .count()
        )
    assert (
        partition_sizes["count"].sum() == 300_000
        and partition_sizes["count"].max() < 60_000
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (valuers.residual_histogram, valuers_sql.RESIDUAL_BINS),
        (feed.stream_input_profile, feed_sql.DAILY_INPUT_PROFILE),
    ],
    ids=["histogram", "profile"],
)
def test_lookup_over_broadcast_row_limit_is_joined_without_truncation(
    spark, awkward, monkeypatch, job, sql
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(job(spark, awkward.path).toArrow(), awkward.sql(sql))


def test_tree_aggregation_merges_many_partial_results(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    blocked_table = BlockedTable.scan(
        spark.range(0, 100_000, 1, 20).where("id < 80000"), tasks=20, width=4_000
    )
    row_count, id_sum = blocked_table.total(
        lambda block: [len(block), block["id"].to_numpy().sum()]
    )
    assert (row_count, id_sum) == (80_000, np.arange(80_000).sum())


@pytest.mark.parametrize(
    "size, merges_here", [(None, 0), (blocks.MAX_FETCHED_BYTES, 0), (8, 3)]
)
def test_partial_results_are_merged_on_driver_only_when_known_to_be_small(
    spark, size, merges_here
):
    driver_merges = []
    blocked_table = BlockedTable.scan(spark.range(0, 100, 1, 4), tasks=4, width=1)
    assert blocked_table.total(
        lambda block: [len(block)], lambda a, b: driver_merges.append(a) or a + b, size
    ) == [100]
    assert len(driver_merges) == merges_here


def test_lookup_over_broadcast_byte_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    lookup_df = spark.range(2).selectExpr("repeat('x', 600) AS text")
    assert joins.broadcast_if_small(lookup_df) is lookup_df


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialized_partitions_are_balanced_and_a_multiple_of_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    blocked_table = BlockedTable.scan(
        spark.range(0, 200_000, 1, parallelism + 1), tasks=parallelism + 1, width=40_000
    )
    with blocked_table.map(len).materialized().cached() as cached_table:
        partition_sizes = cached_table.source.mapPartitions(
            lambda block_sizes: [sum(block_sizes)]
        ).collect()
    assert (
        len(partition_sizes) == cached_table.tasks
        and len(partition_sizes) % parallelism == 0
    )
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )


def test_svr_reuses_hessian_on_large_input_and_converges_to_same_error(
    spark, monkeypatch
):
    random_columns = [
        f"pmod(xxhash64(id, {n}), 1000) / 250D AS {name}"
        for n, name in enumerate(["a", "b", "noise"])
    ]
    df = (
        spark.range(8000)
        .selectExpr("id", *random_columns)
        .selectExpr("id", "a", "b", "10 * sin(a) + b * b + noise AS y")
    )
    training_set = training.TrainingSet.whole(Dataset.of(df, "id", "y"))
    table = df.toArrow()
    estimators = [
        SupportVectorRegressor(gamma=gamma, landmarks=16) for gamma in (0.1, 1.0)
    ]
    hessian_computed = []
    original_measure_bounds = support_vectors._measure_bounds

    def spy_measure_bounds(*args):
        results = original_measure_bounds(*args)
        hessian_computed.extend(sums[0].size > 0 for sums in results)
        return results

    def fit_and_compute_maes() -> list[float]:
        fitted = SupportVectorRegressor.fit_many(estimators, training_set)
        return [
            np.abs(model.predict_batch(table) - table["y"].to_numpy()).mean()
            for (model,) in fitted
        ]

    monkeypatch.setattr(support_vectors, "_measure_bounds", spy_measure_bounds)
    maes_with_reuse = fit_and_compute_maes()
    assert not all(hessian_computed)
    monkeypatch.setattr(
        support_vectors, "STEADY_AFTER_PASSES", support_vectors.MAX_PASSES
    )
    assert maes_with_reuse == approx(fit_and_compute_maes(), rel=1e-3)


@pytest.fixture(scope="module")
def smooth(spark) -> training.TrainingSet:
    columns = [f"DOUBLE(pmod(xxhash64(id, {n}), 40)) AS x{n}" for n in range(3)]
    df = (
        spark.range(4000)
        .selectExpr("id", *columns)
        .selectExpr("*", "x0 * x1 + 9 * x2 + sin(id) AS y")
    )
    return training.TrainingSet.whole(Dataset.of(df, "id", "y"))


@pytest.fixture
def passes(monkeypatch) -> list[BlockedTable]:
    """Run `BlockedTable.total` on the driver so tests can observe it, and record the table used in each pass."""
    recorded_passes = []

    def aggregate_on_driver(self, measure, combine=np.add, size=None):
        recorded_passes.append(self)
        return [
            reduce(combine, partials)
            for partials in zip(*map(measure, self.read(self.source.collect())))
        ]

    monkeypatch.setattr(BlockedTable, "total", aggregate_on_driver)
    return recorded_passes
