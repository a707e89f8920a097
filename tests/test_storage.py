"""Round-trip tests for saved models and versioned tables."""

import itertools

import numpy as np
import pandas as pd
import pytest
from dwellfit.operators.preparation import Preparation
from dwellfit.runtime import create_small_df
from dwellfit.sources import model_store, tree_tables
from dwellfit.sources.tables import (
    read_appraisals,
    read_listings,
    read_table,
    table_path,
    write_table,
)
from dwellfit.sources.versions import UpsertTable
from tests.helpers import fetch, settings


def test_write_table_adds_new_version_and_preserves_existing_files(spark, tmp_path):
    def make_guide_df(effect):
        return create_small_df(
            spark, [("area", effect, None)], "term string, effect double, unit string"
        )

    path = table_path(tmp_path, "price_guide")
    first_version_df = write_table(make_guide_df(1.0), path)
    original_files = {
        file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    }
    # Uncommitted versions are skipped, and versions sort numerically (10 after 9).
    (tmp_path / "price_guide.parquet" / "8").mkdir()
    write_table(make_guide_df(2.0), path)
    write_table(make_guide_df(3.0), path)
    (tmp_path / "price_guide.parquet" / "11").mkdir()
    assert (
        read_table(spark, tmp_path, "price_guide").collect()
        == make_guide_df(3.0).collect()
    )
    assert first_version_df.first().effect == 1 and all(
        file.read_bytes() == content for file, content in original_files.items()
    )


def test_reading_table_without_committed_version_raises(spark, tmp_path):
    (tmp_path / "listings.parquet" / "0").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        read_listings(spark, str(tmp_path))


def test_load_or_fit_returns_latest_saved_model(spark, tmp_path):
    for model in ([1], [2]):
        model_store.save(spark, model, str(tmp_path))
    assert model_store.load_or_fit(spark, str(tmp_path), lambda: [3]) == [2]


def test_preparation_round_trips_through_model_store(spark, awkward, tmp_path):
    preparation = Preparation.learn(read_listings(spark, awkward.path))
    model_store.save(spark, preparation, str(tmp_path))
    assert model_store.load(spark, str(tmp_path)) == preparation


def test_tree_models_round_trip_through_table(spark, awkward, monkeypatch):
    appraisals = read_appraisals(spark, awkward.path)
    models = tree_tables.read_saved_trees(spark, awkward.path, appraisals).models
    batch = appraisals.rows.toArrow()
    nodes_df = tree_tables.models_to_table(spark, models)
    monkeypatch.setattr(tree_tables, "NODES_PER_FETCH", 50)
    loaded_models = tree_tables.models_from_table(nodes_df, appraisals).models
    for name, model in models.items():
        assert loaded_models[name].features == model.features
        assert (
            loaded_models[name].predict_batch(batch).tolist()
            == model.predict_batch(batch).tolist()
        )


def test_upsert_table_is_idempotent_and_ignores_uncommitted_writes(spark, tmp_path):
    def make_df(*rows):
        return create_small_df(spark, rows, "name string, amount int")

    table = UpsertTable(
        spark, str(tmp_path), make_df().schema, ["name"], changes_per_snapshot=2
    )
    assert table.read().isEmpty()
    batches = [
        make_df(("a", 1), (None, 1)),
        make_df(("b", 2)),
        make_df((None, 3)),
        make_df(("a", None)),
    ]
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(batches[batch_id], batch_id)
    writer = make_df(("b", 9)).selectExpr("*", "4L AS batch_id").write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{tmp_path}/changes/4"
    )
    assert (
        dict(table.read().collect()) == {"a": None, "b": 2, None: 3}
        and table.read().count() == 3
    )
    assert (tmp_path / "snapshots" / "2").exists()
