"""Tests for jobs that publish models and tables for downstream jobs."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pytest import approx

from dwellfit.__main__ import main
from dwellfit.plans import tree_models
from dwellfit.sources.tables import read_appraisals
from dwellfit.sources.tree_tables import (
    models_to_table,
    publish_models,
    read_saved_trees,
)
from tests import brute_force
from tests.brute_force import Encoder, StoredModel
from tests.helpers import fetch, settings


def test_cli_reports_missing_models_argument(awkward, capsys):
    with pytest.raises(SystemExit):
        main(["price_feed", "--data", awkward.path])
    assert "models" in capsys.readouterr().err


def test_refreshed_trees_are_published_in_scoring_format(spark, awkward, tmp_path):
    nodes = awkward.run(
        tree_models.refresh_saved_trees,
        "model_name",
        "tree_no",
        "node_no",
        output=tmp_path,
    )
    train = awkward.priced()
    test = awkward.priced("appraisals")
    roots = nodes.query("node_no == 0")
    splits = nodes.dropna(subset="feature")
    assert (
        roots.weight.tolist() == [1.0, *[0.1] * 100, *[0.01] * 100, 1.0]
        and nodes.samples.min() > 0
    )
    assert (splits.left_child == splits.node_no + 1).all() and roots.node_value.iloc[
        0
    ] == approx(train.price.mean())

    models = StoredModel.all_of(
        pq.read_table(tmp_path / "0" / "saved_trees.parquet").to_pylist(), test
    )
    assert models["single_tree"].predictions() == approx(
        brute_force.tree_prices(train, test)
    )
    maes = {
        name: brute_force.metrics(test.price, model.predictions())[0]
        for name, model in models.items()
    }
    assert max(maes["forest"], maes["boosted"]) < maes["single_tree"]

    saved_trees = read_saved_trees(
        spark, f"{tmp_path}/0", read_appraisals(spark, awkward.path)
    )
    assert publish_models(spark, saved_trees.models, str(tmp_path)).count() == 202
    assert sorted(path.name for path in tmp_path.iterdir()) == ["0", "1"]
