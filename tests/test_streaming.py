"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from dwellfit.operators.preparation import EmptyColumnError
from dwellfit.plans import ingest_sql
from dwellfit.sources import model_store
from dwellfit.sources.versions import UpsertTable
from dwellfit.streaming import feed, feed_sql, lines, runner, valuations, valuations_sql
from tests import brute_force
from tests.helpers import Tables, assert_same_rows, fetch, settings


def run_incrementally(job, source: Tables, stream_table: str, base_dir):
    """Append a table's shuffled rows as three files, running the job after each and once more with no new data."""
    static_tables = {
        name: source.records(name) for name in ("listings", "appraisals", "saved_trees")
    }
    tables = Tables.of(source.spark, base_dir / "input", **static_tables)
    rows = source.records(stream_table)
    random.Random(0).shuffle(rows)
    for batch in (rows[:40], rows[40:200], rows[200:]):
        tables.append(stream_table, batch)
        job(tables.spark, tables.path, f"{base_dir}/output")
    return job(tables.spark, tables.path, f"{base_dir}/output")


@pytest.mark.parametrize(
    "job, streamed, sql",
    [
        (lines.stream_load_csv, "listing_lines", ingest_sql.ACCEPTED_LINES),
        (
            feed.stream_latest_tree_prices,
            "listing_feed",
            feed_sql.LATEST_TREE_PREDICTIONS,
        ),
        (feed.stream_input_profile, "listing_feed", feed_sql.DAILY_INPUT_PROFILE),
        (valuations.stream_daily_metrics, "valuations", valuations_sql.DAILY_METRICS),
    ],
    ids=["lines", "prices", "profile", "metrics"],
)
def test_incremental_results_match_batch_sql_in_non_utc_time_zone(
    spark, awkward, tmp_path, job, streamed, sql
):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_same_rows(
            run_incrementally(job, awkward, streamed, tmp_path).toArrow(),
            awkward.sql(sql),
        )


def test_each_event_is_scored_exactly_once(tables, tmp_path):
    result = fetch(
        run_incrementally(feed.stream_score_linear, tables, "listing_feed", tmp_path),
        "event_id",
    )
    events = tables.frame("listing_feed").drop_duplicates("event_id", ignore_index=True)
    assert result[["event_id", "listing_id", "price"]].equals(
        events[["event_id", "listing_id", "price"]]
    )
    np.testing.assert_allclose(
        result.prediction, brute_force.linear_prices(tables.priced(), events), atol=1e-4
    )


def test_refit_includes_rows_received_before_first_successful_fit(
    spark, awkward, tmp_path
):
    first_line = {
        "line_id": 0,
        "file_name": "a.csv",
        "line_text": "50,1,1,1990,Aube,Flat,No,No,,1000",
    }
    tables = Tables.of(
        spark,
        tmp_path / "input",
        appraisals=awkward.records("appraisals"),
        listing_lines=[first_line],
    )
    with pytest.raises(EmptyColumnError, match="distance"):
        tables.run(lines.stream_refit_linear, output=tmp_path)
    tables.append(
        "listing_lines",
        [
            first_line
            | {"line_id": 1, "line_text": "50,1,1,1990,Aube,Flat,No,No,0.1,3000"}
        ],
    )
    result = tables.run(lines.stream_refit_linear, output=tmp_path)
    np.testing.assert_allclose(
        result[["prediction", "n_train"]], [[2000, 2]] * len(result)
    )


@pytest.mark.parametrize(
    "job, streamed, owner, step",
    [
        (valuations.stream_daily_metrics, "valuations", UpsertTable, "upsert"),
        (lines.stream_refit_linear, "listing_lines", model_store, "save"),
    ],
    ids=["metrics", "refit"],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, awkward, tmp_path, monkeypatch, job, streamed, owner, step
):
    static_tables = {name: awkward.records(name) for name in ("listings", "appraisals")}
    tables = Tables.of(spark, tmp_path / "input", **static_tables)
    for start in range(4):
        tables.append(streamed, awkward.records(streamed)[start::4])
    original_write, calls = getattr(owner, step), []

    def write_then_fail_once(*args):
        original_write(*args)
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped before the batch was committed")

    monkeypatch.setattr(runner, "MAX_BYTES_PER_BATCH", 1)
    monkeypatch.setattr(owner, step, write_then_fail_once)
    with pytest.raises(StreamingQueryException):
        job(spark, tables.path, f"{tmp_path}/output")
    assert_same_rows(
        job(spark, tables.path, f"{tmp_path}/output").toArrow(),
        job(spark, awkward.path).toArrow(),
    )
