"""Streaming jobs over incoming CSV lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dwellfit.models.incremental import RunningRegression, count_values
from dwellfit.operators.preparation import EmptyColumnError
from dwellfit.runtime import resolve_output_folder
from dwellfit.sources import model_store
from dwellfit.sources.csv_lines import accepted_rows, rejected_lines
from dwellfit.sources.paths import list_complete_versions
from dwellfit.sources.tables import (
    DWELLING_SCHEMA,
    to_dwelling_dataset,
    read_appraisals,
    read_latest,
    write_table,
)
from dwellfit.streaming.runner import (
    create_parquet_sink,
    run_available_now,
    read_stream,
)


def stream_load_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid CSV lines to the typed table and malformed lines to the quarantine table."""
    folder = resolve_output_folder(spark, "stream_load_csv", output_dir)
    lines = read_stream(spark, data_dir, "listing_lines")
    streams = {
        "accepted": accepted_rows(lines, DWELLING_SCHEMA),
        "quarantine": rejected_lines(lines, DWELLING_SCHEMA),
    }
    run_available_now(
        spark,
        {
            name: create_parquet_sink(stream, f"{folder}/{name}")
            for name, stream in streams.items()
        },
        folder,
    )
    return spark.read.schema(streams["accepted"].schema).parquet(f"{folder}/accepted")


def stream_refit_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refit an exact linear model on all labelled lines, and score the appraisals with the latest fit."""
    folder = resolve_output_folder(spark, "stream_refit_linear", output_dir)
    valid_df = accepted_rows(
        read_stream(spark, data_dir, "listing_lines"), DWELLING_SCHEMA
    )
    run_available_now(
        spark,
        {
            "refit": valid_df.writeStream.foreachBatch(
                partial(_refit, f"{folder}/versions")
            )
        },
        folder,
    )

    versions = list_complete_versions(
        spark, f"{folder}/versions", marker=f"moments/{model_store.SAVED_MARKER}"
    )
    if not versions:
        raise ValueError("no lines have arrived yet")
    latest_path = f"{folder}/versions/{versions[-1]}"
    state = model_store.load(spark, f"{latest_path}/moments")
    if state.empty_columns:
        raise EmptyColumnError(state.empty_columns[0])
    model = model_store.load(spark, f"{latest_path}/model")
    predictions = model.predict(read_appraisals(spark, data_dir))
    return predictions.selectExpr(
        "appraisal_id", "prediction", f"{state.rows}L AS n_train"
    )


def _refit(versions: str, rows: DataFrame, batch_id: int) -> None:
    """Build this batch's version from its rows and the previous version only, so that replays are idempotent."""
    spark = rows.sparkSession
    previous_path = f"{versions}/{batch_id - 1}"
    current_path = f"{versions}/{batch_id}"
    batch = to_dwelling_dataset(rows, "line_id").labelled()
    batch.rows.persist()
    try:
        previous_counts = read_latest(spark, f"{previous_path}/value_counts")
        previous_state = (
            model_store.load(spark, f"{previous_path}/moments")
            if batch_id
            else RunningRegression.empty(batch)
        )
        counts = write_table(
            count_values(batch, previous_counts), f"{current_path}/value_counts"
        )
        state = previous_state.including(batch)
    finally:
        batch.rows.unpersist()
    model_store.save(spark, state, f"{current_path}/moments")
    # No model can be fitted until every column has a non-missing value, but the rows still contribute to later fits.
    if not state.empty_columns:
        model_store.save(spark, state.model(counts), f"{current_path}/model")
