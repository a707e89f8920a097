"""Streaming jobs over the log of external valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellfit.functions.sql import utc_date
from dwellfit.operators.diagnostics import ErrorAnalysis, join_predictions_to_labels
from dwellfit.runtime import resolve_output_folder, create_small_df
from dwellfit.sources.tables import SCHEMAS, read_listings
from dwellfit.sources.versions import UpsertTable
from dwellfit.streaming.runner import run_available_now, read_stream

_GROUP_KEYS = ("made_on", "valuer")


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each valuer's daily MAE, RMSE and R². Late estimates are accepted for any day.

    Each micro-batch is aggregated as a batch query and merged into the stored metrics, so that its
    join can be salted for whichever listings are hot keys in that batch.
    """
    folder = resolve_output_folder(spark, "stream_daily_metrics", output_dir)
    listings = read_listings(spark, data_dir)

    def analyze_errors(estimates: DataFrame) -> ErrorAnalysis:
        joined_df = join_predictions_to_labels(
            estimates, "valuation_id", "estimate", listings
        )
        return ErrorAnalysis(
            joined_df.selectExpr("*", f"{utc_date('made_at')} AS made_on"),
            listings.label,
            "estimate",
            _GROUP_KEYS,
        )

    def upsert_batch(estimates: DataFrame, batch_id: int) -> None:
        table.upsert(
            analyze_errors(estimates).running_metrics(table.read(before=batch_id)),
            batch_id,
        )

    valuations = read_stream(spark, data_dir, "valuations")
    empty_metrics = analyze_errors(
        create_small_df(spark, [], SCHEMAS["valuations"])
    ).running_metrics()
    table = UpsertTable(spark, f"{folder}/table", empty_metrics.schema, _GROUP_KEYS)
    run_available_now(
        spark, {"table": valuations.writeStream.foreachBatch(upsert_batch)}, folder
    )
    return table.read().select(*_GROUP_KEYS, "n", "mae", "rmse", "r2")
