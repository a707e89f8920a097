"""Streaming jobs over the listing change feed.

Late events are never dropped, so no watermark bounds the state. Spark partitions the state by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellfit.dataset import Dataset
from dwellfit.functions.missing import is_present
from dwellfit.functions.sql import (
    ident,
    to_aliased_columns,
    explode_rows_expr,
    text,
    string_array_literal,
    utc_date,
)
from dwellfit.models.base import predict_named
from dwellfit.models.linear import LeastSquares
from dwellfit.operators.changes import latest_per_key
from dwellfit.operators.joins import broadcast_if_small
from dwellfit.operators.preparation import unpivot_categories
from dwellfit.runtime import resolve_output_folder
from dwellfit.sources import model_store
from dwellfit.sources.tables import (
    EVENT_ORDER,
    to_dwelling_dataset,
    read_listings,
    write_table,
)
from dwellfit.sources.tree_tables import read_saved_trees
from dwellfit.sources.versions import UpsertTable, list_stored_batches
from dwellfit.streaming.runner import (
    run_available_now,
    deduplicate_stream,
    upsert_aggregate,
    read_stream,
)

_PROFILE_SCHEMA = "changed_on date, column_name string, n_events bigint, n_missing bigint, n_unseen bigint"
_PROFILE_KEYS = ("changed_on", "column_name")


def stream_score_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming event once. The linear model is fitted on the first run and reused on later runs."""
    folder = resolve_output_folder(spark, "stream_score_linear", output_dir)
    listings = read_listings(spark, data_dir)
    model = model_store.load_or_fit(
        spark, f"{folder}/model", lambda: LeastSquares().fit(listings)
    )
    events = to_dwelling_dataset(
        read_stream(spark, data_dir, "listing_feed"), "event_id"
    )
    predictions = model.predict(events).select(
        "event_id", "listing_id", "changed_at", "price", "prediction"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(batch_df, f"{folder}/scored/{batch_id}")

    run_available_now(
        spark,
        {
            "scored": deduplicate_stream(predictions, "event_id").foreachBatch(
                write_batch
            )
        },
        folder,
    )
    return spark.read.schema(predictions.schema).parquet(
        *list_stored_batches(spark, f"{folder}/scored").values()
    )


def stream_latest_tree_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest predicted price per changed listing and saved model. Stale, late-arriving events are ignored."""
    events = read_stream(spark, data_dir, "listing_feed")
    latest_events = to_dwelling_dataset(
        latest_per_key(events, ["listing_id"], EVENT_ORDER), "listing_id"
    )
    predictions = predict_named(
        read_saved_trees(spark, data_dir, latest_events).models, latest_events
    )
    prices = predictions.select(
        "listing_id", "model_name", "event_id", "changed_at", "prediction"
    )
    folder = resolve_output_folder(spark, "stream_latest_tree_prices", output_dir)
    return upsert_aggregate(prices, ["listing_id", "model_name"], folder)


def stream_input_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count, per day and column, the events with a missing value or a category level unseen in the labelled listings."""
    folder = resolve_output_folder(spark, "stream_input_profile", output_dir)
    training = read_listings(spark, data_dir).labelled()
    known_levels = broadcast_if_small(
        unpivot_categories(training).distinct().selectExpr("*", "true AS known")
    )
    table = UpsertTable(
        spark, f"{folder}/table", StructType.fromDDL(_PROFILE_SCHEMA), _PROFILE_KEYS
    )

    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        batch_profile = _build_daily_profile(
            training.with_rows(events), known_levels
        ).selectExpr("*", "true AS changed")
        grouped = batch_profile.unionByName(
            table.read(before=batch_id), allowMissingColumns=True
        ).groupBy(*_PROFILE_KEYS)
        agg_exprs = to_aliased_columns(
            {column: f"sum({column})" for column in table.schema.names[2:]},
            changed="bool_or(changed)",
        )
        table.upsert(grouped.agg(*agg_exprs).where("changed").drop("changed"), batch_id)

    writer = deduplicate_stream(
        read_stream(spark, data_dir, "listing_feed"), "event_id"
    )
    run_available_now(spark, {"table": writer.foreachBatch(upsert_batch)}, folder)
    return table.read()


def _build_daily_profile(events: Dataset, known_levels: DataFrame) -> DataFrame:
    column_exprs = (
        {
            "column_name": text(column),
            "present": is_present(events.rows.schema[column]),
            "level": ident(column) if column in events.categorical else "STRING(NULL)",
        }
        for column in events.values
    )
    unpivoted_df = events.rows.selectExpr(
        f"{utc_date('changed_at')} AS changed_on", explode_rows_expr(column_exprs)
    )
    is_categorical = (
        f"array_contains({string_array_literal(events.categorical)}, column_name)"
    )
    count_exprs = to_aliased_columns(
        n_events="count(*)",
        n_missing="count_if(NOT present)",
        n_unseen=f"IF({is_categorical}, count_if(present AND known IS NULL), NULL)",
    )
    return (
        unpivoted_df.join(known_levels, ["column_name", "level"], "left")
        .groupBy(*_PROFILE_KEYS)
        .agg(*count_exprs)
    )
