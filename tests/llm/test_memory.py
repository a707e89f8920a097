"""Tests that text reaches Python workers in small Arrow batches unless the session overrides the batch size."""

import pyarrow as pa

from dwellfit.llm.memory import BATCH_BYTES, configure_arrow_batch_size

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_without_dropping_rows(spark):
    def compute_batch_stats(batches):
        return (
            pa.record_batch({"texts": [len(batch)], "size": [batch.nbytes]})
            for batch in batches
        )

    session = spark.newSession()
    configure_arrow_batch_size(session)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "repeat(STRING(id % 10), 100000) AS text"
    )
    batch_stats = texts_df.mapInArrow(
        compute_batch_stats, "texts bigint, size bigint"
    ).collect()
    assert sum(row.texts for row in batch_stats) == 200
    assert max(row.size for row in batch_stats) < 1.1 * BATCH_BYTES


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "12345678")
    configure_arrow_batch_size(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "12345678"
