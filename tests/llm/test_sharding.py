"""Tests for the shard lookup table: load balancing, assignment stability and sharded writes."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from dwellfit.llm import jobs
from dwellfit.llm.sharding import ShardTable
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents


@pytest.mark.parametrize(
    ("shards", "slots"), [(1, 2), (7, 7), (10, 1009), (64, 65_537)]
)
def test_slots_are_evenly_distributed_across_shards(shards, slots):
    slot_counts = Counter(ShardTable.fill(range(shards), slots).owners)
    assert (
        len(slot_counts) == shards
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_shard_reassigns_few_slots_among_remaining_shards():
    before = ShardTable.fill(range(32))
    after = ShardTable.fill(set(range(32)) - {5})
    assert sum(
        old not in (new, 5) for old, new in zip(before.owners, after.owners)
    ) < 0.02 * len(before.owners)


@pytest.mark.parametrize(("shards", "slots"), [(0, 7), (8, 7), (2, 9), (1, 1)])
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(range(shards), slots)


def test_assign_uses_broadcast_join_without_python_udfs(spark):
    table = ShardTable.fill(range(5), 101)
    assigned_df = table.assign(
        spark.range(500).selectExpr(
            "id", "pmod(xxhash64(id), 101) AS slot", "'old' AS Shard"
        ),
        "id",
    )
    assert assigned_df.columns == ["id", "slot", "shard"]
    assert all(row.shard == table.owners[row.slot] for row in assigned_df.collect())
    plan = assigned_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "RDD", "hashpartitioning")
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_write_preserves_all_rows(spark, tmp_path, texts):
    docs_df = make_documents(
        spark, texts * 2, [None if i % 5 == 0 else i % 3 for i in range(2 * len(texts))]
    )
    written_df = ShardTable.fill(range(4), 101).write(
        docs_df, "doc_id", str(tmp_path / "shards")
    )
    assert Counter(written_df.drop("shard").collect()) == Counter(docs_df.collect())
    assert (
        written_df.select("doc_id", "shard").distinct().count()
        == docs_df.select("doc_id").distinct().count()
    )


def test_write_does_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("keep me")
    with pytest.raises(AnalysisException):
        ShardTable.fill(range(4), 101).write(spark.range(9), "id", str(tmp_path))
    assert (tmp_path / "part-0.parquet").exists()


def test_writes_full_sample_corpus_partitioned_by_shard(sample, corpus, tmp_path):
    written = sample.run(jobs.shard_documents, "doc_id", output=tmp_path)
    assert written.drop(columns="shard").equals(corpus)
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={shard}" for shard in written["shard"]
    }
