"""Tests for Python worker memory usage outside the executor heap. The texts are synthetic."""

import pyarrow as pa

import corpus_pipeline
from headway.llm import memory
from headway.llm.buckets import map_buckets
from headway.sources.scratch import stage


def test_pipeline_stage_limits_arrow_batch_size_for_long_texts(spark, monkeypatch):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    def get_batch_sizes(docs):
        return stage(docs.mapInArrow(measure_batches, "n_rows BIGINT, n_bytes BIGINT"))

    monkeypatch.setattr(corpus_pipeline, "drop_near_copies", get_batch_sizes)
    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = session.range(0, 1000, 1, 1).selectExpr("repeat('word ', 2000) AS text")

    sizes = corpus_pipeline.remove_near_copies(session, docs, "").collect()

    assert sum(size.n_rows for size in sizes) == 1000
    assert max(size.n_bytes for size in sizes) < 2 << 20
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_map_buckets_releases_memory_in_each_task(spark, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(memory, "release_memory", lambda: release_count.add(1))
    df = spark.range(4).toDF("bucket")

    assert len(map_buckets(df, iter, df.schema).collect()) == 4
    assert release_count.value >= 4
