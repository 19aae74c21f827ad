"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix sources.

Every stage except the last returns an unmodified subset of its input rows, including any extra
columns. All stages process texts without truncation and return an empty result for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from headway.llm.corpus import read_corpus
from headway.llm.decontamination import drop_contaminated
from headway.llm.exact_dedup import drop_exact_duplicates
from headway.llm.jaccard import drop_near_copies
from headway.llm.jobs import SOURCE_WEIGHTS, train_quality_model
from headway.llm.memory import small_batches
from headway.llm.mixing import SourceMixture
from headway.sources.scratch import stage_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Rows are classified on text only, with null treated as empty. Without labels, all rows are kept.
    """
    with small_batches(spark):
        return train_quality_model(spark, docs, sf_dir).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the smallest id (nulls last).

    Null and empty texts are treated as equal, and identical rows are reduced to one.
    """
    with small_batches(spark):
        return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    The smallest id is kept, as are rows with a null id or no words. Rows that share an id are kept
    or dropped together.
    """
    with small_batches(spark):
        return drop_near_copies(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Each row is checked on its own text, regardless of id. Null and empty texts are kept.
    """
    with small_batches(spark):
        return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time a document is sampled. ``mix_offset`` is the training order.

    Null counts as its own source, duplicate rows count as separate documents, and texts without
    words are never sampled.
    """
    with small_batches(spark):
        return SourceMixture(docs, SOURCE_WEIGHTS).documents()


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each reads the previous stage's output.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    with small_batches(spark):
        for _, stage_fn in STAGES:
            docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
