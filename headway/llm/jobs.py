"""Jobs that run each operator on its full table from an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from headway.functions.pseudonyms import get_pseudonym_secret
from headway.llm.corpus import in_fold, read_corpus, table_path
from headway.llm.decontamination import flag_contamination
from headway.llm.exact_dedup import DuplicateIndex
from headway.llm.html_extraction import main_text
from headway.llm.jaccard import JaccardJoin
from headway.llm.lm_scoring import score_texts
from headway.llm.mixing import SourceMixture
from headway.llm.pii.replacement import replace_personal_data
from headway.llm.quality import MIN_SCORE, QualityModel, fit_quality
from headway.llm.substring_dedup import remove_repeated_passages
from headway.llm.tool_calls import format_chats

SOURCE_WEIGHTS = (1, 2, 3)

# (number of folds, index of the fold held out from training)
_QUALITY_HOLDOUT_FOLD = (5, 0)
_SCORING_HOLDOUT_FOLD = (7, 2)


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus(spark, input_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map every document to the one kept from its group of exact duplicates."""
    index = DuplicateIndex(spark, table_path(input_dir, "documents"))
    index.update()
    return index.decisions().selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> QualityModel:
    """Train the quality classifier on the labels in ``input_dir``, excluding the holdout fold."""
    labels = read_corpus(spark, input_dir, "labels")
    return fit_quality(docs, labels.filter(~in_fold(*_QUALITY_HOLDOUT_FOLD)))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for quality. A fifth of the labels are held out for evaluation."""
    docs = read_corpus(spark, input_dir, "documents")
    score = train_quality_model(spark, docs, input_dir).score()
    scored = docs.select("doc_id", in_fold(*_QUALITY_HOLDOUT_FOLD), score)
    return scored.toDF("doc_id", "held_out", "score").withColumn(
        "predicted", (col("score") >= MIN_SCORE).cast("int")
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with language models trained on six of seven folds."""
    docs = read_corpus(spark, input_dir, "documents")
    scored = score_texts(docs, training=~in_fold(*_SCORING_HOLDOUT_FOLD))
    return scored.selectExpr(
        "doc_id", "NOT training AS held_out", "* EXCEPT (doc_id, training)"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words sampled from every document for a weighted mixture the size of the corpus."""
    return SourceMixture(
        read_corpus(spark, input_dir, "documents"), SOURCE_WEIGHTS
    ).taken()


def surrogate_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogates keyed by HEADWAY_PSEUDONYM_SECRET.

    If that variable is unset, a random key is used and surrogates differ between processes.
    """
    docs = read_corpus(spark, input_dir, "documents")
    return replace_personal_data(docs, get_pseudonym_secret(required=False))


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity on five-word shingles."""
    return JaccardJoin(read_corpus(spark, input_dir, "documents")).components()


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of every document is removed for 50-byte matches with earlier documents."""
    return remove_repeated_passages(
        read_corpus(spark, input_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def chat_transcripts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Serialise every conversation as canonical JSON, with no tools declared."""
    return format_chats(read_corpus(spark, input_dir, "conversations"), tools={})


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different values."""
    docs, benchmark = (
        read_corpus(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        exact_copies,
        quality_scores,
        language_model_scores,
        source_mix,
        surrogate_texts,
        near_copies,
        repeated_passages,
        chat_transcripts,
        benchmark_leaks,
    )
}
