"""Score documents with a byte-level context-tree model and a word-level unigram baseline.

Both models are lookup tables that grow with the corpus, and a score is a sum of lookups. A fixed
number of the most frequent entries, each of bounded length, are broadcast. The rest are resolved
with a join, which therefore has few rows. No entry is pruned, and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    octet_length,
    percentile,
    when,
)

from headway.llm import arrays
from headway.llm.context_tree import MAX_DEPTH, byte_probabilities
from headway.llm.corpus import text_or_empty
from headway.operators.joins import shuffle_join
from headway.sources.scratch import stage

N_FREQUENT = 1 << 18
# A text without spaces is a single word. Longer words use the join, capping the broadcast at 32 MB.
MAX_FREQUENT_BYTES = 128

# End-of-text marker in both models, also used to pad the initial context. Never occurs in a word.
_END_TOKEN = "\n"
# Large enough to amortise the cost of counting and of building lookup tables for each batch.
_BATCH_BYTES = 1 << 22

_LOOKUP_SCHEMA = """
    doc_id BIGINT, training BOOLEAN,
    n_words BIGINT, word_sum DOUBLE, rare_words ARRAY<STRING>,
    n_bytes BIGINT, gram_sum DOUBLE, rare_grams ARRAY<BIGINT>
"""


def score_texts(
    docs: DataFrame, training: Column, depth: int = 4, n_frequent: int = N_FREQUENT
) -> DataFrame:
    """Train on the rows where ``training`` is true, and score every row.

    Each text is ASCII-lowercased, split into words and terminated with an end token. The output has
    one row per input row, with ``doc_id``, ``training`` and:

    - ``score``, the log10 probability of the space-joined words and end token under context-tree
      weighting over ``depth`` bytes; and ``bits_per_byte``, the equivalent code length.
    - ``base_score``, the log10 probability of its ``n_tokens`` tokens under a unigram model with
      add-one smoothing. ``n_known`` of them occur among the ``train_tokens`` training tokens.

    A null or blank text is scored as just the end token, and long texts are not truncated.
    Duplicate rows each count, ids may be null, and other columns are ignored. Without training
    data, each byte costs eight bits. Empty input returns no rows.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    texts = docs.select(
        col("doc_id").cast("bigint"), training.eqNullSafe(True), text_or_empty()
    )
    texts = texts.toDF("doc_id", "training", "text")
    batch_counts = texts.mapInArrow(
        partial(_count, depth=depth), "word STRING, gram BIGINT, n BIGINT"
    )
    counts = stage(batch_counts.groupBy("word", "gram").agg(F.sum("n").alias("n")))

    words = counts.filter("word IS NOT NULL").selectExpr(
        "word AS key", "n", "log10(n + 1) AS value"
    )
    end_count = F.sum(when(col("key") == _END_TOKEN, col("n")))
    n_tokens, vocab_size, n_ends = (
        x or 0 for x in words.agg(F.sum("n"), count("*"), end_count).first()
    )
    grams = counts.filter("gram IS NOT NULL").select("gram", "n")
    grams = stage(
        grams.join(byte_probabilities(grams, depth), "gram").toDF("key", "n", "value")
    )

    short_words = words.filter(octet_length("key") <= MAX_FREQUENT_BYTES)
    broadcasts = [
        _broadcast_most_frequent(table, n_frequent) for table in (short_words, grams)
    ]
    look_up = partial(_look_up, depth=depth, words=broadcasts[0], grams=broadcasts[1])
    partial_scores = texts.mapInArrow(look_up, _LOOKUP_SCHEMA)
    partial_scores = stage(
        partial_scores.withColumn("row_no", monotonically_increasing_id())
    )
    log_end_count = math.log10(n_ends + 1)
    log_total = math.log10(n_tokens + vocab_size + 1)
    return (
        partial_scores.withColumn("n_frequent", expr("n_words - size(rare_words)"))
        .join(_sum_rare(partial_scores, "rare_words", words), "row_no", "left")
        .join(_sum_rare(partial_scores, "rare_grams", grams), "row_no", "left")
        .fillna(0, ["rare_words_found", "rare_words_sum", "rare_grams_sum"])
        .selectExpr(
            "doc_id",
            "training",
            "n_words + 1 AS n_tokens",
            f"n_frequent + rare_words_found + {int(n_ends > 0)} AS n_known",
            f"{n_tokens}L AS train_tokens",
            f"word_sum + rare_words_sum + {log_end_count}D - n_tokens * {log_total}D AS base_score",
            "gram_sum + rare_grams_sum AS score",
            "-score * log2(10) / n_bytes AS bits_per_byte",
        )
    )


def _broadcast_most_frequent(lookup_df: DataFrame, max_entries: int) -> Broadcast:
    """Broadcast up to ``max_entries`` entries, using a frequency cutoff to avoid a global sort."""
    n_entries = lookup_df.count()
    quantile = max(1 - max_entries / n_entries, 0) if n_entries else 0
    if quantile:
        cutoff = lookup_df.agg(percentile("n", quantile)).first()[0]
        lookup_df = lookup_df.filter(col("n") > cutoff)
    return lookup_df.sparkSession.sparkContext.broadcast(
        lookup_df.select("key", "value").toArrow()
    )


def _sum_rare(df: DataFrame, keys_col: str, lookup_df: DataFrame) -> DataFrame:
    rare_keys = df.select("row_no", explode(keys_col).alias("key"))
    return (
        shuffle_join(rare_keys, lookup_df, ["key"])
        .groupBy("row_no")
        .agg(
            count("*").alias(f"{keys_col}_found"),
            F.sum("value").alias(f"{keys_col}_sum"),
        )
    )


def _pack_byte_ngrams(
    words: pa.Array, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte with the preceding ``depth`` bytes; return the n-grams and text offsets."""
    joined = pc.binary_join(arrays.list_array(words.cast(pa.string()), offsets), " ")
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(_END_TOKEN * depth, joined, _END_TOKEN, "")
    )
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, depth + 1)] = False
    grams = arrays.sliding_uint64(data)[:-1][within_text].byteswap(inplace=True)
    grams >>= 8 * (7 - depth)
    return grams.view(np.int64), offsets - depth * np.arange(len(offsets))


def _count(batches: Iterable[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Count words and n-grams in the training rows. N-grams from other rows get a count of 0."""

    def make_count_batch(
        counts: Iterable[int], **key_columns: Iterable
    ) -> pa.RecordBatch:
        null_columns = {
            "word": pa.nulls(len(counts), pa.string()),
            "gram": pa.nulls(len(counts), pa.int64()),
        }
        return pa.record_batch(null_columns | key_columns | {"n": counts})

    for batch in arrays.rebatch_by_bytes(batches, _BATCH_BYTES):
        for training in batch["training"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["training"], training))
            words, offsets = arrays.split_words(pc.ascii_lower(texts))
            grams, _ = _pack_byte_ngrams(words, offsets, depth)
            grams.sort()
            starts, lengths = arrays.find_runs(grams)
            yield make_count_batch(lengths * training, gram=grams[starts])
            if training:
                word_counts = pc.value_counts(words.cast(pa.string()))
                yield make_count_batch(
                    word_counts.field("counts"), word=word_counts.field("values")
                )
                yield make_count_batch([len(texts)], word=[_END_TOKEN])


def _look_up(
    batches: Iterable[pa.RecordBatch], depth: int, words: Broadcast, grams: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, _BATCH_BYTES // 2):
        tokens, offsets = arrays.split_words(pc.ascii_lower(batch["text"]))
        n_words, word_sum, rare_words = _sum_frequent(tokens, offsets, words.value)
        keys, offsets = _pack_byte_ngrams(tokens, offsets, depth)
        n_bytes, gram_sum, rare_grams = _sum_frequent(
            pa.array(keys), offsets, grams.value
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "training": batch["training"]}
            | {"n_words": n_words, "word_sum": word_sum, "rare_words": rare_words}
            | {"n_bytes": n_bytes, "gram_sum": gram_sum, "rare_grams": rare_grams}
        )


def _sum_frequent(
    keys: pa.Array, offsets: np.ndarray, lookup_table: pa.Table
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's key count, the sum of its frequent keys' values, and its rare keys."""
    indices = pc.fill_null(pc.index_in(keys, lookup_table["key"]), -1).to_numpy()
    values = np.append(lookup_table["value"].to_numpy(), 0)[indices]
    rare_indices = np.flatnonzero(indices < 0)
    rare_keys = arrays.list_array(
        keys.take(rare_indices), np.searchsorted(rare_indices, offsets)
    )
    return np.diff(offsets), arrays.sums(values, offsets, np.float64), rare_keys
