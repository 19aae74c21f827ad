"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time is
its queue's cumulative word count, including the document, divided by the source's share of the mix.
Sorting all queues by that time interleaves them so that every prefix approximates the target
shares. The mix is the prefix that fits the budget (Demers, Keshav and Shenker, "Analysis and
simulation of a fair queueing algorithm", 1989).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
    xxhash64,
)

from headway.llm.corpus import pack_rows, text_or_empty
from headway.operators.joins import null_safe_join
from headway.operators.ranking import first_row_per_group
from headway.operators.sequences import with_running_total
from headway.sources.scratch import stage
from headway.sources.small import create_small_df

Weights = Mapping[str | None, float] | Sequence[float]


class SourceMixture:
    """A sampling schedule of whole documents, limited to ``share`` of the words in ``docs``.

    ``weights`` maps sources to weights, defaulting to 0. A sequence is assigned round-robin to the
    sources in code point order, nulls last. Each document is sampled at most ``max_passes`` times;
    any resulting shortfall is redistributed among the other sources by weight. Each source ends up
    within one document of its target, and the mix is deterministic for a given ``seed`` regardless
    of row order or partitioning.

    Null is treated as a regular source. Null or blank texts have no words and are never sampled,
    and long texts are never truncated. Duplicate rows and rows with a null id count as separate
    documents. Other columns have no effect, and empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_passes: int = 3,
        seed: int = 0,
    ) -> None:
        values = weights.values() if isinstance(weights, Mapping) else weights
        if min(values, default=-1) < 0 or share < 0 or max_passes < 1:
            raise ValueError(
                "give weights and a share of at least 0, and at least one pass"
            )
        self._docs = docs
        n_words = _word_count(text_or_empty())
        entries = docs.select(
            *_document_key().values(), "source", n_words, monotonically_increasing_id()
        )
        self._entries = stage(
            entries.toDF("doc_id", "variant", "source", "size", "entry")
        )
        source_sizes = self._entries.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = stage(_with_weight(source_sizes, weights))
        budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        self._sources = _with_target(sources, budget, max_passes)
        self._schedule = stage(self._interleave(budget, seed))

    def taken(self) -> DataFrame:
        """Return each input row's ``size``, source size and ``target``, and words ``taken``."""
        sampled_words = self._schedule.groupBy("entry").agg(
            F.sum("size").alias("taken")
        )
        entries = self._entries.join(sampled_words, "entry", "left")
        return null_safe_join(entries, self._sources, ["source"]).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return one row, with the input columns, for each time a document is sampled.

        ``mix_offset`` is the number of preceding words in the mix, and ``mix_pass`` is zero-based.
        They overwrite any input columns with the same names.
        """
        join_keys = list(_document_key())
        unique_docs = first_row_per_group(
            pack_rows(self._docs, _document_key()), join_keys, "hash(to_json(row))"
        )
        mix_cols = ["mix_pass", "mix_offset"]
        input_cols = [
            name for name in self._docs.columns if name.lower() not in mix_cols
        ]
        scheduled = null_safe_join(self._schedule, unique_docs, join_keys)
        return scheduled.select(
            *(col("row")[name].alias(name) for name in input_cols), *mix_cols
        )

    def _interleave(self, budget: float, seed: int) -> DataFrame:
        pass_expr = (
            "explode(sequence(0, int(ceil(target / source_size)) - 1)) AS mix_pass"
        )
        queued = (
            null_safe_join(
                self._entries, self._sources.filter("target > 0"), ["source"]
            )
            .filter("size > 0")
            .selectExpr("*", pass_expr)
            .withColumn("lot", xxhash64(lit(seed), "mix_pass", "doc_id", "variant"))
            .select(
                "entry",
                "doc_id",
                "variant",
                "source",
                "size",
                "target",
                "mix_pass",
                "lot",
            )
        )
        with_finish_time = (
            with_running_total(
                queued, ["source"], ["mix_pass", "lot", "entry"], "size", "queued"
            )
            .filter("queued - size < target")
            .withColumn("finish", col("queued") * budget / col("target"))
        )
        return (
            with_running_total(
                with_finish_time, [], ["finish", "source", "queued"], "size", "mixed"
            )
            .filter(col("mixed") <= budget)
            .withColumn("mix_offset", expr("mixed - size"))
            .select("entry", "doc_id", "variant", "size", "mix_pass", "mix_offset")
        )


def _word_count(text: Column) -> Column:
    """Count words by collapsing each to one character; ``regexp_count`` would build a word list."""
    word_markers = regexp_replace(text, r"\S+\s*", "w")
    return length(regexp_replace(word_markers, r"^\s+", "")).cast("bigint")


def _document_key() -> dict[str, Column]:
    """Return the key columns. ``variant`` distinguishes documents with duplicate or null ids."""
    return {"doc_id": col("doc_id"), "variant": xxhash64(text_or_empty(), "source")}


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_small_df(
            sources.sparkSession, weights.items(), "source STRING, weight DOUBLE"
        )
        return null_safe_join(sources, weights_df, ["source"], "left").fillna(
            0, ["weight"]
        )
    with_null_flag = sources.withColumn("unnamed", isnull("source"))
    ranked = with_running_total(with_null_flag, [], ["unnamed", "source"], "1", "rank")
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns, lit([*map(float, weights)])[weight_index].alias("weight")
    )


def _with_target(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Add ``target`` word counts, redistributing exhausted sources' shortfall by weight."""
    capacity = max_passes * col("source_size")
    words_per_weight = 0.0
    while True:
        is_exhausted = col("weight") * words_per_weight > capacity
        allocated, active_weight = sources.agg(
            F.sum(when(is_exhausted, capacity)),
            F.sum(when(~is_exhausted, col("weight"))),
        ).first()
        next_words_per_weight = (
            (budget - (allocated or 0)) / active_weight
            if active_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, capacity)
            )
        words_per_weight = next_words_per_weight
