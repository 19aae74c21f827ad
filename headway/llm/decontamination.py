"""Detect benchmark contamination in documents, even when names, numbers and units were changed.

Items and documents are split into sliding windows, both verbatim and templated, and the windows are
hash-joined. Template windows that match at the same offset form an *alignment*. It counts only if
its slot substitutions are consistent: names map one to one, and a unit always maps to the same
unit. So does a number, with one conflict allowed, since numbers are often equal by chance.

A size-capped Bloom filter over the benchmark's windows prefilters the document windows, so only
likely matches reach the join. An oversized benchmark only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, make_valid_utf8

from headway.llm import arrays
from headway.llm.corpus import TEXT_KEY, select_keyed_texts, text_key, anti_join
from headway.llm.memory import map_batches
from headway.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    WORD,
    TokenSequences,
    build_token_views,
)
from headway.operators.joins import null_safe_join
from headway.sources.scratch import stage

_FILTER_BITS_PER_WINDOW = 512
_MAX_FILTER_BITS = 1 << 28

_WINDOW_SCHEMA = """
    doc_id BIGINT, variant INT, templated BOOLEAN, key BIGINT, place BIGINT, length BIGINT,
    first_token BIGINT, last_token BIGINT, slots ARRAY<STRUCT<kind: TINYINT, value: BIGINT>>
"""
_PAIR_KEY = (*TEXT_KEY, "item_id", "item_variant")


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` of the item's tokens,
    or a ``min_share`` fraction of them. An item shorter than ``window`` forms a single window.
    Items under ``min_item_tokens`` tokens are skipped, as they could appear in any text.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.6
    min_item_tokens: int = 5


def find_leaks(
    docs: DataFrame, items: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item that it contains.

    ``n_matched`` is the number of item tokens matched, ``coverage`` is their fraction of the item,
    and ``n_verbatim`` counts those matched by verbatim windows. Texts are searched without
    truncation. Null and empty texts match nothing. Ids may be null or non-unique, as each text is
    checked independently, and duplicate rows count once. Other columns are ignored, and empty input
    gives an empty result.
    """
    index = _build_window_index(items, evidence)
    lengths = dict(index.groupBy("length").count().collect())
    bloom_filter = _build_bloom_filter(index, sum(lengths.values()))
    extract_fn = partial(
        _extract_candidate_windows, lengths=sorted(lengths), bloom_filter=bloom_filter
    )
    windows = map_batches(_select_utf8_texts(docs), extract_fn, _WINDOW_SCHEMA).drop(
        "first_token", "last_token"
    )

    substitutions_sql = "zip_with(item_slots, slots, (a, b) -> struct(a.kind, a.value AS old, b.value AS new))"
    # An alignment has at most one window per item position, which bounds the collected sets.
    alignments = (
        windows.join(index.hint("shuffle_hash"), ["templated", "length", "key"])
        .groupBy(
            *_PAIR_KEY, "n_tokens", "templated", expr("place - item_place AS offset")
        )
        .agg(
            expr(
                f"{_collect_union_sql('sequence(first_token, last_token)')} AS tokens"
            ),
            expr(f"{_collect_union_sql(substitutions_sql)} AS fills"),
        )
    )
    is_consistent = f"""
        {_slot_conflicts_sql(NAME, "old")} = 0 AND {_slot_conflicts_sql(NAME, "new")} = 0
        AND {_slot_conflicts_sql(UNIT, "old")} = 0 AND {_slot_conflicts_sql(NUMBER, "old")} <= 1
    """
    return (
        alignments.filter(is_consistent)
        .groupBy(*_PAIR_KEY, "n_tokens")
        .agg(
            expr(f"size({_collect_union_sql('tokens')}) AS n_matched"),
            expr(
                f"size({_collect_union_sql('if(templated, NULL, tokens)')}) AS n_verbatim"
            ),
        )
        .selectExpr(
            *TEXT_KEY,
            "item_id",
            "n_matched",
            "n_verbatim",
            "n_matched / n_tokens AS coverage",
        )
        .filter(
            f"n_matched >= {evidence.min_tokens} OR coverage >= {evidence.min_share}"
        )
    )


def flag_contamination(
    docs: DataFrame, items: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """For each input row, flag any ``find_leaks`` matches and report the highest-coverage item."""
    leaks_by_doc = find_leaks(docs, items, evidence).groupBy(*TEXT_KEY)
    best_match = expr("max(struct(coverage, n_verbatim, n_matched, item_id)) AS best")
    leak_summary = stage(leaks_by_doc.agg(count("*").alias("n_items"), best_match))
    return null_safe_join(
        select_keyed_texts(docs), leak_summary, TEXT_KEY, "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(best.n_verbatim / best.n_matched, 0) AS verbatim_share",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, keeping all their columns."""
    return anti_join(docs, text_key(), find_leaks(docs, items, evidence))


def _select_utf8_texts(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).withColumn("text", make_valid_utf8("text"))


def _collect_union_sql(array_sql: str) -> str:
    return f"array_distinct(flatten(collect_set({array_sql})))"


def _slot_conflicts_sql(kind: int, side: str) -> str:
    """Build SQL counting conflicts: distinct ``kind`` substitutions minus distinct ``side`` values."""
    substitutions_sql = f"filter(fills, fill -> fill.kind = {kind})"
    return (
        f"size({substitutions_sql}) - size(array_distinct({substitutions_sql}.{side}))"
    )


def _build_window_index(items: DataFrame, evidence: MatchCriteria) -> DataFrame:
    """Index the items' windows, skipping templates that are mostly slots and would overmatch."""
    texts = _select_utf8_texts(items.selectExpr("item_id AS doc_id", "text"))
    extract_fn = partial(_extract_item_windows, evidence=evidence)
    column_renames = {name: f"item_{name}" for name in ("variant", "place", "slots")}
    return stage(
        map_batches(texts, extract_fn, f"{_WINDOW_SCHEMA}, n_tokens BIGINT")
        .filter("8 * size(slots) <= 5 * length")
        .withColumnsRenamed(column_renames | {"doc_id": "item_id"})
        .distinct()
    )


def _build_bloom_filter(index: DataFrame, n_windows: int) -> Broadcast:
    """Build and broadcast a Bloom filter, setting one bit for each 32-bit half of a window key."""
    n_bits = min(_FILTER_BITS_PER_WINDOW << n_windows.bit_length(), _MAX_FILTER_BITS)
    nonzero_words = (
        index.selectExpr("explode(array(key, shiftrightunsigned(key, 32))) AS half")
        .groupBy(expr(f"shiftright(half & {n_bits - 1}, 6) AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(half & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return index.sparkSession.sparkContext.broadcast(bitset)


def _extract_item_windows(
    batches: Iterable[pa.RecordBatch], evidence: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    min_length = min(evidence.min_item_tokens, evidence.window)
    for batch in arrays.rebatch_by_bytes(batches):
        views = build_token_views(batch["text"])
        n_tokens = np.diff(views[0].bounds)
        for templated, view in enumerate(views):
            sizes = np.diff(view.bounds)
            for length in range(min_length, evidence.window + 1):
                length_mask = np.minimum(sizes, evidence.window) == length
                row_indices, positions = arrays.explode_indices(
                    np.where(length_mask, sizes - length + 1, 0)
                )
                windows = _windows(
                    batch, view, templated, view.bounds[row_indices] + positions, length
                )
                yield windows.append_column("n_tokens", pa.array(n_tokens[row_indices]))


def _extract_candidate_windows(
    batches: Iterable[pa.RecordBatch], lengths: Collection[int], bloom_filter: Broadcast
) -> Iterator[pa.RecordBatch]:
    bitset = bloom_filter.value

    def is_bit_set(hashes: np.ndarray) -> np.ndarray:
        return bitset[hashes >> 6 & len(bitset) - 1] >> (hashes & 63) & 1 == 1

    for batch in arrays.rebatch_by_bytes(batches, 4 * arrays.BATCH_BYTES):
        for templated, view in enumerate(build_token_views(batch["text"])):
            for length in lengths:
                keys = arrays.hash_windows(view.symbols, length).view(np.int64)
                starts = np.flatnonzero(is_bit_set(keys))
                text_ends = view.bounds[np.searchsorted(view.bounds, starts, "right")]
                starts = starts[
                    is_bit_set(keys[starts] >> 32) & (starts + length <= text_ends)
                ]
                yield _windows(batch, view, templated, starts, length)


def _windows(
    batch: pa.RecordBatch,
    view: TokenSequences,
    templated: int,
    starts: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(view.bounds, starts, "right") - 1
    symbol_indices = starts[:, None] + np.arange(length)
    is_slot = view.kinds[symbol_indices] != WORD
    slots = pa.StructArray.from_arrays(
        [
            view.kinds[symbol_indices[is_slot]],
            view.values[symbol_indices[is_slot]].view(np.int64),
        ],
        ["kind", "value"],
    )
    keys = arrays.hash_windows(view.symbols[symbol_indices].ravel(), length)[::length]
    text_starts = view.token_bounds[view.bounds[row_indices]]
    return pa.record_batch(
        {
            **{name: batch[name].take(row_indices) for name in TEXT_KEY},
            "templated": np.full(len(starts), templated, bool),
            "key": keys.view(np.int64),
            "place": starts - view.bounds[row_indices],
            "length": np.full(len(starts), length),
            "first_token": view.token_bounds[starts] - text_starts,
            "last_token": view.token_bounds[starts + length] - text_starts - 1,
            "slots": arrays.list_array(
                slots, arrays.lengths_to_offsets(is_slot.sum(axis=1))
            ),
        }
    )
