"""Pseudonymise PII across a corpus, using one surrogate per entity."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
)

from headway.errors import InputError
from headway.llm.corpus import text_or_empty
from headway.llm.pii.detection import find_mentions, may_contain_entities
from headway.llm.pii.surrogates import draw_surrogate, match_mention_format
from headway.operators.joins import shuffle_join
from headway.sources.scratch import stage

MAX_ATTEMPTS = 64

_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
_MENTIONS_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())]))
_REWRITTEN_TYPE = pa.struct(
    [("text", pa.string()), ("surrogates", pa.list_(pa.struct(_SPAN_FIELDS)))]
)
_SPANS_DDL = "ARRAY<STRUCT<start: INT, end: INT, kind: STRING>>"


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace names, email and IP addresses, account numbers and keys with same-kind surrogates.

    An entity gets the same surrogate across all mentions and documents, matching each mention's
    format and case. Distinct entities get distinct surrogates. No surrogate equals a real entity in
    the corpus, except for given names, which are permuted within their script and gender.

    Returns one row per input row: ``doc_id``, the new ``text``, ``n_replaced``, and the spans and
    kinds of its ``surrogates``. Null, empty and entity-free texts are returned unchanged, and only
    texts that may contain entities are shuffled. Texts of any length are scanned in full, ids may
    be null or duplicated, other columns are ignored, and empty input returns no rows.
    """
    if not secret:
        raise ValueError("the secret must not be empty")

    @arrow_udf("boolean")
    def is_candidate(texts: pa.Array) -> pa.Array:
        return may_contain_entities(texts)

    @arrow_udf("ARRAY<STRUCT<start: INT, end: INT, kind: STRING, value: STRING>>")
    def extract_mentions(texts: pa.Array) -> pa.Array:
        return pa.array(find_mentions(texts), _MENTIONS_TYPE)

    @arrow_udf(f"STRUCT<text: STRING, surrogates: {_SPANS_DDL}>")
    def rewrite_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
        rows = zip(texts, edits, strict=True)
        return pa.array(
            (
                _apply_edits(text.as_py(), row_edits.as_py() or [])
                for text, row_edits in rows
            ),
            _REWRITTEN_TYPE,
        )

    texts = docs.select("doc_id", "text")
    candidates = stage(
        texts.filter(is_candidate(text_or_empty()))
        .withColumn("text", make_valid_utf8("text"))
        .withColumns(
            {
                "mentions": extract_mentions("text"),
                "row_no": monotonically_increasing_id(),
            }
        )
    )
    mentions = candidates.selectExpr("row_no", "inline(mentions)")
    surrogates = assign_surrogates(mentions.select("kind", "value").distinct(), secret)
    edits = (
        shuffle_join(mentions, surrogates, ["kind", "value"])
        .groupBy("row_no")
        .agg(
            expr(
                "sort_array(collect_list(struct(start, end, kind, surrogate))) AS edits"
            )
        )
    )
    changed = candidates.join(edits, "row_no", "left").withColumn(
        "new", rewrite_texts("text", "edits")
    )
    unchanged = texts.filter(~is_candidate(text_or_empty())).selectExpr(
        "*", f"CAST(array() AS {_SPANS_DDL})"
    )
    return (
        changed.select("doc_id", "new.*")
        .union(unchanged)
        .selectExpr(
            "doc_id", "text", "bigint(size(surrogates)) AS n_replaced", "surrogates"
        )
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Add a ``surrogate`` to each distinct ``kind`` and ``value``.

    Retries any candidate that collides with a real value, an assigned surrogate or another
    entity's candidate.
    """
    pending = entities = stage(entities)
    real_values = entities.filter("kind != 'given_name'").toDF("kind", "surrogate")
    assigned = entities.withColumn("surrogate", col("value")).limit(0)
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", _draw_surrogate_column(secret, attempt)
        )
        all_values = real_values.union(assigned.drop("value")).union(
            candidates.drop("value")
        )
        value_counts = all_values.groupBy("kind", "surrogate").count()
        candidate_counts = stage(
            candidates.join(value_counts, ["kind", "surrogate"], "left")
        )
        assigned = assigned.unionByName(
            candidate_counts.filter("count = 1").drop("count")
        )
        pending = candidate_counts.filter("count > 1").select("kind", "value")
        if pending.isEmpty():
            return assigned
    raise InputError(
        f"too few free surrogates are left of the kind {pending.first().kind}"
    )


def _draw_surrogate_column(secret: str, attempt: int) -> Column:
    @arrow_udf("string")
    def draw_surrogates(kinds: pa.Array, values: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist(), strict=True)
        return pa.array(
            [draw_surrogate(secret, *entity, attempt) for entity in entities], "string"
        )

    return draw_surrogates("kind", "value")


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, cursor, offset = [], [], 0, 0
    for edit in edits:
        start, end, kind, surrogate = edit.values()
        surrogate = match_mention_format(text[start:end], kind, surrogate)
        parts += [text[cursor:start], surrogate]
        spans.append((start + offset, start + offset + len(surrogate), kind))
        cursor = end
        offset = offset + len(surrogate) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
