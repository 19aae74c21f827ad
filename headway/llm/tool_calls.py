"""Serialise chats with tool calls to canonical JSON using only Spark SQL.

Logs store tool results in arrival order. Each result is hash-joined to its call by id and placed
after it, and the calls in a message are topologically sorted by their dependencies. Nothing is
dropped or repaired: validation errors are reported alongside each chat.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    transform,
    when,
)

from headway.llm.json_schema import conforms_to_schema, parse_json_strict
from headway.operators.joins import null_safe_join
from headway.operators.sequences import with_running_total
from headway.sources.scratch import stage

MESSAGES_PER_PART = 256

TOOL_CALLS_TYPE = "ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING, depends_on: ARRAY<STRING>>>"

_CALL_KEY = ["conv_id", "id"]


def format_chats(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Link, order, validate and serialise the messages of each conversation.

    ``messages`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Optional columns are
    ``tool_calls`` of type ``TOOL_CALLS_TYPE``, and ``tool_call_id`` for results (role ``tool``).
    ``tools`` maps each tool's name to the JSON Schema of its arguments.

    Returns ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``faults`` and ``chat``: compact
    JSON with sorted keys, including inside arguments. Long conversations are split into parts,
    numbered from 0. Each error in ``faults`` has the form ``<kind>:<call id>``, where kind is:

    - ``unknown_tool``, ``invalid_arguments``, or ``malformed_arguments`` (kept as a string);
    - ``missing_id``, or ``repeated_id`` (results are linked to the first call with that id);
    - ``unanswered``, ``repeated_result``, or ``orphan_result`` (kept at its original turn);
    - ``cycle`` (calls with circular dependencies, sorted last), or ``missing_dependency``.

    Null conversation ids form one conversation, null turns sort last, and other nulls are omitted
    from the JSON. Ties on turn are broken by content hash, and duplicate rows are preserved. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    prepared = stage(_prepare_messages(messages, tools))
    calls = prepared.selectExpr("conv_id", "place", "posexplode(calls) AS (rank, call)")
    calls = calls.select("conv_id", "place", "rank", "call.*")
    first_calls = stage(
        calls.filter("id IS NOT NULL")
        .groupBy(*_CALL_KEY)
        .agg(expr("min(struct(place, rank)) AS first"), count("*").alias("n_calls"))
    )
    results = prepared.filter("is_result").select(*_CALL_KEY, "place")
    linked_results = stage(
        null_safe_join(results, first_calls.hint("shuffle_hash"), _CALL_KEY, "left")
    )

    link_errors = _find_link_errors(calls, first_calls, linked_results)
    return (
        prepared.select("place.message_no", "calls", "json", "faults")
        .join(_assign_positions(prepared, linked_results), "message_no")
        .join(link_errors, "message_no", "left")
        .groupBy("conv_id", expr(f"(position - 1) DIV {messages_per_part} AS part"))
        .agg(
            expr("count(*) AS n_messages"),
            expr("sum(size(calls)) AS n_calls"),
            expr(
                "flatten(collect_list(faults) || collect_list(link_faults)) AS faults"
            ),
            expr("sort_array(collect_list(struct(position, json))).json AS messages"),
        )
        .withColumn("faults", sort_array(array_distinct("faults")))
        .withColumn(
            "chat", expr("""'{"messages":[' || array_join(messages, ',') || ']}'""")
        )
        .drop("messages")
    )


def _prepare_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Apply the per-message steps: sort and validate tool calls, and serialise to JSON."""
    optional_columns = [
        f"CAST({name if name in messages.columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in (
            ("tool_calls", TOOL_CALLS_TYPE),
            ("tool_call_id", "STRING"),
        )
    ]
    df = messages.selectExpr("conv_id", "turn", "role", "text", *optional_columns)
    df = df.withColumn("sorted", _sort_calls_topologically()).withColumn(
        "calls",
        transform(
            concat("sorted.ready", "sorted.waiting"),
            lambda call: call.withField("parsed", parse_json_strict(call["arguments"])),
        ),
    )
    json_expr = """
        to_json(struct(text AS content, role, tool_call_id, if(size(calls) = 0, NULL, transform(
            calls,
            call -> struct(
                coalesce(call.parsed, CAST(call.arguments AS VARIANT)) AS arguments,
                if(size(call.depends_on) > 0, sort_array(call.depends_on), NULL) AS depends_on,
                call.id AS id,
                call.name AS name
            )
        )) AS tool_calls), map('ignoreNullFields', 'true'))
    """
    errors = concat(
        transform(
            "calls",
            lambda call: _format_error(_check_arguments(call, tools), call["id"]),
        ),
        transform(
            "sorted.waiting", lambda call: _format_error(lit("cycle"), call["id"])
        ),
        expr(
            "transform(filter(calls, call -> call.id IS NULL), call -> 'missing_id:')"
        ),
    )
    return (
        df.withColumns({"json": expr(json_expr), "faults": array_compact(errors)})
        .withColumn("message_no", monotonically_increasing_id())
        .selectExpr(
            "conv_id",
            "struct(turn IS NULL AS unnumbered, turn, xxhash64(json) AS tie, message_no) AS place",
            "role <=> 'tool' AS is_result",
            "tool_call_id AS id",
            "transform(calls, call -> struct(call.id AS id, call.depends_on AS needs)) AS calls",
            "json",
            "faults",
        )
    )


def _sort_calls_topologically() -> Column:
    """Sort calls with Kahn's algorithm: each round emits those with no ``waiting`` dependency."""
    is_blocked = "arrays_overlap(call.depends_on, calls.waiting.id) <=> true"
    return expr(f"""
        aggregate(
            coalesce(tool_calls, array()),
            struct(
                CAST(array() AS {TOOL_CALLS_TYPE}) AS ready,
                CAST(array_compact(coalesce(tool_calls, array())) AS {TOOL_CALLS_TYPE}) AS waiting
            ),
            (calls, step) -> struct(
                calls.ready || filter(calls.waiting, call -> NOT {is_blocked}) AS ready,
                filter(calls.waiting, call -> {is_blocked}) AS waiting
            )
        )
    """)


def _check_arguments(call: Column, tools: Mapping[str, Mapping]) -> Column:
    error_kind = when(call["parsed"].isNull(), "malformed_arguments")
    for name, schema in tools.items():
        schema_error = when(
            ~conforms_to_schema(call["parsed"], schema), "invalid_arguments"
        )
        error_kind = error_kind.when(call["name"] == name, schema_error)
    return error_kind.otherwise("unknown_tool")


def _format_error(error_kind: Column, call_id: Column) -> Column:
    return concat(error_kind, lit(":"), coalesce(call_id, lit("")))


def _find_link_errors(
    calls: DataFrame, first_calls: DataFrame, linked_results: DataFrame
) -> DataFrame:
    """Return ``link_faults`` for each message with call, result or dependency link errors."""
    result_counts = linked_results.groupBy(*_CALL_KEY).agg(
        count("*").alias("n_results")
    )
    call_errors = null_safe_join(
        first_calls, result_counts, _CALL_KEY, "left"
    ).selectExpr(
        "first.place.message_no",
        "id",
        """explode(array(
            if(n_calls > 1, 'repeated_id', NULL),
            if(n_results > 1, 'repeated_result', NULL),
            if(n_results IS NULL, 'unanswered', NULL)
        )) AS kind""",
    )
    dependencies = calls.selectExpr(
        "conv_id", "place", "id AS caller", "explode(needs) AS id"
    )
    dependency_errors = (
        null_safe_join(
            dependencies, first_calls.hint("shuffle_hash"), _CALL_KEY, "left"
        )
        .filter("first IS NULL OR first.place > place")
        .selectExpr("place.message_no", "caller", "'missing_dependency'")
    )
    orphan_errors = linked_results.filter("first IS NULL").selectExpr(
        "place.message_no", "id", "'orphan_result'"
    )
    return (
        reduce(DataFrame.union, [call_errors, dependency_errors, orphan_errors])
        .filter("kind IS NOT NULL")
        .groupBy("message_no")
        .agg(collect_set(_format_error(col("kind"), col("id"))).alias("link_faults"))
    )


def _assign_positions(prepared: DataFrame, linked_results: DataFrame) -> DataFrame:
    """Assign each message a 1-based ``position`` in its conversation, with results after calls."""
    non_results = prepared.filter("NOT is_result").selectExpr(
        "conv_id", "place AS after", "-1", "place"
    )
    results = linked_results.selectExpr(
        "conv_id", "coalesce(first.place, place)", "coalesce(first.rank, -1)", "place"
    )
    sort_columns = ["after", "rank", "place"]
    all_messages = non_results.union(results).toDF("conv_id", *sort_columns)
    numbered = with_running_total(
        all_messages, ["conv_id"], sort_columns, "1", "position"
    )
    return numbered.select("place.message_no", "conv_id", "position")
