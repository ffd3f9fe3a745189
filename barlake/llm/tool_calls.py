"""Convert chat logs with tool calls to canonical JSON transcripts, using only built-in Spark functions.

A log has one row per message: integers ``conv_id`` and ``turn``; ``role`` and ``text``; ``tool_calls``, an array of
``id``, ``name`` and JSON ``arguments``; and, for tool results, ``tool_call_id``. Results may arrive late and out of
order. An argument ``{"$result": id}`` references the result of another call, which must therefore come first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    unhex,
    when,
)

from barlake.llm.frames import let
from barlake.llm.json_values import (
    canonicalize_json,
    extract_references,
    find_schema_violations,
)
from barlake.operators.numbering import number_rows
from barlake.operators.skew import broadcast_or_salted_join
from barlake.workspace import stage_table

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Merge results into calls and return each message's ``conv_id``, ``turn``, ``json``, ``n_calls`` and ``problems``.

    ``tools`` has a ``name`` and a JSON Schema in ``parameters``. If a name has several schemas, the one that sorts
    first is used; a null or malformed schema accepts any arguments. A message's calls are sorted topologically: first
    those with no dependencies in the message, then those that depend only on these, and so on, in log order per level.

    No data is dropped. Each id is assigned to the first call that uses it and matched to the first result with that id.
    Unmatched results remain separate messages. ``problems`` reports these, along with every call that has a missing or
    duplicate id, a missing result or one that precedes it, an unknown tool, malformed or invalid arguments, or a
    reference that is circular or does not resolve to an earlier call. Null fields are omitted from the JSON, rows with
    a null ``conv_id`` form one conversation, null turns sort last, and ties are broken by content. Duplicate rows
    produce duplicate messages, except that duplicates of a matched result all merge into their call. Other columns are
    ignored.
    """
    normalized = _normalize_messages(messages)
    calls = stage_table(_explode_calls(normalized), "tool-calls")
    results = normalized.filter(col("is_result")).withColumnRenamed(
        "tool_call_id", "id"
    )

    # Aggregate both sides to one row per join key first, so a heavily reused id cannot fan out in the join.
    first_calls = calls.filter(col("id").isNotNull()).groupBy("conversation", "id")
    first_calls = first_calls.agg(
        F.min(struct("time", "message", "place")).alias("owner")
    )
    first_results = results.groupBy("conversation", "id").agg(
        F.min(struct("time", "message", "text")).alias("answer")
    )
    links = stage_table(
        first_results.join(
            first_calls.hint("shuffle_hash"), ["conversation", "id"], "right"
        ),
        "tool-links",
    )

    matched_results = links.select(col("answer.message").alias("message")).dropna()
    unmatched_results = normalized.filter(col("is_result")).join(
        matched_results, "message", "left_anti"
    )
    call_messages = normalized.filter(col("has_calls")).join(
        _group_calls_by_message(calls, links, tools), "message"
    )
    plain_messages = normalized.filter(~col("is_result") & ~col("has_calls"))
    all_messages = call_messages.unionByName(
        unmatched_results.unionByName(plain_messages), allowMissingColumns=True
    )

    fields = {
        "content": col("text"),
        "role": col("role"),
        "tool_call_id": col("tool_call_id"),
    }
    unmatched_problems = when(
        col("is_result"),
        array(_format_problem(col("tool_call_id"), lit("stray result"))),
    )
    return all_messages.select(
        "conv_id",
        "turn",
        _json_object(**fields, tool_calls=transform("calls", _call_fields)).alias(
            "json"
        ),
        coalesce(array_size("calls"), lit(0)).alias("n_calls"),
        coalesce(
            flatten(transform("calls", _call_problems)), unmatched_problems, array()
        ).alias("problems"),
    )


def build_transcripts(linked: DataFrame, messages_per_part: int = 1000) -> DataFrame:
    """Aggregate linked messages into one JSON document per ``conv_id`` and ``part``, ordered by turn, then content.

    Conversations with more than ``messages_per_part`` messages are split into parts, so no single row or task has to
    hold a huge conversation. Only those conversations are range-sorted. ``valid`` is true if a part has no problems.
    """
    linked = stage_table(
        linked.withColumn("conversation", _conversation_key()), "messages"
    )
    message_counts = linked.groupBy("conversation").count()
    long_conversations = stage_table(
        message_counts.filter(col("count") > messages_per_part), "long-conversations"
    )
    if long_conversations.isEmpty():
        with_parts = linked.withColumn("part", lit(0))
    else:
        with_counts = broadcast_or_salted_join(
            linked, long_conversations, ["conversation"]
        )
        numbered = number_rows(
            with_counts.filter(col("count").isNotNull()),
            ["conversation", "turn", "json"],
        )
        first_row_numbers = stage_table(
            numbered.groupBy("conversation").agg(F.min("row_no").alias("first")),
            "first-messages",
        )
        part = floor((col("row_no") - col("first")) / messages_per_part).cast("int")
        chunked = broadcast_or_salted_join(
            numbered, first_row_numbers, ["conversation"]
        ).select(*linked.columns, part.alias("part"))
        with_parts = (
            with_counts.filter(col("count").isNull())
            .select(*linked.columns, lit(0).alias("part"))
            .union(chunked)
        )

    message = struct(col("turn").isNull(), "turn", "json", "problems")
    parts = with_parts.groupBy("conv_id", "part").agg(
        sort_array(collect_list(message)).alias("messages"),
        F.sum("n_calls").alias("n_calls"),
    )
    problems = flatten("messages.problems")
    return parts.select(
        "conv_id",
        "part",
        concat(lit('{"messages":['), array_join("messages.json", ","), lit("]}")).alias(
            "json"
        ),
        size("messages").alias("n_messages"),
        "n_calls",
        problems.alias("problems"),
        (size(problems) == 0).alias("valid"),
    )


def _conversation_key() -> Column:
    """Build a null-safe join key that uniquely identifies a conversation."""
    conv_id = col("conv_id").cast("long")
    return struct(
        conv_id.isNull().alias("unknown"), coalesce(conv_id, lit(0)).alias("id")
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Cast the log's columns and add derived ones, including a content hash (``message``) and a sort key (``time``)."""
    typed = messages.select(
        "conv_id",
        col("turn").cast("long"),
        *[col(name).cast("string") for name in ("role", "text", "tool_call_id")],
        col("tool_calls").cast(CALLS_TYPE),
    )
    has_calls = coalesce(array_size("tool_calls") > 0, lit(False))
    return typed.withColumns(
        {
            "message": unhex(md5(to_json(struct(*typed.columns)))),
            "conversation": _conversation_key(),
            "time": coalesce("turn", lit(2**63 - 1)),
            "has_calls": has_calls,
            "is_result": col("role").eqNullSafe("tool") & ~has_calls,
        }
    )


def _explode_calls(messages: DataFrame) -> DataFrame:
    """Explode distinct messages into one row per call, with canonical ``arguments`` and dependency ids (``needs``)."""
    distinct = (
        messages.filter(col("has_calls"))
        .select("conversation", "message", "time", "tool_calls")
        .distinct()
    )
    exploded = distinct.select(
        "conversation",
        "message",
        "time",
        posexplode("tool_calls").alias("place", "call"),
    )
    calls = exploded.select(
        "*", "call.id", "call.name", col("call.arguments").alias("raw")
    ).drop("call")
    return calls.withColumn("arguments", canonicalize_json(col("raw"))).withColumn(
        "needs", extract_references(col("arguments"))
    )


def _group_calls_by_message(
    calls: DataFrame, links: DataFrame, tools: DataFrame
) -> DataFrame:
    """Validate each message's ``calls`` and collect them in topological order. The array keeps its original size."""
    first_calls = links.select(
        "owner.message", "owner.place", lit(True).alias("owns_id"), "answer"
    )
    dependencies = calls.select(
        "conversation", "message", "time", "place", explode("needs").alias("id")
    )
    in_scope = (col("owner.message") == col("message")) | (
        col("owner.time") < col("time")
    )
    unresolved = dependencies.join(
        links.drop("answer"), ["conversation", "id"], "left"
    ).filter(~in_scope.eqNullSafe(True))
    unresolved = unresolved.select(
        "message", "place", lit(True).alias("unresolved")
    ).distinct()
    schemas = tools.groupBy("name").agg(
        coalesce(F.min(canonicalize_json(col("parameters"))), lit("{}")).alias("schema")
    )
    joined = (
        # Staging gives the schemas a known size: Spark broadcasts them if small, or else splits skewed tool partitions.
        calls.join(stage_table(schemas, "tool-schemas"), "name", "left")
        .join(first_calls, ["message", "place"], "left")
        .join(unresolved, ["message", "place"], "left")
    )
    link_problem = (
        when(col("id").isNull(), "no id")
        .when(col("owns_id").isNull(), "id already used")
        .when(col("answer").isNull(), "no result")
        .when(col("answer.time") < col("time"), "result precedes call")
    )
    general_problems = array(
        link_problem,
        when(col("schema").isNull(), "unknown tool"),
        when(col("arguments").isNull(), "malformed arguments"),
        when(col("unresolved"), "unresolved reference"),
    )
    can_validate = col("arguments").isNotNull() & col("schema").isNotNull()
    schema_violations = when(
        can_validate, find_schema_violations(col("arguments"), col("schema"))
    ).otherwise(array())
    call = struct(
        *("place", "id", "name", "raw", "arguments", "needs", "owns_id"),
        when(col("answer").isNotNull(), coalesce("answer.text", lit(""))).alias(
            "result"
        ),
        concat(array_compact(general_problems), schema_violations).alias("problems"),
    )
    return joined.groupBy("message").agg(
        let(sort_array(collect_list(call)), _topological_sort).alias("calls")
    )


def _topological_sort(calls: Column) -> Column:
    """Sort calls level by level (Kahn's algorithm). Calls blocked by a cycle come last and are marked ``circular``."""

    def get_owned_ids(call_array: Column) -> Column:
        return F.filter(call_array, lambda call: call["owns_id"])["id"]

    def process_level(state: Column, _: Column) -> Column:
        def update_state(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return arrays_overlap(call["needs"], pending_ids)

            done = concat(
                state["done"],
                F.filter(state["waiting"], lambda call: ~is_blocked(call)),
            )
            return struct(
                done.alias("done"),
                F.filter(state["waiting"], is_blocked).alias("waiting"),
            )

        return let(get_owned_ids(state["waiting"]), update_state)

    def mark_circular(state: Column) -> Column:
        done = transform(
            state["done"], lambda call: call.withField("circular", lit(False))
        )
        return concat(
            done,
            transform(
                state["waiting"], lambda call: call.withField("circular", lit(True))
            ),
        )

    # Each level after the first unblocks at least one dependent call, or no further progress is possible.
    levels = sequence(
        lit(0), size(F.filter(calls, lambda call: size(call["needs"]) > 0))
    )
    return aggregate(
        levels,
        struct(F.slice(calls, 1, 0).alias("done"), calls.alias("waiting")),
        process_level,
        mark_circular,
    )


def _call_fields(call: Column) -> Column:
    """Build the output struct for a call. Malformed arguments are kept as a string."""
    arguments = coalesce(try_parse_json(call["arguments"]), call["raw"].cast("variant"))
    return struct(
        arguments.alias("arguments"),
        *[call[name].alias(name) for name in ("id", "name", "result")],
    )


def _call_problems(call: Column) -> Column:
    problems = array_compact(
        array_append(call["problems"], when(call["circular"], "circular reference"))
    )
    return transform(problems, lambda problem: _format_problem(call["id"], problem))


def _format_problem(call_id: Column, problem: Column) -> Column:
    return concat_ws(": ", call_id, problem)


def _json_object(**fields: Column) -> Column:
    return to_json(
        struct(*[fields[name].alias(name) for name in sorted(fields)]),
        {"ignoreNullFields": "true"},
    )
