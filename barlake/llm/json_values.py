"""JSON canonicalization and JSON Schema validation, as expressions over Spark's variant type.

The supported keywords are ``type``, ``enum``, ``minimum``, ``maximum``, ``required``, ``properties``,
``additionalProperties`` and ``items``, nested to any depth. Others are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    format_string,
    lit,
    map_entries,
    map_keys,
    md5,
    parse_json,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

from barlake.llm.frames import let

# Matches a reference to the result of another call, whose type is not yet known.
_REFERENCE_PATTERN = r'\{"\$result":("(?:[^"\\]++|\\.)*+")\}'

_PENDING_NODES_TYPE = "array<struct<path: string, value: string, schema: string>>"


def canonicalize_json(json: Column) -> Column:
    """Return JSON with recursively sorted keys, no whitespace and normalized string escapes, or null if malformed.

    Objects with duplicate keys count as malformed.
    """
    # Spark's parser ignores trailing content after a complete value, so append a sentinel to force a full parse.
    sentinel = md5(json)
    wrapped = try_parse_json(concat(lit("["), json, lit(',"'), sentinel, lit('"]')))

    def unwrap(pair: Column) -> Column:
        is_fully_parsed = try_variant_get(pair, "$[1]", "string") == sentinel
        return when(
            is_fully_parsed, _serialize_json(variant_get(pair, "$[0]", "variant"))
        )

    return let(wrapped, unwrap)


def extract_references(canonical_json: Column) -> Column:
    """Return the distinct ids in all ``{"$result": id}`` values, or an empty array for null input."""
    quoted_ids = regexp_extract_all(
        coalesce(canonical_json, lit("")), lit(_REFERENCE_PATTERN), 1
    )
    return array_distinct(
        transform(quoted_ids, lambda quoted_id: parse_json(quoted_id).cast("string"))
    )


def find_schema_violations(canonical_json: Column, canonical_schema: Column) -> Column:
    """Return a value's sorted schema violations, such as ``$.city: missing``, or an empty array if it is valid.

    Values are visited breadth-first. A schema has no more levels than opening braces, which bounds the passes.
    """

    def validate_level(state: Column, _: Column) -> Column:
        def merge_results(results: Column) -> Column:
            violations = concat(state["faults"], flatten(results["faults"]))
            return struct(
                flatten(results["children"]).alias("pending"),
                violations.alias("faults"),
            )

        return let(transform(state["pending"], _validate_node), merge_results)

    root = array(struct(lit("$"), canonical_json, canonical_schema)).cast(
        _PENDING_NODES_TYPE
    )
    initial_state = struct(
        root.alias("pending"), array().cast("array<string>").alias("faults")
    )
    passes = sequence(lit(0), regexp_count(canonical_schema, lit(r"\{")))
    return sort_array(aggregate(passes, initial_state, validate_level)["faults"])


def _validate_node(node: Column) -> Column:
    """Return a node's own violations and its children (properties or items), each with its subschema."""

    def validate(parsed: Column) -> Column:
        value = parsed["value"]
        schema = parsed["schema"]
        path = node["path"]

        def get_keyword(name: str, as_type: str) -> Column:
            return try_variant_get(schema, f"$.{name}", as_type)

        def violation_if(condition: Column, message: str) -> Column:
            return when(condition, concat(path, lit(f": {message}")))

        def build_child(
            path_segment: Column, child_value: Column, child_schema: Column
        ) -> Column:
            return struct(
                concat(path, path_segment),
                _serialize_json(child_value),
                to_json(child_schema),
            )

        number = when(node["value"].rlike("^[-0-9]"), node["value"].try_cast("double"))
        allowed_types = coalesce(
            get_keyword("type", "array<string>"), array(get_keyword("type", "string"))
        )
        enum_values = transform(get_keyword("enum", "array<variant>"), _serialize_json)
        value_violations = array(
            violation_if(node["schema"] == "false", "not allowed"),
            violation_if(
                ~arrays_overlap(
                    allowed_types, _infer_json_types(node["value"], number)
                ),
                "wrong type",
            ),
            violation_if(
                ~array_contains(enum_values, node["value"]), "not among the choices"
            ),
            violation_if(
                (number < get_keyword("minimum", "double"))
                | (number > get_keyword("maximum", "double")),
                "out of range",
            ),
        )
        fields = try_variant_get(value, "$", "map<string, variant>")
        missing_keys = array_except(
            get_keyword("required", "array<string>"), map_keys(fields)
        )
        required_violations = transform(
            missing_keys, lambda name: concat(path, lit("."), name, lit(": missing"))
        )

        def build_property_node(field: Column) -> Column:
            declared_schema = try_element_at(
                get_keyword("properties", "map<string, variant>"), field["key"]
            )
            subschema = coalesce(
                declared_schema, get_keyword("additionalProperties", "variant")
            )
            return build_child(
                concat(lit("."), field["key"]), field["value"], subschema
            )

        def build_item_node(element: Column, index: Column) -> Column:
            return build_child(
                format_string("[%d]", index), element, get_keyword("items", "variant")
            )

        properties = transform(map_entries(fields), build_property_node).cast(
            _PENDING_NODES_TYPE
        )
        items = transform(
            try_variant_get(value, "$", "array<variant>"), build_item_node
        ).cast(_PENDING_NODES_TYPE)
        children = F.filter(
            coalesce(properties, items), lambda child: child["schema"].isNotNull()
        )
        violations = concat(
            array_compact(value_violations), coalesce(required_violations, array())
        )
        should_validate = (node["schema"] == "false") | ~node["value"].rlike(
            f"^{_REFERENCE_PATTERN}$"
        )
        return struct(
            coalesce(when(should_validate, violations), array()).alias("faults"),
            coalesce(when(should_validate, children), array()).alias("children"),
        )

    return let(
        struct(
            *[try_parse_json(node[name]).alias(name) for name in ("value", "schema")]
        ),
        validate,
    )


def _serialize_json(value: Column) -> Column:
    return coalesce(to_json(value), lit("null"))


def _infer_json_types(json: Column, number: Column) -> Column:
    """Infer a value's JSON Schema types from its first character. Whole numbers are both number and integer."""
    first_char = substring(json, 1, 1)
    return (
        when(number % 1 == 0, lit(["number", "integer"]))
        .when(number.isNotNull(), lit(["number"]))
        .when(first_char == '"', lit(["string"]))
        .when(first_char == "{", lit(["object"]))
        .when(first_char == "[", lit(["array"]))
        .when(first_char == "n", lit(["null"]))
        .otherwise(lit(["boolean"]))
    )
