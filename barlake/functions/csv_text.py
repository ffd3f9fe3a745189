"""Column expressions for splitting CSV text into lines and fields.

Spark's CSV source binds columns by position, supports one dialect per read and does not report line
numbers for malformed records. Source files have varying headers and must be audited line by line, so
they are parsed with these expressions instead. Each line is one record. A field may be double-quoted,
with inner quotes escaped by doubling. Quotes are literal in a field that does not start with one.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Strings treated as missing values in source files, in addition to empty fields.
MISSING_VALUES = ("NA", "NaN", "null")

# Sentinel field. A line cannot contain a newline, so matching it last proves the whole line was parsed.
_END_MARK = "\n"

_FIELD = r"""(?x)
    \G SEPARATOR                                    # a field starts where the last one ended
    ( (?: " (?= [^"]*+ " SEPARATOR ) )?+ )          # quotes around a text that has none are dropped
    (?: (?: BLANK ) (?= \1 SEPARATOR )
      | ( (?<=") [^"]*+
        | (?!") [^SEPARATOR]*+                      # a quote that is not a field's first character is plain text
        | " [^"]*+ (?: "" [^"]*+ )++ " )            # a field with doubled quotes keeps its outer ones
    ) \1
"""


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte-order mark (BOM), if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF into an array of lines, keeping empty lines."""
    stripped = strip_byte_order_mark(text)
    return when(text.contains("\r"), split(stripped, "\r?\n")).otherwise(
        split(stripped, "\n")
    )


def has_second_line(text: Column) -> Column:
    """Check whether the text has at least two non-empty lines. Matching stops at the second."""
    return strip_byte_order_mark(text).rlike(r"\A(?:\r?\n)*+[^\n]++(?:\r?\n)++[^\n]")


def split_fields(
    line: Column, separator: Column, missing_values: Sequence[str] = ()
) -> Column:
    """Split a line into an array of unquoted fields, followed by a sentinel if the line is well-formed.

    Fields in ``missing_values`` become empty. Fields with escaped quotes stay quoted; see :func:`field_text`.
    """
    escaped_separator = concat(lit(r"\x{"), F.hex(F.ascii(separator)), lit("}"))
    missing_pattern = "|".join(
        "".join(rf"\x{{{ord(char):x}}}" for char in token) for token in missing_values
    )
    pattern = replace(
        lit(_FIELD.replace("BLANK", missing_pattern)),
        lit("SEPARATOR"),
        escaped_separator,
    )
    return regexp_extract_all(
        concat(separator, line, separator, lit(_END_MARK)), pattern, 2
    )


def fields_if_well_formed(fields: Column) -> Column:
    """Return the fields without the sentinel, or null if malformed quoting stopped the split."""
    return when(
        try_element_at(fields, lit(-1)) == _END_MARK,
        F.slice(fields, 1, size(fields) - 1),
    )


def field_text(field: Column) -> Column:
    """Return a field's value. If it is still quoted, strip the outer quotes and unescape the inner ones."""
    unquoted = substr(field, lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def parse_header(line: Column, separator: Column) -> Column:
    """Parse a header line into an array of column names."""
    return transform(array_remove(split_fields(line, separator), _END_MARK), field_text)


def unique_names(header: Column) -> Column:
    """Rename duplicate header columns to ``name.1``, ``name.2`` and so on, skipping names already in use."""

    def append_unique_name(acc: Column, name: Column) -> Column:
        candidates = transform(
            sequence(lit(1), size(header)), lambda suffix: concat_ws(".", name, suffix)
        )
        unused_name = get(array_except(candidates, concat(header, acc)), 0)
        return concat(
            acc, array(when(array_contains(acc, name), unused_name).otherwise(name))
        )

    has_duplicates = size(array_distinct(header)) < size(header)
    return when(
        has_duplicates,
        aggregate(header, array().cast("array<string>"), append_unique_name),
    ).otherwise(header)
