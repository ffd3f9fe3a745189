"""Parse CSV files edited by hand or in a spreadsheet, which may contain multiline records.

A field is quoted only if its first character is a quote. Within quotes, a doubled quote is an escaped quote, and commas
and line breaks are part of the value. All other text, including text after a closing quote, is read literally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from barlake.functions.building import compute_once
from barlake.functions.csv_text import unique_names, strip_byte_order_mark
from barlake.functions.dates import parse_date
from barlake.functions.numbers import parse_decimal, parse_integer
from barlake.schemas import DESCRIBED_BAR_HEADERS, PRICE_COLUMNS
from barlake.sources.lines import LINES_PER_CHUNK, chunk_and_repartition_files

# Missing-value markers used by spreadsheets, databases and C libraries.
DEFAULT_MISSING_VALUES = (
    *("NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null"),
    *(
        sign + token
        for token in ("NaN", "nan", "1.#IND", "1.#QNAN")
        for sign in ("", "-")
    ),
)

_INSIDE_QUOTES = '[^"]*+(?:""[^"]*+)*+'
# An unclosed quote consumes the rest of the file.
_FIELD_IN_FILE = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\r?\n|\z)"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'

_PARSERS = {
    "trade_date": parse_date,
    **dict.fromkeys(PRICE_COLUMNS, parse_decimal),
    "traded_volume": parse_integer,
}


def parse_edited_files(
    files: DataFrame, missing_values: Sequence[str] = DEFAULT_MISSING_VALUES
) -> DataFrame:
    """Parse each data record, numbered from 1, into typed bar columns, with a ``reason`` if it is rejected.

    A byte-order mark and empty lines are ignored. A file whose header lacks ``ISIN`` yields one rejected row,
    numbered 0, with that header as its ``record_text``. Valid records have a null ``record_text``.
    """
    chunks = chunk_and_repartition_files(files, _chunk_records)
    records = chunks.select(
        "object_key",
        "header",
        "_start",
        posexplode("_records").alias("place", "record_text"),
    )
    split_df = records.withColumn(
        "fields", compute_once(_split_fields(col("record_text")))
    )

    def get_field(name: str) -> Column:
        return get("fields", array_position("header", name).cast("int") - 1)

    raw_df = split_df.withColumns(
        {column: get_field(name) for column, name in DESCRIBED_BAR_HEADERS.items()}
    )
    cleaned_cols = {
        name: when(~col(name).isin("", *missing_values), col(name))
        for name in DESCRIBED_BAR_HEADERS
    }
    typed = struct(*[parse(col(name)).alias(name) for name, parse in _PARSERS.items()])
    validated_df = (
        raw_df.withColumns(cleaned_cols)
        .withColumn("typed", compute_once(typed))
        .withColumn("reason", _rejection_reason())
    )
    return validated_df.select(
        "object_key",
        (col("_start") + col("place")).cast("bigint").alias("record_no"),
        *[
            col(f"typed.{name}" if name in _PARSERS else name)
            for name in DESCRIBED_BAR_HEADERS
        ],
        "reason",
        when(col("reason").isNotNull(), col("record_text")).alias("record_text"),
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid bars with their object key and record number."""
    return parsed_df.filter(col("reason").isNull()).drop("reason", "record_text")


def select_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return rejected records and unrecognized files with their source location and rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "object_key", "record_no", "reason", "record_text"
    )


def _chunk_records(files: DataFrame) -> DataFrame:
    """Return each file's ``header`` and chunks of ``_records`` from ``_start``; only record 0 if it lacks ``ISIN``."""
    matches = regexp_extract_all(
        strip_byte_order_mark(coalesce("csv_text", lit(""))), lit(_RECORD), 1
    )
    file_records = files.select(
        "object_key", compute_once(array_remove(matches, "")).alias("_records")
    )
    header_text = coalesce(get("_records", 0), lit(""))
    start = col("_start")
    with_header_df = file_records.withColumn(
        "header", compute_once(unique_names(_split_fields(header_text)))
    )
    chunk_starts = sequence(lit(1), size("_records"), lit(LINES_PER_CHUNK))
    starts = when(_lacks_isin_header(), lit([0])).otherwise(chunk_starts)
    chunk = when(start == 0, array(header_text)).otherwise(
        F.slice("_records", start + 1, LINES_PER_CHUNK)
    )
    return with_header_df.withColumn("_start", explode(starts)).withColumn(
        "_records", chunk
    )


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted field values, stopping at an unclosed quote."""

    def unquote(field: Column) -> Column:
        content = regexp_extract(field, f'^"({_INSIDE_QUOTES})', 1)
        unquoted = concat(
            replace(content, lit('""'), lit('"')), substr(field, length(content) + 3)
        )
        return when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(rf"\G,({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def _lacks_isin_header() -> Column:
    return ~array_contains("header", DESCRIBED_BAR_HEADERS["isin"])


def _rejection_reason() -> Column:
    text = col("record_text")
    fields = col("fields")
    header = col("header")
    reason = (
        when(_lacks_isin_header(), "foreign_file")
        .when(
            text.contains('"') & ~text.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"),
            "unclosed_quote",
        )
        .when(size(fields) > size(header), "surplus_fields")
        .when(
            (get(fields, 0) == get(header, 0)) & (unique_names(fields) == header),
            "repeated_header",
        )
    )
    for name in _PARSERS:
        reason = reason.when(
            col(name).isNotNull() & col(f"typed.{name}").isNull(), f"bad_{name}"
        )
    return reason
