"""Split CSV files into one row per line: ``object_key``, ``source_date``, ``header``, ``line_no`` and ``line_text``.

``source_date`` is the key's date prefix, if any, and ``header`` is an array of the file's column names.
A leading byte-order mark and empty lines are ignored, and the first remaining line is the header. The header
is dropped unless ``mark_headers`` is set, in which case it yields a row with a null ``line_text`` so that
header-only files still expose their columns. ``line_no`` is the 1-based physical line number in the file.
Fields are delimited by commas, or by the value of the ``separator`` column if present.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_replace,
    sequence,
    size,
    split,
    when,
)

from barlake.functions.building import built_once, compute_once
from barlake.functions.csv_text import (
    MISSING_VALUES,
    parse_header,
    fields_if_well_formed,
    split_fields,
    split_lines,
    strip_byte_order_mark,
)
from barlake.functions.dates import parse_key_date
from barlake.workspace import stage_table

LINES_PER_CHUNK = 5_000
LONG_FILE_BYTES = 1 << 20

Steps = list[dict[str, Column]]


def explode_file_lines(
    files: DataFrame, mark_headers: bool = False, content_col: str = "csv_text"
) -> DataFrame:
    """Explode whole files in ``csv_text`` into lines. The byte length of ``content_col`` identifies large files."""
    return _explode_chunk_lines(
        chunk_and_repartition_files(files, _chunk_files, content_col), mark_headers
    )


def explode_small_file_lines(files: DataFrame, mark_headers: bool = False) -> DataFrame:
    """Explode files known to be small, like :func:`explode_file_lines` but in a single scan."""
    return _explode_chunk_lines(_chunk_files(files), mark_headers)


def chunk_and_repartition_files(
    files: DataFrame,
    chunk_fn: Callable[[DataFrame], DataFrame],
    content_col: str = "csv_text",
) -> DataFrame:
    """Split files into chunks, each with a ``_start`` offset, and repartition the chunks of large files.

    Small files are parsed by the task that reads them, so most of the text is never shuffled.
    """
    is_large = octet_length(content_col) > LONG_FILE_BYTES
    n_partitions = files.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = chunk_fn(files.filter(is_large)).repartition(
        n_partitions, "object_key", "_start"
    )
    return chunk_fn(files.filter(~is_large.eqNullSafe(True))).unionByName(
        repartitioned_df
    )


def explode_block_lines(blocks: DataFrame, mark_headers: bool = False) -> DataFrame:
    """Explode line-aligned blocks into lines, for files too large for a single task.

    ``blocks`` has ``object_key``, the byte offset ``block`` and ``content``. Each block's line count and each file's
    header are joined back to the lines, which are staged first so that the files are read only once.
    """
    row_id, text = col("_row"), col("line_text")
    line_cols = {
        "_row": monotonically_increasing_id(),
        "line_text": regexp_replace("value", r"\r\z", ""),
    }
    content = col("content").cast("string")
    content_without_bom = when(
        col("block") == 0, strip_byte_order_mark(content)
    ).otherwise(content)
    lines = blocks.select(
        "object_key", "block", explode(split(content_without_bom, "\n")).alias("value")
    )
    staged_df = stage_table(lines.withColumns(line_cols).drop("value"), "long-files")
    non_empty_row_id = when(text != "", row_id)
    block_stats = staged_df.groupBy("object_key", "block").agg(
        count("*").alias("_lines"),
        F.min(row_id).alias("_first_row"),
        F.min(non_empty_row_id).alias("_top_row"),
        min_by(text, non_empty_row_id).alias("_top"),
    )
    running_window = Window.partitionBy("object_key").orderBy("block")
    line_offset = (
        F.sum("_lines").over(running_window) - col("_lines") - col("_first_row") + 1
    )
    header_text = first("_top", ignorenulls=True).over(running_window)
    block_metadata = block_stats.withColumn("_shift", line_offset).select(
        "object_key",
        "block",
        "_shift",
        F.min(col("_top_row") + col("_shift")).over(running_window).alias("_header_no"),
        parse_header(header_text, lit(",")).alias("header"),
        parse_key_date(col("object_key")).alias("source_date"),
    )
    # Staging the block metadata gives Spark its size, so the join is broadcast unless there are too many blocks.
    joined_df = staged_df.join(
        stage_table(block_metadata, "blocks"), ["object_key", "block"]
    )
    return _filter_data_lines(
        joined_df.withColumn("line_no", row_id + col("_shift")), mark_headers
    )


def with_fields(
    lines: DataFrame, missing_values: Sequence[str] = MISSING_VALUES
) -> DataFrame:
    """Add ``fields``, with missing values left empty, and a ``misshapen`` flag for unclosed quotes or extra fields."""
    return reduce(
        _apply_step,
        _field_splitting_steps(_has_separator(lines), tuple(missing_values)),
        lines,
    )


def filter_well_formed(split_df: DataFrame) -> DataFrame:
    """Drop malformed rows from the output of :func:`with_fields`."""
    return split_df.withColumn("misshapen", compute_once(col("misshapen"))).filter(
        "NOT misshapen"
    )


def with_named_fields(split_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Add string columns to the output of :func:`with_fields`. ``headers`` maps column names to header names.

    Fields are resolved against each file's own header, so files may reorder, add or omit columns. Absent or missing
    values are null. Columns that remain strings still need :func:`~barlake.functions.csv_text.field_text`.
    """
    return reduce(
        _apply_step, _field_extraction_steps(tuple(headers.items())), split_df
    )


def _chunk_files(files: DataFrame) -> DataFrame:
    return reduce(_apply_step, _chunking_steps(_has_separator(files)), files)


def _explode_chunk_lines(chunks: DataFrame, mark_headers: bool) -> DataFrame:
    lines = chunks.selectExpr("*", "posexplode(_lines) AS (_place, line_text)")
    return _filter_data_lines(
        lines.withColumn("line_no", expr("bigint(_start) + _place")), mark_headers
    )


@built_once
def _chunking_steps(has_separator: bool) -> Steps:
    lines = col("_lines")
    header_text = col("_top")
    return [
        {"_lines": split_lines(col("csv_text"))},
        {"_top": get(array_remove(lines, ""), 0)},
        {
            "source_date": parse_key_date(col("object_key")),
            "header": parse_header(header_text, _separator(has_separator)),
            "_header_no": coalesce(array_position(lines, header_text), lit(0)),
        },
        {"_start": explode(sequence(lit(1), size(lines), lit(LINES_PER_CHUNK)))},
        {"_lines": F.slice(lines, "_start", LINES_PER_CHUNK)},
    ]


@built_once
def _field_splitting_steps(
    has_separator: bool, missing_values: tuple[str, ...]
) -> Steps:
    return [
        {
            "fields": split_fields(
                col("line_text"), _separator(has_separator), missing_values
            )
        },
        {"fields": fields_if_well_formed(col("fields"))},
        {"misshapen": col("fields").isNull() | (size("fields") > size("header"))},
    ]


@built_once
def _field_extraction_steps(headers: tuple[tuple[str, str], ...]) -> Steps:
    return [
        {
            column: get("fields", array_position("header", name).cast("int") - 1)
            for column, name in headers
        },
        {column: nullif(column, lit("")) for column, _ in headers},
    ]


def _apply_step(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return rows.withColumns(columns)


def _has_separator(rows: DataFrame) -> bool:
    return "separator" in rows.columns


def _separator(has_separator: bool) -> Column:
    return col("separator") if has_separator else lit(",")


def _filter_data_lines(lines: DataFrame, mark_headers: bool) -> DataFrame:
    file_columns = [
        name
        for name in ("object_key", "source_date", "separator", "header")
        if name in lines.columns
    ]
    non_empty_df = lines.filter("line_text != ''")
    if mark_headers:
        return non_empty_df.selectExpr(
            *file_columns,
            "line_no",
            "if(line_no > _header_no, line_text, NULL) AS line_text",
        )
    return non_empty_df.filter("line_no > _header_no").selectExpr(
        *file_columns, "line_no", "line_text"
    )
