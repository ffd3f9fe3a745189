"""Round-trip tables through CSV or Parquet, choosing the format by the key's extension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barlake.errors import UnknownFormatError
from barlake.functions.numbers import nan_to_null
from barlake.schemas import FORMATS
from barlake.sources.storage import literal_glob

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each file must be small enough for a single task to read.
_CSV_ROWS_PER_FILE = 1_000_000


def infer_format(key: str) -> str:
    """Infer the file format from the key's last extension (case-sensitive)."""
    for file_format in FORMATS:
        if key.endswith(f".{file_format}"):
            return file_format
    raise UnknownFormatError(f"{key!r} ends in neither .csv nor .parquet")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a folder of CSV files, each with a header. Nulls, NaNs and empty strings become empty fields."""
    double_cols = {
        name: nan_to_null(col(quote_identifier(name)))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    writer = df.withColumns(double_cols).write.options(
        **_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    )
    # With a single column, an unquoted empty field would produce a blank line, which readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    writer.csv(path, mode=mode, emptyValue=empty_value, nullValue=empty_value)


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV in the dialect of :func:`write_csv`. Without a schema, all columns are strings.

    The read fails if a header does not match the schema or a value cannot be parsed as its column's type.
    """
    mode = "PERMISSIVE" if schema is None else "FAILFAST"
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, enforceSchema=False, mode=mode
    )
    return reader.csv(list(map(literal_glob, paths)), schema)


def write_by_extension(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write in the format given by the path's extension. An unknown extension raises before anything is written."""
    if infer_format(path) == "csv":
        write_csv(df, path, mode)
    else:
        df.write.parquet(path, mode=mode)


def read_by_extension(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by :func:`write_by_extension`."""
    return read_paths(spark, [path], schema)


def read_paths(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read multiple tables with the same format and schema in a single scan."""
    if infer_format(paths[0]) == "csv":
        return read_csv(spark, paths, schema)
    return spark.read.schema(schema).parquet(*map(literal_glob, paths))


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"
