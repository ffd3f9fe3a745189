"""Read input tables and create small DataFrames from job parameters."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.sources.storage import join_path, literal_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(literal_glob(join_path(data_dir, f"{name}.parquet")))


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame with the given schema and rows; empty by default.

    Passing Arrow data embeds the rows in the query plan. A Python list would go through Python
    workers on every evaluation.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
