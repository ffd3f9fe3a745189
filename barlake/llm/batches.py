"""Helpers for running NumPy code over a text column in small slices of each Arrow batch."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barlake.llm.arrays import sizes_to_offsets, slice_by_size

# Intermediate arrays use about 50 bytes per character. A longer text gets its own slice and is never split.
SLICE_BYTES = 1 << 18


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("string"), lit("")).cast("binary")


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row range and values of each slice of a column produced by :func:`encode_utf8`."""
    for row_slice in slice_by_size(
        pc.binary_length(texts).to_numpy() + 64, SLICE_BYTES
    ):
        yield row_slice, texts[row_slice].to_pylist()


def apply_text_udf(
    func: Callable[..., Sequence],
    schema: str,
    text: Column | str,
    *extra_columns: Column,
    pinned: bool = False
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns a struct of ``schema`` for each text.

    ``func`` receives a list of UTF-8 texts and the matching rows of ``extra_columns`` as Arrow arrays. It returns one
    NumPy or Arrow array per field. Multiple such columns in one ``select`` share a Python worker.

    A downstream filter on the result makes Spark evaluate the UDF again in a second worker. Set ``pinned`` to
    prevent this by marking the UDF as nondeterministic.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for row_slice, texts in iter_text_slices(columns[0]):
            fields = func(texts, *[column[row_slice] for column in columns[1:]])
            arrays = [
                pa.array(values).cast(field.type)
                for values, field in zip(fields, arrow_type, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    udf = arrow_udf(process_batch, struct_type)
    return (udf.asNondeterministic() if pinned else udf)(
        encode_utf8(text), *extra_columns
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    sizes = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return pc.list_flatten(list_array).to_numpy(), sizes_to_offsets(sizes)
