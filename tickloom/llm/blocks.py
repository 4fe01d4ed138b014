"""Apply vectorized functions to a text column in blocks of about one megabyte."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickloom.llm.columns import with_struct_fields

BLOCK_BYTES = 1 << 20

Fields = Mapping[str, Sequence | np.ndarray | pa.Array]


def map_blocks(
    df: DataFrame, values: Column, func: Callable[[pa.Array], Fields], schema: str
) -> DataFrame:
    """Apply ``func`` to each block of the string or binary column ``values`` and add the columns in ``schema``.

    Requires no shuffle, and only ``values`` is serialized to the Python workers.
    """
    spark_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    @F.arrow_udf(spark_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in split_blocks(batch):
                result = func(block)
                yield pa.StructArray.from_arrays(
                    [pa.array(result[f.name], f.type) for f in fields], fields=fields
                )

    return with_struct_fields(df, process_batches(values))


def split_blocks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``BLOCK_BYTES``. An oversized value gets its own slice."""
    _, offsets = flatten_bytes(values)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1,
        )
        yield values[start:end]
        start = end


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the ``len(values) + 1`` offsets delimiting the values."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``, which must span 0 to ``len(values)``. Empty ranges sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums
