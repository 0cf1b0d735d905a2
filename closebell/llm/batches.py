"""Apply NumPy functions to text columns in chunks of bounded size.

The operators need many bytes of working memory per byte of text, and both the JVM and the Python
worker retain the memory allocated for their largest Arrow batch. Batches are therefore kept small
and split further by byte size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebell.llm.arrays import lengths_to_offsets, run_start_mask

CHUNK_BYTES = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 8 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last element, is below ``limit``."""
    slice_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(sizes)])
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def texts_to_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def find_text_column_index(df: DataFrame) -> int:
    """Return the index of the ``text`` column, falling back to the first case-insensitive match."""
    column_names = (
        df.columns if "text" in df.columns else [name.lower() for name in df.columns]
    )
    if "text" not in column_names:
        raise ValueError(f"There is no text among the columns {df.columns}")
    return column_names.index("text")


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_texts(
    df: DataFrame,
    schema: str,
    func: Callable[..., Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the columns of each chunk and return only the columns it produces.

    The first column must hold the texts. They are never split, and nulls become empty strings.
    """
    output_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, 0, chunk_bytes):
            texts, *other_columns = chunk.columns
            yield pa.record_batch(
                list(func(texts.fill_null(""), *other_columns)), schema=output_schema
            )

    return _limit_arrow_batch_size(df).mapInArrow(process_batches, schema)


def with_text_columns(
    df: DataFrame,
    schema: str,
    func: Callable[[pa.Array], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``text`` and append its output columns, without a shuffle.

    Texts are never split, and nulls are passed as empty strings. Existing columns with the same
    name as an output column are replaced.
    """
    added_schema = ddl_to_arrow_schema(schema)
    df = df.drop(*added_schema.names)
    text_index = find_text_column_index(df)
    # Use positional names, since Python tasks cannot handle dotted or duplicate column names.
    renamed_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    output_schema = StructType([*renamed_df.schema, *StructType.fromDDL(schema)])
    output_names = output_schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, text_index, chunk_bytes):
            added_batch = pa.record_batch(
                list(func(chunk[text_index].fill_null(""))), schema=added_schema
            )
            yield pa.record_batch(
                [*chunk.columns, *added_batch.columns], names=output_names
            )

    return (
        _limit_arrow_batch_size(renamed_df)
        .mapInArrow(process_batches, output_schema)
        .toDF(*df.columns, *added_schema.names)
    )


def _limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size limit unless already set. Results are unaffected.

    Spark reads this config at execution time, so it cannot be restored here.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, _MAX_BATCH_BYTES)
    return df


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], text_index: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[text_index]), chunk_bytes):
            yield batch[row_slice]
    # Python workers are reused across tasks, so release unused memory for other stages.
    pa.default_memory_pool().release_unused()
