"""Run NumPy code over texts in chunks of bounded size.

Spark's Arrow batches hold tens of megabytes of text, and per-word or per-character arrays are many times larger.
Each batch is therefore processed in chunks that fit in the CPU cache. A text is never split across chunks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tagtide.llm.arrays import slice_by_budget

BatchTransform = Callable[[pa.RecordBatch], dict]

_CHUNK_BYTES = 1 << 19
_ROW_BYTES = 128
_COMBINER_BATCH_ROWS = 1 << 19


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, columns: Sequence[str] = ("text",)
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``columns``, the first of which holds text. Only these leave the JVM."""

    def process_chunks(*arrays: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(arrays[0])
        return pa.concat_arrays(
            [func(*(array[chunk] for array in arrays)) for chunk in chunks]
        )

    return arrow_udf(process_chunks, return_type)(
        col(columns[0]).cast("string"), *columns[1:]
    )


def map_texts(
    df: DataFrame,
    func: BatchTransform,
    schema: str,
    combiner: BatchTransform | None = None,
) -> DataFrame:
    """Map ``func`` over chunks of ``df``, which must have a ``text`` column. ``func`` returns arrays by column name.

    An optional map-side ``combiner`` processes the output about half a million rows at a time, ahead of a shuffle.
    """

    def process_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_text_chunks(batch["text"])
        )
        results = (pa.record_batch(func(chunk)) for chunk in chunks)
        return (
            (pa.record_batch(combiner(batch)) for batch in _coalesce_batches(results))
            if combiner
            else results
        )

    return df.mapInArrow(process_chunks, schema)


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of at most 512 KiB each. A larger text gets its own slice."""
    return slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, _CHUNK_BYTES
    )


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.record_batch(fields).to_struct_array()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _COMBINER_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)
