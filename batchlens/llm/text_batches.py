"""Running Python over the texts of a table, in Arrow batches whose size in bytes is bounded."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Text handled at a time by a Python worker; a longer single text is handled on its own.
SLICE_BYTES = 2 << 20

TextFunction = Callable[[list[str]], list[pa.Array]]


def slices(batch: pa.RecordBatch, column: int | str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose texts come to about ``max_bytes``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Give freed memory back to the system: a Python worker stays, beside the JVM's later stages."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def map_texts(
    docs: DataFrame, text_column: str, keep: list[str], setup: Callable[[], TextFunction], fields: str
) -> DataFrame:
    """The ``keep`` columns of every row, plus the columns a Python function makes from its text.

    ``setup`` runs once per task and returns a function from a list of texts (NULL read as
    empty) to one Arrow array for each of ``fields`` (a DDL string). A kept column may be
    the text itself, which is then sent to Python only once.
    """
    kept = docs.select(*keep).schema.fields
    schema = StructType(kept + StructType.fromDDL(fields).fields)
    texts_at = keep.index(text_column) if text_column in keep else len(keep)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = setup()
        for batch in batches:
            for part in slices(batch, texts_at):
                made = handle(pc.fill_null(part.column(texts_at), "").to_pylist())
                yield pa.RecordBatch.from_arrays(part.columns[: len(keep)] + made, names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from convert(batches)
        release_memory()

    sent = docs.select(*keep) if text_column in keep else docs.select(*keep, docs[text_column].alias("__text"))
    return sent.mapInArrow(run, schema)
