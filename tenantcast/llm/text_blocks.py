"""Running numpy code over whole text columns in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

# Text handed to one call, in bytes. A longer single text is one block.
BLOCK_BYTES = 1 << 20

_INPUT = "text_block_input"


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets where each begins and ends. Nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def split_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``limit`` bytes together."""
    ends = text_bytes(column)[1]
    start = 0
    while start < len(column):
        stop = max(int(np.searchsorted(ends, ends[start] + limit, "right")) - 1, start + 1)
        yield start, min(stop, len(column))
        start = stop


def map_texts(df: DataFrame, text: str, keep: Sequence[str], results: str,
              setup: Callable[[], Callable[..., Sequence]], also: Sequence[str] = (),
              block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``keep`` columns of every row beside ``results`` computed from its text.

    ``results`` is a DDL list of the new columns. ``setup`` runs once in each
    task and returns a function from a column of texts, followed by the columns
    in ``also``, to the new columns.
    Other columns are left out, so none can clash with a result.
    """
    source = df.select(*[F.col(f"`{c}`") for c in keep], *[F.col(f"`{c}`").alias(f"{_INPUT}_{c}") for c in also],
                       F.col(f"`{text}`").cast("string").alias(_INPUT))
    schema = df.select(*[F.col(f"`{c}`") for c in keep]).schema
    for field in df.sparkSession.createDataFrame([], results).schema:
        schema = schema.add(field)

    def run(batches):
        compute = setup()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start, stop in split_blocks(texts, block_bytes):
                rest = [batch.column(i).slice(start, stop - start) for i in range(batch.num_columns - 1)]
                new = compute(texts.slice(start, stop - start), *rest[len(keep):])
                new = [x if isinstance(x, pa.Array) else pa.array(x) for x in new]
                yield pa.RecordBatch.from_arrays(rest[:len(keep)] + new, names=schema.names)

    return source.mapInArrow(run, schema)
