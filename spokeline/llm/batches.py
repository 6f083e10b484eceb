"""Run a function over the texts of a table, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, types as T

# Bytes of text handled at once; one longer text is handled on its own.
PIECE_BYTES = 6 << 20


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of ``batch`` with about ``limit`` bytes of text each, and their texts as UTF-8; null becomes empty."""
    column = batch.column(batch.schema.get_field_index(text))
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        part = column.slice(start, stop - start).cast(pa.large_binary())
        yield batch.slice(start, stop - start), [x or b"" for x in part.to_pylist()]
        start = stop


def with_text_columns(df: DataFrame, text: str, fields: Sequence[T.StructField],
                      make: Callable[[pa.RecordBatch, list[bytes]], Sequence],
                      keep: Sequence[str] | None = None, reads: Sequence[str] = (),
                      piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``df`` with the columns ``fields`` that ``make`` derives from the texts.

    ``make`` gets a piece of the table and its texts and returns one array or
    list per field.  ``keep`` names the columns to carry along (default: all),
    ``reads`` those that ``make`` needs besides.
    A column of the input with the name of a new one is replaced, as by
    ``withColumn``.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([df.schema[c] for c in kept] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            for part, texts in pieces(batch, text, piece_bytes):
                made = [pa.array(x, t) for x, t in zip(make(part, texts), types, strict=True)]
                old = [part.column(part.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays(old + made, names=kept + [f.name for f in fields])

    return df.select(*dict.fromkeys([*kept, *reads, text])).mapInArrow(run, schema)
