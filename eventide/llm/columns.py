"""Run a function over the texts of a table in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text handed to the function at once; a longer text comes alone.
BATCH_BYTES = 1 << 20


def text_slices(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most `most` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for row, size in enumerate(sizes):
        if total + size > most and row > start:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if len(sizes) > start:
        yield batch.slice(start)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], tuple[np.ndarray | None, dict[str, list | np.ndarray]]],
    schema: dict[str, str],
    keep: tuple[str, ...] = ("doc_id",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run a function over slices of `rows`, whose column `text` bounds the slices.

    The function returns new columns, and for each of their values the number of
    the row it comes from (None: one value per row).  The result holds the `keep`
    columns of these rows and the new columns.
    """
    added = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in schema.items()))
    out = StructType([*[rows.schema[k] for k in keep], *added.fields])
    place, kept = rows.columns.index("text"), [rows.columns.index(k) for k in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(added)
        for batch in batches:
            for part in text_slices(batch, place, batch_bytes):
                owner, made = function(part)
                columns = [part.column(k) if owner is None else part.column(k).take(pa.array(owner)) for k in kept]
                columns += [pa.array(made[f.name], type=f.type) for f in types]
                yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return rows.mapInArrow(run, out)


def per_text(
    docs: DataFrame,
    function: Callable[[pa.Array], dict[str, list | np.ndarray]],
    schema: dict[str, str],
    text_column: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """The `keep` columns of every row with the columns that `function` derives from its text.

    `function` gets an Arrow array of texts (nulls included) and returns one value
    per text for each column of `schema`.  Only the named columns leave the scan,
    so extra columns of the table, whatever their names, don't matter.
    """
    kept = [F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(keep)]
    rows = docs.select(*kept, F.col(f"`{text_column}`").cast("string").alias("text"))
    names = tuple(f"kept_{i}" for i in range(len(keep)))
    made = map_texts(rows, lambda batch: (None, function(batch.column(len(keep)))), schema, names, batch_bytes)
    return made.withColumnsRenamed(dict(zip(names, keep)))
