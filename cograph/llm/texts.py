"""Small helpers the text operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def utf8_texts(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """A string column as UTF-8 bytes objects, null kept as None."""
    return batch.column(column).cast(pa.large_binary()).to_pylist()


def slices(texts: list[bytes | None], limit: int):
    """(first, last) index ranges of about ``limit`` bytes of text each, at least one text.

    An Arrow batch is bounded in rows, not bytes; working through it in slices
    keeps memory flat when many of its texts are long.
    """
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or b"")
        if held >= limit:
            yield first, i + 1
            first, held = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def whole_groups(batches, column: str):
    """Tables in which no group is cut off, from batches sorted by the column that names the group."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        group = rows[column].to_numpy()
        last = int((group != group[-1]).sum())  # the last group may go on in the next batch
        if last:
            yield rows.slice(0, last)
        held = rows.slice(last)
    if held:
        yield held
