"""Reading document tables and walking their rows inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's values as UTF-8 bytes; NULL becomes empty."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    return [value or "" for value in batch.column(column).to_pylist()]


#: Bytes in a slice of several rows; a longer text is a slice of its own.
SLICE_BYTES = 1 << 25


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows and ``SLICE_BYTES`` bytes, which bounds what a task holds as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            waiting = [batch.slice(start, rows)]
            while waiting:
                part = waiting.pop()
                if part.num_rows > 1 and part.nbytes > SLICE_BYTES:
                    half = part.num_rows // 2
                    waiting += [part.slice(half), part.slice(0, half)]
                else:
                    yield part
