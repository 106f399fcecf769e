"""What the corpus jobs share: reading a table, stored intermediate tables, text batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import scratch_root, unique_name

TEXT_BYTES_AT_ONCE = 250_000
BROADCAST_ROWS = 300_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df below `spark.checkpoint.dir` and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs no more than the tasks it was running.
    """
    path = f"{scratch_root(df.sparkSession)}/{unique_name(name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                 at_once: int = TEXT_BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `at_once` bytes of text.

    A text is never cut: one longer than that comes alone.  Numpy work on a
    batch then needs the same memory whatever the row count.
    """
    for batch in batches:
        ends = _offsets(batch.column(column))[1:]
        begin = 0
        while begin < batch.num_rows:
            base = int(ends[begin - 1]) if begin else int(_offsets(batch.column(column))[0])
            end = max(begin + 1, int(ends.searchsorted(base + at_once, "right")))
            yield batch.slice(begin, end - begin)
            begin = end
    # Workers live on between tasks; what they keep is missing elsewhere on the machine.
    pa.default_memory_pool().release_unused()


def _offsets(texts: pa.Array):
    import numpy as np

    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1]


def text_bytes(texts: pa.Array):
    """A string array without nulls as its UTF-8 bytes and the offsets of its texts."""
    import numpy as np

    offsets = _offsets(texts).astype(np.int64)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in `gone`; columns as they came.

    A short list of ids is sent to all tasks, so the texts stay where they are;
    a list over BROADCAST_ROWS rows meets them in a shuffle instead.
    """
    gone = stored(gone.select("doc_id").where("doc_id IS NOT NULL").distinct(), "dropped_ids")
    return docs.join(sized(gone), "doc_id", "left_anti").select(*docs.columns)


def sized(lookup: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it is small, else for the build side of a shuffle join."""
    small = (lookup.count() if rows is None else rows) <= BROADCAST_ROWS
    return lookup.hint("broadcast" if small else "shuffle_hash")
