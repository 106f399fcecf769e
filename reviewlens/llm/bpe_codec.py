"""Texts to token ids and back with a byte-level BPE tokenizer file.

Each task works on batches of whole texts with `ByteBPE`, which merges all
distinct words of a batch in numpy rounds.  There is no shuffle, and memory
depends on the batch size alone, so any partition can be redone anywhere.

Defined results: a null text counts as empty and gives an empty id list; an
empty table gives an empty table; repeated rows are each encoded; other columns
of the input pass through `encode` unchanged, apart from one named like the
output column, which is replaced.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.byte_bpe import ByteBPE
from reviewlens.llm.corpus import read_table, text_batches, text_bytes

TOKENIZER = "byte_bpe_50k.json"


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> ByteBPE:
    """One encoder for each tokenizer and Python process."""
    return ByteBPE(definition)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _shared_encoder(spark: SparkSession, tokenizer: str):
    """The encoder, made once on the driver: a few MB of arrays whatever the corpus.

    Reading the tokenizer file takes many times that, which every Python worker would hold.
    """
    with open(tokenizer, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(encoder(f.read()))


def encode(docs: DataFrame, tokenizer: str, ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each text, as an array of int."""
    shared = _shared_encoder(docs.sparkSession, tokenizer)
    docs = docs.drop(ids_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(ids_col, T.ArrayType(T.IntegerType()))])

    def run(batches):
        bpe = shared.value
        for batch in text_batches(batches):
            ids, offsets = bpe.encode(*text_bytes(batch.column("text").fill_null("")))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))],
                names=[*batch.schema.names, ids_col])

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer: str, ids_col: str = "token_ids",
           text_col: str = "decoded") -> DataFrame:
    """Replace the ids of each row by the text they stand for; special tokens keep their strings."""
    shared = _shared_encoder(encoded.sparkSession, tokenizer)
    work = encoded.drop(text_col).withColumnRenamed(ids_col, text_col) \
        .withColumn(text_col, F.coalesce(F.col(text_col), F.array().cast("array<int>")))
    schema = T.StructType([T.StructField(text_col, T.StringType()) if f.name == text_col else f
                           for f in work.schema.fields])

    def run(batches):
        bpe = shared.value
        for batch in batches:
            for part in _by_tokens(batch, text_col):
                lists = part.column(text_col)
                offsets = lists.offsets.to_numpy().astype(np.int64)
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                data, ends = bpe.decode(ids, offsets - offsets[0])
                texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
                yield _replaced(part, text_col, pa.array(texts, pa.string()))

    return work.mapInArrow(run, schema)


def _by_tokens(batch: pa.RecordBatch, column: str, at_once: int = 1_000_000):
    ends = batch.column(column).offsets.to_numpy()[1:]
    begin = 0
    while begin < batch.num_rows:
        base = ends[begin - 1] if begin else batch.column(column).offsets[0].as_py()
        end = max(begin + 1, int(ends.searchsorted(base + at_once, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def _replaced(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    columns = [values if n == name else c for n, c in zip(batch.schema.names, batch.columns)]
    return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and text."""
    path = tokenizer or default_tokenizer()
    ids = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), path) \
        .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), "token_ids")
    return decode(ids, path).withColumn("decoded", F.sha2("decoded", 256)) \
        .withColumnRenamed("decoded", "decoded_sha256")
