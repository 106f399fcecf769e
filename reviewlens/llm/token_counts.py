"""Token counts with a cache keyed by content and tokenizer digests.

A text's count depends on its content and the tokenizer file alone, so counts
are stored under the digests of both.  A run looks its texts up, encodes one
document of each content that is missing, appends those counts to the cache
and joins them to all documents.  A new tokenizer file has another digest and
so never meets counts of an old one.

The list of documents to encode has at most one row for each distinct content,
so thousands of copies cost one encoding and no hot partition.  Up to FEW_MISSES
rows it is sent to the texts, which then stay where they are; a longer list meets
them in a shuffle.  All later steps carry digests only.

Defined results: null text counts as empty (0 bytes, 0 tokens); repeated rows
come back as often as they came; an empty table gives an empty table; other
columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bpe_codec import default_tokenizer, encoder
from reviewlens.llm.corpus import read_table, stored, text_batches, text_bytes, text_of
from reviewlens.sources.tables import path_exists, scratch_root, unique_name

FEW_MISSES = 20_000
CACHE_SCHEMA = "content_sha256 string, tokenizer_sha256 string, n_tokens bigint"


@functools.lru_cache(maxsize=2)
def _counter(name: str, definition: bytes):
    """A function from text bytes and offsets to counts, for the kind of tokenizer file."""
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=definition)
        return lambda data, ends: np.array([len(pieces.encode(t)) for t in _texts(data, ends)], np.int64)
    try:
        return encoder(definition.decode()).counts
    except ValueError:
        import tokenizers

        other = tokenizers.Tokenizer.from_str(definition.decode())
        other.no_truncation()
        other.no_padding()
        return lambda data, ends: np.array(
            [len(other.encode(t, add_special_tokens=False).ids) for t in _texts(data, ends)], np.int64)


def _texts(data: np.ndarray, ends: np.ndarray) -> list[str]:
    return [data[a:b].tobytes().decode() for a, b in zip(ends[:-1], ends[1:])]


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, content_sha256) of every row; `cache` is a shared folder."""
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        content = f.read()
    version, name = hashlib.sha256(content).hexdigest(), os.path.basename(tokenizer)
    definition = spark.sparkContext.broadcast(content)

    text = text_of("text")
    keyed = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("content_sha256"))
    digests = stored(keyed.select("doc_id", "content_sha256", F.octet_length("text").cast("long").alias("n_bytes")),
                     "content_digests")
    wanted = digests.groupBy("content_sha256").agg(F.min("doc_id").alias("first_id"))
    known = _read_cache(spark, cache, version)
    if known is not None:
        wanted = wanted.join(known, "content_sha256", "left_anti")
    wanted = stored(wanted.withColumnRenamed("content_sha256", "wanted_sha256"), "content_to_encode")
    wanted = wanted.hint("broadcast" if wanted.count() <= FEW_MISSES else "shuffle_hash")

    def run(batches):
        count = _counter(name, definition.value)
        for batch in text_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("content_sha256"), pa.array([version] * batch.num_rows, pa.string()),
                 pa.array(count(*text_bytes(batch.column("text"))), pa.int64())],
                names=["content_sha256", "tokenizer_sha256", "n_tokens"])

    missing = keyed.join(wanted, keyed.doc_id.eqNullSafe(wanted.first_id)
                         & (keyed.content_sha256 == wanted.wanted_sha256))
    missing.select("text", "content_sha256").mapInArrow(run, CACHE_SCHEMA).write.mode("append").parquet(cache)
    return digests.join(_read_cache(spark, cache, version), "content_sha256") \
        .select("doc_id", "n_bytes", "n_tokens", "content_sha256")


def _read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame | None:
    """The tokenizer's counts; two runs at once may have appended the same one twice."""
    if not path_exists(spark, cache):
        return None
    return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer_sha256") == version) \
        .groupBy("content_sha256").agg(F.max("n_tokens").alias("n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                          cache: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds a context of `limit` tokens.

    Without a `cache` folder the run starts from an empty one of its own.
    """
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer or default_tokenizer(),
                          cache or f"{scratch_root(spark)}/{unique_name('token_counts')}")
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
