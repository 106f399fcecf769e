"""Exact dedup by merging sorted runs of text digests in a tree.

Each input partition becomes a run: its digests in order, each with the
smallest doc_id and a count.  Rounds merge `fan_in` runs into one and keep the
smallest id of each digest, until one run is left; then the verdicts go back
down the same tree to the rows.  A digest that a third of all rows share is
down to one row per run before the first shuffle, and on the way back every
key meets at most `fan_in` rows, so no task gets a hot group.

Rows merge only if SHA-256 digest, length and a second hash of the text agree,
at every level.  Only digests and ids are shuffled, never texts.

Defined results: texts are equal if they are identical once each stretch of
ASCII white space is one space; a null text equals an empty one.  Rows repeated
under one doc_id count each and share the verdict.  A row without doc_id never
wins over one that has it.  An empty table gives an empty table; other columns
are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.corpus import read_table, stored, text_of, without

FAN_IN = 32
TEXT_KEY = ["digest", "n_bytes", "second_hash"]


def normalized(text: Column) -> Column:
    """Each stretch of ASCII white space as one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def _smallest(runs: DataFrame) -> DataFrame:
    """Merge the rows of each run and text; hash aggregation combines them before the shuffle."""
    return runs.groupBy("run", *TEXT_KEY).agg(F.min("keep_id").alias("keep_id"),
                                              F.sum("group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """For every row the doc_id that stays of its equal texts, and their number."""
    digests = docs.select("doc_id", normalized(text_of("text")).alias("content")) \
        .select("doc_id", F.unhex(F.sha2("content", 256)).alias("digest"),
                F.octet_length("content").alias("n_bytes"), F.xxhash64("content").alias("second_hash"),
                F.spark_partition_id().alias("run")) \
        .sortWithinPartitions("digest", "doc_id")
    rows = stored(digests, "digest_runs")
    last = rows.agg(F.max("run")).first()[0] or 0

    levels = [stored(_smallest(rows.select("run", *TEXT_KEY, F.col("doc_id").alias("keep_id"),
                                           F.lit(1).cast("long").alias("group_size"))), "merged_runs")]
    while last > 0:
        last //= fan_in
        levels.append(stored(_smallest(levels[-1].withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))),
                             "merged_runs"))

    verdict = levels.pop()
    while levels:
        below = levels.pop().select("run", *TEXT_KEY, F.floor(F.col("run") / fan_in).cast("int").alias("parent"))
        verdict = below.join(verdict.withColumnRenamed("run", "parent"), ["parent", *TEXT_KEY]).drop("parent")
    return rows.join(verdict, ["run", *TEXT_KEY]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without later copies; columns as they came."""
    return without(docs, exact_duplicates(docs).where(~F.col("kept")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each document's text stays, for all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
