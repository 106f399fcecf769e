"""Mixes sources to target weights by systematic sampling.

Every source gets a target of words: its share of the mix by weight, but no
more than `max_copies` times what it holds.  What a source cannot take is shared
among the others by weight, until no target is above its limit.  A document is
then expected target / size times in the mix.  Within a source these
expectations are summed up document by document, from one random offset, and a
document is taken once for each whole number that the running sum passes.  So
every document comes either the whole number of times below its expectation or
once more.  Documents stand in order of size, which spreads the takes evenly over
sizes: the words taken miss the target by little more than one document.

All documents of a source have the same expectation, so the running sum is their
number in the order times that value.  Numbers come from ranges of the order:
rows are numbered inside a range, and only the ranges' counts are added up.  A
source with most of the rows is spread over many ranges.

Defined results: a null text has no words; documents without words are taken by
the same rule and add nothing; a null source is a source of its own; sources
without a weight, or with one of 0 or less, are not taken from; repeated rows are
separate documents; an empty table gives an empty table; a run with the same
seed takes the same documents; other columns pass through, and those called like
a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.corpus import read_table, sized, stored, text_of

MAX_COPIES = 2
SHARE = 1.5
STEP = 1 << 24  # expectations are whole multiples of 1 / STEP, so running sums are exact
RANGE_ROWS = 33  # monotonically_increasing_id counts the rows of a partition in its low 33 bits
MIX_COLUMNS = ["size", "source_size", "target", "copies", "taken"]


def word_count(text: Column) -> Column:
    """Number of stretches without ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add `_number`, counting the rows of each group from 1 in the given order."""
    by_range = (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                .withColumn("_row", F.monotonically_increasing_id()))
    # Ranges are drawn from a sample, so they are stored before anything is counted.
    placed = stored(by_range, "numbered_rows").withColumn("_range", F.shiftright("_row", RANGE_ROWS))
    counts = placed.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_at")) \
        .agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_group").orderBy("_at")) - F.col("_n")
    starts = stored(counts.select("_group", "_at", (before - F.col("_first") + 1).alias("_shift")), "range_starts")
    return placed.join(sized(starts), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at"))) \
        .select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("_number"))


def targets(sizes: DataFrame, words: float, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add `target` to (source, source_size, weight): shares of `words` by weight within each source's limit.

    The level is the number of words for a weight of 1.  Sources that it fills
    leave the sharing, which raises the level for the rest, until it stays.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    limit = F.when(weight > 0, F.col("source_size") * float(max_copies)).otherwise(0.0)
    level, full = 0.0, None
    while True:
        is_full = limit <= weight * F.lit(level)
        state = sizes.agg(F.sum(F.when(is_full, limit)).alias("held"), F.sum(F.when(~is_full, weight)).alias("open"),
                          F.count(F.when(is_full, 1)).alias("full")).first()
        if not state.open or state.full == full:
            return sizes.withColumn("target", F.least(limit, weight * F.lit(level)) if state.open else limit)
        full, level = state.full, max(level, (words - (state.held or 0.0)) / state.open)


def mixed(docs: DataFrame, weights: DataFrame, size: Column | None = None, share: float = SHARE,
          max_copies: int = MAX_COPIES, seed: int = 11) -> DataFrame:
    """Every document with the number of copies that the mix takes of it.

    `weights` has one row (source, weight) for each source; the mix holds
    `share` times the words of all documents.  `size` gives a document's words
    where they are not to be counted in `text`.  Adds size and source_size in
    words, the source's target, copies, and taken, the words of all copies.
    """
    size = word_count(text_of("text")) if size is None else size
    rest = [c for c in docs.columns if c not in MIX_COLUMNS]
    rows = numbered(docs.select(*rest, size.alias("size")), "source", ["size", "doc_id"])
    held = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.select(F.col("source").alias("_source"), "weight")
    sizes = stored(held.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"), "source_sizes")
    words = float(sizes.agg(F.sum("source_size")).first()[0] or 0) * share
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(STEP))
    expected = F.coalesce(F.round(F.try_divide(F.col("target"), F.col("source_size")) * STEP), F.lit(0)).cast("long")
    plan = stored(targets(sizes, words, max_copies).select(
        F.col("source").alias("_source"), "source_size", "target", expected.alias("_expected"), offset.alias("_offset")), "source_targets")
    passed = F.expr(f"(_offset + _number * _expected) div {STEP} - (_offset + (_number - 1) * _expected) div {STEP}")
    return rows.join(sized(plan), F.col("source").eqNullSafe(F.col("_source"))).withColumn("copies", passed) \
        .select(*rest, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def written_out(mix: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it was taken, with the number of the copy."""
    return mix.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """(source, weight): the sources by code point, null last, weigh as the cycle says, over and over."""
    sources = docs.select("source").distinct().select("source", F.col("source").isNull().alias("last"), F.lit(0).alias("all"))
    number = numbered(sources, "all", ["last", "source"])
    return number.select("source", F.get(F.array(*map(F.lit, cycle)), ((F.col("_number") - 1) % len(cycle)).cast("int")).alias("weight"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times all words takes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(text_of("text")).alias("size"))
    return mixed(docs, cycled_weights(docs), F.col("size")).select("doc_id", "size", "source_size", "target", "taken", "copies")
