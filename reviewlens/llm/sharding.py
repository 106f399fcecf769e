"""Even contiguous shards: the smallest capacity that k shards can hold to.

Equal texts form a group that never splits.  Groups stand in the order of their
digests, and a shard is a stretch of that order.  For a capacity, filling the
shards greedily from the left tells whether k of them suffice; the smallest
capacity that does is found by search, many candidates at a time, since each
greedy step is one small aggregate over the groups' running totals.

The cuts are digests, so every document finds its shard by comparing its own
digest with k - 1 constants: no join, and a group with a third of all rows
is as cheap as any other.  Slots number the rows of a shard through cells of
bounded size, counted first and numbered in parallel.

Defined results: shards are empty only if there are fewer different texts than
shards, or the smallest capacity leaves no other cuts; a null text counts as an empty one; repeated rows each get a
slot; an empty table gives an empty table; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.corpus import read_table, stored, text_of

PROBES = 48
ROWS_PER_CELL = 100_000


def _running_totals(groups: DataFrame) -> DataFrame:
    """(digest, bytes, before, end): the summed sizes before and with each group, in digest order.

    The first four hex digits of the digest make 65,536 even cells; only their
    totals are added up in one place.
    """
    cells = groups.withColumn("cell", F.substring("digest", 1, 4))
    before = cells.groupBy("cell").agg(F.sum("bytes").alias("total")) \
        .withColumn("before", F.sum("total").over(Window.orderBy("cell")) - F.col("total")).drop("total")
    return cells.withColumn("inside", F.sum("bytes").over(Window.partitionBy("cell").orderBy("digest"))) \
        .join(before, "cell").withColumn("end", F.col("before") + F.col("inside")) \
        .select("digest", "bytes", (F.col("end") - F.col("bytes")).alias("before"), "end")


class _Ends:
    """Looks up running totals; the stored table is in order, so a lookup reads few row groups."""

    def __init__(self, totals: DataFrame, largest: int):
        self.totals, self.largest = totals, largest

    def floor(self, marks: list[int]) -> list[int]:
        """For each mark the last total that does not pass it, 0 if there is none."""
        near = self.totals.where(F.col("end").between(min(marks) - self.largest, max(marks))).select("end")

        def run(batches):
            for batch in batches:
                ends = np.sort(batch.column("end").to_numpy())
                at = np.searchsorted(ends, marks, "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(at >= 0)), pa.array(ends[at[at >= 0]])],
                                                 names=["mark", "end"])

        found = near.mapInArrow(run, "mark bigint, end bigint").groupBy("mark").agg(F.max("end").alias("end")).collect()
        last = {r.mark: r.end for r in found}
        return [last.get(i, 0) for i in range(len(marks))]

    def ceiling(self, marks: list[int]) -> list[int]:
        """For each mark the first total that reaches it, 0 for a mark of 0 or less; no mark is above the last total."""
        below = self.floor([m - 1 for m in marks])
        near = self.totals.where(F.col("before").isin(below)).select("before", "end").collect()
        following = {r.before: r.end for r in near}
        return [following[b] if m > 0 else 0 for m, b in zip(marks, below)]


def _capacity(ends: _Ends, total: int, shards: int) -> int:
    """The smallest capacity with which `shards` greedy shards hold everything."""
    low = max(-(-total // shards), ends.largest)
    high = -(-total // shards) + ends.largest
    while low < high:
        step = max(1, -(-(high - low) // (PROBES + 1)))
        tried = [c for c in range(low, high, step)]
        filled = [0] * len(tried)
        for _ in range(shards):
            filled = ends.floor([f + c for f, c in zip(filled, tried)])
        enough = [c for c, f in zip(tried, filled) if f == total]
        high = min([high, *enough])
        low = max([low, *(c + 1 for c, f in zip(tried, filled) if f < total)])
    return high


def _cuts(ends: _Ends, total: int, shards: int, capacity: int) -> list[int]:
    """Totals at which shards end: within the capacity, and as near to equal shares as it allows."""
    earliest = [total]  # from the right: a cut before this leaves more than the rest can hold
    for _ in range(shards - 1):
        earliest += ends.ceiling([earliest[-1] - capacity])
    cuts, base = [], 0
    for left in range(shards, 1, -1):
        share = base + -(-(total - base) // left)
        base = ends.floor([min(base + capacity, max(share, earliest[left - 1]))])[0]
        cuts.append(base)
    least = min(end - begin for begin, end in zip([0, *cuts], [*cuts, total]))
    if 2 * least < total // shards:
        # A group above an even share has left some shards short.
        return _fullest(ends, total, shards, capacity, earliest, least) or cuts
    return cuts


def _fullest(ends: _Ends, total: int, shards: int, capacity: int, earliest: list[int], least: int) -> list[int] | None:
    """Cuts within the capacity whose smallest shard is as large as possible, to about 1 / PROBES**2 of a share;
    None if no shard can be larger than `least`."""
    low, high, found = least + 1, total // shards, None
    for _ in range(2):
        if low > high:
            break
        tried = sorted({low + (high - low) * i // PROBES for i in range(PROBES + 1)})
        latest = [[total] * len(tried)]  # from the right: a cut after this leaves too little for the rest
        for _ in range(shards - 1):
            latest.append(ends.floor([max(end - size, 0) for end, size in zip(latest[-1], tried)]))
        base, able, cuts = [0] * len(tried), [True] * len(tried), []
        for left in range(shards - 1, 0, -1):
            first = ends.ceiling([min(max(b + size, earliest[left]), total) for b, size in zip(base, tried)])
            able = [a and f <= min(b + capacity, end) for a, f, b, end in zip(able, first, base, latest[left])]
            base = first
            cuts.append(base)
        good = [i for i, a in enumerate(able) if a]
        if not good:
            high = tried[0] - 1 if found else tried[min(1, len(tried) - 1)] - 1
            continue
        best = good[-1]
        found = [c[best] for c in cuts]
        low, high = tried[best] + 1, tried[min(best + 1, len(tried) - 1)] - 1
    return found


def even_shards(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row; copies of a text share a shard."""
    text = text_of("text")
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text, 256).alias("digest")),
                  "sized_documents")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    totals = stored(_running_totals(groups).sortWithinPartitions("end"), "group_totals")
    total, largest, n_rows = totals.agg(F.max("end"), F.max("bytes")).first() + tuple(rows.agg(F.count("*")).first())
    shard = F.lit(0)
    if total:
        ends = _Ends(totals, largest)
        cuts = _cuts(ends, total, shards, _capacity(ends, total, shards))
        last = {r.end: r.digest for r in totals.where(F.col("end").isin(cuts)).collect()}
        for cut in cuts:
            # A shard that ends before the first group is empty.
            shard = shard + ((F.col("digest") > last[cut]).cast("int") if cut else 1)
    return _with_slots(rows.withColumn("shard", shard), -(-n_rows // ROWS_PER_CELL))


def _with_slots(rows: DataFrame, cells: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps."""
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(max(16, cells))))
    before = rows.groupBy("shard", "cell").agg(F.count("*").alias("n")) \
        .withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")).drop("n")
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id"))
    return rows.withColumn("inside", inside).join(before, ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return even_shards(read_table(spark, data_dir, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
