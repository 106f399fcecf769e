"""Near duplicates by order MinHash, with candidates verified by banded alignment.

A text is the sequence of its shingles of five words, case and punctuation
ignored; repeats of a shingle are told apart by their number.  Each of TABLES
hash functions picks the LENGTH smallest shingles and keeps them in text order,
so texts share a key if they agree on shingles and on their order.  Texts that
share a key are candidates.  Texts of up to SHORT shingles have further keys,
with which any two of them that are similar enough share one.  Two texts are linked if an alignment of their
shingles, within the band that the threshold allows, matches at least
`similarity` of all their shingles; the classes are the connected texts.

Exact copies are merged first.  Within a key every text is first compared with
the shortest one: if two similar texts have nothing in common that it lacks, both are
similar to it, too.  This settles thousands of near copies, or of short texts around
one passage, with a few comparisons each.  Among the texts whose keys are not settled
by that, all similar ones are found through their rarest shingles, so what the leader
of a key is like never decides whether a pair is seen, and texts that only have a
passage in common are not compared with each other.  Texts move only if they are
candidates.

Defined results: texts under five words are near duplicates only if all their
words agree; texts without words (null, empty, signs only) form one class;
repeated rows under one doc_id share a class; rows without doc_id stay outside
all classes with a null class; an empty table gives an empty table; other
columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.corpus import read_table, sized, stored, text_batches, text_bytes, text_of, without
from reviewlens.llm.exact_dedup import exact_duplicates
from reviewlens.llm.word_hashes import mixed, word_hashes
from reviewlens.operators.graph import connected_components

WORDS = 5
SIMILARITY = 0.8
TABLES = 24
LENGTH = 7
SPREAD = 8
SHORT = 14
PARTNERS = 1000
ROUNDING = 1e-9


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the numbered shingles of all texts in text order, and the offsets of the texts in them."""
    words, ends, _ = word_hashes(data, offsets)
    counts = np.diff(ends)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - np.repeat(ends[:-1], counts)
    left = np.repeat(counts, counts) - place
    found = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        word = np.concatenate((words[k:], np.zeros(min(k, len(words)), np.uint64)))
        found = mixed(found * np.uint64(3) + np.where(left > k, word, np.uint64(k)))
    whole = (left >= WORDS) | (place == 0)
    found, text = found[whole], text[whole]
    order = np.lexsort((found, text))
    same = (found[order][1:] == found[order][:-1]) & (text[order][1:] == text[order][:-1])
    if len(found):
        index = np.arange(len(order))
        first = np.maximum.accumulate(np.where(np.concatenate(([True], ~same)), index, 0))
        number = np.empty(len(order), np.uint64)
        number[order] = index - first
        found = mixed(found + number * np.uint64(0x9E3779B97F4A7C15))
    return found, np.searchsorted(text, np.arange(len(offsets)))


def order_keys(found: np.ndarray, tables: int = TABLES, length: int = LENGTH, similarity: float = SIMILARITY) -> np.ndarray:
    """The distinct keys of one text: its smallest shingles under each hash function, in text order.

    A short text also gets a key for every way to leave out as many shingles as
    the similarity allows.
    """
    if len(found) <= length:
        picked = np.arange(len(found))[None, :]
    else:
        rng = np.random.default_rng(11)
        factors = rng.integers(1, 2**63, tables, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        masks = rng.integers(0, 2**63, tables, dtype=np.uint64)
        at_once = max(1, 1_000_000 // len(found))
        picked = np.sort(np.concatenate([
            np.argpartition((found ^ masks[a:a + at_once, None]) * factors[a:a + at_once, None], length, axis=1)[:, :length]
            for a in range(0, tables, at_once)]), axis=1)
    keys = [_named(found, picked)]
    if len(found) <= SHORT:
        most = int(len(found) * (1 - similarity) + 1e-9)
        keys += [_named(found, np.array(list(combinations(range(len(found)), len(found) - gone)), np.int64))
                 for gone in range(most + 1)]
    return np.unique(np.concatenate(keys))


def _named(found: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """One key for each row of positions."""
    key = np.zeros(len(picked), np.uint64)
    for column in picked.T:
        key = mixed(key * np.uint64(5) + found[column])
    return key


def aligned_similarity(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Shingles matched in order over all shingles of both; 0 where the band is left.

    To reach the threshold at most `band` shingles may stay unmatched, so no
    match can shift further than that.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    band = (1 - similarity) / (1 + similarity) * (len(a) + len(b)) + 1e-9
    if abs(len(a) - len(b)) > band:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    if near.sum() * (1 + similarity) < similarity * (len(a) + len(b)) - 1e-9:
        return 0.0
    path = at_b[near][np.argsort(at_a[near])]
    matched = len(path)
    if (np.diff(path) < 0).any():
        tails: list[int] = []  # the longest rising subsequence
        for p in path.tolist():
            at = bisect_left(tails, p)
            tails[at:at + 1] = [p]
        matched = len(tails)
    return matched / (len(a) + len(b) - matched)


def _keys(docs: DataFrame, similarity: float) -> DataFrame:
    def run(batches):
        for batch in text_batches(batches):
            found, ends = shingles(*text_bytes(batch.column("text")))
            keys = [order_keys(found[a:b], similarity=similarity) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(ends), pa.int32()), pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(np.concatenate(keys).view(np.int64)))],
                names=["doc_id", "size", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.lower(text_of("text")).alias("text")).mapInArrow(run, f"doc_id {kind}, size int, keys array<bigint>")


def _linked(pairs: DataFrame, similarity: float) -> DataFrame:
    def run(batches):
        for batch in text_batches(text_batches(batches, "text_u"), "text_v"):
            a, a_ends = shingles(*text_bytes(batch.column("text_u")))
            b, b_ends = shingles(*text_bytes(batch.column("text_v")))
            close = [aligned_similarity(a[a_ends[i]:a_ends[i + 1]], b[b_ends[i]:b_ends[i + 1]], similarity) >= similarity
                     for i in range(batch.num_rows)]
            yield batch.select(["u", "v"]).filter(pa.array(close, pa.bool_()))

    return pairs.select("u", "v", "text_u", "text_v").mapInArrow(run, pairs.select("u", "v").schema)


def _compared(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The stored pairs (u, v) whose texts reach the similarity."""
    wanted = stored(pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct(), "candidate_ids")
    texts = stored(docs.select("doc_id", F.lower(text_of("text")).alias("text")).join(sized(wanted), "doc_id"),
                   "candidate_texts")
    # A text with very many partners is sent out once for every PARTNERS of them.
    parts = stored(pairs.groupBy("v").agg(F.ceil(F.count("*") / PARTNERS).cast("int").alias("parts")), "partner_counts")
    second = texts.join(sized(parts), F.col("doc_id") == F.col("v")).select(
        "v", F.col("text").alias("text_v"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    both = pairs.join(sized(parts), "v").withColumn("part", F.pmod(F.xxhash64("u"), F.col("parts")).cast("int")) \
        .join(texts.select(F.col("doc_id").alias("u"), F.col("text").alias("text_u")), "u").join(second, ["v", "part"])
    return stored(_linked(both, similarity), "near_links")


def links(docs: DataFrame, kept: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Verified links (u, v) between different texts; `kept` has the doc_id of one row of each text."""
    keys = stored(_keys(docs, similarity).join(kept, "doc_id").select(F.explode("keys").alias("key"), "doc_id", "size"), "order_keys")
    leaders = stored(keys.groupBy("key").agg(F.min(F.struct("size", "doc_id")).alias("first"), F.count("*").alias("n"))
                     .where("n > 1").select("key", F.col("first.doc_id").alias("leader")), "key_leaders")
    members = stored(keys.join(leaders, "key"), "key_members")
    pairs = stored(members.where("doc_id <> leader").select(F.col("doc_id").alias("u"), F.col("leader").alias("v")).distinct(), "candidate_pairs")
    near = _compared(docs, pairs, similarity)
    members = _classed(members, near)
    split = members.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high").select("key")
    unsettled = stored(members.join(split, "key").select("doc_id", "class").distinct(), "unsettled_texts")
    rare = stored(_rarest_shingles(docs, unsettled, similarity), "rarest_shingles")
    while True:
        able = _able_to_link(rare, similarity)
        # Most pairs of a large group connect texts that a few comparisons connect, too.
        texts, pairs = able.agg(F.count("*"), F.sum(F.when(~F.col("in_main"), F.col("n")))).first()
        last = (pairs or 0) <= texts
        met = _with_others(able, similarity) if last else _with_leaders(able, similarity)
        new = _compared(docs, stored(met.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "unsettled_pairs"),
                        similarity)
        near = near.unionAll(new)
        if last:
            return near
        if new.isEmpty():
            return near.unionAll(_compared(docs, stored(_with_others(able, similarity).distinct(), "last_pairs"), similarity))
        rare = _classed(rare.drop("class"), near)


def _classed(rows: DataFrame, near: DataFrame) -> DataFrame:
    """Add `class`, the texts that the links so far connect, by their smallest doc_id."""
    classes = stored(connected_components(near), "link_classes")
    return stored(rows.join(classes, F.col("doc_id") == F.col("node"), "left")
                  .select(*rows.columns, F.coalesce("component", "doc_id").alias("class")), "classed_texts")


def _in_common(size: str, other: str, similarity: float) -> Column:
    """Shingles that similar texts of these sizes have in common at least."""
    return (F.col(size) + F.col(other)) * (similarity / (1 + similarity)) - ROUNDING


def _able_to_link(rare: DataFrame, similarity: float) -> DataFrame:
    """The texts of each rare shingle that can be similar to one of another class, with the number `n` of all and
    whether they are in the shingle's largest class."""
    groups = rare.groupBy("shingle", "class").agg(F.count("*").alias("n"), F.min("size").alias("least")).groupBy("shingle").agg(
        F.max_by("class", "n").alias("main"), F.sum("n").alias("n"), F.count("*").alias("classes"), F.min("least").alias("least"))
    return stored(rare.join(groups.where("classes > 1"), "shingle").where(F.col("left") >= _in_common("size", "least", similarity))
                  .select(*rare.columns, "n", (F.col("class") == F.col("main")).alias("in_main")), "meeting_shingles")


def _possible(pairs: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different classes whose first common shingle may be the one they meet by."""
    return pairs.where("class_u <> class_v").where(F.least("left_u", "left_v") >= _in_common("size_u", "size_v", similarity)) \
        .select(F.col("doc_id_u").alias("u"), F.col("doc_id_v").alias("v"))


def _with_leaders(able: DataFrame, similarity: float) -> DataFrame:
    """The texts outside a shingle's largest class with the text of that class that has the fewest rarer shingles.

    Such a text is close to what all copies come from, so a copy that is similar to any is similar to it most likely.
    """
    text = ["doc_id", "class", "size", "left"]
    leaders = able.where("in_main").groupBy("shingle").agg(F.max_by(F.struct(*text), F.struct(F.col("left") / F.col("size"), F.xxhash64("doc_id", "shingle"))).alias("l")) \
        .select("shingle", *[F.col(f"l.{c}").alias(f"{c}_v") for c in text])
    outside = able.where("NOT in_main").select("shingle", *[F.col(c).alias(f"{c}_u") for c in text])
    return _possible(outside.join(leaders, "shingle"), similarity)


def _with_others(able: DataFrame, similarity: float) -> DataFrame:
    """The texts outside a shingle's largest class with all others."""
    u, v = (able.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "class", "size", "left", "in_main")]) for side in "uv")
    return _possible(u.where("NOT in_main_u").join(v, "shingle"), similarity)


def _rarest_shingles(docs: DataFrame, wanted: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, class, size, shingle, left): the rarest shingles of each text that texts of other classes have, too.

    With a text's n shingles in order of frequency, any text that is similar to it has
    one of the first n - ceil(similarity * n) + 1.  Two texts whose first common
    shingle is this one have at most the `left` shingles from there on in common, which
    rules out texts that only share a passage.
    """
    def run(batches):
        for batch in text_batches(batches):
            found, ends = shingles(*text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "class")), pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(found.view(np.int64)))], names=["doc_id", "class", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.lower(text_of("text")).alias("text")).join(sized(wanted), "doc_id")
    lists = stored(texts.mapInArrow(run, f"doc_id {kind}, class {kind}, shingles array<bigint>"), "unsettled_shingles")
    single = lists.select("doc_id", "class", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = stored(single.groupBy("shingle").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
                    .where("low <> high").select("shingle", "n"), "shared_shingles")
    # Shingles of one class alone come first in the order and lead nowhere.
    shared = single.join(sized(counts), "shingle").groupBy("doc_id", "class", "size") \
        .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    first = F.size("shared") - F.ceil(similarity * F.col("size") - ROUNDING) + 1
    return shared.select("doc_id", "class", "size", F.size("shared").alias("all"),
                         F.posexplode(F.slice("shared", F.lit(1), F.greatest(first, F.lit(0)).cast("int"))).alias("at", "s")) \
        .select("doc_id", "class", "size", F.col("s.shingle").alias("shingle"), (F.col("all") - F.col("at")).alias("left"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, kept) of every row; class_id is the smallest doc_id of the class."""
    copies = stored(exact_duplicates(docs).select("doc_id", "keep_id", "kept"), "exact_copies")
    kept = copies.where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    classes = stored(connected_components(links(docs, kept, similarity)), "near_classes")
    # A text with very many copies meets its class in SPREAD tasks.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")
    classes = classes.select(F.col("node").alias("keep_id"), "component",
                             F.explode(F.array(*map(F.lit, range(SPREAD)))).alias("part"))
    class_id = F.coalesce("component", "keep_id")
    return copies.withColumn("part", part).join(classes, ["keep_id", "part"], "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), class_id).alias("class_id"),
        F.col("doc_id").eqNullSafe(class_id).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, that with the smallest doc_id; columns as they came."""
    return without(docs, near_duplicates(docs, similarity).where(~F.col("kept")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
