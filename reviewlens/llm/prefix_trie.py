"""The prefix trie of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns.  Turns become ids, and the ids of
many conversations form a padded matrix, one row for each conversation.  Its
sorted rows have equal prefixes next to each other: a node starts where a row
differs from the one above in any column so far, which one running OR over the
columns tells for all depths, and one reduceat over the columns adds up all
nodes.  Matrices are cut from ranges of the sorted order, so few nodes stand in
two of them, and the parts of those are added up by the nodes' keys.

Sums over a node's subtree are taken over its members, too: a subtree holds
exactly the turns that its members have from that depth on, and each distinct one
of them is counted with the member of smallest id, in a second pass over the
matrices.  So nothing walks the trie from level to level.

Long conversations are cut into stretches of WIDTH turns.  The key of a node is
its depth and the exclusive or of 128-bit hashes of its turns and their places,
so a stretch can start with the key of all turns before it.

Defined results: turns are ordered by `turn`, null first, then by role and text;
a null role or text counts as an empty one; repeated rows are turns of their own;
rows without conv_id are left out; conversations without turns end at the root;
without conversations there is no root and the table is empty; other columns are
ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.corpus import sized, stored, text_of

WIDTH = 32
FEW_CHILDREN = 1000
MOST_LARGE_NODES = 100_000
KEY = ["depth", "x", "y"]
PARENT = ["parent_x", "parent_y"]


def _pieces(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Stretches of up to WIDTH turns, with the key and the length of what stands before and after them."""
    role, text = text_of("role"), text_of("text")
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, F.lit(False).alias("mark"), "turn", F.xxhash64(role, text).alias("a"),
                        F.xxhash64(text, F.lit(1), role).alias("b"), F.length(text).cast("long").alias("chars"), role.alias("role"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id).distinct().withColumn("mark", F.lit(True)), allowMissingColumns=True)
    order = Window.partitionBy("conv_id").orderBy("mark", F.col("turn").asc_nulls_first(), "role", "a", "b")
    at = F.row_number().over(order) - 1
    rows = rows.where("conv_id IS NOT NULL").withColumn("at", at).withColumn(
        "piece", F.when(F.col("mark"), 0).otherwise(F.floor(F.col("at") / WIDTH)).cast("int"))
    turn = F.when(~F.col("mark"), F.struct("at", F.xxhash64("at", "a").alias("a"), F.xxhash64("b", "at").alias("b"), "chars"))
    pieces = rows.withColumn("t", turn).groupBy("conv_id", "piece").agg(
        F.sort_array(F.collect_list("t")).alias("turns"), F.bit_xor("t.a").alias("own_x"), F.bit_xor("t.b").alias("own_y"),
        F.coalesce(F.sum("t.chars"), F.lit(0)).alias("own_chars"))
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(1, Window.unboundedFollowing)
    none = F.lit(0).cast("long")
    keys = [F.coalesce(F.bit_xor(f"own_{k}").over(before), none) for k in "xy"]
    return pieces.select(
        "conv_id", "piece", *[key.alias(k) for key, k in zip(keys, "xy")],
        *[key.bitwiseXOR(F.coalesce(f"own_{k}", none)).alias(f"end_{k}") for key, k in zip(keys, "xy")], F.coalesce(F.sum("own_chars").over(after), none).alias("later"),
        F.lead("piece").over(Window.partitionBy("conv_id").orderBy("piece")).isNull().alias("is_last"),
        F.col("turns.a").alias("a"), F.col("turns.b").alias("b"), F.col("turns.chars").alias("chars"))


class _Matrix:
    """The padded turns of a batch of stretches, sorted, and where nodes start in it."""

    def __init__(self, batch: pa.RecordBatch):
        def column(name):
            return batch.column(name).to_numpy(zero_copy_only=False)

        ends = batch.column("a").offsets.to_numpy()
        counts = np.diff(ends)
        self.width = int(counts.max(initial=0)) + 1
        self.filled = np.arange(self.width) <= counts[:, None]  # the first column stands for what comes before
        piece, x, y = column("piece"), column("x"), column("y")
        keys = {"a": self._padded(batch, "a", x), "b": self._padded(batch, "b", y)}
        # lexsort takes its first key last.
        order = np.lexsort((*[keys[k][:, c] for c in range(self.width - 1, -1, -1) for k in "ba"], piece))
        self.order, self.filled = order, self.filled[order]
        a, b, self.piece, self.counts = keys["a"][order], keys["b"][order], piece[order], counts[order]
        changed = np.ones(self.filled.shape, bool)
        changed[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (self.filled[1:] != self.filled[:-1])
        changed[1:, 0] |= self.piece[1:] != self.piece[:-1]
        self.starts = np.logical_or.accumulate(changed, axis=1) & self.filled
        self.starts[:, 0] &= self.piece == 0  # later stretches go on from a node that the one before them gives
        self.filled[:, 0] &= self.piece == 0
        self.depth = self.piece[:, None].astype(np.int64) * WIDTH + np.arange(self.width)
        self.x, self.y = np.bitwise_xor.accumulate(a, axis=1), np.bitwise_xor.accumulate(b, axis=1)
        self.at = np.flatnonzero(self.starts.T)

    def _padded(self, batch, name, first=0):
        values = np.zeros(self.filled.shape, np.int64)
        values[:, 0] = first
        values[:, 1:][self.filled[:, 1:]] = batch.column(name).flatten().to_numpy()
        return values

    def added(self, values: np.ndarray, how=np.add, empty=0) -> np.ndarray:
        """`how` over the cells of every node of every depth."""
        cells = np.where(self.filled, values, empty).T.ravel()
        return how.reduceat(cells, self.at) if len(self.at) else cells[:0]

    def first(self, values: np.ndarray) -> np.ndarray:
        return np.broadcast_to(values, self.filled.shape).T.ravel()[self.at]

    def chars_from(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The length of each turn, and of it and all after it."""
        chars = self._unsorted_chars(batch)[self.order]
        later = batch.column("later").to_numpy()[self.order]
        return chars, np.cumsum(chars[:, ::-1], axis=1)[:, ::-1] + later[:, None]

    def _unsorted_chars(self, batch):
        counts = np.diff(batch.column("chars").offsets.to_numpy())
        values = np.zeros((len(counts), self.width), np.int64)
        values[:, 1:][np.arange(1, self.width) <= counts[:, None]] = batch.column("chars").flatten().to_numpy()
        return values

    def keys(self) -> dict[str, np.ndarray]:
        return {"depth": self.first(self.depth),
                "x": self.first(self.x), "y": self.first(self.y)}


def _members(batches):
    """Each node's parent, length and sums over the conversations of a batch that start with it."""
    for batch in batches:
        m = _Matrix(batch)
        conv = batch.column("conv_id").to_numpy()[m.order]
        last = batch.column("is_last").to_numpy(zero_copy_only=False)[m.order]
        chars, onward = m.chars_from(batch)
        ends = last[:, None] & (np.arange(m.width) == m.counts[:, None])
        before = [np.concatenate((np.zeros((len(conv), 1), np.int64), k[:, :-1]), axis=1) for k in (m.x, m.y)]
        yield pa.RecordBatch.from_pydict(m.keys() | {
            "parent_x": m.first(before[0]), "parent_y": m.first(before[1]), "chars": m.first(chars),
            "conv_id": m.added(conv[:, None], np.minimum, np.iinfo(np.int64).max), "n_convs": m.added(1), "n_ends": m.added(ends),
            "all_chars": m.added(onward)})


def _distinct(batches):
    """Each node's leaves and distinct text, counted with the conversations that stand for them."""
    for batch in batches:
        m = _Matrix(batch)
        own_depth, own_chars = (batch.column(c).to_numpy()[m.order][:, None] for c in ("own_depth", "own_chars"))
        leaf = batch.column("is_leaf").to_numpy(zero_copy_only=False)[m.order]
        _, onward = m.chars_from(batch)
        distinct = np.where(m.depth < own_depth, own_chars, onward)
        yield pa.RecordBatch.from_pydict(m.keys() | {"n_leaves": m.added(leaf[:, None]), "distinct_chars": m.added(distinct)})


def _id_hashes(batches):
    """SHA-256 of the comma-joined ids of each key; rows come in order, so an id list is never held whole."""
    open_key, digest = None, None

    def done(keys, digests):
        return pa.RecordBatch.from_arrays([*(pa.array([k[i] for k in keys], pa.int64()) for i in range(3)), pa.array(digests, pa.string())],
                                          names=[*KEY, "ends_sha256"])

    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in KEY], axis=1)
        ids = batch.column("conv_id").cast(pa.string()).to_pylist()
        cuts = np.flatnonzero((rows[1:] != rows[:-1]).any(axis=1)) + 1
        keys, digests = [], []
        for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
            key, joined = tuple(rows[begin].tolist()), ",".join(ids[begin:end]).encode()
            if key == open_key:
                digest.update(b"," + joined)
                continue
            if digest is not None:
                keys.append(open_key)
                digests.append(digest.hexdigest())
            open_key, digest = key, hashlib.sha256(joined)
        yield done(keys, digests)
    if digest is not None:
        yield done([open_key], [digest.hexdigest()])


def _in_ranges(pieces: DataFrame) -> DataFrame:
    """Conversations that start alike stand in one partition or in neighbours; conv_id divides groups of copies."""
    return pieces.repartitionByRange("piece", "x", "y", "a", "conv_id")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id.

    Parents with a large share of all nodes as children are few, whatever the
    number of nodes, and are sent to all tasks; the others meet theirs in a shuffle.
    """
    most = max(FEW_CHILDREN, nodes.count() // MOST_LARGE_NODES)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("parent_x"), F.col("y").alias("parent_y"),
                           F.col("conv_id").alias("parent_conv_id"), "n_children")
    key = ["depth", *PARENT]
    large = F.broadcast(parents.where(F.col("n_children") > most).drop("n_children"))
    small = parents.where(F.col("n_children").between(1, most)).drop("n_children")
    placed = nodes.join(large, key, "left")
    done = "depth = 0 OR parent_conv_id IS NOT NULL"
    return placed.where(done).unionByName(placed.where(f"NOT ({done})").drop("parent_conv_id").join(small, key))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns.

    `turns` has conv_id (an integer), turn, role and text; `conversations` may
    name further conv_ids, which count also if they have no turns.  A node is
    called by its depth and its smallest member.  n_convs counts the
    conversations that start with it, n_children and n_leaves the nodes right below it and the
    childless ones in its subtree; saved_chars are the characters that a store
    of shared prefixes saves in the subtree; ends_sha256 is the hash of the ids of
    the conversations that end there.
    """
    pieces = stored(_pieces(turns, conversations), "turn_matrices")
    key_type = "depth bigint, x bigint, y bigint"
    members = _in_ranges(pieces).mapInArrow(
        _members, key_type + ", parent_x bigint, parent_y bigint, chars bigint, conv_id bigint, n_convs bigint, n_ends bigint, all_chars bigint")
    nodes = stored(members.groupBy(*KEY).agg(
        *[F.min(c).alias(c) for c in (*PARENT, "chars", "conv_id")], *[F.sum(c).alias(c) for c in ("n_convs", "n_ends", "all_chars")]), "trie_members")
    standing = stored(nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own_depth"), F.sum("chars").alias("own_chars"),
        F.max_by(F.col("n_convs") == F.col("n_ends"), "depth").alias("is_leaf")), "trie_paths")
    distinct = _in_ranges(pieces.join(sized(standing), "conv_id")).mapInArrow(_distinct, key_type + ", n_leaves bigint, distinct_chars bigint")
    children = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("parent_x").alias("x"), F.col("parent_y").alias("y"),
                                               F.lit(1).alias("n_children"))
    ends = pieces.where("is_last").select((F.col("piece").cast("long") * WIDTH + F.size("a")).alias("depth"), F.col("end_x").alias("x"),
                                          F.col("end_y").alias("y"), "conv_id")
    hashes = ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(_id_hashes, key_type + ", ends_sha256 string")
    counts = nodes.unionByName(distinct, True).unionByName(children, True).groupBy(*KEY).agg(
        *[F.min(c).alias(c) for c in (*PARENT, "conv_id")],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_convs", "n_children", "n_leaves", "all_chars", "distinct_chars")])
    whole = stored(counts.join(hashes, KEY, "left"), "trie_nodes")
    return _with_parents(whole).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("all_chars") - F.col("distinct_chars")).alias("saved_chars"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
