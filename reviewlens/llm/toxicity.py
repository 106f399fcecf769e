"""Toxicity scores from FTRL-proximal logistic regression over hashed n-grams.

Features are the presence of words, pairs of neighbours and pairs with one word
between them, hashed to 32 bits, case ignored.  Per-coordinate learning rates
let rare insults count after few examples, and the L1 penalty leaves only
features that matter: the model is a short table of weights that travels to
every task.

The model is fitted in one task on at most `rows_per_label` labelled documents
of each label, taken in the order of a hash of their ids; this bound is the
only limit, and every document is scored over its whole text.  The intercept
makes up for the labels' true shares.

Defined results: a null or empty text gets the score of the intercept alone;
repeated rows are each scored; without labelled rows of both kinds every
document scores 0; an empty table gives an empty table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.corpus import read_table, text_batches, text_bytes, text_of, without
from reviewlens.llm.word_hashes import mixed, word_hashes

ROWS_PER_LABEL = 8_000


@dataclass(frozen=True)
class FTRL:
    """Settings of the fit: rates alpha and beta, penalties l1 and l2, passes over the rows."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.5
    passes: int = 4
    least_documents: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    intercept: float


def ngram_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, neighbour pairs and skip pairs of each text, and the text of each."""
    words, ends, _ = word_hashes(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(ends))
    found, owner = [words], [text]
    for gap, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F)):
        same = text[:-gap] == text[gap:]
        found.append(mixed(words[:-gap][same] * np.uint64(factor) + words[gap:][same]))
        owner.append(text[:-gap][same])
    return (np.concatenate(found) >> np.uint64(32)).astype(np.uint32), np.concatenate(owner)


def _frequent(rows: list[np.ndarray], least: int, parts: int = 16) -> np.ndarray:
    """The features that at least `least` rows have, in order; counted in parts of the hash range to save memory."""
    edges = np.arange(parts + 1, dtype=np.uint64) << np.uint64(28)
    cuts = [np.searchsorted(row, edges) for row in rows]
    found = []
    for k in range(parts):
        values, counts = np.unique(np.concatenate([row[c[k]:c[k + 1]] for row, c in zip(rows, cuts)]), return_counts=True)
        found.append(values[counts >= least])
    return np.concatenate(found)


def fit_rows(rows: list[np.ndarray], labels: np.ndarray, settings: FTRL) -> tuple[np.ndarray, np.ndarray, float]:
    """One FTRL-proximal fit over feature lists; returns features, their weights and the intercept."""
    known = _frequent(rows, settings.least_documents)
    slots = []
    for row in rows:
        at = np.searchsorted(known, row)
        at[at == len(known)] = 0
        slots.append(np.append(at[known[at] == row] if len(known) else at[:0], len(known)).astype(np.int32))
    z, n = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    l1 = np.append(np.full(len(known), settings.l1), 0.0)

    def weights(at):
        pull = np.sign(z[at]) * l1[at] - z[at]
        return np.where(np.abs(z[at]) <= l1[at], 0.0,
                        pull / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2))

    for _ in range(settings.passes):
        for at, label in zip(slots, labels):
            w = weights(at)
            error = 1 / (1 + math.exp(-max(-35.0, min(35.0, w.sum())))) - label
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / settings.alpha
            z[at] += error - rate * w
            n[at] += error * error
    w = weights(np.arange(len(known) + 1))
    return known[w[:-1] != 0], w[:-1][w[:-1] != 0], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows_per_label: int = ROWS_PER_LABEL,
        settings: FTRL = FTRL()) -> ToxicityModel:
    """Fit on labelled documents; `labels` has doc_id and the label, 0 or 1."""
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL")
    shares = {r.label: r.n for r in labels.where("label IN (0, 1)").groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(shares) < 2:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), -math.inf)
    chosen = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
              for k in (0, 1)]
    # At most 2 * rows_per_label pairs of numbers.
    sample = docs.select("doc_id", F.lower(text_of("text")).alias("text")) \
        .join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").select("doc_id", "text", "label")

    def run(batches):
        ids, rows, marks = [], [], []
        for batch in text_batches(batches):
            found, owner = ngram_features(*text_bytes(batch.column("text")))
            found = found[np.argsort(owner, kind="stable")]
            cuts = np.cumsum(np.bincount(owner, minlength=batch.num_rows))[:-1]
            rows += [np.unique(r) for r in np.split(found, cuts)]
            ids += batch.column("doc_id").to_pylist()
            marks += batch.column("label").to_pylist()
        if not rows:
            return
        order = np.random.default_rng(0).permutation(len(ids))[np.argsort(np.argsort(ids, kind="stable"), kind="stable")]
        order = np.argsort(order, kind="stable")
        features, weights, intercept = fit_rows([rows[i] for i in order], np.array(marks)[order], settings)
        yield pa.RecordBatch.from_arrays([pa.array([*features.tolist(), -1], pa.int64()),
                                          pa.array([*weights, intercept], pa.float64())], names=["feature", "weight"])

    # The shuffle lets all tasks read the documents; only the sample meets in one.
    table = sample.repartition(1).mapInArrow(run, "feature bigint, weight double").toPandas().sort_values("feature")
    if table.empty:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), -math.inf)
    used = {k: min(n, rows_per_label) for k, n in shares.items()}
    shift = math.log(shares[1] / shares[0]) - math.log(used[1] / used[0])
    return ToxicityModel(table.feature.to_numpy()[1:].astype(np.uint32), table.weight.to_numpy()[1:],
                         float(table.weight.iloc[0]) + shift)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row; the score is the chance that the text is toxic."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in text_batches(batches):
            total = np.full(batch.num_rows, model.intercept)
            if len(model.features):
                found, owner = ngram_features(*text_bytes(batch.column("text")))
                at = np.minimum(np.searchsorted(model.features, found), len(model.features) - 1)
                hit = model.features[at] == found
                pairs = np.unique(owner[hit].astype(np.int64) * len(model.features) + at[hit])
                np.add.at(total, pairs // len(model.features), model.weights[pairs % len(model.features)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -700, 35))))], names=["doc_id", "score"])

    return docs.select("doc_id", F.lower(text_of("text")).alias("text")).mapInArrow(run, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold; columns as they came."""
    return without(docs, score(docs, fit(docs, labels)).where(F.col("score") >= threshold))


def held_out(part: int, of: int) -> Column:
    """Whether a document is kept from fitting, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == part


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; every fifth one by checksum is held out from fitting."""
    docs, test = read_table(spark, data_dir, "documents"), held_out(0, 5)
    model = fit(docs, read_table(spark, data_dir, "labels").where(~test))
    return score(docs, model).select("doc_id", test.alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
