"""Quality scores from document statistics, with an approximate Gaussian kernel.

A text becomes a short row of statistics: how its characters and words are
made up and how much it repeats itself.  Random Fourier features of the
standardised statistics approximate a Gaussian kernel, ridge regression on
them is solved from normal equations summed over partitions, and isotonic
calibration turns raw scores into chances.

Texts are read once, into a stored table of statistics (about 100 bytes a
document) that fitting and scoring start from.  The driver gets sums whose size
depends on the number of features alone.

Defined results: a null text counts as empty and is scored like any other;
repeated rows are each scored; without labelled rows every document scores
0.5; an empty table gives an empty table; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.corpus import read_table, stored, text_batches, text_bytes, text_of
from reviewlens.llm.toxicity import held_out
from reviewlens.llm.word_hashes import word_hashes

STATISTICS = 12
FEATURES = 160
BINS = 400


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text."""
    sizes = np.diff(offsets)

    def share(member: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(member)))
        return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(of, 1)

    upper = (data >= 65) & (data <= 90)
    lower = (data >= 97) & (data <= 122)
    digit = (data >= 48) & (data <= 57)
    line, space = data == 10, data == 32
    sign = (data < 128) & ~(upper | lower | digit | line | space)
    words, ends, starts = word_hashes(data, offsets)
    counts = np.diff(ends)
    text = np.repeat(np.arange(len(sizes)), counts)
    follows = np.concatenate(([False], (words[1:] == words[:-1]) & (text[1:] == text[:-1])))
    order = np.lexsort((words, text))
    first = np.concatenate(([True], (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])))
    per_word = np.maximum(counts, 1)

    def of_words(flag: np.ndarray) -> np.ndarray:
        return np.bincount(text[flag], minlength=len(sizes)) / per_word

    capital = upper[starts] if len(starts) else np.zeros(0, bool)
    return np.column_stack([
        np.log1p(sizes), np.log1p(counts), share(upper, sizes), share(digit, sizes), share(sign, sizes),
        share(line, sizes), share(space, sizes), share(data >= 128, sizes), sizes / per_word / 10,
        of_words(first[np.argsort(order)] if len(order) else first[:0]), of_words(follows[:len(words)]), of_words(capital),
    ])


def statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) of every row, over its whole text."""
    def run(batches):
        for batch in text_batches(batches):
            found = text_statistics(*text_bytes(batch.column("text"))).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(np.arange(len(found) + 1) * STATISTICS, pa.int32()), pa.array(found.ravel()))],
                names=["doc_id", "stats"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of("text").alias("text")).mapInArrow(run, f"doc_id {kind}, stats array<double>")


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    chance: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.directions + self.phases)
        return np.column_stack([waves * np.sqrt(2 / len(self.phases)), np.ones(len(stats))])

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.chance)


def _stats(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence: neighbours out of order are pooled."""
    blocks: list[list[float]] = []
    for v, w in zip(values, weights):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.concatenate([np.full(int(n), v) for v, _, n in blocks])


def fit(stats: DataFrame, labels: DataFrame, label: str = "quality", width: float = 3.0,
        ridge: float = 1e-3) -> QualityModel | None:
    """Fit on all labelled documents: three quarters for the scores, the rest to calibrate them."""
    rows = stored(stats.join(labels.select("doc_id", F.col(label).cast("double").alias("label")), "doc_id")
                  .where("label IN (0, 1)").withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0),
                  "labelled_statistics")
    moments = rows.select([f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]).first()
    if moments[0] is None:
        return None
    moments = np.array(moments, float)
    rng = np.random.default_rng(7)
    model = QualityModel(moments[:STATISTICS], np.maximum(moments[STATISTICS:], 1e-6),
                         rng.normal(0, 1 / width, (STATISTICS, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES))
    corner = np.triu_indices(FEATURES + 2)

    def equations(batches):
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in batches:
            z = np.column_stack([model.features(_stats(batch)), batch.column("label").to_numpy()])
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(corner[0])), pa.int32()), pa.array(total[corner])],
                                         names=["cell", "total"])

    fitted = rows.where(~F.col("calibrates")).select("stats", "label").mapInArrow(equations, "cell int, total double") \
        .groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros((FEATURES + 2, FEATURES + 2))
    total[corner[0][fitted.cell], corner[1][fitted.cell]] = fitted.total
    total = np.triu(total) + np.triu(total, 1).T
    n = max(total[FEATURES, FEATURES], 1)
    weights = np.linalg.solve(total[:-1, :-1] / n + ridge * np.eye(FEATURES + 1), total[:-1, -1] / n)

    def raw_scores(batches):
        for batch in batches:
            bins = np.round((model.features(_stats(batch)) @ weights).clip(-1, 2) * BINS)
            yield pa.RecordBatch.from_arrays([pa.array(bins.astype(np.int32)), batch.column("label")], names=["bin", "label"])

    seen = rows.where("calibrates").select("stats", "label").mapInArrow(raw_scores, "bin int, label double") \
        .groupBy("bin").agg(F.count("*").alias("n"), F.sum("label").alias("good")).toPandas().sort_values("bin")
    if seen.empty:
        raw, chance = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    else:
        raw, chance = seen.bin.to_numpy() / BINS, rising((seen.good / seen.n).to_numpy(), seen.n.to_numpy())
    return QualityModel(model.mean, model.scale, model.directions, model.phases, weights, raw, chance)


def score(stats: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score) of every row; the score is the chance that the text is good."""
    if model is None:
        return stats.select("doc_id", F.lit(0.5).alias("score"))

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(_stats(batch)))],
                                             names=["doc_id", "score"])

    kind = stats.schema["doc_id"].dataType.simpleString()
    return stats.mapInArrow(run, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; every third one by checksum is held out from fitting."""
    test = held_out(1, 3)
    stats = stored(statistics(read_table(spark, data_dir, "documents")), "document_statistics")
    model = fit(stats, read_table(spark, data_dir, "labels").where(~test))
    return score(stats, model).select("doc_id", test.alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))
