"""Scoring jobs: category suggestion from titles and two risk scores.

All three keep a held-out set of products whose labels are never used for
fitting, so the scores they produce for those products are honest estimates
of how the model does on new listings.

- category_from_title is a multinomial naive Bayes over title tokens.  The
  counts are one group-by over (token, category); scoring joins batches of the
  held-out titles with packs of categories and keeps the best category of each
  title.
- first_rejection_risk and resubmission_propensity encode each categorical
  feature as its smoothed label log-odds (out-of-fold on the fitted rows)
  and fit a Spark ML logistic regression on those few dense columns, so the
  scores are calibrated probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import epoch_unix_day
from reviewlens.functions.text import title_tokens
from reviewlens.operators.encoding import encode_key, fold_of, label_rate, logit
from reviewlens.plans.lifecycle import is_eligible, is_rejected
from reviewlens.sources.tables import ensure_checkpoint_dir

FOLDS = 5
# Bounds on the memory of one batch of titles and one pack of categories.
TITLES_AT_ONCE = 100_000
COUNTS_AT_ONCE = 2_000_000
SCORES_AT_ONCE = 4_000_000
ROUNDING = 1e-9
# Up to so many words (some 10 MB) go to every executor instead of shuffling the titles to them.
WORDS_TO_BROADCAST = 200_000


def held_out_products(buckets: int = 5) -> Column:
    """Products kept out of fitting: goods_id in bucket 0 of `buckets`."""
    return F.pmod(F.col("goods_id"), F.lit(buckets)) == 0


# ---------------------------------------------------------------- categories

def category_from_title(submissions: DataFrame, held_out: Column,
                        alpha: float = 0.1) -> DataFrame:
    """(submission_id, goods_id, predicted_cate_id) for each held-out submission."""
    return filed_and_suggested(submissions, held_out, alpha).drop("cate_id")


def filed_and_suggested(submissions: DataFrame, held_out: Column,
                        alpha: float = 0.1) -> DataFrame:
    """As category_from_title, with the category that the shop filed as cate_id.

    The score of category c for a title with k distinct known tokens is

        log docs(c) + k * unseen(c) + sum over its tokens t seen with c of
        log(count(t, c) + alpha) - log(alpha)

    with unseen(c) = log(alpha) - log(tokens(c) + alpha * |vocabulary|).  The
    last sum only has terms for (token, category) pairs that occur.  The
    prediction depends on the title alone, so each distinct title is scored
    once.  Common words occur in nearly all categories, so a join of titles
    with categories would store a row for almost every pair; instead, a batch
    of titles is one row, a pack of categories is another, and only the best
    category of each title leaves their join.  That join reads both sides
    where they are stored, so the disk it takes does not grow with titles
    times categories.  The argmax is exact over all categories; ties go to the
    smallest cate_id.

    Rows of one submission_id are taken to be copies.  held_out may use
    submission_id, goods_id, cate_id and goods_name; labels of the rows it
    selects are never read for fitting.
    """
    ensure_checkpoint_dir(submissions.sparkSession)
    rows = submissions.where(F.col("cate_id").isNotNull() & F.col("goods_name").isNotNull()
                             & (F.col("goods_name") != ""))
    fit = _once(rows.where(~held_out), "cate_id", "goods_name")
    # The null token, one for each submission, counts the submissions of a category.
    tokens = F.concat(F.array(F.lit(None).cast("string")), title_tokens(F.col("goods_name")))
    token_counts = (fit.select("cate_id", F.explode(tokens).alias("token"))
                    .groupBy("token", "cate_id").agg(F.count(F.lit(1)).alias("c"))
                    .checkpoint(eager=True))
    # Tokens get numbers, fixed by the checkpoint, which are compared faster than text.
    vocabulary = (token_counts.select("token").where(F.col("token").isNotNull()).distinct()
                  .withColumn("word", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    v = vocabulary.count()
    packs = _category_packs(token_counts, vocabulary, alpha, v)

    test = _once(rows.where(held_out), "goods_id", "cate_id", "goods_name")
    titles = (rows.where(held_out).select("goods_name").distinct()
              .select("goods_name", F.explode_outer(F.array_distinct(title_tokens(F.col("goods_name")))).alias("token"))
              .join(F.broadcast(vocabulary) if v <= WORDS_TO_BROADCAST else vocabulary, "token", "left")
              .groupBy("goods_name").agg(F.sort_array(F.collect_list("word")).alias("words"))
              .mapInPandas(partial(_title_batches, size=TITLES_AT_ONCE),
                           "titles array<string>, asked array<bigint>, known array<int>")
              .checkpoint(eager=True))
    best = (titles.join(packs.hint("shuffle_replicate_nl"))
            .mapInPandas(_best_categories, "goods_name string, cate_id bigint, score double"))
    predicted = best.groupBy("goods_name").agg(
        F.max(F.struct("score", (-F.col("cate_id")).alias("neg"))).alias("best")) \
        .select("goods_name", (-F.col("best.neg")).alias("predicted_cate_id"))
    return test.join(predicted, "goods_name", "left") \
        .select("submission_id", "goods_id", "cate_id", "predicted_cate_id")


def _once(rows: DataFrame, *columns: str) -> DataFrame:
    """(submission_id, *columns) with repeated deliveries of a submission once."""
    return (rows.groupBy("submission_id").agg(F.min(F.struct(*columns)).alias("r"))
            .select("submission_id", *[f"r.{c}" for c in columns]))


def _category_packs(token_counts: DataFrame, vocabulary: DataFrame, alpha: float, v: int) -> DataFrame:
    """What scoring needs of the categories, about COUNTS_AT_ONCE token counts in a row.

    Categories are in order of cate_id; words and gains hold those of the
    first category, then of the second and so on, `seen` of them for each.
    """
    parts = token_counts.count() // COUNTS_AT_ONCE + 1
    counted = F.col("token").isNotNull()
    gain = F.log(F.col("c") + F.lit(alpha)) - F.lit(math.log(alpha))
    unseen = F.lit(math.log(alpha)) - F.log(F.col("tokens") + F.lit(alpha * v))
    return (token_counts.join(vocabulary, "token", "left").groupBy("cate_id")
            .agg(F.sum(F.when(counted, 0).otherwise(F.col("c"))).alias("docs"),
                 F.sum(F.when(counted, F.col("c")).otherwise(0)).alias("tokens"),
                 F.collect_list(F.when(counted, F.struct("word", gain.alias("gain")))).alias("evidence"))
            .groupBy(F.pmod(F.xxhash64("cate_id"), F.lit(parts)).alias("part"))
            .agg(F.sort_array(F.collect_list(F.struct(
                "cate_id", F.log(F.col("docs")).alias("log_docs"), F.coalesce(unseen, F.lit(0.0)).alias("unseen"),
                F.col("evidence.word").alias("words"), F.col("evidence.gain").alias("gains")))).alias("pack"))
            .select(F.col("pack.cate_id").alias("cate_ids"), "pack.log_docs", "pack.unseen",
                    F.flatten("pack.words").alias("words"), F.flatten("pack.gains").alias("gains"),
                    F.transform("pack.words", F.size).alias("seen"))
            .checkpoint(eager=True)
            .coalesce(parts))


def _title_batches(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Rows of up to `size` titles, with the known words of all of them and how many each has."""
    def batch(titles: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"titles": [titles["goods_name"].to_numpy()],
                             "asked": [np.concatenate(titles["words"].to_list())],
                             "known": [titles["words"].map(len).to_numpy("int32")]})

    waiting = pd.DataFrame()
    for frame in frames:
        waiting = pd.concat([waiting, frame], ignore_index=True)
        while len(waiting) >= size:
            yield batch(waiting.iloc[:size])
            waiting = waiting.iloc[size:]
    if len(waiting):
        yield batch(waiting)


def _best_categories(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each batch of titles and pack of categories, the best category of each title."""
    for frame in frames:
        for met in frame.itertuples(index=False):
            yield _best_of_pack(met)


def _best_of_pack(met) -> pd.DataFrame:
    """The best of the pack's categories for each title of the batch, a few titles at a time."""
    ids, known = met.cate_ids, met.known
    by_word = np.argsort(met.words, kind="stable")
    owner = np.repeat(np.arange(len(ids)), met.seen)[by_word]
    words, gains = met.words[by_word], met.gains[by_word]
    ends = np.cumsum(known)
    step = max(1, SCORES_AT_ONCE // (len(ids) * max(1, known.max())))
    found, scores = [], []
    for start in range(0, len(known), step):
        k = known[start:start + step]
        asked = met.asked[ends[start] - k[0]:ends[start + len(k) - 1]]
        first = np.searchsorted(words, asked, "left")
        n = np.searchsorted(words, asked, "right") - first
        pair = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        cell = np.repeat(np.repeat(np.arange(len(k)), k) * len(ids), n) + owner[pair]
        gain = np.bincount(cell, gains[pair], len(k) * len(ids)).reshape(len(k), len(ids))
        score = met.log_docs + k[:, None] * met.unseen + gain
        top = score.max(axis=1)
        # Equal scores may differ in their last digits, by the order of their terms.
        found.append(ids[(score >= top[:, None] - ROUNDING).argmax(axis=1)])
        scores.append(top.round(9))
    return pd.DataFrame({"goods_name": met.titles, "cate_id": np.concatenate(found), "score": np.concatenate(scores)})


# ------------------------------------------------------------------- scoring

def _fit_and_score(df: DataFrame, features: Sequence[str], label: str, fitted: str,
                   keys: Sequence[str], reg: float = 1e-3) -> DataFrame:
    """Fit a logistic regression on the fitted rows; (keys, score, event) of every row."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    table = (VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
             .transform(df.select(*keys, label, fitted, *features))
             .select(*keys, F.col(label).cast("double").alias("label"), fitted, "features")
             .checkpoint(eager=True))
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                               maxIter=100, standardization=True).fit(table.where(F.col(fitted)))
    scored = model.transform(table)
    return scored.select(*keys, vector_to_array("probability")[1].alias("score"),
                         F.col("label").cast("int").alias("event"))


def _token_evidence(df: DataFrame, title: str, label: str, fitted: str, fold: str,
                    prior: float, keys: Sequence[str], out: str) -> DataFrame:
    """Sum over a row's distinct title tokens of (token log-odds - prior log-odds)."""
    toks = df.select(*keys, label, fitted, fold,
                     F.explode(F.array_distinct(title_tokens(F.col(title)))).alias("token"))
    enc = encode_key(toks, ["token"], label, fitted, fold, "_t", prior, FOLDS)
    per_row = enc.groupBy(*keys).agg(F.sum(F.col("_t") - F.lit(math.log(prior / (1 - prior))))
                                     .alias(out))
    # Null-safe on the keys: a product without a shop keeps its title evidence.
    per_row = per_row.select(*[F.col(k).alias(f"_k_{k}") for k in keys], out)
    on = [df[k].eqNullSafe(per_row[f"_k_{k}"]) for k in keys]
    return (df.join(per_row, on, "left").drop(*[f"_k_{k}" for k in keys])
            .fillna({out: 0.0}))


def first_rejection_risk(life: DataFrame, held_out: Column) -> DataFrame:
    """(mall_id, goods_id, score): chance the first review rejects the product."""
    return first_rejection_outcomes(life, held_out).drop("event")


def first_rejection_outcomes(life: DataFrame, held_out: Column) -> DataFrame:
    """As first_rejection_risk, with event 1 where the first review did reject the product.

    Uses only what is known before that review: the first title, category
    and channel.
    """
    keys = ["mall_id", "goods_id"]
    ensure_checkpoint_dir(life.sparkSession)
    df = (life.where(is_eligible() & F.col("fst_check_status").isin(2, 3))
          .select(*keys, "fst_goods_name", "fst_cate_id", "fst_channel",
                  (F.col("fst_check_status") == 3).cast("int").alias("y"),
                  (~held_out).alias("fitted"), fold_of(F.col("goods_id"), FOLDS).alias("fold"))
          .checkpoint(eager=True))
    prior = _bounded(label_rate(df, "y", "fitted"))
    df = encode_key(df, ["fst_cate_id"], "y", "fitted", "fold", "e_cate", prior, FOLDS)
    df = encode_key(df, ["fst_channel"], "y", "fitted", "fold", "e_channel", prior, FOLDS)
    df = encode_key(df, ["fst_cate_id", "fst_channel"], "y", "fitted", "fold", "e_cate_channel",
                    prior, FOLDS)
    df = _token_evidence(df, "fst_goods_name", "y", "fitted", "fold", prior, keys, "e_title")
    return _fit_and_score(df, ["e_cate", "e_channel", "e_cate_channel", "e_title"], "y", "fitted", keys)


def _shop_history(life: DataFrame, fitted: Column) -> DataFrame:
    """Per (mall_id, day): what the shop's products first submitted on earlier days show.

    Pre-aggregated per shop and day first, so the running sums run over at
    most one row per day of a shop, however many products the shop has.
    Resubmission outcomes are counted only for products whose labels may be
    used.
    """
    day = epoch_unix_day(F.col("fst_sbmt_time"))
    rejected = is_rejected()
    daily = (life.select("mall_id", day.alias("day"), rejected.alias("rej"),
                         (rejected & fitted).alias("rej_fit"),
                         (rejected & fitted & (F.col("cnt") >= 2)).alias("resub"))
             .groupBy("mall_id", "day")
             .agg(F.count(F.lit(1)).alias("d_products"),
                  F.sum(F.col("rej").cast("int")).alias("d_rej"),
                  F.sum(F.col("rej_fit").cast("int")).alias("d_rej_fit"),
                  F.sum(F.col("resub").cast("int")).alias("d_resub")))
    before = Window.partitionBy("mall_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select("mall_id", "day", *[
        F.coalesce(F.sum(f"d_{c}").over(before), F.lit(0)).alias(f"h_{c}")
        for c in ("products", "rej", "rej_fit", "resub")])


def resubmission_propensity(life: DataFrame, held_out: Column) -> DataFrame:
    """(mall_id, goods_id, score): chance a first-time rejected product is submitted again."""
    return resubmission_outcomes(life, held_out).drop("event")


def resubmission_outcomes(life: DataFrame, held_out: Column) -> DataFrame:
    """As resubmission_propensity, with event 1 where the shop did submit the product again.

    Features are the first attempt's channel, category and title, and the
    shop's record on earlier days: how many products it submitted, how many
    were rejected first time and how many of those it resubmitted.
    """
    keys = ["mall_id", "goods_id"]
    ensure_checkpoint_dir(life.sparkSession)
    life = (life.select(*keys, "fst_goods_name", "fst_cate_id", "fst_channel", "fst_is_shop",
                        "fst_check_status", "fst_sbmt_time", "cnt")
            .checkpoint(eager=True))
    history = _shop_history(life.where(F.col("mall_id").isNotNull()), ~held_out)
    df = (life.where(is_rejected())
          .select(*keys, "fst_goods_name", "fst_cate_id", "fst_channel",
                  epoch_unix_day(F.col("fst_sbmt_time")).alias("day"),
                  (F.col("cnt") >= 2).cast("int").alias("y"),
                  (~held_out).alias("fitted"), fold_of(F.col("goods_id"), FOLDS).alias("fold"))
          .checkpoint(eager=True))
    prior = _bounded(label_rate(df, "y", "fitted"))
    df = encode_key(df, ["fst_channel"], "y", "fitted", "fold", "e_channel", prior, FOLDS)
    df = encode_key(df, ["fst_cate_id"], "y", "fitted", "fold", "e_cate", prior, FOLDS)
    df = _token_evidence(df, "fst_goods_name", "y", "fitted", "fold", prior, keys, "e_title")
    df = df.join(history, ["mall_id", "day"], "left").fillna(0, subset=[
        "h_products", "h_rej", "h_rej_fit", "h_resub"])
    df = (df.withColumn("h_log_products", F.log1p(F.col("h_products")))
          .withColumn("h_rej_rate", logit((F.col("h_rej") + F.lit(2.0 * 0.5)) / (F.col("h_products") + 2.0)))
          .withColumn("h_resub_rate", logit((F.col("h_resub") + F.lit(5.0 * prior))
                                            / (F.col("h_rej_fit") + F.lit(5.0)))))
    return _fit_and_score(df, ["e_channel", "e_cate", "e_title", "h_log_products",
                               "h_rej_rate", "h_resub_rate"], "y", "fitted", keys)


def _bounded(p: float, eps: float = 1e-3) -> float:
    return min(max(p, eps), 1.0 - eps)
