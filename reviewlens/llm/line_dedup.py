"""Removes runs of lines that stand earlier in the corpus, by prefix doubling.

Each text is a sequence of line ids.  Blocks of 1, 2, 4, ... lines get a name
made from the names of their halves, so after k rounds equal names mean equal
stretches of 2**k lines.  From every line the shortest run of at least
`min_words` words is then put together from such blocks.  Suffixes that start
with the same run form an interval of the suffix array whose common prefix is
at least that long; the first suffix of an interval keeps its run and the
others lose theirs.  The same is done with the shortest run that ends at every
line, which reaches the last lines of a stretch when too few words follow them.
Overlapping runs join, so whole repeated stretches go, whatever their length,
and shorter repeats such as headings stay.

Everything but two narrow shuffles happens inside a document's row: runs are
counted by name, with partial sums for frequent ones, and findings return to
their documents.

Defined results: lines are compared without white space at their ends; blank
lines carry no words and are left out of the comparison; null and empty texts
come back as empty; repeated rows under one doc_id count as one document and
are treated alike; rows without doc_id come back unchanged; an empty table
gives an empty table; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.corpus import read_table, stored, text_of

MIN_WORDS = 50
NEWLINE = "\n"


def _doubled(blocks: Column, step: int) -> Column:
    """Blocks of 2 * step lines from blocks of `step`; a block past the end is null."""
    return F.transform(blocks, lambda b, i: F.when(
        F.get(blocks, i + step).isNotNull(),
        F.struct(F.xxhash64(b["name"], F.get(blocks, i + step)["name"], F.lit(step)).alias("name"),
                 (b["words"] + F.get(blocks, i + step)["words"]).alias("words"))))


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, lines): number, id and words of every line that is not blank."""
    lines = F.transform(F.split(text_of("text"), NEWLINE), lambda line, i: F.struct(
        i.alias("at"), F.trim(F.regexp_replace(line, r"\s+", " ")).alias("line")))
    lines = F.filter(lines, lambda x: x["line"] != "")
    return docs.where("doc_id IS NOT NULL").select("doc_id", F.transform(lines, lambda x: F.struct(
        x["at"].alias("at"), F.xxhash64(x["line"]).alias("name"),
        (F.length(x["line"]) - F.length(F.replace(x["line"], F.lit(" "))) + 1).alias("words"))).alias("lines"))


def shortest_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, start, end, name): the shortest runs with enough words from each line and up to each line, end exclusive.

    A run up to a line is left out if it is also the shortest from its first line.
    """
    levels = max(1, (min_words - 1).bit_length())
    rows = _lines(docs).withColumn("b0", F.transform("lines", lambda x: F.struct(x["name"].alias("name"), x["words"].alias("words"))))
    for k in range(levels):
        rows = rows.withColumn(f"b{k + 1}", _doubled(F.col(f"b{k}"), 1 << k))

    def run_from(edge: Column, back: bool) -> Column:
        """Add the largest blocks that leave the run short of the words, then one line more."""
        run = F.struct(edge.alias("end"), F.lit(int(back)).cast("long").alias("name"), F.lit(0).alias("words"))
        steps = F.array(*[F.struct(F.lit(1 << k).alias("size"), F.col(f"b{k}").alias("blocks")) for k in range(levels, -1, -1)])

        def longer(run, step):
            block = F.get(step["blocks"], run["end"] - step["size"] if back else run["end"])
            fits = block.isNotNull() & (run["words"] + block["words"] < min_words)
            return F.when(fits, _extended(run, block, step["size"], back)).otherwise(run)

        return F.aggregate(steps, run, longer, lambda run: _extended(
            run, F.get(F.col("b0"), run["end"] - 1 if back else run["end"]), F.lit(1), back))

    # `spare` are the words that a run must have beyond the least number.
    onward = F.transform("b0", lambda line, i: F.struct(
        i.alias("edge"), F.lit(0).alias("spare"), run_from(i, False).alias("run")))
    back = F.transform("b0", lambda line, i: F.struct(
        (i + 1).alias("edge"), line["words"].alias("spare"), run_from(i + 1, True).alias("run")))
    first, end = F.least("r.edge", "r.run.end"), F.greatest("r.edge", "r.run.end")
    # The outer form keeps Spark from filtering on the runs first, which would compute them twice.
    return rows.select("doc_id", "lines", F.explode_outer(F.concat(onward, back)).alias("r")) \
        .where(F.col("r.run.words") - F.col("r.spare") >= min_words) \
        .select("doc_id", F.get("lines", first)["at"].alias("start"), (F.get("lines", end - 1)["at"] + 1).alias("end"),
                F.col("r.run.name").alias("name"))


def _extended(run: Column, block: Column, size: Column, back: bool) -> Column:
    return F.struct((run["end"] - size if back else run["end"] + size).alias("end"), F.xxhash64(run["name"], block["name"], size).alias("name"),
                    (run["words"] + block["words"]).alias("words"))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, runs): the longest stretches of lines that repeat earlier ones, as (begin, end)."""
    runs = stored(shortest_runs(docs, min_words), "line_runs")
    place = F.struct("doc_id", "start", "end")
    first = stored(runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first <> last"), "repeated_runs").select("name", "first")
    # A copy that overlaps the first one in the same text loses only what the first one lacks.
    begin = F.when(F.col("first.doc_id") == F.col("doc_id"), F.greatest("start", "first.end")).otherwise(F.col("start"))
    later = runs.join(first, "name").where(place > F.col("first")).select("doc_id", begin.alias("begin"), "end").where("begin < end")

    def joined(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        meets = (F.size(done) > 0) & (run["begin"] <= F.get(done, F.size(done) - 1)["end"])
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(run)))

    return later.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("runs")) \
        .select("doc_id", F.aggregate("runs", F.array().cast("array<struct<begin:int,end:int>>"), joined).alias("runs"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, removed_col: str = "lines_removed") -> DataFrame:
    """Every document with its text less the lines of later copies, and the number of these."""
    found = stored(repeated_runs(docs, min_words).select(F.col("doc_id").alias("_found_id"), F.col("runs").alias("_found_runs")),
                   "repeated_lines").hint("shuffle_hash")
    rest = F.filter(F.split(text_of("text"), NEWLINE), lambda line, i: ~F.exists(
        "_found_runs", lambda r: (r["begin"] <= i) & (i < r["end"])))
    text = F.when(F.col("_found_runs").isNull(), text_of("text")).otherwise(F.array_join(rest, NEWLINE))
    removed = F.aggregate("_found_runs", F.lit(0), lambda n, r: n + r["end"] - r["begin"])
    return docs.join(found, docs.doc_id == F.col("_found_id"), "left").select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns if c != removed_col],
        F.coalesce(removed, F.lit(0)).alias(removed_col))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of line runs of 50 words or more."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
