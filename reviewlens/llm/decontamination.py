"""Finds benchmark questions in documents, also with other numbers, names or units.

Words become templates: numbers, names (capitalised words inside a sentence)
and units after a number turn into typed slots, other words are lower-cased.
Windows of WINDOW template words are joined by hash.  Where enough windows of
an item line up in a document, give or take a few words put in or left out, the two
are compared word by word: the words must agree and the slots must be filled consistently, each value of the item
always standing for the same value in the document.  A question with new
numbers is thus found, and a text that only has the same shape is not.

Documents are read twice: once for windows, of which only hits leave the scan,
and once for the words of documents with hits.  Benchmark windows are sent to
all tasks while they are few, and meet the documents' in a shuffle beyond.

Defined results: null texts count as empty; items under WINDOW words are too
short to tell from ordinary phrases and are never found; repeated items or rows
give one finding for each pair of ids; rows without an id are left out; an empty
table gives an empty table; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.corpus import read_table, sized, stored, text_of, without

WINDOW = 8
LEAST_SHARE = 0.5
LEEWAY = 8
UNITS = ["mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "days", "hours", "minutes", "seconds",
         "weeks", "months", "years", "meters", "metres", "miles", "feet", "inches", "pounds", "dollars", "euros", "percent"]
SLOTS = ["#", "@", "~"]


def template_words(text: Column) -> Column:
    """Words in lower case, slots by their mark and the value behind it.  Neighbouring names are one slot.

    Each pattern starts with the character that it looks for and checks what
    stands before it afterwards, which saves most of the work on plain text.
    """
    marked = F.translate(text, "".join(SLOTS), " " * len(SLOTS))
    marked = F.regexp_replace(marked, r"(\p{Lu}(?<=[\p{Ll},;] .)\p{Ll}+)", "@$1")
    marked = F.regexp_replace(marked, r" @(?<=@\p{L}{1,40} @)", "")
    marked = F.regexp_replace(marked, r"(\p{N}+)(?:[.,]\p{N}+)*", " #$1 ")
    marked = F.regexp_replace(marked, r"#(\p{N}*) {1,2}(" + "|".join(UNITS) + r")\b", "#$1 ~$2")
    return F.array_remove(F.split(F.lower(marked), r"[^\p{L}\p{N}#@~]+"), "")


def _is_slot(word: Column) -> Column:
    return F.substring(word, 1, 1).isin(*SLOTS)


def _template(word: Column) -> Column:
    return F.when(_is_slot(word), F.substring(word, 1, 1)).otherwise(word)


def _windows(table: DataFrame, key: str) -> DataFrame:
    """(key, at, window): the hash of every window of template words.

    A slot between two others keeps its value: a list of numbers or names, which has
    no words of its own, is only found as it stands.  The outer form of explode keeps
    Spark from filtering on the windows first, which would compute them twice.
    """
    words = table.select(key, template_words(text_of("text")).alias("words"))

    def listed(i):
        return F.coalesce(_is_slot(F.get("words", i - 1)) & _is_slot(F.get("words", i + 1)), F.lit(False))

    names = words.select(key, F.transform("words", lambda w, i: F.when(
        _is_slot(w), F.when(listed(i), F.xxhash64(w)).otherwise(F.xxhash64(F.substring(w, 1, 1)))).otherwise(F.xxhash64(w))).alias("names"))
    windows = F.when(F.size("names") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("names") - WINDOW + 1), lambda i: F.xxhash64(F.slice("names", i, WINDOW))))
    return names.select(key, F.posexplode_outer(windows).alias("at", "window")).where("window IS NOT NULL")


def contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, item_id, share, rewritten): items found in documents.

    `share` is the part of the item's words that agree; `rewritten` tells
    whether a number, name or unit was changed.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", "text").dropDuplicates(["item_id", "text"])
    known = stored(_windows(items, "item_id").select("item_id", F.col("at").alias("item_at"), "window").distinct(), "benchmark_windows")
    hits = _windows(docs.where("doc_id IS NOT NULL"), "doc_id").join(sized(known), "window")
    lined_up = stored(hits.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
                      .agg(F.count("*").alias("windows")), "benchmark_hits")

    # Words that were put in or left out move the rest of an item, so shifts within LEEWAY are taken
    # together.  Each stands in two stretches of that length, of which one holds its neighbours.
    stretch = F.floor(F.col("shift") / LEEWAY)
    pieces = lined_up.withColumn("stretch", F.explode(F.array(stretch, stretch + 1))).groupBy("doc_id", "item_id", "stretch") \
        .agg(F.sum("windows").alias("windows"), F.sort_array(F.collect_list(F.struct("windows", "shift")), asc=False)["shift"].alias("shifts"))
    words = stored(items.select("item_id", template_words(text_of("text")).alias("item_words")), "item_words")
    covered = F.col("windows") + F.size("shifts") * (WINDOW - 1)
    found = stored(pieces.join(words.select("item_id", F.size("item_words").alias("length")), "item_id")
                   .where(covered >= least_share * F.col("length"))
                   .select(F.col("doc_id").alias("found_id"), "item_id", "shifts").distinct(), "benchmark_candidates")
    texts = stored(docs.select("doc_id", text_of("text").alias("text"))
                   .join(sized(found), F.col("doc_id") == F.col("found_id"))
                   .select("doc_id", "item_id", "shifts", template_words(F.col("text")).alias("words")), "candidate_words").join(words, "item_id")

    def partner(word, i):
        """The document's word at the first shift, that of most windows coming first, where the templates agree."""
        return F.get(F.filter(F.transform("shifts", lambda s: F.get("words", (s + i).cast("int"))), lambda d: _template(d) == _template(word)), 0)

    pairs = F.filter(F.transform("item_words", lambda w, i: F.struct(w.alias("item"), partner(w, i).alias("doc"))), lambda p: p["doc"].isNotNull())
    filled = F.array_distinct(F.filter("pairs", lambda p: _is_slot(p["item"])))
    return texts.withColumn("pairs", pairs).withColumn("filled", filled) \
        .where(F.size("filled") == F.size(F.array_distinct(F.col("filled.item")))) \
        .withColumn("share", F.size("pairs") / F.size("item_words")).where(F.col("share") >= least_share) \
        .groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.min(
            F.exists("filled", lambda p: p["item"] != p["doc"])).alias("rewritten"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; columns as they came."""
    return without(docs, contaminated(docs, benchmark))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
