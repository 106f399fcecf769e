"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Known forms are assignments to names such as `password`, access keys and long
hex strings.  Other secrets give themselves away by randomness.  Each long
string over the alphabet of an encoding (hex, base32, base36, base64) is tested for an
even use of the alphabet (chi-squared), for its number of runs above and below
the middle of the alphabet, and for correlation between neighbours.  The three
p-values combine into one, which is uniform on 0 to 1 for random strings and
near 0 for names, paths and words.

How many ordinary strings pass by luck depends on length and encoding.  For
each class of these, the share of random strings in the whole corpus follows
from the upper half of its p-values, and the lowest p-value is accepted at
which the estimated share of ordinary strings stays below `false_share`.  Every
distinct string counts once there, however often it was copied.

Texts are read once; what is found is stored, and thresholds come from a
histogram whose size is fixed.

Defined results: null counts as empty; texts without secrets give zeros and
empty span lists; repeated rows are each scanned; an empty table gives an empty
table; other columns are ignored.  Spans are in code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.corpus import read_table, stored, text_batches, text_of

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LONG = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
#: What a text must hold for any of the patterns to match; the engine behind it needs one pass.
ANY = "(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{12}|[A-Za-z0-9+/_-]{20}"
ALPHABETS = {"hex": "0123456789abcdef", "HEX": "0123456789ABCDEF", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
             "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"}
BINS = 20


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def encoding_of(s: str) -> str | None:
    """The smallest alphabet that holds the string; None for plain words and numbers."""
    kinds = (any(c.isdigit() for c in s), any(c.islower() for c in s), any(c.isupper() for c in s))
    if not kinds[0] or sum(kinds) < 2:
        return None
    s = s.replace("-", "+").replace("_", "/")
    return next((k for k, letters in ALPHABETS.items() if set(s) <= set(letters)), None)


def randomness(s: str, encoding: str) -> float:
    """The combined p-value of the three tests: uniform if the string is random."""
    letters = ALPHABETS[encoding]
    x = [letters.index(c) for c in s.replace("-", "+").replace("_", "/")] if encoding == "base64" \
        else [letters.index(c) for c in s]
    n, size = len(x), len(letters)
    bins = max(4, min(size, n // 4))
    expected = [n * (len(range(b, size, bins))) / size for b in range(bins)]
    seen = [0] * bins
    for v in x:
        seen[v % bins] += 1
    chi, free = sum((o - e) ** 2 / e for o, e in zip(seen, expected)), bins - 1
    even = _upper_tail(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))

    high = [2 * v >= size for v in x]
    above = sum(high)
    below = n - above
    runs_p = 0.0
    if above and below:
        runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
        mean = 1 + 2 * above * below / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs_p = 2 * _upper_tail(abs(runs - mean) / spread)

    middle = sum(x) / n
    square = sum((v - middle) ** 2 for v in x)
    link = sum((a - middle) * (b - middle) for a, b in zip(x, x[1:])) / square if square else 1.0
    serial = 2 * _upper_tail(abs(link + 1 / n) * math.sqrt(n))

    half = -sum(math.log(max(p, 1e-300)) for p in (even, min(runs_p, 1), min(serial, 1)))
    return math.exp(-half) * (1 + half + half * half / 2)


def _digest(s: str) -> int:
    return int.from_bytes(hashlib.blake2b(s.encode(), digest_size=8).digest(), "big", signed=True)


def find_spans(text: str) -> list[tuple[int, int, int, str, float, int]]:
    """(start, kind, end, class, p, digest) of everything found; known forms have an empty class and no digest."""
    found = [(m.start(), 0, m.end(), "", 1.0, 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "", 1.0, 0) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), "", 1.0, 0) for m in HEX.finditer(text)]
    known = sorted((start, end) for start, _, end, *_ in found)
    starts, reach = [start for start, _ in known], list(accumulate((end for _, end in known), max))
    for m in LONG.finditer(text):
        encoding = encoding_of(m[0])
        before = bisect_right(starts, m.start())
        if encoding and not (before and reach[before - 1] >= m.end()):
            found.append((m.start(), 3, m.end(), f"{encoding}:{int(2 * math.log2(len(m[0])))}", randomness(m[0], encoding),
                          _digest(m[0])))
    return sorted(found)


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()),
                            ("class", pa.string()), ("p", pa.float64()), ("digest", pa.int64())]))
SPANS_SQL = "array<struct<start: bigint, kind: int, end: bigint, class: string, p: double, digest: bigint>>"


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row, tested strings included whether they pass or not."""
    names = [f.name for f in SPANS.value_type]

    def run(batches):
        for batch in text_batches(batches):
            texts = batch.column("text")
            spans = [[] for _ in range(batch.num_rows)]
            for i in pc.indices_nonzero(pc.match_substring_regex(texts, ANY)).to_pylist():
                spans[i] = [dict(zip(names, s)) for s in find_spans(texts[i].as_py())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS)], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of("text").alias("text")).mapInArrow(run, f"doc_id {kind}, spans {SPANS_SQL}")


def lowest_accepted(counts: list[int], false_share: float) -> float:
    """From p-values counted in even bins: the lowest at which few ordinary strings are accepted."""
    random = min(sum(counts), 2 * sum(counts[BINS // 2:]))
    accepted, lowest = 0, 1.1
    for b in reversed(range(BINS)):
        accepted += counts[b]
        ordinary = accepted - random * (BINS - b) / BINS
        if accepted and ordinary <= false_share * accepted:
            lowest = b / BINS
    return lowest


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """(doc_id, spans) of every row: known forms and strings accepted as random."""
    found = stored(candidates(docs), "secret_candidates")
    tested = found.select(F.explode("spans").alias("s")).where(F.col("s.kind") == 3) \
        .select(F.col("s.class").alias("class"), F.least(F.floor(F.col("s.p") * BINS), F.lit(BINS - 1)).alias("bin"), "s.digest") \
        .distinct().groupBy("class", "bin").count()
    classes: dict[str, list[int]] = {}
    for r in tested.collect():  # at most BINS rows for each encoding and length class
        classes.setdefault(r["class"], [0] * BINS)[r.bin] = r["count"]
    lowest = F.create_map(*[F.lit(x) for k, v in sorted(classes.items()) for x in (k, lowest_accepted(v, false_share))]) \
        if classes else F.create_map().cast("map<string,double>")
    return found.select("doc_id", F.filter("spans", lambda s: (s["kind"] < 3) | (s["p"] >= F.element_at(lowest, s["class"])))
                        .alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    kinds = F.array(*map(F.lit, KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), count(3).alias("n_random"))
