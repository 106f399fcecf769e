"""Source mix, prefix trie and lexical search against plain Python, on rows made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from reviewlens.llm import lexical_search, prefix_trie, source_mix

DOCS = "doc_id bigint, source string, text string, size string, rank int"  # the last two share names with result columns


def prose(rng, words):
    return " ".join(rng.choice(["Ta", "ri", "mo", "ken", "lu", "sh", "é", "x9", "o-k"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = [(i, "big" if i % 3 == 0 else rng.choice(["a", "b", "É", None]), prose(rng, rng.choice([1, 5, 40]))) for i in range(600)]
    return out + [(600, "a", None), (601, "a", ""), (602, "b", " \t\n"), (603, "none", None), (604, "b", "mo " * 30_000), (604, "b", "mo " * 30_000)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "s", 1) for r in rows], DOCS).repartition(4)


def test_mix_meets_its_targets(spark, docs, rows):
    weights = source_mix.cycled_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 3, "b": 1, "big": 2, "none": 3, "É": 1, None: 2}
    mix = source_mix.mixed(docs, weights)
    got = mix.collect()
    words = Counter()
    for _, source, text in rows:
        words[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert {r.source: r.source_size for r in got} == dict(words) and len(got) == len(rows)
    open_, left, want = {r.source: r.weight for r in weights.collect()}, 1.5 * sum(words.values()), {}
    while over := [s for s in open_ if left * open_[s] / sum(open_.values()) >= 2 * words[s]]:
        for s in over:
            want[s] = 2 * words[s]
        left = 1.5 * sum(words.values()) - sum(want.values())
        open_ = {s: w for s, w in open_.items() if s not in over}
    want |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    largest, taken = defaultdict(int), Counter()
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.taken == r.copies * r.size
        assert r.source_size == 0 or abs(r.copies - r.target / r.source_size) < 1
        largest[r.source] = max(largest[r.source], r.size)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= largest[s] + 1 for s in words)
    again = source_mix.mixed(docs.repartition(7), weights).collect()
    assert Counter((r.doc_id, r.copies) for r in again) == Counter((r.doc_id, r.copies) for r in got)
    assert source_mix.written_out(mix).count() == sum(r.copies for r in got)


def test_mix_of_nothing(spark, docs):
    none = docs.limit(0)
    assert source_mix.mixed(none, source_mix.cycled_weights(none)).collect() == []
    unweighted = source_mix.mixed(docs, source_mix.cycled_weights(docs.where("source = 'a'")))
    assert {r.source for r in unweighted.where("taken > 0").collect()} == {"a"}


def plain_trie(paths):
    members = defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(conv)
    children, under = Counter(k[:-1] for k in members if k), defaultdict(list)
    for k in members:
        for d in range(len(k) + 1):
            under[k[:d]].append(k)
    out = []
    for k, m in members.items():
        ends = ",".join(map(str, sorted(c for c in m if len(paths[c]) == len(k))))
        out.append((min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k], sum(children[u] == 0 for u in under[k]),
                    sum((len(members[u]) - 1) * len(u[-1][1]) for u in under[k] if u), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "FEW_CHILDREN", 3)
    rng, paths = random.Random(8), {}
    for conv in range(1, 400):
        like = list(paths.get(rng.randrange(1, 400), []))
        path = like[:rng.randint(0, len(like))] + [(rng.choice(["user", ""]), prose(rng, rng.choice([0, 1, 1, 2]))) for _ in range(rng.choice([0, 1, 3, 40]))]
        paths[conv] = path if conv % 3 else [("user", "hello"), ("assistant", "hello")]
    turns = [(c, None if i == 0 else i, r or None, t or None, "x") for c, p in paths.items() for i, (r, t) in enumerate(p)]
    df = spark.createDataFrame([*turns, (None, 1, "user", "lost", "x")], "conv_id bigint, turn int, role string, text string, depth string").repartition(6)
    ids = spark.createDataFrame([(c,) for c in paths] * 2, "conv_id bigint")
    assert sorted(map(tuple, prefix_trie.prefix_trie(df, ids).collect()), key=str) == plain_trie(paths)
    only = {c: p for c, p in paths.items() if p}
    assert sorted(map(tuple, prefix_trie.prefix_trie(df).collect()), key=str) == plain_trie(only)
    assert prefix_trie.prefix_trie(df.limit(0)).collect() == []


def plain_search(rows, items, n=10):
    def split(text):
        plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain)

    bags = [(doc, Counter(split(text))) for doc, _, text in rows]
    full = [b for _, b in bags if b]
    total = sum(sum(b.values()) for b in full)
    df = Counter(t for b in full for t in b)
    out = []
    for item, text in items:
        scored = []
        for doc, bag in bags:
            m = 10 + 90 * sum(bag.values()) * len(full) // total
            score = sum(math.floor(1000 * math.log((2 * len(full) + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in set(split(text)) if bag[t])
            if score > 0:
                scored.append((-score, doc))
        out += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scored)[:n])]
    return sorted(out, key=str)


@pytest.mark.parametrize("at_once", [2000, 7])
def test_search_equals_a_plain_one(spark, docs, rows, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "CELLS_AT_ONCE", 3000)
    rng = random.Random(4)
    items = [(i, prose(rng, rng.randint(1, 12))) for i in range(20)] + [(20, None), (21, "unseen"), (None, "KEN é"), (22, "")]
    table = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    got = sorted(map(tuple, lexical_search.search(docs, table).collect()), key=str)
    assert got == plain_search(rows, items)
    assert lexical_search.search(docs.limit(0), table).collect() == []
    assert lexical_search.search(docs, table.limit(0)).collect() == []


def test_shared_sums_use_common_sets():
    import numpy as np

    queries = [np.array(q, np.uint64) for q in ([1, 2, 3, 4], [1, 2, 3, 4, 5], [1, 2], [], [3, 4, 9])]
    shared = lexical_search.SharedSums(queries)
    scores = np.arange(1, len(shared.terms) + 1)[:, None] * np.array([[1, 10]])
    want = [[scores[np.searchsorted(shared.terms, q), c].sum() for c in range(2)] for q in queries]
    assert shared.totals(scores).tolist() == want and len(shared.levels) >= 2
