"""Corpus operators against brute force on small rows made up for these tests."""

import functools
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from reviewlens.llm import (bpe_codec, decontamination, exact_dedup, line_dedup, near_dedup, quality, secrets,
                            sharding, token_counts, toxicity)
from reviewlens.llm.corpus import text_bytes
from reviewlens.sources.tables import unique_name

SCHEMA = "doc_id bigint, text string, digest int, run string"  # two extra columns share names with internal ones
TOKENIZER = bpe_codec.default_tokenizer()


def prose(rng, words):
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "ken", "lu", "sh"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    long = prose(rng, 6000)
    base = prose(rng, 300)
    edited = base.split(" ")
    edited[120] = "changed"
    out = [None, "", " ", "a", "a", "same  text\there", "same text here", "same\ntext here", long, long, base,
           " ".join(edited), base.upper() + "!", prose(rng, 300), "日本語 é \U0001f600", "x" * 5000]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 7, "r") for i, t in texts.items()], SCHEMA).repartition(5)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, texts, empty):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    rows = exact_dedup.exact_duplicates(docs, fan_in=2).collect()
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {min(g) for g in groups.values()}
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_near_copies(docs, empty):
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found[10] == found[11] == found[12] == 10 and found[13] == 13
    assert found[0] == found[1] == found[2] == 0 and found[3] == found[4] == 3 and found[8] == found[9] == 8
    assert near_dedup.near_duplicates(empty).count() == 0
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, c in found.items() if i == c}


def test_near_copies_are_found_among_texts_with_a_long_shared_passage(spark):
    rng = random.Random(6)
    shared = prose(rng, 92)
    rows = []
    for pair in range(30):
        start = f"a{pair} b{pair}"  # each pair has 90 of 100 shingles in common, other texts 88
        rows += [(2 * pair + k, f"{shared} {start} n{pair}x{k} {prose(rng, 9)}", 7, "r") for k in (0, 1)]
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: i - i % 2 for i in range(60)}


def test_short_near_copies_share_a_class(spark):
    rng = random.Random(7)
    rows = []
    for i, words in enumerate(range(8, 19)):  # 4 to 14 shingles, and the same text with one word added
        text = " ".join(f"{w}{i}x{k}" for k, w in enumerate(prose(rng, words).split(" ")))
        rows += [(2 * i, text, 7, "r"), (2 * i + 1, f"{text} more{i}", 7, "r")]
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: i - i % 2 for i in range(22)}


def test_alignment_agrees_with_full_dynamic_programme():
    rng = np.random.default_rng(3)
    for _ in range(60):
        a = rng.permutation(60).astype(np.uint64)
        b = np.delete(a, rng.integers(0, 60, rng.integers(0, 12)))
        if rng.random() < 0.3:
            b = np.roll(b, rng.integers(0, 4))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        want = table[-1, -1] / (len(a) + len(b) - table[-1, -1])
        got = near_dedup.aligned_similarity(a, b)
        assert got == pytest.approx(want) if want >= 0.8 else got < 0.8


@given(st.lists(st.text(st.sampled_from("ab 's\n\tlldre.1é中½<|>"), max_size=25) | st.sampled_from(
    ["<|endoftext|>", "a<|endoftext|> b", "it's 'll  we're"]), min_size=1, max_size=8))
@settings(max_examples=150, deadline=None)
def test_bpe_agrees_with_the_tokenizer_library(batch):
    library = _library()
    with open(TOKENIZER, encoding="utf-8") as f:
        bpe = bpe_codec.encoder(f.read())
    data, ends = text_bytes(pa.array(batch, pa.string()))
    ids, cuts = bpe.encode(data, ends)
    back, back_ends = bpe.decode(ids, cuts)
    for i, text in enumerate(batch):
        assert ids[cuts[i]:cuts[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids
        assert back[back_ends[i]:back_ends[i + 1]].tobytes().decode() == text
    assert bpe.counts(data, ends).tolist() == np.diff(cuts).tolist()


def _library():
    return Tokenizer.from_file(TOKENIZER)


def test_codec_keeps_rows_and_columns(docs, texts, empty):
    ids = bpe_codec.encode(docs, TOKENIZER)
    assert ids.columns == [*docs.columns, "token_ids"]
    back = {r.doc_id: r.decoded for r in bpe_codec.decode(ids.select("doc_id", "token_ids"), TOKENIZER).collect()}
    assert back == {i: t or "" for i, t in texts.items()}
    assert bpe_codec.encode(empty, TOKENIZER).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_come_from_the_cache_the_second_time(spark, docs, texts, empty, scratch, name):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], name), os.path.join(scratch, unique_name("cache"))
    first = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path, cache).collect()}
    if name.endswith(".json"):
        library = Tokenizer.from_file(path)
        assert first == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    cached = spark.read.parquet(cache)
    assert cached.count() == len({t or "" for t in texts.values()})
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path, cache).collect()} == first
    assert spark.read.parquet(cache).count() == cached.count()
    assert token_counts.count_tokens(empty, path, cache).count() == 0


def test_shards_are_the_smallest_possible(docs, texts, empty):
    rows = sharding.even_shards(docs, 4).collect()
    by_shard, home = defaultdict(list), {}
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert home.setdefault(text, r.shard) == r.shard
        by_shard[r.shard].append(r)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by_shard.values())
    groups = defaultdict(int)
    for t in texts.values():
        groups[hashlib.sha256((t or "").encode()).hexdigest()] += len((t or "").encode()) + 1
    sizes = [v for _, v in sorted(groups.items())]

    def fits(capacity):
        used, held = 1, 0
        for s in sizes:
            used, held = (used, held + s) if held + s <= capacity else (used + 1, s)
        return used <= 4

    assert max(sum(r.size for r in part) for part in by_shard.values()) == next(
        c for c in range(max(sizes), sum(sizes) + 1) if fits(c))
    assert sharding.even_shards(empty, 4).count() == 0


def test_repeated_runs_lose_later_copies(spark, empty):
    rng = random.Random(8)
    run = [prose(rng, 12) for _ in range(6)]  # 72 words
    own = [[prose(rng, 15) for _ in range(3)] for _ in range(4)]
    texts = {1: own[0] + run, 2: own[1][:1] + run + own[1][1:], 3: own[2] + run[:2], 4: run + run + own[3]}
    rows = [(i, "\n".join(t), 7, "r") for i, t in texts.items()] + [(5, None, 7, "r"), (6, "", 7, "r")]
    left = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert left[1].text.split("\n") == texts[1] and left[3].text.split("\n") == texts[3]
    assert left[2].text.split("\n") == own[1] and left[2].lines_removed == 6
    assert left[4].text.split("\n") == own[3] and left[5].text == left[6].text == "" and left[2].digest == 7
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_repeated_runs_go_up_to_their_last_line(spark):
    rng = random.Random(9)
    run = [prose(rng, n) for n in (60, 10, 10)]
    own = [prose(rng, 15) for _ in range(4)]
    texts = {1: [own[0], *run, own[1]], 2: [own[2], *run, own[3]], 3: [*run[1:], own[0]], 4: [*run[::-1]]}
    left = {r.doc_id: r.text.split("\n") for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame([(i, "\n".join(t), 7, "r") for i, t in texts.items()], SCHEMA)).collect()}
    assert left == {1: texts[1], 2: own[2:], 3: texts[3], 4: run[:0:-1]}


def test_benchmark_items_are_found_with_other_values(spark, empty):
    item = "On Monday the baker Anton sold 12 loaves and 30 rolls, then Anton carried 5 kg of flour to the mill by noon."
    other = item.replace("Anton", "Maria").replace("12", "44").replace("5 kg", "9 miles")
    mixed = item.replace("then Anton", "then Oskar")  # one name stands for two people
    rows = [(1, f"Before it all. {item} And after it.", 7, "r"), (2, f"before, {other}", 7, "r"), (3, mixed, 7, "r"),
            (4, "nothing of the kind stands here " * 9, 7, "r"), (5, None, 7, "r"), (6, "A B C D E F G H I J K", 7, "r")]
    bench = spark.createDataFrame([(9, item), (9, item), (8, None), (7, "too short")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.rewritten for r in decontamination.contaminated(
        spark.createDataFrame(rows, SCHEMA), bench).collect()}
    assert found == {(1, 9): False, (2, 9): True}
    assert decontamination.contaminated(empty, bench).count() == 0


def test_secrets_by_form_and_by_randomness(spark, empty):
    rng = random.Random(2)
    letters = secrets.ALPHABETS["base64"][:62]
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(60)]  # made up, no real credentials
    rows = [(i, f"key {k} end", 7, "r") for i, k in enumerate(keys)]
    rows += [(100, "token=secret: abcdefghij", 7, "r"), (101, 'API_KEY = "abcdefgh12"', 7, "r"), (102, "AKIA" + "A1" * 6, 7, "r"),
             (103, "0123456789abcdef" * 2, 7, "r"), (104, None, 7, "r"), (105, "SomeVeryLongClassName2Factory1Builder1Impl " * 3, 7, "r")]
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(found[i] == [3] for i in range(60)) >= 54
    assert [found[i] for i in range(100, 105)] == [[], [0], [1], [2], []]
    assert secrets.find_secrets(empty).count() == 0


def test_copies_of_a_random_string_do_not_change_what_is_accepted(spark):
    rng = random.Random(3)
    letters = secrets.ALPHABETS["base64"][:62]
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(100)]  # made up, no real credentials
    copied = next(k for k in keys if 0.2 < secrets.randomness(k, "base64") < 0.25)
    rows = [(i, f"key {k} end", 7, "r") for i, k in enumerate(keys)]

    def accepted(rows):
        return {r.doc_id for r in secrets.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect() if r.spans}

    alone = accepted(rows)
    assert keys.index(copied) in alone
    assert accepted([*rows, (100, f"{copied} " * 5000, 7, "r")]) == alone | {100}


def _auc(scores, labels):
    order = np.argsort(np.argsort(scores))
    good = labels == 1
    return (order[good].sum() - good.sum() * (good.sum() - 1) / 2) / (good.sum() * (~good).sum())


def test_scores_hold_on_held_out_documents(spark, empty):
    rng = random.Random(4)
    rows, labels = [(9000, None, 7, "r"), (9001, "", 7, "r")], []
    for i in range(600):
        words, toxic, good = prose(rng, 60).split(" "), i % 4 == 0, i % 3 > 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["blockhead", "nitwit"])  # mild words made up as labels' cause
        rows.append((i, " ".join(words if good else [w + "###" for w in words]), 7, "r"))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    seen, test = known.where("doc_id % 5 > 0"), [x for x in labels if x[0] % 5 == 0]
    stats = quality.statistics(docs)
    for column, found in ((1, quality.score(stats, quality.fit(stats, seen))), (2, toxicity.score(docs, toxicity.fit(docs, seen)))):
        scores = {r.doc_id: r.score for r in found.collect()}
        assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
        assert _auc(np.array([scores[x[0]] for x in test]), np.array([x[column] for x in test])) > 0.95
    assert toxicity.score(empty, toxicity.fit(docs, known.limit(0))).count() == 0
    assert quality.score(quality.statistics(empty), quality.fit(stats, known.limit(0))).count() == 0
    assert toxicity.drop_toxic(docs, seen).columns == docs.columns


def test_documents_are_read_in_parallel_for_the_fit(spark, scratch):
    def read(batches):
        open(os.path.join(scratch, str(TaskContext.get().partitionId())), "w").close()
        yield from batches

    docs = spark.range(0, 40, 1, 4).selectExpr("id AS doc_id", "'some text' AS text").mapInArrow(read, "doc_id bigint, text string")
    toxicity.fit(docs, spark.range(40).selectExpr("id AS doc_id", "int(id % 2) AS toxic"))
    assert sorted(os.listdir(scratch)) == ["0", "1", "2", "3"]


def test_classes_equal_a_comparison_of_all_pairs(spark):
    """Copies with random edits, and different texts around one long passage, as boilerplate has it."""
    rng = random.Random(21)
    passage, base = prose(rng, 60), prose(rng, 150).split()
    texts = [f"{prose(rng, rng.randint(1, 40))} {passage} {prose(rng, rng.randint(0, 5))}" for _ in range(150)]
    for _ in range(100):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = prose(rng, 1)
        texts.append(" ".join(words))
    texts += [prose(rng, rng.randint(1, 12)) for _ in range(30)]
    found, ends = near_dedup.shingles(*text_bytes(pa.array(texts)))
    sets = [found[a:b] for a, b in zip(ends, ends[1:])]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_dedup.aligned_similarity(sets[i], sets[j]) >= 0.8 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(df).collect()}
    assert [got[i] for i in range(len(texts))] == root
    assert 100 < len(set(root)) < 200


@pytest.mark.parametrize("sizes", [[5], [3, 1, 2, 2], [60_000] + [100] * 60, [40] * 7 + [9_000, 8_000], [0] * 9])
def test_shards_of_few_and_of_giant_texts(spark, sizes):
    rows = [(i, "x" * (n - 4) + f"{i:04d}" if n > 4 else "abc"[:n] + str(i)) for i, n in enumerate(sizes)]
    got = sharding.even_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 8).collect()
    filled = defaultdict(int)
    for r in got:
        filled[r.shard] += r.size
    order = sorted(got, key=lambda r: hashlib.sha256(dict(rows)[r.doc_id].encode()).hexdigest())
    assert [r.shard for r in order] == sorted(r.shard for r in got) and set(filled) <= set(range(8))
    ends = np.cumsum([0] + [r.size for r in order])

    def best(shards, begin, capacity):
        """The largest smallest shard of all cuts within the capacity."""
        if shards == 1:
            size = int(ends[-1] - ends[begin])
            return size if size <= capacity else -1
        return max((min(int(ends[cut] - ends[begin]), rest) for cut in range(begin, len(ends)) if ends[cut] - ends[begin] <= capacity
                    for rest in [memo(shards - 1, cut, capacity)] if rest >= 0), default=-1)

    memo = functools.lru_cache(None)(best)
    capacity = max(filled.values())
    assert best(8, 0, capacity - 1) < 0
    least = min(filled[s] for s in range(8))
    assert least >= 0.9 * best(8, 0, capacity)


def test_benchmark_items_are_found_with_longer_names_and_as_lists(spark):
    item = "On Monday the old baker Anton sold twelve warm loaves to Berta and then some rolls to Carl by the mill."
    sums = "What is 12 + 7 * 3 - 4 + 18 / 6 + 5?"
    names = "we saw Anna, Bert, Carl, Dora, Emil, Fritz, Gerd, Hanna, Ida and Karl"
    bench = spark.createDataFrame([(1, item), (2, sums), (3, names)], "item_id bigint, text string")
    rows = {10: item.replace("Anton", "Mary Ann").replace("Berta", "John Paul Lee"), 11: f"It says: {sums} Nothing else.",
            12: "What is 13 + 8 * 2 - 9 + 11 / 4 + 7?", 13: "we saw Olaf, Paul, Rita, Sven, Tina, Udo, Vera, Willi, Xaver and Zita",
            14: item.replace("warm loaves", "warm and fresh loaves"), 15: f"Then {names} there."}
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(
        spark.createDataFrame(list(rows.items()), "doc_id bigint, text string"), bench).collect()}
    assert found == {(10, 1), (11, 2), (14, 1), (15, 3)}


def test_shingles_do_not_depend_on_the_other_texts_of_a_batch():
    texts = ["one two three four five six seven", "la la la la la la la la", ""]
    alone = [near_dedup.shingles(*text_bytes(pa.array([t])))[0].tolist() for t in texts]
    found, ends = near_dedup.shingles(*text_bytes(pa.array(texts)))
    assert [found[a:b].tolist() for a, b in zip(ends, ends[1:])] == alone
