"""The columns of the document reports against plain Python and the tokenizer library."""

import hashlib
import os
import re
import time

import pytest
from tokenizers import Tokenizer

from reviewlens.llm import bpe_codec, exact_dedup, secrets, token_counts

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def texts_in(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return texts_in(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(bpe_codec.default_tokenizer())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_copies_name_the_row_that_stays(spark, sf0001, corpus):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in corpus.items()}
    groups = {}
    for i in sorted(normal):
        groups.setdefault(normal[i], []).append(i)
    want = {(i, groups[t][0], len(groups[t]), i == groups[t][0], sha256(t)) for i, t in normal.items()}
    got = exact_dedup.document_copies(spark, sf0001).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_known_secrets_are_counted_and_placed(spark, sf001):
    want = {}
    for i, t in texts_in(spark, sf001).items():
        kinds = [[(m.start(), k, m.end()) for m in pattern.finditer(t) if len(m[group]) >= least]
                 for k, (pattern, group, least) in enumerate([(ASSIGN, 2, 8), (ACCESS, 0, 16), (HEX, 0, 32)])]
        spans = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(sum(kinds, []))]
        want[i] = (*map(len, kinds), spans)
    rows = secrets.document_secrets(spark, sf001).collect()
    assert len(rows) == len(want) and any(w[3] for w in want.values())
    for r in rows:
        *counts, spans = want[r.doc_id]
        assert [r.n_assign, r.n_access, r.n_hex] == counts and r.base_sha256 == sha256(",".join(spans))
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == spans


def test_round_trip_gives_the_ids_and_text_of_the_library(spark, sf0001, corpus, library):
    rows = bpe_codec.round_trip(spark, sf0001).collect()
    assert len(rows) == len(corpus)
    for r in rows:
        ids = library.encode(corpus[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(",".join(map(str, ids))))
        assert r.decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False))


@pytest.mark.parametrize("few", [0, 20_000])
def test_token_counts_and_limit(spark, sf0001, corpus, library, monkeypatch, few):
    monkeypatch.setattr(token_counts, "FEW_MISSES", few)
    want = {(i, len(t.encode()), n, n > 1024) for i, t in corpus.items()
            for n in [len(library.encode(t, add_special_tokens=False).ids)]}
    got = token_counts.document_token_counts(spark, sf0001).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_a_text_full_of_secrets_takes_time_in_proportion():
    def seconds(n):
        # Credentials made up for the test: an assignment and a bare string of random letters in each line.
        digests = [hashlib.sha512(str(i).encode()).hexdigest().upper() for i in range(n)]
        text = "\n".join(f"token = {d[:40]}\n{d[40:80]}" for d in digests)
        start = time.process_time()
        assert len(secrets.find_spans(text)) == 2 * n
        return time.process_time() - start

    seconds(100)
    assert seconds(8000) < 10 * seconds(2000)
