"""Byte-level BPE over many words at once, in numpy.

The symbols of all distinct words of a batch lie in one flat array.  In each
merge round every word merges its lowest-ranked pair, wherever that pair
occurs in the word; ranks come from a binary search over the sorted keys of
all mergeable pairs.  A round costs a few array operations whatever the number
of words, and the rounds end when no word has a pair left to merge.

Text is first cut into words as the published byte-level pattern does
(contractions; letters, digits or other signs with one leading space; white
space).  That too is array work: each character gets a class and the
boundaries follow from neighbouring classes.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import regex

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
NO_PAIR = np.iinfo(np.int32).max


def character_classes() -> np.ndarray:
    """The class of every code point, as the pattern's \\p{L}, \\p{N} and \\s see it."""
    table = np.zeros(0x110000, np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    every = "".join(map(chr, points))
    at = np.array(points)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, every):
            table[at[m.start():m.end()]] = kind
    return table


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBPE:
    """Encodes and decodes batches of texts with a byte-level BPE tokenizer file.

    `definition` is the content of a tokenizer.json with a byte-level
    pre-tokenizer, no normaliser and no added prefix space.  Strings of
    special tokens inside a text become those tokens, which is the format's
    default.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        pre = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or spec["normalizer"] \
                or pre.get("add_prefix_space") or not pre.get("use_regex", True):
            raise ValueError("not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        byte_of = _byte_characters()
        self.size = 1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        pieces = [b""] * self.size
        for token, i in vocab.items():
            pieces[i] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        for content, i in self.special.items():
            pieces[i] = content
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_ends = np.cumsum([len(p) for p in pieces])
        self.piece_sizes = np.diff(self.piece_ends, prepend=0)
        self.of_byte = np.zeros(256, np.int32)
        for c, b in byte_of.items():
            self.of_byte[b] = vocab[c]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.classes = character_classes()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, NO_PAIR where there is none."""
        want = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)
        return np.where(self.keys[at] == want, self.ranks[at], NO_PAIR)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte offsets at which words start, and the offsets of special tokens among them."""
        text = data.tobytes()
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        special = []
        if self.special:
            for m in re.finditer(b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True))), text):
                if not cut[m.start() + 1:m.end()].any():
                    special.append(m.span())
                    cut[[*m.span()]] = True
        chars = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        edge = cut[lead]
        kind = self.classes[chars]
        before = np.concatenate(([OTHER], kind[:-1])).astype(np.uint8)
        last = np.concatenate((edge[1:], [True]))  # the text or segment ends with this character
        spaced = np.concatenate(([False], chars[:-1] == 32)) & ~edge & (kind != SPACE)
        start = edge | ((kind != before) & ~spaced)
        # White space before a word gives up its last character, which starts a word of its own
        # or, if it is a space, leads the next one.
        after = np.concatenate((kind[1:], [SPACE]))
        start |= (kind == SPACE) & ~last & (after != SPACE)
        self._contractions(chars, edge, start)
        if special:
            for a, b in special:
                inside = np.searchsorted(lead, [a + 1, b])
                start[inside[0]:inside[1]] = False
        return lead[start], np.array([a for a, _ in special], np.int64)

    @staticmethod
    def _contractions(chars: np.ndarray, edge: np.ndarray, start: np.ndarray) -> None:
        """Let 's 't 're 've 'm 'll 'd be words where an apostrophe starts one."""
        n = len(chars)
        mark = np.flatnonzero(start & (chars == 39))
        mark = mark[mark + 1 < n]
        mark = mark[~edge[mark + 1]]
        one = mark[np.isin(chars[mark + 1], [ord(c) for c in "stmd"])]
        two = mark[mark + 2 < n]
        two = two[~edge[two + 2]]
        pair = chars[two + 1] * 256 + chars[two + 2]
        two = two[np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])]
        for at, size in ((one, 2), (two, 3)):
            start[at + 1] = False
            end = at + size
            start[end[end < n]] = True

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct words, one after another, and each word's count."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        sizes = np.diff(offsets)
        symbol = self.of_byte[data]
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        rank = np.full(len(symbol), NO_PAIR, np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._rank(symbol[inner], symbol[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lowest = np.minimum.reduceat(rank, starts)
            counts = np.diff(starts, append=len(symbol))
            open_ = np.repeat(lowest != NO_PAIR, counts)
            if not open_.all():
                done.append((word[~open_], symbol[~open_]))
                symbol, word, rank = symbol[open_], word[open_], rank[open_]
                lowest, counts = lowest[lowest != NO_PAIR], counts[lowest != NO_PAIR]
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, counts))
            # In a run such as "aaa" the pairs overlap; the first, third, ... of them merge.
            fresh = np.concatenate(([True], (np.diff(at) != 1) | (word[at[1:]] != word[at[:-1]])))
            if not fresh.all():
                index = np.arange(len(at))
                at = at[(index - np.maximum.accumulate(np.where(fresh, index, 0))) % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            touched = np.concatenate((moved, moved[moved > 0] - 1))
            rank[touched] = NO_PAIR
            touched = touched[touched + 1 < len(symbol)]
            touched = touched[word[touched] == word[touched + 1]]
            rank[touched] = self._rank(symbol[touched], symbol[touched + 1])
        word = np.concatenate([w for w, _ in done])
        order = np.argsort(word, kind="stable")
        return np.concatenate([s for _, s in done])[order], np.bincount(word, minlength=len(words))

    def _words(self, data: np.ndarray, offsets: np.ndarray):
        """Distinct words' ids and counts, which word stands where, and where each starts."""
        starts, special = self._word_starts(data, offsets)
        ends = np.append(starts, len(data)).astype(np.int32)
        coded = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]) \
            .dictionary_encode()
        ids, counts = self._merge(coded.dictionary)
        which = coded.indices.to_numpy()
        if len(special):
            first = np.cumsum(counts) - counts
            for w in np.unique(which[np.searchsorted(starts, special)]):
                # One id takes the place of the string's own tokens.
                at = first[w]
                ids[at] = self.special[coded.dictionary[int(w)].as_py()]
                ids = np.delete(ids, np.arange(at + 1, at + counts[w]))
                counts[w] = 1
                first = np.cumsum(counts) - counts
        return ids, counts, which, starts

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        _, counts, which, starts = self._words(data, offsets)
        total = np.concatenate(([0], np.cumsum(counts[which])))
        return np.diff(total[np.searchsorted(starts, offsets)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and the offsets of the texts in them."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        ids, counts, which, starts = self._words(data, offsets)
        first = np.cumsum(counts) - counts
        sizes = counts[which]
        total = np.concatenate(([0], np.cumsum(sizes)))
        flat = np.arange(total[-1]) + np.repeat(first[which] - total[:-1], sizes)
        return ids[flat], total[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and the offsets of the texts in them."""
        sizes = self.piece_sizes[ids]
        total = np.concatenate(([0], np.cumsum(sizes)))
        flat = np.arange(total[-1]) + np.repeat(self.piece_ends[ids] - sizes - total[:-1], sizes)
        return self.piece_bytes[flat], total[offsets]
