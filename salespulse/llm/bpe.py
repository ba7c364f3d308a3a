"""Encoding texts with a word-level BPE vocabulary, and decoding the ids.

A text is normalized and split into words, and each distinct word of a batch is encoded once. All words are merged
together: their symbols lie side by side in one array, and each round finds every word's pair of lowest rank by binary
search over the sorted pairs of the vocabulary, and joins it wherever it stands in that word.

The vocabulary is a JSON file of the public ``tokenizers`` format with byte-level symbols and a suffix at word ends. Ids
and decoded texts equal those of that library.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from salespulse.llm.common import byte_runs
from salespulse.udf import ship_by_value

ship_by_value(__name__)

#: Texts of these characters only are split here. For others the library's own Unicode tables decide what a letter is.
COMMON = r"[\x00-\u036F\u2000-\u206F]*+"

#: Longer words, in symbols, are merged one by one: each of their merges would else cost a round over the whole word.
LONG_WORD = 1024

#: Bytes of text that are encoded together, and ids that are decoded together.
RUN_BYTES = 1 << 20
RUN_IDS = 1 << 17


def byte_symbols() -> list[str]:
    """The character that stands for each byte: printable Latin-1 for itself, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBpe:
    """A vocabulary, from the content of its file."""

    def __init__(self, content: str):
        import regex
        import tokenizers

        spec = json.loads(content)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        self.size = len(vocab)
        left, right, joined = (np.array([vocab[s] for s in part], np.int64) for part in (*zip(*pairs), [a + b for a, b in pairs]))
        order = np.argsort(left * self.size + right)
        self.pairs, self.ranks, self.joined = (left * self.size + right)[order], order, joined[order]
        self.inner, self.last = (np.array([vocab[s + suffix] for s in byte_symbols()], np.int64) for suffix in ("", end))
        self.markers = {t["content"]: t["id"] for t in spec["added_tokens"]}

        rule = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word = regex.compile(rule.replace(r"\s", r"\p{White_Space}"))
        # The same rule for ASCII texts in lower case, which Python's own engine follows twice as fast.
        self.ascii_word = re.compile(rule.replace(r"\s", "\t-\r ").replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"))
        self.common = regex.compile(COMMON)
        self.marker = regex.compile("(" + "|".join(map(regex.escape, self.markers)) + ")")
        # Only the normalizer is needed: the library's own copy of the vocabulary would take several times the memory.
        bare = dict.fromkeys(("truncation", "padding", "pre_tokenizer", "post_processor", "decoder"))
        bare |= {"version": "1.0", "added_tokens": [], "normalizer": spec["normalizer"], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self.normalizer = tokenizers.Tokenizer.from_str(json.dumps(bare)).normalizer
        self.splitter = tokenizers.pre_tokenizers.Split(tokenizers.Regex(rule), "removed", invert=True)

    def words(self, text: str) -> list[str]:
        """The words of a text. A marker such as ``<|endoftext|>`` is a word of its own, as no other word looks like it."""
        import unicodedata

        if "<" in text and (parts := self.marker.split(text))[1:]:
            return [w for part in parts for w in ([part] if part in self.markers else self.words(part))]
        if text.isascii():
            return self.ascii_word.findall(text.lower())
        if self.common.fullmatch(text):
            return self.word.findall(unicodedata.normalize("NFC", text).lower())
        return [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def _look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return at, self.pairs[at] == pairs

    def _merge_one(self, symbols: np.ndarray) -> list[int]:
        """The merges of one long word: pairs wait in a heap by rank, then place."""
        symbols = symbols.tolist()
        after, before = [*range(1, len(symbols)), -1], [-1, *range(len(symbols) - 1)]
        at, known = self._look_up(np.array(symbols[:-1]) * self.size + symbols[1:])
        waiting = [(int(self.ranks[a]), i, int(self.pairs[a]), int(self.joined[a])) for i, a in zip(np.flatnonzero(known).tolist(), at[known].tolist())]
        heapq.heapify(waiting)
        while waiting:
            _, i, pair, joined = heapq.heappop(waiting)
            j = after[i]
            if symbols[i] < 0 or j < 0 or symbols[i] * self.size + symbols[j] != pair:
                continue
            symbols[i], symbols[j], after[i] = joined, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0:
                    key = symbols[k] * self.size + symbols[after[k]]
                    a = int(np.searchsorted(self.pairs, key))
                    if a < len(self.pairs) and self.pairs[a] == key:
                        heapq.heappush(waiting, (int(self.ranks[a]), k, key, int(self.joined[a])))
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words side by side, and where each word begins, and the end."""
        words = words.cast(pa.large_binary())
        ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        raw = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        sizes = np.diff(ends)
        symbols, word = self.inner[raw], np.repeat(np.arange(len(sizes)), sizes)
        last = np.cumsum(sizes) - 1
        symbols[last] = self.last[raw[last]]

        done = []
        whole = {pc.index(words, pa.scalar(m.encode(), words.type)).as_py(): [i] for m, i in self.markers.items()}
        whole |= {w: self._merge_one(symbols[word == w]) for w in np.flatnonzero(sizes > LONG_WORD).tolist() if w not in whole}
        whole.pop(-1, None)
        if whole:
            done += [(np.full(len(ids), w), np.array(ids, np.int64)) for w, ids in whole.items()]
            rest = ~np.isin(word, list(whole))
            symbols, word = symbols[rest], word[rest]

        never = len(self.pairs)
        while len(symbols):
            at, known = self._look_up(symbols[:-1] * self.size + symbols[1:])
            ranks = np.append(np.where(known & (word[:-1] == word[1:]), self.ranks[at], never), never)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            ready = lowest == never
            done.append((word[ready], symbols[ready]))
            hits = np.flatnonzero((ranks == lowest) & ~ready)
            # In a run such as "aaa", the pairs overlap: every other one from the left is joined.
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, hits, 0))
            hits = hits[(hits - run) % 2 == 0]
            symbols[hits] = self.joined[at[hits]]
            left = ~ready
            left[hits + 1] = False
            symbols, word = symbols[left], word[left]

        word, ids = (np.concatenate(x) for x in zip(*done)) if done else (np.empty(0, np.int64),) * 2
        ids = ids[np.argsort(word, kind="stable")]
        return ids, np.append(0, np.cumsum(np.bincount(word, minlength=len(sizes))))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; null counts as empty. Texts are taken in runs of a few megabytes."""
        parts = [self._encode(texts.slice(first, len(ends) - 1)) for first, _, ends in byte_runs(texts, RUN_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def _encode(self, texts: pa.Array) -> pa.Array:
        found = [self.words(text) if text else [] for text in texts.to_pylist()]
        coded = pa.array([w for words in found for w in words], pa.large_string()).dictionary_encode()
        ids, starts = self.encode_words(coded.dictionary)
        index = coded.indices.to_numpy()
        sizes = np.diff(starts)[index]
        ends = np.append(0, np.cumsum(sizes))
        places = np.repeat(starts[index] - ends[:-1], sizes) + np.arange(ends[-1])
        of_text = ends[np.append(0, np.cumsum([len(words) for words in found], dtype=np.int64))]
        return pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), pa.array(ids[places], pa.int32()))


class Tokens:
    """The text of each id of a vocabulary, from the content of its file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        names = {i: s for s, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.texts = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens of each list of ids, with a space between them; null and unknown ids count for nothing.

        Lists are taken in runs of at most ``RUN_IDS`` ids (or one longer list).
        """
        parts, first, ends = [], 0, ids.offsets.to_numpy()
        while first < len(ids):
            end = max(first + 1, int(np.searchsorted(ends, ends[first] + RUN_IDS, "right")) - 1)
            parts.append(self._decode(ids.slice(first, end - first)))
            first = end
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    def _decode(self, ids: pa.Array) -> pa.Array:
        if ids.null_count or ids.flatten().null_count:
            ids = pa.array([[i for i in part or [] if i is not None] for part in ids.to_pylist()], ids.type)
        flat = ids.flatten()
        known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.texts)))
        tokens = pc.fill_null(self.texts.take(pc.if_else(known, flat, None)), "")
        return pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), tokens), " ")


def _content(tokenizer_dir: str | None, vocabulary: str) -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary), encoding="utf-8") as file:
        return file.read()


def encoder(tokenizer_dir: str | None = None, vocabulary: str = "word_bpe_49k.json"):
    """A column function from texts to their token ids, ``array<int>``. Null and empty texts have none.

    The folder of the vocabulary file defaults to ``TOKENIZER_DIR``; the file is read on the driver.
    """
    content = _content(tokenizer_dir, vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBpe(content)
        yield from map(bpe.encode, batches)

    return encode


def decoder(tokenizer_dir: str | None = None, vocabulary: str = "word_bpe_49k.json"):
    """A column function from token ids to the text that they stand for, with word ends and markers as they are."""
    content = _content(tokenizer_dir, vocabulary)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Tokens(content).decode, batches)

    return decode
