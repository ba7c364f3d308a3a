"""Token ids, spelling variants and divergences against other ways to get them."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salespulse.llm import bpe, divergence, jobs, packing, spelling

LOWER = str.maketrans(spelling.UPPER, spelling.LOWER)

# Made up for the tests: letters with special upper cases, marks that combine, digits, blanks and markers of all kinds.
PIECES = [
    "a", "A", "b", "ß", "Σ", "İ", "é", "é", "́", "中", "文", "\U0001f600", "‍", "\x85", "\xa0", "\x1c", " ", "\n", "1", "²", "'s", "'LL",
    "<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "<", "|", "_", "…", "՘", "Ɤ", "the", "Ing", "ﬁ", "\0", "﻿", "aaaa", "한",
]


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema).repartition(3)


def written(rows) -> str:
    base = tempfile.mkdtemp(prefix="documents-")
    rows.write.parquet(f"{base}/documents.parquet")
    return base


def test_token_ids_equal_those_of_the_library(spark):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(3)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randrange(30))) for _ in range(4000)]
    texts += ["a" * 5001, "ab" * 3000 + "c", "".join(draw.choice("abcdefgh") for _ in range(100_000)), "中文字" * 2000, "!" * 9999, " " * 2_000_000, "\n" * 2_000_000 + "x", "", None, None]
    docs = table(spark, list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in docs.select("doc_id", bpe.encoder()("text").alias("ids")).collect()}
    want = [e.ids for e in coder.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [list(got[i].ids) for i in range(len(texts))] == want
    decoded = coder.decode_batch(want, skip_special_tokens=False)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = {r.doc_id: tuple(r) for r in jobs.word_tokens(spark, written(docs)).collect()}
    assert rows == {i: (i, len(ids), sha(" ".join(map(str, ids))), sha(text)) for i, (ids, text) in enumerate(zip(want, decoded))}


def test_decoding_passes_over_unknown_ids(spark):
    ids = spark.createDataFrame([(1, [320, None, -5, 10**6, 49407]), (2, None), (3, [])], "k int, ids array<int>")
    assert {r.k: r.text for r in ids.select("k", bpe.decoder()("ids").alias("text")).collect()} == {1: "a</w>   <|endoftext|>", 2: "", 3: ""}


def test_decoding_holds_little_more_than_its_result(spark):
    ids = pa.array([list(range(300, 1300))] * 3000, pa.list_(pa.int32()))
    own, usual = pa.proxy_memory_pool(pa.default_memory_pool()), pa.default_memory_pool()
    pa.set_memory_pool(own)
    try:
        size = sum(part.nbytes for part in bpe.decoder().func(iter([ids])))
    finally:
        pa.set_memory_pool(usual)
    assert own.max_memory() < 2.5 * size


def test_texts_go_to_python_in_small_batches(spark):
    session = spark.newSession()
    docs = session.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 2000) AS text")
    packing.pack_documents(docs.limit(1))
    size = F.arrow_udf(lambda texts: pa.array([texts.nbytes] * len(texts)), "long")
    assert docs.select(size("text").alias("n")).agg(F.max("n")).first()[0] < 8 << 20


def near(a: str, b: str) -> bool:
    """One letter inserted, deleted or replaced, tried at each place."""
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) < 2 and any(a[:i] + a[i + (len(a) == len(b)) :] == b[:i] + b[i + 1 :] for i in range(len(b)))


def variants(counts: dict[str, int]) -> dict[str, tuple]:
    links = defaultdict(list)
    for a, b in itertools.permutations(counts, 2):
        if near(a, b):
            links[a].append(b)
    forms = {}
    for w, n in counts.items():
        best = min(links[w], key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
    out = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (n, len(links[w]), forms[w], counts.get(forms[w]), root)
    return out


def test_variants_equal_those_of_comparing_all_words(spark):
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(5, 8))) for _ in range(300)}
    for length in (62, 63, 64, 65, 66, 300):  # around the length from which words are joined by their halves
        long = "".join(draw.choice("xyz") for _ in range(length))
        words |= {long, long[1:], long[:-1], long[:30] + "q" + long[31:], long + "z", "q" + long, long[: length // 2] + "q" + long[length // 2 :]}
    counts = {w: draw.choice([3, 3, 6, 7, 12, 30, 70]) for w in words}
    got = spelling.spelling_variants(table(spark, [*counts.items(), (None, 4)], "word string, n long"))
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got.collect()} == variants(counts)
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_documents_with_typing_errors(spark):
    # Made-up texts: accents, upper case that is kept or not, and enough copies that some lose a letter.
    texts = ["Sembrar sembrar SEMBRAR semBrarÉ", "sembrar, arroz arrozal; arroces", "naïve NAÏVE naive abcd", None, "", "12 !"] * 60
    docs = table(spark, list(enumerate(texts)), "doc_id long, text string")
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    want = variants({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    got = jobs.spelling_forms(spark, written(docs)).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == want


def divergences(rows, min_docs: int, top: int) -> list[tuple]:
    """All figures with Python's whole numbers of any size."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        own = {s: c for (of, s), c in counts.items() if of == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        shares, usual = {s: share(c) for s, c in own.items()}, share(sum(own.values(), Counter()))
        for s, p in shares.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s]
            terms = [(-apart(p[t], usual[t]), t.encode()) for t in kept if own[s][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [divergence.SHARD_CELLS, 7])
def test_divergences_equal_those_of_whole_numbers(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "SHARD_CELLS", cells)
    draw = random.Random(11)
    words = ["Uno", "dos", "DOS", "tres-cuatro", "año", "Año", "ÉL", "中文", "x\0y", "cinco6seis", "~", "\x7f"]
    rows = [(draw.choice(["es", "en", "", None]), draw.choice(["a", "b", "c", "", None]), " ".join(draw.choice(words) for _ in range(draw.randrange(9)))) for _ in range(400)]
    rows += [("fr", "a", None), ("fr", "b", "rare words only"), ("de", "a", ""), ("es", "a", "uno " * 50_000)] + [("es", "only", "uno dos")] * 3
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int").repartition(4)
    got = divergence.source_divergences(docs, min_docs=10, top=3)
    assert sorted(map(tuple, got.collect())) == divergences(rows, 10, 3)


def test_shares_of_large_counts_are_exact():
    import numpy as np

    draw = random.Random(2)
    pairs = [(draw.randrange(total + 1), total) for total in [draw.randrange(1, 9 * 10**15) for _ in range(1000)]] + [(5, 5), (0, 1)]
    count, total = (np.array(x, np.int64) for x in zip(*pairs))
    assert divergence.billionths(count, total).tolist() == [1 + 10**9 * c // t for c, t in pairs]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    base = written(empty)
    for job in (jobs.word_tokens, jobs.spelling_forms, jobs.source_divergences):
        assert job(spark, base).count() == 0
