"""The text operators against plain-Python versions, on small rows that are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from salespulse.llm import jobs, language, licenses, mixing, near_duplicates, neighbours, packing, pii, quality, sharding, transcripts
from tests.conftest import data_dir

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) * (draw.random() < 0.3) for _ in range(words))


def odd_texts() -> list[tuple]:
    base = prose(1, 120).split()
    edited = [*base[:60], "changed", *base[61:]]
    texts = [None, "", "  \n", "One two", "one TWO", " ".join(base), " ".join(base).upper(), " ".join(edited), prose(2, 30_000), "é ü 你好 " * 40]
    texts += [prose(i, 80) for i in range(10, 20)]
    return [(i, x, ("a", "b", None)[i % 3], "extra") for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_texts(), "doc_id long, text string, source string, size string").repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_hits_its_targets(spark, docs):
    rows = mixing.mix_sources(docs, mixing.cyclic_weights(docs)).collect()
    sizes = {r["doc_id"]: len(words(r["text"])) for r in docs.collect()}
    assert len(rows) == len(sizes) and rows[0]["size"] == "extra"
    assert all(r["mix"]["size"] == sizes[r["doc_id"]] and 0 <= r["mix"]["copies"] <= 3 for r in rows)
    # clamp and reshare by weight until no source is above its limit
    own = {s: sum(r["mix"]["size"] for r in rows if r["source"] == s) for s in ("a", "b", None)}
    weight, left, target, goal = dict(zip(own, (5, 2, 1))), set(own), {}, float(sum(own.values()))
    while left:
        level = goal / sum(weight[s] for s in left)
        over = {s for s in left if weight[s] * level > 3 * own[s]}
        for s in over or left:
            target[s] = min(3 * own[s], weight[s] * level)
            goal -= target[s] if over else 0
        left = left - over if over else set()
    assert {r["source"]: round(r["mix"]["target"], 3) for r in rows} == {s: round(x, 3) for s, x in target.items()}
    assert rows and sorted(rows, key=str) == sorted(mixing.mix_sources(docs, mixing.cyclic_weights(docs)).collect(), key=str)


def test_mix_of_many_documents_is_close(spark):
    rows = spark.createDataFrame([(i, prose(i, 20 + i % 90), "s" + str(i % 4)) for i in range(400)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(rows, mixing.cyclic_weights(rows)).collect()
    for s in {r["source"] for r in mixed}:
        taken = sum(r["mix"]["size"] * r["mix"]["copies"] for r in mixed if r["source"] == s)
        assert taken == pytest.approx(next(r["mix"]["target"] for r in mixed if r["source"] == s), rel=0.03)


def test_mix_keeps_columns_of_its_own_names(docs):
    own = docs.selectExpr("*", "doc_id AS mix", "source AS target", "'x' AS copies")
    times = {r["doc_id"]: r["mix"]["copies"] for r in mixing.mix_sources(own, mixing.cyclic_weights(own)).collect()}
    taken = mixing.sample_mix(own, mixing.cyclic_weights(own))
    assert taken.columns == own.columns
    assert sorted(r["mix"] for r in taken.collect()) == sorted(i for i, n in times.items() for _ in range(n))


def test_quality_counts(docs):
    for r in quality.judge_quality(docs).collect():
        q, w = r["quality"], words(r["text"])
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        again = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)} if len(w) < 500 else None
        assert (q["n_words"], q["word_chars"]) == (len(w), sum(map(len, w)))
        assert again is None or q["n_repeat_words"] == len(again)
        assert not q["kept"] or not q["base_failed"]


def test_quality_bands(spark):
    noise = "".join(random.Random(4).choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(9000))
    text = " ".join(noise[i : i + 60] for i in range(0, 9000, 60))
    lines = "\n".join(f"{i} the same long line again and again with nothing new in it at all" for i in range(300))
    rows = spark.createDataFrame([(1, text), (2, lines), (3, jobs_prose())], "doc_id long, text string")
    assert [r["doc_id"] for r in quality.good_documents(rows).collect()] == [3]


def jobs_prose() -> str:
    draw = random.Random(9)
    return " ".join("".join(draw.choice(["th", "an", "er", "on", "re", "ti", "en", "st"]) for _ in range(draw.randint(1, 4))) for _ in range(800))


def test_bands_learned_from_the_documents(spark):
    base = data_dir("sf0.1")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality")
    judged = quality.judge_quality(docs, quality.learn_bands(docs)).where("NOT quality.base_failed").select("doc_id", "quality.kept")
    counts = {(r["quality"], r["kept"]): r["count"] for r in judged.join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert counts[1, False] <= 0.002 * counts[1, True]
    assert counts[0, False] >= 2 * counts[0, True]


def test_long_runs_of_bad_chunks_count_by_length(spark):
    draw = random.Random(6)
    sound = " ".join("".join(draw.choice("abcdefghijklmnopqrst") for _ in range(draw.randint(2, 9))) for _ in range(60_000))
    junk = " ".join(["the same again and again"] * 1000)
    rows = spark.createDataFrame([(1, sound), (2, sound[:200_000] + " " + junk + " " + sound[200_000:])], "doc_id long, text string")
    assert [r["doc_id"] for r in quality.good_documents(rows).collect()] == [1]


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    marked = [(100, "one<|endoftext|> two  <|endoftext|><|endoftext|>", None, ""), (None, "no id", None, "")]
    docs = docs.unionByName(docs.sparkSession.createDataFrame(marked, docs.schema))
    packed = packing.pack_documents(docs, folder, capacity=256, keep_ids=True)
    rows = packed.collect()
    for doc in docs.collect():
        own = sorted((r for r in rows if r["doc_id"] == doc["doc_id"]), key=lambda r: r["piece"])
        ids = coder.encode(doc["text"] or "", add_special_tokens=False).ids + [0]
        assert sum((r["ids"] for r in own), []) == ids
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:i]) for i in range(len(own))]
        assert all(r["length"] == 256 for r in own[1:]) and (len(ids) > 256 or len(own) == 1)
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in own)
    whole = packing.sequences(packed).collect()
    assert sum(len(r["ids"]) for r in whole) == sum(r["length"] for r in rows)
    for r in rows:
        ids = next(x["ids"] for x in whole if x["sequence_id"] == r["sequence_id"])
        assert ids[r["offset"] : r["offset"] + r["length"]] == r["ids"] and len(ids) <= 256


def test_packing_of_very_long_white_space(spark):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one" + " " * 2_000_000 + "two", "\n" * 2_000_000 + "three", "four" + " \n" * 1_000_000]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces: dict[int, dict] = {i: {} for i in range(3)}
    for r in packing.pack_documents(docs, keep_ids=True).collect():
        pieces[r["doc_id"]][r["start"]] = r["ids"]
    for i, text in enumerate(texts):
        assert [x for _, ids in sorted(pieces[i].items()) for x in ids] == coder.encode(text, add_special_tokens=False).ids + [0]


def test_packing_plan_fills_sequences():
    draw = np.random.default_rng(3)
    lengths = np.minimum(100, draw.lognormal(3, 1, 5000).astype(int) + 1)
    plan = packing.plan_packing(dict(zip(*np.unique(lengths, return_counts=True))), 100)
    used = max(row[2] for row in plan.tolist()) + 1
    assert used <= 1.02 * lengths.sum() / 100 + 1 or used <= (lengths > 50).sum() * 1.02


def brute_groups(rows, percent=80):
    sets = {}
    for i, text in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("block", [256, 16])
def test_near_duplicates_against_brute_force(spark, docs, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    chain = prose(77, 200).split()
    for i in range(400, 700):  # near copies of one text, each with its own changes, and a chain of drifting ones
        draw, copy = random.Random(i), list(chain)
        for _ in range(i % 6):
            copy[draw.randrange(200)] = f"own{i}"
        rows.append((i, " ".join(copy)))
    for i in range(20):
        chain[i * 9] = "drift"
        rows.append((800 + i, " ".join(chain)))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for percent in (80, 85):
        found = near_duplicates.near_duplicates(table, percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_groups(rows, percent)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, (_, g) in brute_groups(odd_texts_pairs()).items() if i == g}


def test_long_texts_have_the_same_runs_in_pieces(monkeypatch):
    texts = pa.array([prose(3, 4000), None, "x" * 5000 + " y", "", " a b\tc  d e f ", "é " * 900])
    whole = list(near_duplicates.run_sets(texts))
    for piece in (1, 7, 1000):
        monkeypatch.setattr(near_duplicates, "PIECE", piece)
        assert all(np.array_equal(a, b) for a, b in zip(whole, near_duplicates.run_sets(texts), strict=True))


def odd_texts_pairs():
    return [(r[0], r[1]) for r in odd_texts()]


def test_corpus_keeps_one_of_two_copies_alike_by_four_fifths(spark):
    import corpus_pipeline

    text = [f"word{i}" for i in range(104)]  # 100 runs of five words, of which two changed words touch ten
    copy = [f"other{i}" if i in (30, 60) else x for i, x in enumerate(text)]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(copy))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.deduplicate(spark, docs, "").collect()] == [1]


def test_shards_move_only_into_the_new_one(spark):
    ids = spark.range(5000).withColumnRenamed("id", "doc_id")
    both = sharding.assign_shards(sharding.assign_shards(ids, sharding.shard_tree(40)), sharding.shard_tree(41), out="grown").collect()
    assert {r["grown"] for r in both if r["grown"] != r["shard"]} == {40}
    assert {r["shard"] for r in both} == set(range(40))
    heavier = [s if s.shard != 3 else sharding.Shard(3, s.rack, s.region, 4.0) for s in sharding.shard_tree(40)]
    moved = sharding.assign_shards(ids, heavier, out="new").join(sharding.assign_shards(ids, sharding.shard_tree(40)), "doc_id").where("new <> shard").collect()
    assert moved and all(r["new"] < 20 for r in moved)  # nothing moves within the other region, or into it


def test_shard_rows_have_sizes_checksums_and_gapless_slots(spark, docs, tmp_path):
    own = docs.unionByName(docs.where("doc_id < 3"))  # some rows come twice
    own.write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.document_shards(spark, str(tmp_path), shards=4).collect()
    want = [(r["doc_id"], len((r["text"] or "").encode()) + 16, zlib.crc32((r["text"] or "").encode())) for r in own.collect()]
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == sorted(want)
    assert all(r["grown_shard"] in (r["shard"], 4) for r in found)
    for shard in range(4):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_language_held_out(spark):
    rows = {r["doc_id"]: r for r in jobs.document_languages(spark, data_dir("sf0.01")).collect()}
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").collect()}
    held = [i for i in rows if rows[i]["held_out"]]
    assert held and np.mean([rows[i]["lang_pred"] == truth[i] for i in held]) > 0.97


def test_language_odd_rows(spark):
    rows = spark.createDataFrame([(1, "der und die", "de"), (2, "the and of", "en"), (3, None, "en"), (4, "12 !", "de"), (5, "la y el", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["language"]["lang_pred"] for r in language.identify_language(rows, language.train(rows)).collect()}
    assert found[3] == found[4] == "und" and {found[1], found[2], found[5]} <= {"de", "en"}
    empty = language.train(rows.where("false"))
    assert {r["language"]["lang_pred"] for r in language.identify_language(rows, empty).collect()} == {"und"}


#: Made up for the test: none of these belongs to anyone.
PRIVATE = "write a.b+c@mail.example.org, +1 (555) 010-9999 or 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 @x x@y a@@b.c q@w.e@r.t"


def test_personal_data(spark):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    draw = random.Random(5)
    texts = [PRIVATE, "", *("".join(draw.choice("a1@. +-(9") for _ in range(60)) for _ in range(2000))]
    for text in texts:
        want = [(k, m.start(), m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if pii.valid(k, m[0])]
        assert pii.base_spans(text) == want, text
    docs = spark.createDataFrame([(1, PRIVATE), (2, None), (3, ""), (4, "nothing here"), (None, PRIVATE), (None, PRIVATE)], "doc_id long, text string")
    hidden = {r["doc_id"]: r["text"] for r in pii.redact_personal_data(docs, pii.train(docs)).collect()}
    assert hidden[1].startswith("write [EMAIL], [PHONE] or [IP] not 10.0.0.256; card [CARD]") and hidden[2] is None
    assert (hidden[3], hidden[4]) == ("", "nothing here")


def test_personal_data_written_otherwise(spark):
    # made up for the test: none of these belongs to anyone
    text = "Call (017) 555-7713 or write to ana (at) example.com. On 2024-01-15 it was 1 234 567.89 for card 4111.1111.1111.1111 here"
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "text")
    model = pii.train(docs)
    assert all(model.recall[k] > 0.9 for k in (0, 2, 3))
    found = pii.redact_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()["text"]
    assert found == "Call [PHONE] or write to [EMAIL]. On 2024-01-15 it was 1 234 567.89 for card [CARD] here"
    few = pii.train(docs.where("doc_id < 300"))
    assert len(few.trees) == len(model.trees) and few.limits == (np.inf,) * 4  # too few examples for a limit


def test_neighbours_recall_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(1500, 16)).astype(np.float32)
    vectors[1::50] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).collect()
    hits, exact = 0, vectors.astype(float)
    for q in range(0, 1500, 20):
        scores = (exact * exact[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [x[0] for x in own] == list(range(1, 11)) and all(x[2] == pytest.approx(scores[x[1]]) for x in own)
        hits += len(set(order) & {x[1] for x in own})
    assert hits >= 0.9 * 10 * 75 and len(found) == 750


def test_transcript_roles(spark):
    # made up for the test: a chat in three notations, the last without markers
    talks = [[("user", "Why is it so?"), ("assistant", "Because of this.\nAnd that."), ("user", "And now?"), ("assistant", "Nothing.")]] * 3
    marks = [{"user": "User: ", "assistant": "Assistant: "}, {"user": "### User\n", "assistant": "### Assistant\n"}, {"user": "\n", "assistant": "\n"}]
    rows = []
    for i, (talk, mark) in enumerate(zip(talks, marks)):
        parts = [(role, mark[role] + text) for role, text in talk]
        lines = [(line, role, k == 0) for role, part in parts for k, line in enumerate(part.split("\n"))]
        rows.append((i, "\n".join(p for _, p in parts), lines))
    rows.append((8, None, []))
    table = spark.createDataFrame(rows, "conv_id long, text string, lines array<struct<line:string,role:string,opens:boolean>>")
    found = {r["conv_id"]: r for r in transcripts.parse_transcripts(table, transcripts.train(table)).collect()}
    for i, talk in enumerate(talks):
        assert [(t["role"], t["text"]) for t in found[i]["turns"]] == talk
    assert found[8]["turns"] == [] and found[8]["chat"] == ""
    assert found[0]["chat"].startswith("<|user|>\nWhy is it so?\n<|end|>\n<|assistant|>\n")


def test_licenses_are_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "text"), ("a/b/c/COPYING", "x\nLicensed under the Apache License, Version 2.0."), ("a/b/c/d/y.txt", None), ("a/own.txt", "SPDX-License-Identifier: GPL-3.0-or-later"), ("z.txt", ""), (None, "x")]
    found = {r["path"]: (r["license"], r["origin"]) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "own"), "a/b/x.txt": ("MIT", "inherited"), "a/b/c/COPYING": ("Apache-2.0", "own"), "a/b/c/d/y.txt": ("Apache-2.0", "inherited"), "a/own.txt": ("GPL-3.0", "own"), "z.txt": (None, "none")}


def test_reserved_rights_are_not_replaced_by_a_licence_above(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "one two\nAll rights reserved.\nthree"), ("a/y.txt", "Copyright (c) 2020 Some Holder. All rights reserved."), ("a/z.txt", "All rights reserved.\nLicensed under the Apache License, Version 2.0.")]
    found = {r["path"]: (r["license"], r["origin"]) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "own"), "a/x.txt": ("Proprietary", "own"), "a/y.txt": ("Proprietary", "own"), "a/z.txt": ("Apache-2.0", "own")}


def test_headers_over_several_lines_and_whole_licences(spark):
    folder = os.path.dirname(licenses.__file__)
    read = lambda kind, name: open(os.path.join(folder, f"license_{kind}", f"{name}.txt")).read()
    headers = ["AGPL-3.0", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MIT", "MPL-2.0"]
    texts = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"]
    files, want = [("LICENSE", "Released under the MIT License.")], {"LICENSE": ("MIT", 0)}
    for name in headers:
        lines = ["Copyright (C) 2020 Some Holder", "", *read("headers", name).splitlines()]
        files.append((f"{name}.py", "import os\n" + "".join(f"# {x}\n" for x in lines) + "def run():\n    return os.name\n"))
        files.append((f"{name}.c", "/*\n" + "".join(f" * {x}\n" for x in lines) + " */\nint main(void) { return 0; }\n"))
        want |= {f"{name}.py": (name, 1), f"{name}.c": (name, 0)}
    for name in texts:
        files.append((f"{name}/LICENSE", "Some project\n\n" + read("texts", name)))
        want[f"{name}/LICENSE"] = (name, 0)
    files.append(("two/LICENSE", "Copyright 2020 Some Holder\n\n" + read("headers", "BSD-2-Clause")))
    want["two/LICENSE"] = ("BSD-2-Clause", 0)
    found = licenses.scan_notices(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: r["license"] for r in found} == {path: name for path, (name, _) in want.items()}
    assert all(r["notice_line"] >= want[r["path"]][1] for r in found)


def test_notices_beside_code_in_long_lines(spark):
    # made up for the test: minified code in one line, with a notice before, within or without it
    code = "function a(c){return b(c)+(c)};" * 8000
    rows = [("a/x.js", "/* Released under the MIT License. */" + code), ("b/x.js", code + "/* SPDX-License-Identifier: Apache-2.0 */" + code), ("c/x.js", code + " license")]
    rows += [("d/x.c", "/* Copyright (c) 2020 Ana (c). All rights reserved. */ int x;")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r["path"]: r["license"] for r in found} == {"a/x.js": "MIT", "b/x.js": "Apache-2.0", "c/x.js": None, "d/x.c": "Proprietary"}


def test_a_rare_language_gets_its_own_limits(spark):
    rows = [(prose(i, 150), "rare" if i < 130 else "common") for i in range(900)] + [(prose(5000, 150), "common")] * 3000
    bands = quality.learn_bands(spark.createDataFrame(rows, "text string, lang string"))
    assert {kind for kind, _ in bands.curves} == {"rare", "common"}


def test_limits_come_from_all_texts(spark):
    draw = random.Random(8)
    # One text in 50 is long: a part of the texts would hardly show how long sound ones are.
    rows = [(prose(i, 150),) for i in range(6300)] + [(prose(i, 1500 + draw.randrange(2000)),) for i in range(126)]
    docs = spark.createDataFrame(rows, "text string")
    (_, all_), = quality.learn_bands(docs).curves
    (_, again), = quality.learn_bands(docs.union(docs.limit(3000)).repartition(7)).curves
    sizes = [len(r["text"].encode()) for r in quality.judge_quality(docs).where("quality.kept").collect()]
    assert all_ == again and all_.most == pytest.approx(np.quantile(sizes, 0.99, method="inverted_cdf"), rel=0.006)


def test_every_document_teaches_what_personal_data_is(spark):
    # made up for the test: none of these belongs to anyone
    rows = [(i, f"call +1 555 010 {i:04}") for i in range(9000)] + [(i, f"mail a{i}@example.org") for i in range(9000, 9090)]
    model = pii.train(spark.createDataFrame(rows, "doc_id long, text string"))
    assert model.limits[0] < np.inf and model.limits[3] < np.inf


def test_columns_named_as_results(docs):
    own = docs.selectExpr("doc_id", "text", "source", "source AS lang", "7 AS quality", "7 AS spans", "7 AS language", "7 AS shard")
    kept = quality.good_documents(own)
    assert kept.columns == own.columns and {r["quality"] for r in kept.collect()} == {7}
    found = pii.find_personal_data(quality.judge_quality(own), pii.train(own))
    found = sharding.assign_shards(language.identify_language(found, language.train(own)), sharding.shard_tree(4))
    assert sorted(found.columns) == sorted(own.columns)
    for r in found.collect():
        assert "kept" in r["quality"] and "lang_pred" in r["language"] and isinstance(r["spans"], list) and 0 <= r["shard"] < 4


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert mixing.mix_sources(none, mixing.cyclic_weights(none)).count() == 0
    assert quality.judge_quality(none).count() == packing.pack_documents(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == pii.find_personal_data(none, pii.train(none)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors).count() == 0
    assert licenses.scan_licenses(none.selectExpr("source AS path", "text")).count() == 0


def test_whole_pipeline(spark):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, data_dir("sf0.001"))
    packed = result.collect()
    assert packed and len({(r["sequence_id"], r["offset"]) for r in packed}) == len(packed)
    assert sum(len(r["ids"]) for r in packing.sequences(result).collect()) == sum(r["length"] for r in packed)
