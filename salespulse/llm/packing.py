"""Packing documents into token sequences of fixed capacity.

Documents longer than a sequence are cut; what is left of them and all other documents are packed whole. Pieces above a
third of the capacity go at most two to a sequence: the longest is matched with the longest that still fits beside it.
Shorter pieces, longest first, then go where the gap is smallest.

Which piece stands where depends only on how many pieces have each length. So the packing is worked out on those
counts, at most one per length, in runs of equal sequences, and each piece then looks up its place. Its cost doesn't
grow with the number of documents.
"""

from __future__ import annotations

import base64
import bisect
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.llm.common import numbered, stored
from salespulse.session import bound_batches
from salespulse.udf import ship_by_value

ship_by_value(__name__)

#: The split rule of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens of the vocabulary that stand for a whole marker in the text, and their ids.
MARKERS = {"<|endoftext|>": 50256}

#: ``tiktoken`` can't split white space of a million characters. Texts with that much are encoded by ``tokenizers``, which
#: gives the same ids, only slower.
LONG_BLANK = re.compile(r"\s{100000}")


def cut_and_encode(ranks: bytes, spec: str, capacity: int, end_id: int, keep_ids: bool):
    """A column function from texts to their pieces.

    ``ranks`` and ``spec`` are the contents of the files that hold the vocabulary for ``tiktoken`` and ``tokenizers``.
    """
    kind = "piece:int,start:long,length:long,ids_crc32:long" + ",ids:array<int>" * keep_ids

    @F.arrow_udf(f"array<struct<{kind}>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken

        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens=MARKERS)
        for texts in batches:
            yield pieces(coder, texts)

    def pieces(coder, texts: pa.Array) -> pa.Array:
        import tokenizers

        ends, rows, ids = [0], [], []
        for text in texts:
            text = text.as_py() or ""
            if LONG_BLANK.search(text):
                tokens = tokenizers.Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids
            else:
                tokens = coder.encode_to_numpy(text, allowed_special="all")
            tokens = np.append(tokens, end_id).astype("<u4")
            first = len(tokens) % capacity or capacity
            starts = [0, *range(first, len(tokens), capacity)]
            for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(tokens)])):
                rows.append((piece, start, end - start, zlib.crc32(tokens[start:end].tobytes())))
                ids += [tokens[start:end].astype(np.int32)] * keep_ids
            ends.append(len(rows))
        columns = [pa.array(x, k) for x, k in zip(zip(*rows) if rows else [()] * 4, [pa.int32()] + [pa.int64()] * 3)]
        if keep_ids:
            columns.append(pa.array(ids, pa.list_(pa.int32())))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, [x.partition(":")[0] for x in kind.split(",")]))

    return encode


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are.

    Each row ``length, first, sequence, each, offset`` holds for the pieces of that length from number ``first`` on, up
    to the next row: ``each`` of them go to every sequence from ``sequence`` on, side by side from ``offset``.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    rows: list[tuple[int, int, int, int, int]] = []
    placed = dict.fromkeys(left, 0)
    gaps: list[int] = []
    open_at: dict[int, list[tuple[int, int]]] = {}
    used = 0

    def place(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        rows.append((length, placed[length], sequence, each, offset))
        placed[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if n and gap:
            if gap not in open_at:
                bisect.insort(gaps, gap)
            open_at.setdefault(gap, []).append((sequence, n))

    large = sorted(x for x in left if 3 * x > capacity)
    for length in reversed(large):
        while left[length]:
            n, at = left[length], bisect.bisect_right(large, min(length, capacity - length)) - 1
            while at >= 0 and left[large[at]] < 1 + (large[at] == length):
                at -= 1
            if at < 0:
                place(length, n, used, 1, 0)
                leave(capacity - length, used, n)
            elif large[at] == length:
                n //= 2
                place(length, 2 * n, used, 2, 0)
                leave(capacity - 2 * length, used, n)
            else:
                n = min(n, left[large[at]])
                place(length, n, used, 1, 0)
                place(large[at], n, used, 1, length)
                leave(capacity - length - large[at], used, n)
            used += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                n = -(-left[length] // (capacity // length))
                leave(capacity, used, n)
                used += n
                continue
            gap = gaps[at]
            sequence, n = open_at[gap].pop()
            if not open_at[gap]:
                del open_at[gap], gaps[at]
            each = min(gap // length, left[length])
            full = min(n, left[length] // each)
            place(length, full * each, sequence, each, capacity - gap)
            leave(gap - each * length, sequence, full)
            leave(gap, sequence + full, n - full)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def places(plan: np.ndarray):
    """A column function from a piece's length and its number among those of that length to sequence and offset."""

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def look_up(length: pa.Array, number: pa.Array) -> pa.Array:
        size, rank = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        order = np.lexsort((rank, size))
        # the last row of the plan that isn't after (length, number), found for all pieces in one merge
        keys = np.concatenate([plan[:, 0], size]), np.concatenate([plan[:, 1], rank]), np.r_[np.zeros(len(plan)), np.ones(len(size))]
        merged = np.lexsort(keys[::-1])
        row = np.empty(len(merged), np.int64)
        row[merged] = np.cumsum(merged < len(plan)) - 1
        _, first, sequence, each, offset = plan[row[len(plan) :]].T
        past = rank - first
        return pa.StructArray.from_arrays([pa.array(sequence + past // each), pa.array(offset + past % each * size)], ["sequence_id", "offset"])

    return look_up


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
    vocabulary: str = "byte_bpe_50k",
    end_id: int = 0,
    keep_ids: bool = False,
) -> DataFrame:
    """Per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and its token ``ids`` if asked for.

    A document is its text's ids and ``end_id``; null counts as empty. Only documents longer than ``capacity`` are cut:
    all their pieces but the first are full. The folder of the vocabulary files (``.tiktoken`` and ``.json``) defaults to
    ``TOKENIZER_DIR``; they are read on the driver. Repeated rows are packed as often as they occur. An empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary)
    with open(f"{path}.tiktoken", "rb") as ranks, open(f"{path}.json", encoding="utf-8") as spec:
        encode = cut_and_encode(ranks.read(), spec.read(), capacity, end_id, keep_ids)
    pieces = stored(docs.select("doc_id", F.explode(encode("text")).alias("_piece")).select("doc_id", "_piece.*"), "pack-pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    rows = numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "_number")
    placed = rows.withColumn("_place", places(plan_packing(counts, capacity))("length", "_number"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    return placed.select(*columns, "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token sequences of pieces packed with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))
