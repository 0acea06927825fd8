"""Pack documents into training sequences of a fixed number of tokens.

Best-fit decreasing: pieces are placed from the longest to the shortest, each
into the open window with the least room that still holds it. A segment tree
over the windows' remaining capacity finds that window in logarithmic time.
Documents longer than a window are first cut into full windows.

Every task packs the documents it reads, a bounded number of tokens at a time,
so nothing is shuffled. The windows that best fit leaves emptiest are then
emptied again and their pieces cut to close the gaps of the others, so each
packed block pads less than one sequence in all.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The separator after each document, as an id of the vocabulary.
END_OF_DOCUMENT = 0
#: Tokens that a task packs at a time.
BLOCK_TOKENS = 8_000_000
#: How the byte-level vocabulary divides text before merging bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"

SCHEMA = "doc_key long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def encoder(vocabulary: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: one base64 token and its id a line."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


class DocumentEncoder:
    """Token ids of whole texts, by the rank file ``vocabulary`` and, for texts that its engine refuses, by the tokenizer file beside it.

    The engine gives up on very long runs of white space.
    """

    def __init__(self, vocabulary: str) -> None:
        self._fast = encoder(vocabulary).encode_to_numpy
        self._other = f"{os.path.splitext(vocabulary)[0]}.json"
        self._thorough: Tokenizer | None = None

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self._fast(text, allowed_special="all").astype("<u4")
        except ValueError:
            self._thorough = self._thorough or Tokenizer.from_file(self._other)
            return np.asarray(self._thorough.encode(text, add_special_tokens=False).ids, dtype="<u4")


class OpenWindows:
    """Windows counted by remaining capacity, with a segment tree to find the tightest that fits."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += n
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self._windows[room].append(window)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``length``, and that room."""
        node = length + self._leaves
        if not self._count[node]:
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node + (not self._count[2 * node])
        room = node - self._leaves
        self._add(room, -1)
        return self._windows[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each 1 to ``capacity``) grouped into windows by best-fit decreasing."""
    windows: list[list[int]] = []
    unfilled = OpenWindows(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = unfilled.take(lengths[i])
        if found is None:
            windows.append([])
            found = len(windows) - 1, capacity
        windows[found[0]].append(i)
        if found[1] > lengths[i]:
            unfilled.put(found[0], found[1] - lengths[i])
    return windows


def pack(documents: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, window, offset) that hold each token of each document once.

    ``documents`` are lengths. The unused room of all windows together is less than one window.
    """
    pieces = []
    whole: list[list[tuple[int, int, int]]] = []
    for d, n in enumerate(documents):
        whole += [[(d, start, capacity)] for start in range(0, n - capacity + 1, capacity)]
        if n % capacity:
            pieces.append((d, n - n % capacity, n % capacity))
    windows = [[pieces[i] for i in w] for w in best_fit([p[2] for p in pieces], capacity)]
    fill = [sum(p[2] for p in w) for w in windows]
    order = sorted(range(len(windows)), key=lambda w: (-fill[w], w))
    keep = -(-sum(fill) // capacity)
    loose = [p for w in order[keep:] for p in windows[w]]
    for w in order[:keep]:
        while fill[w] < capacity and loose:
            d, start, n = loose.pop()
            cut = min(n, capacity - fill[w])
            windows[w].append((d, start, cut))
            fill[w] += cut
            if cut < n:
                loose.append((d, start + cut, n - cut))
    out = []
    for w, inside in enumerate(whole + [windows[w] for w in order[:keep]]):
        offset = 0
        for d, start, n in inside:
            out.append((d, start, n, w, offset))
            offset += n
    return out


def pack_documents(documents: DataFrame, key: Column, text: Column, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """One row per packed piece: where it comes from, where it goes, and its token ids.

    ``key`` is an integer carried through as ``doc_key``. A document's tokens
    are those of its text followed by one end-of-document id, so an empty or
    null text gives one piece of one token. Equal rows are packed separately.
    ``ids`` holds little-endian 32-bit integers. An empty table gives no rows.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = DocumentEncoder(vocabulary)
        end = np.asarray([END_OF_DOCUMENT], dtype="<u4").tobytes()
        sequences = (TaskContext.get().partitionId()) << 33
        keys: list[int | None] = []
        ids: list[bytes] = []
        held = 0

        def block() -> pa.RecordBatch:
            nonlocal sequences
            rows = pack([len(x) // 4 for x in ids], capacity)
            which, start, length, window, offset = (np.asarray(c, dtype=np.int64) for c in zip(*rows, strict=True))
            sizes = np.asarray([len(x) // 4 for x in ids], dtype=np.int64)
            columns = [
                pa.array([keys[d] for d in which], pa.int64()), pa.array(start), pa.array(length), pa.array(sizes[which]),
                pa.array(window + sequences), pa.array(offset),
                pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in rows], pa.binary()),
            ]
            sequences += int(window.max()) + 1
            return pa.RecordBatch.from_arrays(columns, ["doc_key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(k)
                ids.append(encode(text.as_py()).tobytes() + end)
                held += len(ids[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield block()
                    keys, ids, held = [], [], 0
        if ids:
            yield block()

    return documents.select(key.cast("long").alias("k"), F.coalesce(text, F.lit("")).alias("t")).mapInArrow(packed, SCHEMA)


def packed_pieces(documents: DataFrame, vocabulary: str | None = None, capacity: int = 1024) -> DataFrame:
    """``pack_documents`` over a table of documents, with a checksum instead of each piece's ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(documents, F.col("doc_id"), F.col("text"), vocabulary, capacity).select(
        F.col("doc_key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
