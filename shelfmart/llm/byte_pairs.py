"""Byte-level BPE by ranked merges, and its decoding.

Each distinct piece of text is folded once per worker: of all neighbours whose
joint bytes have a rank, those of the lowest rank merge first, the leftmost
before others. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame

_SPACE = r"\t-\r \x85\xa0  -     　"
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
_KNOWN_PIECES = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece, in time n log n of its length."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    ends = list(range(1, n + 1))  # where the part that begins here ends; 0 once merged away
    befores = list(range(-1, n - 1))
    queue = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, i, end = heapq.heappop(queue)
        middle = ends[i]
        if not middle or middle >= n or ends[middle] != end:
            continue  # one of the two has merged otherwise meanwhile
        ends[i], ends[middle] = end, 0
        if end < n:
            befores[end] = i
            rank = ranks.get(piece[i:ends[end]])
            if rank is not None:
                heapq.heappush(queue, (rank, i, ends[end]))
        if befores[i] >= 0:
            rank = ranks.get(piece[befores[i]:end])
            if rank is not None:
                heapq.heappush(queue, (rank, befores[i], end))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:ends[i]]])
        i = ends[i]
    return out


class PairCoder(dict):
    """Encodes texts to little-endian 32-bit ids and back; remembers pieces up to a bound."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.pieces = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT).findall

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _KNOWN_PIECES:
            self.clear()
        ids = merge(piece.encode(), self.ranks)
        found = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text or "")))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, memoryview(ids).cast("I")))


_CODERS: dict[str, PairCoder] = {}


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the bytes that the ids stand for.

    ``ranks`` is the path of a rank file that every executor can read. Null texts
    count as empty and have no ids. Columns of those names are replaced.
    """
    kept = docs.drop("token_ids", "decoded")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if ranks not in _CODERS:
            _CODERS[ranks] = PairCoder(ranks)
        coder = _CODERS[ranks]
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                ids = [coder.encode(t) for t in part["text"]]
                yield part.assign(token_ids=ids, decoded=[coder.decode(i) for i in ids])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInPandas(encode, f"{schema}, token_ids binary, decoded binary")
