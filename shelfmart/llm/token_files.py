"""Token ids in files compressed by a range asymmetric numeral system.

Each file has one table of token frequencies, shared by its blocks. A block
deals its tokens out to many interleaved coders that advance together; their
states at the block's start are its checkpoint, so that any block can be decoded
without the others, and a checksum guards its ids.

Layout, little-endian: magic, length of the JSON head, head, then the arrays that
the head lists (document ids, document lengths, symbols, frequencies, and states
and words of each block), then a line feed.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmart.llm.files import list_files, open_file, write_files

MAGIC = b"TOKENS1\n"
FILE_TOKENS = 1 << 21
BLOCK_TOKENS = 1 << 20
LOW = np.uint64(1 << 31)
_HALF = np.uint64(32)
_KNOWN_WORDS = 250_000
_MARKS = "!\"#$%&()*+,-./:;<=>?@[]_{|}"


def scaled_frequencies(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Positive frequencies in proportion to the counts, and the power of two they add up to."""
    bits = max(12, int(len(counts) - 1).bit_length() + 2)
    total = 1 << bits
    spare = total - len(counts)
    exact = counts / counts.sum() * spare
    freq = np.floor(exact).astype(np.int64) + 1
    short = total - int(freq.sum())
    freq[np.argsort(exact - np.floor(exact), kind="stable")[::-1][:short]] += 1
    return freq, bits


def encode_block(symbols: np.ndarray, freq: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """States of the coders and the words that a decoder reads, in its order."""
    lanes = min(4096, max(1, len(symbols) // 64))
    first = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
    freq, shift = freq.astype(np.uint64), np.uint64(bits)
    most = freq << np.uint64(63 - bits)
    state, out = np.full(lanes, LOW), []
    for start in range((len(symbols) - 1) // lanes * lanes, -1, -lanes):
        part = symbols[start:start + lanes]
        f, x = freq[part], state[:len(part)]
        full = x >= most[part]
        out.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _HALF, x)
        whole = x // f
        state[:len(part)] = (whole << shift) + (x - whole * f) + first[part]
    return state, np.concatenate(out[::-1]) if out else np.zeros(0, np.uint32)


def decode_block(state: np.ndarray, words: np.ndarray, n: int, freq: np.ndarray, bits: int) -> np.ndarray:
    """The symbols of a block from its checkpoint and words."""
    lanes, state = len(state), state.copy()
    first = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
    by_slot = np.repeat(np.arange(len(freq)), freq)
    freq, shift, mask = freq.astype(np.uint64), np.uint64(bits), np.uint64((1 << bits) - 1)
    out, read = np.empty(n, np.int64), 0
    for start in range(0, n, lanes):
        x = state[:min(lanes, n - start)]
        slot = x & mask
        symbol = by_slot[slot.astype(np.int64)]
        out[start:start + len(x)] = symbol
        x = freq[symbol] * (x >> shift) + slot - first[symbol]
        empty = np.flatnonzero(x < LOW)
        x[empty] = (x[empty] << _HALF) | words[read:read + len(empty)].astype(np.uint64)
        read += len(empty)
        state[:len(x)] = x
    return out


def pack_documents(doc_ids: list[int | None], documents: list[bytes], block_tokens: int = BLOCK_TOKENS) -> bytes:
    """A file of documents given as little-endian 32-bit token ids; those without a document id come first."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    counts = np.bincount(ids)
    table = np.flatnonzero(counts)
    symbols = (np.cumsum(counts > 0) - 1)[ids]
    freq, bits = scaled_frequencies(counts[table]) if len(ids) else (np.zeros(0, np.int64), 12)
    arrays = [np.array([i or 0 for i in doc_ids], "<i8"), np.array([len(d) // 4 for d in documents], "<i8"), table.astype("<u4"), freq.astype("<u4")]
    blocks = []
    for start in range(0, len(ids), block_tokens):
        part = symbols[start:start + block_tokens]
        arrays += encode_block(part, freq, bits)
        blocks.append([len(part), zlib.crc32(ids[start:start + block_tokens].tobytes())])
    head = json.dumps({"bits": bits, "blocks": blocks, "arrays": [[a.dtype.str, len(a)] for a in arrays],
                       "unnamed": doc_ids.count(None), "first": doc_ids[0], "last": doc_ids[-1], "n_tokens": len(ids)}).encode()
    return MAGIC + struct.pack("<I", len(head)) + head + b"".join(a.tobytes() for a in arrays) + b"\n"


def _head(file) -> tuple[dict, int]:
    start = file.read(12)
    if start[:8] != MAGIC:
        raise ValueError("not a token file")
    length = struct.unpack("<I", start[8:])[0]
    return json.loads(file.read(length)), 12 + length


def unpack_documents(file) -> Iterator[tuple[int | None, np.ndarray]]:
    """Document ids and token ids of an open file, block by block."""
    head, at = _head(file)
    places = []
    for kind, n in head["arrays"]:
        places.append((at, kind, n))
        at += np.dtype(kind).itemsize * n

    def load(i: int) -> np.ndarray:
        place, kind, n = places[i]
        file.seek(place)
        return np.frombuffer(file.read(np.dtype(kind).itemsize * n), kind)

    doc_ids, lengths, table, freq = (load(i) for i in range(4))
    left, block = np.zeros(0, "<u4"), 0
    named = [None] * head["unnamed"] + doc_ids[head["unnamed"]:].tolist()
    for doc_id, length in zip(named, lengths.tolist()):
        parts, have = [left], len(left)
        while have < length:
            n, checksum = head["blocks"][block]
            symbols = decode_block(load(4 + 2 * block), load(5 + 2 * block), n, freq.astype(np.int64), head["bits"])
            ids = table[symbols]
            if zlib.crc32(ids.tobytes()) != checksum:
                raise ValueError(f"block {block} does not match its checksum")
            parts.append(ids)
            have, block = have + n, block + 1
        ids = np.concatenate(parts) if len(parts) > 1 else left
        yield doc_id, ids[:length]
        left = ids[length:]


class WordTokens(dict):
    """Token ids of the pieces between spaces, as bytes.

    The tokenizer must drop spaces and line feeds, never join what they part, part
    letters from marks, and treat the letters of a word one by one before its model
    gets them. Words of Western letters then go to the model directly.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = {ord(c): self._prepared(c) for c in map(chr, range(256)) if c.isalpha()}

    def _prepared(self, letter: str) -> str:
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        plain = normalizer.normalize_str(letter) if normalizer else letter
        return "".join(piece for piece, _ in splitter.pre_tokenize_str(plain)) if splitter else plain

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if not stem.isalpha() or max(stem) > "\xff":
            found = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        elif stem != word:
            marks = word[len(stem):]
            found = self[stem] + self[marks]
        else:
            ids = [t.id for t in self.model.tokenize(word.translate(self.letters))]
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found

    def encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        """Ids of each text with the end id."""
        end, out = struct.pack("<I", end_id), []
        for text in texts:
            if len(self) > _KNOWN_WORDS:
                self.clear()
            out.append(b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" "))) + end)
        return out


_TOKENS: dict[str, WordTokens] = {}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, file_tokens: int = FILE_TOKENS) -> None:
    """Encode ``(doc_id, text)`` and write the ids in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a tokenizers file that every executor can read.
    A null text is an empty one and holds the end id only. Rows without a ``doc_id``
    come first; their order, and that of rows with equal ids, is open.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _TOKENS.setdefault(tokenizer, WordTokens(tokenizer))
        doc_ids, documents, size = [], [], 0
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                known = [None if unnamed else i for i, unnamed in zip(part["doc_id"].tolist(), part["unnamed"].tolist())]
                for doc_id, ids in zip(known, words.encode(part["text"].tolist(), end_id)):
                    doc_ids.append(doc_id)
                    documents.append(ids)
                    size += len(ids) // 4
                    if size >= file_tokens:
                        yield pd.DataFrame({"content": [pack_documents(doc_ids, documents)]})
                        doc_ids, documents, size = [], [], 0
        if doc_ids:
            yield pd.DataFrame({"content": [pack_documents(doc_ids, documents)]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered = ordered.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("unnamed"), "text")
    write_files(ordered.mapInPandas(pack, "content binary"), folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)``: each document's token ids as little-endian 32-bit
    integers and the number of ids before it in the whole folder."""

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path in batch["path"]:
                with open_file(path) as file:
                    head = _head(file)[0]
                rows.append((path, head["first"], head["last"], head["n_tokens"]))
            yield pd.DataFrame(rows, columns=["path", "first", "last", "n"], dtype=object)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"].tolist()):
                rows, size = [], 0
                with open_file(path) as file:
                    for doc_id, ids in unpack_documents(file):
                        rows.append((doc_id, start, ids.tobytes()))
                        start, size = start + len(ids), size + len(ids)
                        if size > BLOCK_TOKENS:
                            yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"], dtype=object)
                            rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"], dtype=object)

    before = Window.orderBy("first", "last", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = (list_files(spark, folder).mapInPandas(heads, "path string, first long, last long, n long")
             .select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    spread = files.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), "path")
    return spread.mapInPandas(read, "doc_id long, start long, ids binary")
