"""Byte-level BPE: texts to packed token ids and back, for any vocabulary given as ranks."""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
SPACE = "\t-\r \x85\xa0  -     　"
PUNCTUATION = ".,;:!?"
# How this family of vocabularies splits a text before merging.
SPLIT = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# What an encoder remembers: at most so many chunks, of at most so many characters each.
KEPT_CHUNKS, LONGEST_KEPT = 500_000, 40
ROWS_AT_ONCE = 1_000


def read_ranks(path: str) -> list[bytes]:
    """Read a rank file (base64 token, rank on each line); returns the tokens by rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[rank] for rank in range(len(ranked))]


class PerfectHash:
    """A minimal perfect hash from each of n different keys to its place in a list of n.

    Keys fall into groups; each group stores the displacement that puts its
    keys into free slots. One hash, two list reads and a comparison decide
    whether any bytes are a key.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size, self.groups = len(keys), len(keys) // 2 + 1
        self.shifts = [0] * self.groups
        self.slots: list[tuple[bytes, int]] = [(b"", -1)] * self.size
        grouped: dict[int, list[tuple[int, bytes, int]]] = {}
        for place, key in enumerate(keys):
            hashed = xxhash.xxh3_64_intdigest(key)
            grouped.setdefault(hashed % self.groups, []).append((hashed, key, place))
        free = set(range(self.size))
        for group, members in sorted(grouped.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:  # nothing to fit: the group names its slot
                slot = free.pop()
                self.shifts[group] = -slot - 1
                self.slots[slot] = members[0][1:]
                continue
            shift = 0
            while True:
                wanted = {self._slot(hashed, shift) for hashed, _, _ in members}
                if len(wanted) == len(members) and wanted <= free:
                    break
                shift += 1
            free -= wanted
            self.shifts[group] = shift
            for hashed, key, place in members:
                self.slots[self._slot(hashed, shift)] = (key, place)

    def _slot(self, hashed: int, shift: int) -> int:
        return ((hashed >> 20) ^ (shift * 0x9E3779B1)) * 0x85EBCA6B % 0xFFFFFFFFFFC5 % self.size

    def find(self, key: bytes) -> int:
        """The key's place, or -1."""
        if not self.size:
            return -1
        hashed = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[hashed % self.groups]
        found, place = self.slots[-shift - 1 if shift < 0 else self._slot(hashed, shift)]
        return place if found == key else -1


class Merger:
    """Merges the bytes of words that are not in the vocabulary as a whole."""

    def __init__(self, tokens: list[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.single = [ranks[bytes([value])] for value in range(256)]
        # Two neighbouring tokens, packed into one number, to the token they make together.
        self.joined = {
            left << 32 | right: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None
            and (right := ranks.get(token[cut:])) is not None
        }

    def merge(self, word: bytes) -> list[int]:
        """Merge the pair of lowest rank next, leftmost first, until no pair makes a token.

        The tokens form a linked list and the possible merges a heap of rank and
        place; an entry counts only if the token there still makes that rank with the next.
        """
        joined, end = self.joined.get, len(word)
        ids = [self.single[value] for value in word]
        after, before = list(range(1, end + 1)), list(range(-1, end))
        makes = [joined(left << 32 | right, -1) for left, right in zip(ids, ids[1:])]
        makes.append(-1)
        heap = [rank << 40 | place for place, rank in enumerate(makes) if rank >= 0]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, place = entry >> 40, entry & 0xFFFFFFFFFF
            if makes[place] != rank:
                continue
            gone = after[place]
            following = after[place] = after[gone]
            ids[place], ids[gone], makes[gone] = rank, -1, -1
            if following < end:
                before[following] = place
                makes[place] = new = joined(rank << 32 | ids[following], -1)
                if new >= 0:
                    heappush(heap, new << 40 | place)
            else:
                makes[place] = -1
            if place:
                left = before[place]
                makes[left] = new = joined(ids[left] << 32 | rank, -1)
                if new >= 0:
                    heappush(heap, new << 40 | left)
        return [token for token in ids if token >= 0]


class Encoder(dict):
    """Maps a chunk of text (white space, then other characters) to its packed ids.

    No split crosses from another character to white space, so chunks can be
    encoded separately. The first `kept_chunks` different short chunks are
    remembered. In any other chunk each match of the split pattern is looked up whole
    by the perfect hash; only what is not in the vocabulary is merged from bytes.
    """

    def __init__(self, tokens: list[bytes], kept_chunks: int = KEPT_CHUNKS) -> None:
        super().__init__()
        self.kept_chunks = kept_chunks
        self.find = PerfectHash(tokens).find
        self.merge = Merger(tokens).merge
        self.split = regex.compile(SPLIT).findall
        self.chunks = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall

    def pieces(self, chunk: str) -> list[str]:
        """The matches of the split pattern, without running it on a plain word."""
        word = chunk.rstrip(PUNCTUATION)
        if word.isalpha() or word[:1] == " " and word[1:].isalpha():
            return [word] if word == chunk else [word, chunk[len(word) :]]
        return self.split(chunk)

    def __missing__(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(chunk):
            raw = piece.encode("utf-8", "surrogatepass")
            place = self.find(raw)
            if place >= 0:
                ids.append(place)
            else:
                ids += self.merge(raw)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= LONGEST_KEPT and len(self) < self.kept_chunks:
            self[chunk] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.chunks(text))) if text else b""


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of batches, so that few texts are held as Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode(rows: DataFrame, tokens: list[bytes], text: str = "text", kept_chunks: int = KEPT_CHUNKS) -> DataFrame:
    """Add `ids`, each text's token ids packed as little-endian unsigned 32-bit integers.

    `tokens` holds the vocabulary by rank and must contain all single bytes. NULL and empty texts
    give no ids. Special tokens' strings are ordinary text. A column named `ids` is replaced.
    Each worker remembers the ids of `kept_chunks` short chunks: fewer take less memory and more time.
    """
    kept = rows.drop("ids")
    shared = rows.sparkSession.sparkContext.broadcast(Encoder(tokens, kept_chunks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = shared.value.encode
        for batch in in_slices(batches):
            ids = [encode_text(value) for value in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"]
            )

    return kept.mapInArrow(run, kept.select("*", F.lit(b"").alias("ids")).schema)


def decode(rows: DataFrame, tokens: list[bytes], ids: str = "ids") -> DataFrame:
    """Add `decoded`, the bytes that packed `ids` stand for; NULL gives NULL."""
    kept = rows.drop("decoded")
    shared = rows.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = shared.value.__getitem__
        for batch in in_slices(batches):
            texts = [
                None if raw is None else b"".join(map(by_id, np.frombuffer(raw, "<u4").tolist()))
                for raw in batch.column(ids).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"]
            )

    return kept.mapInArrow(run, kept.select("*", F.lit(b"").alias("decoded")).schema)
