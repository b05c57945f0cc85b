"""How the tokens of two vocabularies line up in the same texts."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.bpe import SPACE, SPLIT, Encoder
from tripflow.llm.byte_text import in_pieces
from tripflow.llm.storage import materialise

PIECE_BYTES = 1 << 18
# tiktoken's pattern engine gives up on runs of white space far longer than this.
LONG_RUN = 100_000
LONG_SPACE = re.compile(rf"[{SPACE}]{{{LONG_RUN}}}")
# Pairs of ids whose counts every task holds, 17 bytes each; the others are counted by a join.
COMMON_PAIRS = 1 << 18
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def byte_values() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte, and the byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(visible))
    return {chr(value): value for value in visible} | {chr(256 + at): value for at, value in enumerate(others)}


def byte_level_tokens(vocabulary: bytes) -> list[bytes]:
    """Tokens by id of a byte-level BPE vocabulary file (JSON) whose ids are in the order of its merges."""
    model, values = json.loads(vocabulary)["model"], byte_values()
    tokens = [bytes(map(values.__getitem__, token)) for token in sorted(model["vocab"], key=model["vocab"].get)]
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
    merged = [bytes(map(values.__getitem__, "".join(pair))) for pair in pairs]
    if sorted(model["vocab"].values()) != list(range(len(tokens))) or tokens[len(tokens) - len(merged):] != merged:
        raise ValueError("the vocabulary's ids are not in the order of its merges")
    return tokens


class Side:
    """One vocabulary: encodes texts, and knows each token's bytes and how its id is written in a group."""

    def __init__(self, tokens: list[bytes], inner: str, last: str) -> None:
        self.tokens = tokens
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        self.written = [f"{one}{end}" for end in (inner, last) for one in range(len(tokens))]


class Aligner:
    """Encodes texts by a byte-level BPE (A) and a piece model (B), both starting at a space, and links their tokens."""

    def __init__(self, vocabulary: bytes, pieces: bytes) -> None:
        tokens = byte_level_tokens(vocabulary)
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.bytewise = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.patient = Encoder(tokens)
        self.a = Side(tokens, ",", "|")
        self.b = Side([self._piece(one) for one in range(self.model.get_piece_size())], ",", ";")
        self.written = (self.a.written + self.b.written).__getitem__

    def _piece(self, one: int) -> bytes:
        piece = self.model.id_to_piece(one)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(one) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Token ids of both sides; none for an empty text or one that B does not give back byte by byte.

        A has a token for every byte, so it always gives the text back.
        """
        right = self.model.encode(text)
        spaced = f" {text}"
        if not text or b"".join(map(self.b.tokens.__getitem__, right)) != spaced.encode():
            return [], []
        if len(text) >= LONG_RUN and LONG_SPACE.search(spaced):
            return np.frombuffer(self.patient.encode(spaced), "<u4").tolist(), right
        return self.bytewise.encode_ordinary(spaced), right

    def align(self, texts: list[str]) -> list[tuple]:
        """For each text: tokens of A, of B, groups, links, the groups' digest and the packed pairs.

        Tokens are laid end to end over all texts. Each stretch between two neighbouring ends, of
        either side, is where one token of A and one of B overlap: a link. An end of both sides closes a group.
        """
        left, right = zip(*map(self.encode, texts), strict=True)
        counts_a, counts_b = [np.array([len(ids) for ids in side], np.int64) for side in (left, right)]
        a = np.fromiter(chain.from_iterable(left), np.int64, counts_a.sum())
        b = np.fromiter(chain.from_iterable(right), np.int64, counts_b.sum())
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        ends = ends[np.diff(ends, prepend=0) > 0]
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        both = (ends_a[at_a] == ends) & (ends_b[at_b] == ends)
        closes_a, closes_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        closes_a[at_a[both]] = closes_b[at_b[both]] = True
        pairs = a[at_a] << 32 | b[at_b]
        written = self._written(a, b, closes_a, closes_b)
        first_a, first_b = [np.concatenate([[0], np.cumsum(counts)]) for counts in (counts_a, counts_b)]
        links = np.searchsorted(at_a, first_a)
        groups = np.concatenate([[0], np.cumsum(closes_a)])[first_a]
        out = []
        for place in range(len(texts)):
            here = slice(first_a[place] + first_b[place], first_a[place + 1] + first_b[place + 1])
            digest = sha256("".join(written[here])[:-1].encode()).hexdigest() if here.stop > here.start else ""
            out.append((
                int(counts_a[place]), int(counts_b[place]), int(groups[place + 1] - groups[place]),
                int(links[place + 1] - links[place]), digest, pack(pairs[links[place] : links[place + 1]]),
            ))
        return out

    def _written(self, a: np.ndarray, b: np.ndarray, closes_a: np.ndarray, closes_b: np.ndarray) -> list[str]:
        """All ids as text, with what follows each, group by group: first those of A, then those of B."""
        group_a = np.cumsum(closes_a) - closes_a
        group_b = np.cumsum(closes_b) - closes_b
        place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
        codes = np.empty(len(a) + len(b), np.int64)
        codes[place_a] = a + closes_a * len(self.a.tokens)
        codes[place_b] = b + closes_b * len(self.b.tokens) + len(self.a.written)
        return list(map(self.written, codes.tolist()))


@lru_cache(maxsize=1)
def aligner(vocabulary: bytes, pieces: bytes) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(vocabulary, pieces)


def pack(pairs: np.ndarray) -> bytes:
    """Different pairs in order, then how often each occurs, byte by byte of all values, which compresses well."""
    found, times = np.unique(pairs, return_counts=True)
    return np.concatenate([found, times]).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<i8").ravel()
    return values[: len(values) // 2], values[len(values) // 2 :]


def alignments(rows: DataFrame, vocabulary: bytes, pieces: bytes, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align each distinct text once; returns (texts, pairs).

    `vocabulary` is the content of a byte-level BPE file (JSON), `pieces` that of a sentencepiece model. Special
    tokens' strings are ordinary text. `texts` has a row per distinct text: `text_key` (its SHA-256), `n_a` and
    `n_b` tokens, `n_groups` (the smallest stretches that both sides cut alike), `n_links` (pairs of tokens that
    overlap), `groups_sha256`, `n_best` (links whose pair is the most frequent of its B id) and `count_sum` (the
    pairs' counts, summed over the links). `pairs` has a row per linked pair of ids, `a` and `b`, its `count` over
    all rows, repeated texts included, and whether it is `best` for its B id. NULL, empty and texts that either
    side does not give back as they were have no tokens: zeros, and '' as digest. No rows give no rows.
    """
    shared = rows.sparkSession.sparkContext.broadcast((vocabulary, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link = aligner(*shared.value).align
        for batch in batches:
            sizes = np.concatenate([[0], np.cumsum(batch.column("size").to_numpy())])
            for start, stop in in_pieces(sizes, PIECE_BYTES):
                piece = batch.slice(start, stop - start)
                columns = list(zip(*link(piece.column("text").to_pylist()), strict=True))
                kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("text_key"), piece.column("copies"),
                     *[pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]],
                    ["text_key", "copies", *MEASURES, "groups_sha256", "packed"],
                )

    texts = rows.groupBy(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).agg(F.count("*").alias("copies"))
    aligned = materialise(
        texts.select(text_key("text").alias("text_key"), "copies", "text", (F.octet_length("text") + 1).cast("long").alias("size"))
        .mapInArrow(align, "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long,"
                           " groups_sha256 string, packed binary")
    )
    pairs = materialise(pair_counts(aligned))
    return _weighed(aligned, pairs), pairs.select(
        F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "count", "best"
    )


def text_key(text: str):
    """What a text is known by once it has been aligned; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """`count` of each `pair` over all texts and their copies, and whether it is the `best` of its B id."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for packed, copies in zip(batch.column("packed").to_pylist(), batch.column("copies").to_pylist(), strict=True):
                pairs, counts = unpack(packed)
                found.append(pairs)
                times.append(counts * copies)
            pairs, at = np.unique(np.concatenate(found), return_inverse=True)
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(sums, at, np.concatenate(times))
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(sums)], ["pair", "count"])

    counted = aligned.select("packed", "copies").mapInArrow(add, "pair long, count long")
    counted = counted.groupBy("pair").agg(F.sum("count").alias("count"))
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = counted.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))
    return counted.join(highest, second == F.col("second")).select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")
    )


def _weighed(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sum each text's links over the pairs' counts: the most frequent pairs from a table, the others by a join."""
    common = pairs.orderBy(F.desc("count"), "pair").limit(COMMON_PAIRS).toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(
        tuple(common.column(name).to_numpy() for name in ("pair", "count", "best"))
    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for batch in batches:
            sums, bests, others, times_of = [], [], [], []
            for packed in batch.column("packed").to_pylist():
                found, times = unpack(packed)
                at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
                hit = known[at] == found if len(known) else np.zeros(len(found), bool)
                sums.append(int((counts[at[hit]] * times[hit]).sum()))
                bests.append(int((best[at[hit]] * times[hit]).sum()))
                others.append(found[~hit])
                times_of.append(times[~hit])
            bounds = pa.array(np.concatenate([[0], np.cumsum([len(one) for one in others])]).astype(np.int32))
            rest = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(one))) for one in (others, times_of)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in ("text_key", *MEASURES, "groups_sha256")],
                 pa.array(bests, pa.int64()), pa.array(sums, pa.int64()), *rest],
                ["text_key", *MEASURES, "groups_sha256", "n_best", "count_sum", "others", "times"],
            )

    summed = materialise(aligned.drop("copies").mapInArrow(
        add, "text_key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
             " n_best long, count_sum long, others array<long>, times array<long>"
    ))
    rare = (
        summed.select("text_key", F.explode(F.arrays_zip("others", "times")).alias("one"))
        .select("text_key", F.col("one.others").alias("pair"), "one.times")
        .join(pairs, "pair")
        .groupBy("text_key")
        .agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"),
             F.sum(F.col("times") * F.col("count")).alias("more_sum"))
    )
    return summed.join(rare, "text_key", "left").select(
        "text_key", *MEASURES, "groups_sha256",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
    )
