"""Aligned tokens of two vocabularies against a token-by-token walk over small made-up texts."""

import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripflow.llm import alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
# Made up: copies, special tokens as text, odd white space, the piece model's sign for a space, scripts, and junk.
TEXTS = [
    None, "", "a", "the trip ended early", "the trip ended early", "the trip ended early", "<|endoftext|> and </s>",
    "  two  spaces\n\nand lines ", "one▁piece", "Größe, été, señor", "поезд ушёл", "東京駅から新宿まで", "🚗🚕" * 5, "x" * 3000,
    " " * 150_000 + "end",
]


@pytest.fixture(scope="module")
def files():
    return [(FOLDER / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walk(text, tokenizer, model, sides):
    """(A ids, B ids, links, groups) of one text, by comparing the ends of single tokens."""
    raw = f" {text}".encode()
    a, b = tokenizer.encode(f" {text}", add_special_tokens=False).ids, model.encode(text)
    left, right = [[side.tokens[one] for one in ids] for side, ids in zip(sides, (a, b))]
    if b"".join(left) != raw or b"".join(right) != raw:
        return [], [], [], []
    links, groups, open_a, open_b = [], [], [], []
    i = j = 0
    end_a, end_b = len(left[0]), len(right[0])
    while True:
        links.append((a[i], b[j]))
        at = min(end_a, end_b)
        if end_a == at:
            open_a.append(str(a[i]))
        if end_b == at:
            open_b.append(str(b[j]))
        if end_a == end_b:
            groups.append(",".join(open_a) + "|" + ",".join(open_b))
            open_a, open_b = [], []
        i, j = i + (end_a == at), j + (end_b == at)
        if i == len(a):
            return a, b, links, groups
        end_a = end_a + len(left[i]) if end_a == at else end_a
        end_b = end_b + len(right[j]) if end_b == at else end_b


@pytest.mark.parametrize("common", [alignment.COMMON_PAIRS, 5])
def test_alignments_match_a_walk_over_tokens(spark, files, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    texts, pairs = alignment.alignments(rows, *files)
    keyed = rows.withColumn("text_key", alignment.text_key("text")).select("id", "text_key")
    found = {row.id: row for row in keyed.join(texts, "text_key").collect()}
    assert texts.count() == len({text or "" for text in TEXTS}) and len(found) == len(TEXTS)

    tokenizer = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    one = alignment.aligner(*files)
    walked = [walk(text, tokenizer, model, (one.a, one.b)) if text else ([], [], [], []) for text in TEXTS]
    counts = Counter(link for _, _, links, _ in walked for link in links)
    best = {}
    for (_, b), count in counts.items():
        best[b] = max(best.get(b, 0), count)
    for place, (a, b, links, groups) in enumerate(walked):
        row = found[place]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))
        assert row.groups_sha256 == (sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links)
    assert {(row.a, row.b): row["count"] for row in pairs.collect()} == counts
    assert found[8].n_a == 0  # the piece model gives a space back for its sign


def test_no_rows_give_no_alignments(spark, files):
    texts, pairs = alignment.alignments(spark.createDataFrame([], "text string"), *files)
    assert texts.count() == pairs.count() == 0
