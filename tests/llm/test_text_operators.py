"""Text operators against brute force and exact round trips. All texts here are made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tripflow.llm import bpe, near_text, quality, repeats, surrogates

TEXTS = "doc_id long, text string, ids string, spans string, n_replaced string"


def table(spark, texts):
    """Texts with extra columns named like the ones that operators add."""
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], TEXTS)


def test_tokens_match_tiktoken_and_decode_back(spark):
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    rng = random.Random(1)
    letters = list("aest' \n\t.,!?ßé中½²٣0_ ​\x1c") + ["  ", "'ll", "<|endoftext|>", "🙂"]
    texts = [None, "", " ", "ab" * 4000] + ["".join(rng.choices(letters, k=30)) for _ in range(300)]
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(table(spark, texts), tokens), tokens).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == known.encode_ordinary(text or "")
        assert bytes(found[i].decoded).decode() == (text or "")
    assert bpe.encode(table(spark, texts).limit(0), tokens).count() == 0


def test_perfect_hash_finds_keys_only():
    keys = [str(i).encode() for i in range(3000)]
    whole = bpe.PerfectHash(keys)
    assert [whole.find(key) for key in keys] == list(range(3000))
    assert whole.find(b"x") == -1 and bpe.PerfectHash([]).find(b"x") == -1


def without_repeats(texts, length):
    raw = [(t or "").encode() for t in texts]
    count = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if count[r[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append(bytes(byte for byte, mark in zip(r, gone) if not mark))
    return out


def test_repeats_match_brute_force(spark):
    rng = random.Random(5)
    base = ["".join(rng.choices("abcé \n", k=300)) for _ in range(6)]
    texts = [None, "", "x" * 500, "ab" * 300]
    texts += ["".join(rng.choice(base)[rng.randrange(150) : rng.randrange(150, 300)] for _ in range(5)) for _ in range(80)]
    texts += texts[20:24]
    rows, want = table(spark, texts).repartition(5), without_repeats(texts, 60)
    for largest in (100_000, 1):  # the second limit sends every group through counting
        spans = repeats.repeated_spans(rows, "doc_id", length=60, gram=24, largest_group=largest)
        found = {r.doc_id: bytes(r.kept) for r in repeats.cut_spans(rows, spans, "doc_id").collect()}
        assert [found[i] for i in range(len(texts))] == want
    assert repeats.repeated_spans(rows.limit(0), "doc_id").count() == 0


def test_near_texts_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "   ", "one two", "one  two", "a a a a a a a a"]
    for _ in range(12):
        base = rng.choices(words, k=120)
        for edits in (0, 0, 1, 2, 3, 6):
            copy = list(base)
            for place in rng.sample(range(120), edits):
                copy[place] = "new"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        parts = (text or "").split()
        sets.append({tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set())
    linked = [[a != b and len(s & t) >= 0.8 * len(s | t) > 0 for b, t in enumerate(sets)] for a, s in enumerate(sets)]
    found = {r.doc_id: r for r in near_text.near_texts(table(spark, texts), "doc_id").collect()}
    assert [found[i].n_links for i in range(len(texts))] == [sum(row) for row in linked]
    for i, row in enumerate(linked):
        assert all(found[i].component_id == found[j].component_id for j, link in enumerate(row) if link)
        assert found[i].component_id <= i and found[i].kept == (found[i].component_id == i)
    assert near_text.near_texts(table(spark, texts).limit(0), "doc_id").count() == 0


def test_surrogates_keep_format_reference_and_difference(spark):
    mail, card = "ann.lee@mail.example.com", "4524 1322 6465 2876"
    texts = [f"to {mail} or +1 (319) 555-5132, {card}.", f"{mail}! bob@mail.example.com 16.155.205.171", None, "",
             "Mrs. Anna Smith met Mr John Smith on 2024-01-02", 'token = "0641917ea4e9feb9cda83477b57ac265"']
    found = {r.doc_id: r for r in surrogates.replace_personal(table(spark, texts), "doc_id", "k").collect()}
    assert [found[i].n_replaced for i in range(6)] == [3, 3, 0, 0, 2, 1]
    first, second = found[0].text.split(), found[1].text.split()
    assert first[1] == second[0].rstrip("!") != mail and second[1].split("@")[1] == first[1].split("@")[1]
    digits = [int(d) for d in reversed("".join(first[-4:])) if d.isdigit()]
    assert (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0
    assert found[2].text is None and found[3].text == ""
    words = found[4].text.split()
    assert words[0] == "Mrs." and words[1] in surrogates.FEMALE_NAMES.split() and words[5] in surrogates.MALE_NAMES.split()
    assert words[2] == words[6] != "Smith" and words[-1] == "2024-01-02"


def test_many_people_with_one_surname_or_short_names_stay_different(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    people = [f"{title} {one.upper()}{two}n {last}" for title, last in (("Mr", "Smith"), ("Mrs", "Иванова"))
              for one in letters[:10] for two in letters[:10]]
    people += [f"Mr {one}{two}" for one in "BCDFGHJKLMNPQRSTVWXYZ" for two in "aeiou"]  # all names of this form
    people += [f"{one}@mail.example.com" for one in letters]
    found = {r.doc_id: r for r in surrogates.replace_personal(table(spark, people), "doc_id", "k").collect()}
    made = [found[i].text for i in range(len(people))]
    assert len(set(made)) == len(people) and not set(made) & set(people)
    assert len({one.split()[-1] for one in made[:100]}) == 1 and all(one.startswith("Mr ") for one in made[:100])


def test_national_phone_numbers_are_replaced_and_other_figures_stay(spark):
    # Numbers made up for the test, in the forms usual in several countries.
    phones = ["1-800-555-0199", "1 (800) 555-0199", "020 7946 0958", "(020) 7946 0958", "07911 123456", "02079460958",
              "030 12345678", "030/1234567", "0171-12345678", "01 23 45 67 89", "01.23.45.67.89", "03-1234-5678",
              "0412 345 678", "8 (495) 123-45-67", "0049 30 12345678", "319-555-5132", "+44 20 7946 0958"]
    others = ["01.02.2024 12:30", "01/02/2024 10 30", "01.02.24 10.30", "2024-01-02 03:04:05", "1 000 000 000", "0.0123456789",
              "3.01234567891", "0-306-40615-2", "1-56619-909-3", "0123456789", "1234567890", "08:30", "2019-2020", "0 12 24 36"]
    texts = [f"Call {one}, or write." for one in phones] + [f"On {one}, or later." for one in others]
    found = {r.doc_id: r for r in surrogates.replace_personal(table(spark, texts), "doc_id", "k").collect()}
    for i, phone in enumerate(phones):
        made = found[i].text.removeprefix("Call ").removesuffix(", or write.")
        assert found[i].n_replaced == 1 and made != phone, phone
        assert [c.isdigit() or c for c in made] == [c.isdigit() or c for c in phone]
    assert [found[i].text for i in range(len(phones), len(texts))] == texts[len(phones):]


def test_persons_are_replaced_wherever_their_text_names_them(spark):
    # All persons and figures are made up.
    texts = ["Mr John Smith came. Later Smith said: call John Smith, not Smithson or Ann Smith's dog.", "Smith was here.",
             "ISBN 9783161484100, at 1718000000000 or 4524132264652877.", "x@" + "a." * 500_000, None]
    rows = spark.createDataFrame([(None, one) for one in texts], "doc_id long, text string").withColumn("names", F.lit("kept"))
    found = surrogates.replace_personal(rows, "doc_id", "k").collect()
    named = next(row for row in found if row.text and "came" in row.text)
    _, given, surname = named.text.split(" came")[0].split()
    assert named.text == (f"Mr {given} {surname} came. Later {surname} said: call {given} {surname}, "
                          f"not Smithson or Ann {surname}'s dog.") and surname != "Smith" and given != "John"
    assert {row.text for row in found if row is not named and not (row.text or "").startswith("x@")} == {texts[1], texts[2], None}
    assert all(row.names == "kept" for row in found)
    assert surrogates.replace_personal(rows.limit(0), "doc_id", "k").count() == 0
    with pytest.raises(ValueError):
        surrogates.replace_personal(rows, "doc_id", "")


def test_selection_parts_held_out_documents(spark):
    rng = random.Random(2)
    usual, rude = [f"word{i}" for i in range(200)], ["nasty", "awful"]

    def text(bad):
        return " ".join(rng.choices(usual, k=80) + rng.choices(rude, k=4 * bad))

    bad = [rng.random() < 0.3 for _ in range(1500)]
    rows = spark.createDataFrame([(i, text(b)) for i, b in enumerate(bad)] + [(9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(bad[i])) for i in range(700)], "doc_id long, quality int, toxic int")
    weighed = quality.weigh(rows, quality.learn_ratios(rows, labels)).cache()
    threshold = quality.resampling_threshold(weighed, quality.learned_cut(weighed, labels))
    kept = {r.doc_id: r.draw >= threshold for r in weighed.collect()}
    right = [kept[i] != bad[i] for i in range(700, 1500)]
    assert sum(right) >= 0.97 * len(right) and kept[9000] and kept[9001]


def test_rare_words_of_bad_texts_count(spark):
    rng = random.Random(6)
    usual, rude = [f"word{i}" for i in range(200)], ["".join(rng.choices("qxzjkvw", k=9)) for _ in range(60)]
    bad = [i % 4 == 0 for i in range(1200)]
    texts = [" ".join(rng.choices(usual, k=80) + rng.choices(rude, k=4 * b)) for b in bad]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(bad[i])) for i in range(100)], "doc_id long, quality int, toxic int")
    weighed = quality.weigh(rows, quality.learn_ratios(rows, labels)).cache()
    threshold = quality.resampling_threshold(weighed, quality.learned_cut(weighed, labels))
    kept = {r.doc_id: r.draw >= threshold for r in weighed.collect()}
    assert sum(kept[i] != bad[i] for i in range(100, 1200)) >= 0.95 * 1100


def test_threshold_is_the_draw_of_the_kth_row(spark, monkeypatch):
    monkeypatch.setattr(quality, "RANGES", 7)
    monkeypatch.setattr(quality, "FEW_ROWS", 5)
    rng = random.Random(7)
    draws = [rng.gauss(0, 1) * 10 ** rng.randrange(5) for _ in range(500)] + [3.0] * 40
    weighed = spark.createDataFrame([(d, float(i)) for i, d in enumerate(draws)], "draw double, log_weight double")
    for k in (1, 230, 540):
        assert quality.resampling_threshold(weighed, 540.0 - k) == sorted(draws, reverse=True)[k - 1]
    assert quality.resampling_threshold(weighed, 1e9) == float("inf")


def test_an_encoder_remembers_no_more_chunks_than_it_may():
    tokens = [bytes([value]) for value in range(256)]
    few, text = bpe.Encoder(tokens, kept_chunks=2), "one two three four two"
    assert few.encode(text) == bpe.Encoder(tokens).encode(text)
    assert len(few) == 2
