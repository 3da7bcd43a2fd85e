"""Token ids against the library itself, packing against a checked layout and a lower bound."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rarebal.llm.packing import _reduce, pack, pack_documents, plan_sequences, sequences, token_pieces
from rarebal.llm.tokens import TextEncoder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_whole_text(tokenizer_dir, name):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, name)
    library = Tokenizer.from_file(path)
    encoder = TextEncoder(path)
    rng = random.Random(3)
    bits = [" ", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "word", "Don't", "'s", "12", "Ä", "é", "́",
            "😀", "...", "<|endoftext|>", "<|startoftext|>", "ΣΑΣ", "ſt", "\x00", "Größe,", "ÀÉ.",
            "naïve..", "ªµ", ",", "The", "of.,", "$$$", "!!", "|", "A"]
    texts = ["", " ", "\n", *("".join(rng.choices(bits, k=rng.randint(1, 15))) for _ in range(3000))]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, repr(text)
    for at in range(0, len(texts), 700):
        part = pa.array(texts[at : at + 700])[at % 3 :]
        together = encoder.encode_all(part, b"last")
        assert [t.as_py() for t in together] == [encoder.encode(t.as_py()) + b"last" for t in part]


@pytest.mark.parametrize("how", ["lstrip", "rstrip", "single_word", "normalized"])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_added_tokens_that_depend_on_their_surroundings(tokenizer_dir, tmp_path, name, how):
    from tokenizers import AddedToken, Tokenizer

    library = Tokenizer.from_file(os.path.join(tokenizer_dir, name))
    library.add_tokens([AddedToken("<Sep>", **{"normalized": False, how: True})])
    library.save(str(tmp_path / name))
    encoder = TextEncoder(str(tmp_path / name))
    for text in ["one <Sep> two", "one<Sep>two <|endoftext|> three", "a  <sep>\n b", "<Sep><Sep>", "plain words"]:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, repr(text)


def laid_out(runs, counts, capacity):
    """Every document's place from a plan, checked to be complete, gapless and within capacity."""
    places = {}
    for length in counts:
        own = sorted((r for r in runs if r.length == length), key=lambda r: r.first)
        ends = [r.first for r in own[1:]] + [counts[length]]
        for run, end in zip(own, ends, strict=True):
            for at in range(run.first, end):
                sequence, copy = divmod(at - run.first, run.copies)
                places.setdefault(run.sequence_id + sequence, []).append((run.offset + copy * length, length))
    for content in places.values():
        at = 0
        for offset, length in sorted(content):
            assert offset == at
            at += length
        assert at <= capacity
    assert sum(map(len, places.values())) == sum(counts.values())
    return len(places)


def best_fit_one_by_one(counts, capacity):
    spaces = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [s for s in spaces if s >= length]
            if fitting:
                spaces.remove(min(fitting))
            spaces.append(min(fitting, default=capacity) - length)
    return len(spaces)


def test_plans_are_complete_and_as_good_as_plain_best_fit():
    rng = random.Random(1)
    for capacity in (10, 100, 4096):
        for _ in range(30):
            lengths = rng.choices(range(1, capacity + 1), k=rng.randint(1, 25))
            counts = {n: rng.randint(1, 60) for n in lengths}
            used = laid_out(plan_sequences(counts, capacity), counts, capacity)
            assert used <= best_fit_one_by_one(counts, capacity) + 1


def fewest(items, capacity):
    """The optimum by trying everything."""
    best = len(items)

    def place(at, spaces):
        nonlocal best
        if len(spaces) >= best:
            return
        if at == len(items):
            best = len(spaces)
            return
        for i, space in enumerate(spaces):
            if space >= items[at] and space not in spaces[:i]:
                place(at + 1, [*spaces[:i], space - items[at], *spaces[i + 1 :]])
        place(at + 1, [*spaces, capacity - items[at]])

    place(0, [])
    return best


def test_small_plans_are_within_one_of_the_optimum():
    rng = random.Random(2)
    optimal = 0
    for _ in range(150):
        items = sorted((rng.randint(1, 20) for _ in range(9)), reverse=True)
        counts = {n: items.count(n) for n in items}
        used, best = laid_out(plan_sequences(counts, 20), counts, 20), fewest(items, 20)
        assert used <= best + 1
        optimal += used == best
    assert optimal >= 140


def test_fixed_sets_never_cost_a_sequence():
    rng = random.Random(9)
    triples = 0
    for _ in range(400):
        items = sorted((rng.randint(3, 30) for _ in range(9)), reverse=True)
        left = np.bincount(items, minlength=41)
        fixed = _reduce(left, 40)
        rest = np.repeat(np.arange(41), left)[::-1].tolist()
        assert sum(n for n, _ in fixed) + fewest(rest, 40) == fewest(items, 40)
        triples += any(sum(copies for _, copies in contents) == 3 for _, contents in fixed)
    assert triples > 20


def check_packed(rows, capacity):
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= capacity
    return len(ends)


def test_packed_rows_and_their_sequences(documents, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["over", "the", "Hill", "zxqv"], k=rng.choice([3, 3, 3, 40, 700]))) for _ in range(120)]
    texts += ["same words here"] * 60 + ["", None]
    docs = documents(texts)
    pieces = token_pieces(docs, path, 1, 256)
    packed = pack(pieces, 256).cache()
    rows = packed.collect()
    check_packed(rows, 256)
    library = Tokenizer.from_file(path)
    whole = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole.get(r.doc_id, b"")) // 4
        whole[r.doc_id] = whole.get(r.doc_id, b"") + bytes(r.ids)
    for i, text in enumerate(texts):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(whole[i + 1], "<u4").tolist() == expected
    joined = {r.sequence_id: bytes(r.ids) for r in sequences(packed).collect()}
    for r in rows:
        assert joined[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    digests = {(r.doc_id, r.piece): r.ids_crc32 for r in pack_documents(docs, path, 1, 256).collect()}
    assert digests == {(r.doc_id, r.piece): zlib.crc32(r.ids) for r in rows}


def test_pack_odd_rows(spark):
    rows = spark.createDataFrame([(3,), (3,), (None,), (0,), (7,)], "length long").withColumn("offset", F.lit("x"))
    out = sorted((r.length or 0, r.sequence_id is None) for r in pack(rows, 10).collect())
    assert out == [(0, True), (0, True), (3, False), (3, False), (7, False)]
    assert pack(rows.limit(0), 10).collect() == []
    with pytest.raises(ValueError):
        pack(rows, 5)
