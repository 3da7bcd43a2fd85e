"""Token ids of whole documents, with a tokenizer file of the `tokenizers` library.

Language repeats its words, so each task remembers the ids of the words it has seen and calls the
library for new ones only. The memory is bounded; the ids are those of encoding the whole text.
"""

from __future__ import annotations

import functools
import gc
import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a task remembers, in about 50 MB.
REMEMBERED_WORDS = 200_000
#: Words of plain letters that a task remembers besides, in about 15 MB.
REMEMBERED_LETTERS = 400_000
#: Texts are encoded and sent on in slices of about this many bytes.
SLICE_BYTES = 2_000_000

# White space as tokenizer patterns define it (Unicode's White_Space property).
_WHITE = r"\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(rf" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")

# Byte-level vocabularies write each byte as one visible character: printable Latin-1 as itself, the
# others, in order, from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SYMBOLS = {byte: chr(0x100 + n) for n, byte in enumerate(b for b in range(0x100) if b not in _VISIBLE)}

_MARKS = string.punctuation.replace("'", "")
_LETTERS_AND_MARKS = rf"^(?P<letters>[A-Za-z\x{{C0}}-\x{{D6}}\x{{D8}}-\x{{F6}}\x{{F8}}-\x{{FF}}]+)(?P<marks>[{re.escape(_MARKS)}]*)$"
#: Words that are encoded as one text.
ENCODED_TOGETHER = 1000


class _NotAlone(Exception):
    """A piece between two spaces that touches more white space."""


class _Words(dict):
    """Ids, as little-endian unsigned 32-bit integers, by word.

    When half of the room is taken, the words so far become the older half; those that come up again
    move back, and the rest are forgotten at the next turn.
    """

    def __init__(self, encode: Callable[[str], bytes], check: bool):
        self.encode, self.check, self.older = encode, check, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if self.check and (not word or word[0].isspace() or word[-1].isspace()):
                raise _NotAlone
            ids = self.encode(word)
        if len(self) >= REMEMBERED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts exactly as the tokenizer file does without special tokens.

    Texts are cut at single spaces, where both kinds of pre-tokenizer in use always cut as well:

    - byte-level ones keep a space with the word after it, so a word is encoded with its space;
    - those that drop white space encode a word by itself.

    Any other pre-tokenizer gets the whole text. Names of added tokens, such as `<|endoftext|>`, stand
    for their ids in a text too. They end the stretches of text on both sides, which are encoded by
    themselves; names that take in white space or depend on their surroundings need the whole text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        added = spec["added_tokens"]
        self.added = {t["content"]: self._ids(t["content"]) for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.names = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        names_stand_alone = not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or (t["normalized"] and spec["normalizer"]) for t in added
        )
        cut = (spec["pre_tokenizer"] or {}) if names_stand_alone else {}
        steps = cut.get("pretokenizers", [cut])
        self.keeps_spaces = (
            steps[0].get("type") == "ByteLevel"
            and steps[0]["use_regex"]
            and not steps[0]["add_prefix_space"]
            and spec["normalizer"] is None
        )
        self.drops_spaces = (
            steps[0].get("type") == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
        )
        normalizers = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        self.plain_words = self.keeps_spaces or normalizers == ["NFC", "Replace", "Lowercase"]
        self.model = self.tokenizer.model
        before = " " if self.keeps_spaces else ""
        self.words = _Words(lambda word: self._chunk_ids(before + word), self.keeps_spaces)
        self.chunks = _Words(self._chunk_ids, False)
        self.marks = _Words(self._model_ids, False)
        self.known, self.known_ids = pa.array([], pa.string()), pa.array([], pa.binary())
        self.between = "\n " if self.keeps_spaces else " | "
        between_ids = self.tokenizer.encode(self.between.strip(" "), add_special_tokens=False).ids
        self.between_id, self.plain_words = between_ids[0], self.plain_words and len(between_ids) == 1

    def _chunk_ids(self, chunk: str) -> bytes:
        """Ids of a stretch of text that the pre-tokenizer cuts off on both sides.

        Letters, and ASCII marks after them, are one piece each to either pre-tokenizer. So a word shares
        its letters' ids with the same word before other marks, and plain words of Latin-1 letters go to
        the vocabulary's model without the steps before it.
        """
        front = chunk.rstrip(_MARKS)
        letters = front[1:] if front[:1] == " " else front
        if self.plain_words and letters.isalpha() and (letters.isascii() or max(letters) < "\u0100"):
            piece = front if self.keeps_spaces else letters.lower()
            if piece != chunk:
                known = self.chunks if piece == letters and self.keeps_spaces else self.words
                ids = known[letters if self.keeps_spaces else piece]
                return ids + self.marks[chunk[len(front) :]] if len(front) < len(chunk) else ids
            if piece.isascii():
                return self._model_ids(piece.replace(" ", _SYMBOLS[ord(" ")]))
            return self._model_ids(piece.encode().decode("latin-1").translate(_SYMBOLS))
        parts = _CHUNK.findall(chunk)
        return self._ids(chunk) if len(parts) < 2 else b"".join(map(self.chunks.__getitem__, parts))

    def _model_ids(self, symbols: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()

    def _ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not (self.keeps_spaces or self.drops_spaces):
            return self._ids(text)
        if not any(name in text for name in self.added):
            return self._stretch_ids(text)
        parts = self.names.split(text)  # every second one is a name
        return b"".join(self.added[p] if at % 2 else self._stretch_ids(p) for at, p in enumerate(parts))

    def _stretch_ids(self, text: str) -> bytes:
        """Ids of a text without names of added tokens."""
        if self.drops_spaces:
            return b"".join(map(self.words.__getitem__, text.split(" ")))
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return b"".join(map(self.chunks.__getitem__, _CHUNK.findall(text)))
        try:
            return self.chunks[first] + b"".join(map(self.words.__getitem__, rest))
        except _NotAlone:
            return b"".join(map(self.chunks.__getitem__, _CHUNK.findall(text)))

    def _plain_word_ids(self, words: pa.StringArray) -> pa.BinaryArray:
        """Ids of those words that are Latin letters with or without marks after them; NULL for the others.

        Many words share their letters, and texts repeat them. So letters are encoded once and remembered. New ones
        are encoded together, with a token between them that no letters contain.
        """
        found = pc.extract_regex(words, _LETTERS_AND_MARKS)
        letters, marks = (pc.fill_null(found.field(name), "").dictionary_encode() for name in ("letters", "marks"))
        distinct = letters.dictionary if self.keeps_spaces else pc.utf8_lower(letters.dictionary)
        at = pc.index_in(distinct, value_set=self.known)
        new = distinct.filter(at.is_null())
        places = at.fill_null(0).to_numpy().astype(np.int64)
        places[at.is_null().to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
        self.known, self.known_ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.known_ids, self._together(new)])
        front = self.known_ids.take(pa.array(places))
        if len(self.known) > REMEMBERED_LETTERS:
            self.known, self.known_ids = distinct, front
        back = pa.array([self.marks[m] if m else b"" for m in marks.dictionary.to_pylist()], pa.binary())
        joined = pc.binary_join_element_wise(front.take(letters.indices), back.take(marks.indices), pa.scalar(b"", pa.binary()))
        return pc.if_else(found.is_valid(), joined, None)

    def _together(self, letters: pa.StringArray) -> pa.BinaryArray:
        """Ids of words of letters, encoded as a few long texts."""
        groups = pa.array([*range(0, len(letters), ENCODED_TOGETHER), len(letters)], pa.int32())
        lines = pc.binary_join(pa.ListArray.from_arrays(groups, letters), self.between)
        encodings = self.tokenizer.encode_batch_fast([self.between + t for t in lines.to_pylist()], add_special_tokens=False)
        tokens = np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in encodings)])
        own = tokens != self.between_id
        ends = np.append(np.cumsum(own)[~own], own.sum()).astype(np.int32) * 4
        return pa.Array.from_buffers(pa.binary(), len(letters), [None, pa.py_buffer(ends), pa.py_buffer(tokens[own])])

    def encode_all(self, texts: pa.StringArray, end: bytes) -> pa.BinaryArray:
        """The ids of many texts, each followed by `end`.

        Arrow cuts the texts into words and numbers the distinct ones, of which each is encoded once. The ids are
        gathered by these numbers. Texts that can't be cut at every space are encoded one by one.
        """
        n = len(texts)
        if not (self.keeps_spaces or self.drops_spaces):
            return pa.array([self._ids(t) + end for t in texts.to_pylist()], pa.binary())
        lists = pc.split_pattern(texts, " ")
        words, starts = lists.flatten().dictionary_encode(), lists.offsets.to_numpy().astype(np.int64)
        starts, sizes, numbers = starts[:-1] - starts[0], np.diff(starts), words.indices.to_numpy().astype(np.int64)
        distinct = words.dictionary
        plain = self._plain_word_ids(distinct) if self.plain_words else pa.nulls(len(distinct), pa.binary())
        others = np.flatnonzero(plain.is_null().to_numpy(zero_copy_only=False))
        whole = np.zeros(n, bool)  # texts to encode as they are
        for name in self.added:
            whole |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        touching, first, ids = np.zeros(len(distinct), bool), [], []
        for i, word in zip(others.tolist(), distinct.take(pa.array(others)).to_pylist()):
            touching[i] = self.keeps_spaces and (not word or word[0].isspace() or word[-1].isspace())
            ids.append(b"" if touching[i] else self.words[word])
        if self.keeps_spaces:  # a text's first word has no space before it
            first = distinct.take(pa.array(numbers[starts])).to_pylist()
            misfits = touching[numbers]
            misfits[starts] = [not w or w[-1].isspace() for w in first]
            whole |= np.logical_or.reduceat(misfits, starts)
            ids += [b"" if w else self.chunks[word] for word, w in zip(first, whole)]
        at = np.flatnonzero(whole)
        ids += [self.encode(texts[i].as_py()) for i in at.tolist()] + [end]

        # Each text's entries among all ids: its words, or itself, and the end.
        entry = np.arange(len(distinct))
        entry[others] = len(distinct) + np.arange(len(others))
        numbers = entry[numbers]
        if self.keeps_spaces:
            numbers[starts] = len(distinct) + len(others) + np.arange(n)
        last = len(distinct) + len(ids) - 1
        entries = np.where(whole, 1, sizes) + 1
        places = np.cumsum(entries) - entries
        gathered = np.full(int(entries.sum()), last)
        gathered[places[at]] = last - len(at) + np.arange(len(at))
        cut = np.repeat(~whole, sizes)
        gathered[(np.repeat(places - starts, sizes) + np.arange(len(numbers)))[cut]] = numbers[cut]
        joined = pa.concat_arrays([plain, pa.array(ids, pa.binary())]).take(pa.array(gathered))
        offsets = np.frombuffer(joined.buffers()[1], np.int32)[: len(joined) + 1][np.append(places, len(joined))]
        return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), joined.buffers()[2]])


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and file, so that its words outlast a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


def encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int
) -> Iterator[tuple[pa.Array, pa.BinaryArray]]:
    """Ids and encoded texts of record batches with these two columns, in slices of bounded size."""
    encoder, end = text_encoder(tokenizer_file), end_id.to_bytes(4, "little")
    for batch in batches:
        ids, texts = batch.column(0), pc.fill_null(batch.column(1), "")
        slices = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(ids)]
        for first, last in zip(bounds, bounds[1:]):
            if first < last:
                # Encoding leaves no reference cycles, and each full collection would walk all known words.
                gc.disable()
                try:
                    encoded = encoder.encode_all(texts.slice(first, last - first), end)
                finally:
                    gc.enable()
                yield ids.slice(first, last - first), encoded
        pa.default_memory_pool().release_unused()


def encode_texts(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows of (id, `ids` binary): each text's ids, then `end_id`, as little-endian unsigned 32-bit.

    Keeps the order of rows within partitions. NULL and empty texts hold `end_id` alone. Other
    columns are ignored, whatever their names. The tokenizer file must exist on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, encoded in encode_batches(batches, tokenizer_file, end_id):
            yield pa.RecordBatch.from_arrays([ids, encoded], [id_col, "ids"])

    picked = docs.select(F.col(id_col), F.col(text_col))
    id_type = picked.schema[id_col].dataType.simpleString()
    return picked.mapInArrow(encode, f"`{id_col}` {id_type}, ids binary")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in a folder, by default the one in the environment variable TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder of tokenizer files or set TOKENIZER_DIR")
    return os.path.join(folder, name)
