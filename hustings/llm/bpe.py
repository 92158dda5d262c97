"""Byte-pair encoding and decoding of whole texts.

Long texts are cut into pieces that different tasks encode, and the pieces of a
text are then concatenated as a tree.  Encoding does not distribute over a cut,
so each join re-encodes a window around it and widens the window until it
shares a token with the left side and one with the right side.  Both sides then
agree: in byte-pair encoding a token sequence is the encoding of its text
exactly if every two neighbouring tokens are, and each neighbouring pair of the
joined sequence stands in one of the three encodings.

The tokenizer must drop white space and never merge across it, as vocabularies
with word-end marks do; others are refused.

Results for unusual input: a null text counts as empty and has no tokens; a
repeated row gives a repeated result row.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

# Texts longer than this many characters are encoded in pieces of about this length.
PIECE_CHARS = 32768
# Encodings of distinct words that a task keeps at once; more cost memory and save little time.
CACHED_WORDS = 100_000
# Rows handled at once, so that a batch's tokens stay small.
ROWS = 256

# Characters with Unicode's White_Space property.  str.split() also splits at the
# four separators U+001C to U+001F, which do not have it.
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Outside these characters Python and the tokenizers library may normalise differently.
_UNCOMMON = re.compile("[^\x00-ɏ‐-‧]")


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7f), *range(0xa1, 0xad), *range(0xae, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + n) for n, b in enumerate(hidden)}


class Encoder:
    """Encodes and decodes texts with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._library("on a") != self._library("on") + self._library("a"):
            raise ValueError(f"{path}: this tokenizer encodes white space")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        ends = self.model.end_of_word_suffix or ""
        self.tokens = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.width = {i: len(t.removesuffix(ends)) for i, t in self.tokens.items()}
        self.split = self._plain_split(json.loads(self.tokenizer.to_str()))
        self.bytes = _byte_characters()
        self.words: dict[str, tuple[int, ...]] = {}

    @staticmethod
    def _plain_split(settings: dict) -> regex.Pattern | None:
        """The pattern of the tokenizer's words if it lower-cases and then only splits."""
        normal = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
        before = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (normal == ["NFC", "Replace", "Lowercase"] and [p["type"] for p in before] == ["Split", "ByteLevel"]
                and before[0]["behavior"] == "Removed" and before[0]["invert"]):
            return regex.compile(before[0]["pattern"]["Regex"])
        return None

    def _library(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain(self, text: str) -> bool:
        """Whether lower-casing and splitting in Python give what the library gives."""
        low = text.lower()
        return bool(self.split) and not _UNCOMMON.search(text) and not any(s in low for s in self.special)

    def _plain_word(self, word: str) -> tuple[int, ...]:
        """Token ids of a lower-case word for which :meth:`_plain` holds."""
        parts = (word,) if word.isalpha() else self.split.findall(word)
        if len(parts) == 1:
            if not (word.isascii() and word.isprintable()):
                word = word.encode().decode("latin-1").translate(self.bytes)
            return tuple([t.id for t in self.model.tokenize(word)])
        for part in parts:
            if part not in self.words:
                self.words[part] = self._plain_word(part)
        return tuple(chain.from_iterable([self.words[p] for p in parts]))

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; each distinct word is encoded once."""
        plain = self._plain(text)
        if plain:
            text = text.lower()
        words = _SPACES.split(text) if _SEPARATORS.search(text) else text.split()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        known = self.words
        for word in words:
            if word not in known:
                # Tuples of numbers, unlike lists, cost the garbage collector nothing.
                known[word] = (self._plain_word(word) if plain or self._plain(word) and word == word.lower()
                               else tuple(self._library(word)))
        return list(chain.from_iterable([known[w] for w in words]))

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``; without a decoder the library puts a space between tokens."""
        if self.tokenizer.decoder is None:
            return " ".join([self.tokens[i] for i in ids])
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def _separable(self, text: str, at: int) -> bool:
        """Whether normalisation acts on both sides of a cut independently."""
        if at <= 0 or at >= len(text):
            return True
        left, right = text[max(0, at - 32):at], text[at:at + 32]
        normal = (self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str)
        return normal(left) + normal(right) == normal(left + right) and not any(
            0 <= (k := (left + right).find(s, max(0, len(left) - len(s) + 1))) < len(left)
            for s in self.special)

    def cut(self, text: str, at: int, step: int = 1) -> int:
        """The first separable position from ``at`` on, in the direction of ``step``."""
        while not self._separable(text, at):
            at += step
        return at

    def pieces(self, text: str, size: int) -> list[str]:
        """``text`` halved until no part is much longer than ``size``."""
        if len(text) <= size or (at := self.cut(text, len(text) // 2)) >= len(text):
            return [text]
        return self.pieces(text[:at], size) + self.pieces(text[at:], size)

    def _spans(self, ids: list[int], start: int) -> list[tuple[int, int, int]]:
        """Each token with the bytes it covers, white space not counted."""
        ends = list(accumulate((self.width[i] for i in ids), initial=start))
        return list(zip(ids, ends, ends[1:]))

    def join(self, left: tuple[str, list[int]], right: tuple[str, list[int]],
             window: int = 16) -> tuple[str, list[int]]:
        """The text and encoding of two neighbouring parts together."""
        (a, a_ids), (b, b_ids) = left, right
        text = a + b
        if not a_ids or not b_ids:
            return text, a_ids + b_ids
        while True:
            start = self.cut(text, max(0, len(a) - window), -1)
            end = self.cut(text, min(len(text), len(a) + window))
            before = sum(self.width[i] for i in self._library(text[start:len(a)]))
            middle = self._library(text[start:end])
            spans = self._spans(middle, -before)
            # Only tokens within the window's reach can be shared with it.
            tail = a_ids[-before - 1:]
            tail_spans = self._spans(tail, -sum(self.width[i] for i in tail))
            head_spans = self._spans(b_ids[:4 * (end - len(a)) + 4], 0)
            at_left = {s: k for k, s in enumerate(tail_spans)}
            at_right = {s: k for k, s in enumerate(head_spans)}
            first = 0 if start == 0 else next(
                (k for k, s in enumerate(spans) if s[2] <= 0 and s in at_left), None)
            last = len(spans) if end == len(text) else next(
                (k for k, s in enumerate(spans) if s[1] >= 0 and s in at_right), None)
            if first is not None and last is not None:
                kept = [] if start == 0 else a_ids[:len(a_ids) - len(tail) + at_left[spans[first]]]
                rest = [] if end == len(text) else b_ids[at_right[spans[last]]:]
                return text, kept + middle[first:last] + rest
            window *= 2

    def concatenate(self, parts: list[tuple[str, list[int]]]) -> list[int]:
        """Encoding of consecutive parts, joined pairwise as a tree."""
        while len(parts) > 1:
            pairs = [self.join(*parts[k:k + 2]) for k in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[2 * len(pairs):]
        return parts[0][1] if parts else []


def _results(encoder: Encoder, keys: pa.Array, ids: list[list[int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [keys, pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.string())],
        names=["key", "ids", "decoded"])


def encode_decode(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                  piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Encode each text and decode its tokens again.

    Returns ``key``, ``ids`` (array of int) and ``decoded`` for every row.  Texts
    of up to ``piece_chars`` characters stay in their task; longer ones are spread
    over tasks by piece and gathered again by text.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    long = F.length("text") > piece_chars

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_path)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                rows = batch.slice(k, ROWS)
                yield _results(encoder, rows["key"], [encoder.encode(t) for t in rows["text"].to_pylist()])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_path)
        for batch in batches:
            for row in batch.to_pylist():
                parts = encoder.pieces(row["text"], piece_chars)
                yield pa.RecordBatch.from_pylist(
                    [{**row, "part": n, "text": p} for n, p in enumerate(parts)], schema=part_schema)

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_path)
        for batch in batches:
            for k in range(0, batch.num_rows, 16):
                rows = batch.slice(k, 16)
                ids = pa.array([encoder.encode(t) for t in rows["text"].to_pylist()], pa.list_(pa.int32()))
                yield rows.append_column("ids", ids)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, open_row, key_, parts = Encoder(tokenizer_path), None, None, []
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1).to_pylist()[0]
                if row["row"] != open_row and parts:
                    yield _results(encoder, key_, [encoder.concatenate(parts)])
                    parts = []
                open_row, key_ = row["row"], batch["key"].slice(n, 1)
                parts.append((row["text"], row["ids"]))
        if parts:
            yield _results(encoder, key_, [encoder.concatenate(parts)])

    key_type = docs.schema["key"].dataType.simpleString()
    part_schema = pa.schema([("key", pa.int64() if key_type == "bigint" else pa.string()),
                             ("row", pa.int64()), ("part", pa.int32()), ("text", pa.string())])
    result = f"key {key_type}, ids array<int>, decoded string"
    # A row number and not the key: the parts of repeated rows must not mix.
    parts = (docs.where(long).withColumn("row", F.monotonically_increasing_id())
             .mapInArrow(cut, f"key {key_type}, row bigint, part int, text string")
             .repartition("row", "part")
             .mapInArrow(encode_parts, f"key {key_type}, row bigint, part int, text string, ids array<int>")
             .repartition("row").sortWithinPartitions("row", "part"))
    return (docs.where(~long).mapInArrow(whole, result)
            .unionByName(parts.mapInArrow(gather, result))
            .withColumnRenamed("key", key))
