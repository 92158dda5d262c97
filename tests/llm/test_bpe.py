"""Encoding and decoding against the tokenizers library."""

import os
import random

import pytest
from pyspark.sql import functions as F

from hustings.llm import bpe

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

# Text made up for these tests: cuts fall into words, contractions, accents and special tokens.
SNIPPETS = ["a", "b", "th", "ing", "'", "'s", "'re", "!", "?", "1", "é", "é", "́", "漢", "字", "😀",
            "가", "ㄱ", "ß", "İ", "A", "ERS", " ", "\n", "\x1c", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "tion"]


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(TOKENIZER)


def library(encoder, text):
    return encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_every_character_encodes_as_in_the_library(encoder):
    for code in [*range(0x3100), *range(0xFE00, 0x10000, 7), *range(0x1F300, 0x1F400, 5)]:
        text = f"ab{chr(code)}Cd{chr(code)}"
        if not 0xD800 <= code < 0xE000:
            assert encoder.encode(text) == library(encoder, text), hex(code)


def test_joined_parts_encode_as_the_whole(encoder):
    rng = random.Random(11)
    for _ in range(4000):
        choice = rng.choice([SNIPPETS, SNIPPETS[:5], ["a"], ["a", "b"], SNIPPETS[4:9]])
        text = "".join(rng.choice(choice) for _ in range(rng.randint(1, 150)))
        parts = encoder.pieces(text, rng.choice([3, 8, 20]))
        assert "".join(parts) == text
        assert encoder.concatenate([(p, encoder.encode(p)) for p in parts]) == library(encoder, text), text


def test_operator_on_odd_rows(spark, encoder):
    long = "unbroken" * 300 + " and words' ends " * 50
    rows = [(1, None, 0), (2, "", 0), (3, "The cat's hat", 0), (3, "The cat's hat", 0), (4, long, 0), (4, long, 0),
            (None, long[::-1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = sorted(bpe.encode_decode(docs, TOKENIZER, piece_chars=100).collect(), key=str)
    expected = [(k, library(encoder, t or "")) for k, t, _ in rows]
    expected = sorted([(k, i, encoder.tokenizer.decode(i, skip_special_tokens=False)) for k, i in expected],
                      key=lambda r: str(r))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert bpe.encode_decode(docs.where(F.lit(False)), TOKENIZER).count() == 0


def test_a_tokenizer_that_encodes_white_space_is_refused():
    with pytest.raises(ValueError, match="white space"):
        bpe.Encoder(os.path.join(os.path.dirname(TOKENIZER), "byte_bpe_50k.json"))
