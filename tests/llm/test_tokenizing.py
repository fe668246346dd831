"""Ids looked up piece by piece equal those of the tokenizer library."""

import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from logscope.llm import tokenizing

#: Made up for the test: letters, punctuation and special strings that pieces could get wrong.
TEXTS = [
    "", " ", "Maß. ß, foo( É!", "it's DON'T 'tis", "É İstanbul ΣΑΣ ẞ", "a_b __ (c) \"d\"", "1234 a1b2 3.5%",
    "<|endoftext|> foo<|startoftext|>", "</w> w</w>", "\x1c\x85a\x0bb\r\nc", "日本語 テキスト🙂", "ÿ÷× ªº µ", "one  two\n\nthree\t",
]


@pytest.mark.parametrize("name, drops_spaces", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
@pytest.mark.parametrize("cached", [5, 250_000])
def test_ids_equal_the_library(name, drops_spaces, cached, monkeypatch):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(tokenizing, "CACHED_PIECES", cached)
    monkeypatch.setattr(tokenizing, "BLOCK_CHARS", 20)
    definition = (Path(folder) / name).read_text(encoding="utf-8")
    library = Tokenizer.from_str(definition)
    found = tokenizing.PieceEncoder(definition, drops_spaces).encode(TEXTS * 2)
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in found] == [
        library.encode(text, add_special_tokens=False).ids for text in TEXTS * 2]


@pytest.mark.parametrize("name, drops_spaces", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_long_pieces_are_not_kept(name, drops_spaces):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    encoder = tokenizing.PieceEncoder((Path(folder) / name).read_text(encoding="utf-8"), drops_spaces)
    # Made up for the test: indented code, and a text without spaces.
    code = [f"def f{i}(x):\n    return x + {i}\n" * 50 for i in range(100)]
    assert all(encoder.encode([*code, "長い文章" * 5000]))
    kept = [*encoder._new, *encoder._old]
    assert all(len(piece) <= tokenizing.LONGEST_CACHED for piece in kept) and len(kept) < 1000
