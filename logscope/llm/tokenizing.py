"""Token ids of whole texts, encoding each distinct piece of text once per worker."""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Pieces kept per generation, and their characters at most; two generations take about 120 MB of a worker.
CACHED_PIECES = 250_000
LONGEST_CACHED = 32
#: Characters cut into pieces at a time, so that very long texts don't add up.
BLOCK_CHARS = 1_000_000

_BESIDE_SPACE = re.compile(r"\s | \s|^ | $")
#: Western letters, then ASCII punctuation but for the apostrophe, which can begin a contraction.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+[!-&(-/:-@\[-`{-~]*")
_BEFORE_PUNCTUATION = re.compile(r"(?<=[a-zß-öø-ÿ])(?=[!-/:-@\[-`{-~])")


class PieceEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers, as the tokenizer gives them.

    Both supported families treat text left and right of a lone space
    separately, so ids can be looked up piece by piece:

    - ``drops_spaces``: the tokenizer lower-cases, discards white space and
      parts letters from punctuation; texts are cut at white space.
    - otherwise a space belongs to the word after it; texts are cut before
      spaces, and a text with a space beside other white space is encoded whole.
    """

    def __init__(self, definition: str, drops_spaces: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_spaces = drops_spaces
        self._new: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self._ends_word = None
        if drops_spaces and suffix:
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self._ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            # The same model for words that are already lower-case and set apart by spaces.
            self._of_words = Tokenizer(self._tokenizer.model)
            self._of_words.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])

    def _pieces(self, text: str) -> Sequence[str]:
        if self._drops_spaces:
            return text.replace("\n", " ").replace("\t", " ").split(" ")
        if _BESIDE_SPACE.search(text):
            return [text]
        first, *rest = text.split(" ")
        return [first, *[" " + piece for piece in rest]]

    def _encode_plain(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of those pieces that are one word and punctuation, found in one call."""
        plain = list(filter(_PLAIN.fullmatch, pieces)) if self._ends_word is not None else []
        if not plain:
            return {}
        words = _BEFORE_PUNCTUATION.sub(" ", " ".join(plain).lower())
        [found] = self._of_words.encode_batch_fast([words], add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4")
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        last = np.cumsum(2 - np.fromiter(map(str.isalpha, plain), dtype=np.int64)) - 1
        if len(ends) != last[-1] + 1:  # a vocabulary without some word endings
            return {}
        content, stops = ids.tobytes(), (4 * ends[last]).tolist()
        return {piece: content[start:stop] for piece, start, stop in zip(plain, [0, *stops], stops)}

    def _learn(self, pieces: set[str]) -> None:
        """Put the ids of all these pieces into the new generation."""
        missing = pieces.difference(self._new)
        if len(self._new) + len(missing) > CACHED_PIECES:
            self._old, self._new = self._new, {}
            missing = pieces
        unknown = missing.difference(self._old)
        self._new.update((piece, self._old[piece]) for piece in missing - unknown)
        encoded = self._encode_plain(unknown)
        self._new.update(encoded)
        others = list(unknown.difference(encoded))
        for piece, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._new[piece] = struct.pack(f"<{len(found.ids)}I", *found.ids)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        block: list[Sequence[str]] = []
        chars = 0
        for text in texts:
            block.append(self._pieces(text))
            chars += len(text)
            if chars > BLOCK_CHARS:
                yield from self._finish(block)
                block, chars = [], 0
        yield from self._finish(block)

    def _finish(self, block: list[Sequence[str]]) -> Iterator[bytes]:
        pieces = set().union(*block)
        self._learn(pieces)
        found = [b"".join(map(self._new.__getitem__, text)) for text in block]
        # Indented lines and texts without spaces are long pieces, which rarely recur.
        for piece in pieces:
            if len(piece) > LONGEST_CACHED:
                del self._new[piece]
        yield from found


_encoders: dict[tuple[str, bool], PieceEncoder] = {}


def encoder(definition: str, drops_spaces: bool) -> PieceEncoder:
    """This worker's encoder for a tokenizer definition, kept between tasks."""
    key = (hashlib.sha256(definition.encode()).hexdigest(), drops_spaces)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(definition, drops_spaces)
    return _encoders[key]
