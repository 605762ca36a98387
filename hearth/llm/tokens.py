"""Token ids of whole texts, word by word, for tokenizers that never join across white space."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Words, and pieces of words, that a Python worker remembers before it starts afresh.
REMEMBERED = 500_000


def default_tokenizer() -> str:
    """Path of the default vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself where it prints."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class WordEncoder(dict):
    """Encodes UTF-8 texts to packed 32-bit ids and remembers the ids of each word.

    For lower-casing byte-level vocabularies that drop white space and split words by one
    pattern: the ids of a text are those of its words, one after the other. Latin and ASCII
    words go straight to the merge table, since normalisation only changes their case; all
    others, and strings of special tokens, take the tokenizer's full path.
    """

    def __init__(self, definition: str):
        super().__init__()
        parts = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in parts["added_tokens"]) or "(?!)")
        self.letters = _byte_letters()
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        lower = text.lower()
        latin = lower.isascii() or max(lower) < "\u0250"
        if latin and lower.isalpha():
            packed = self._piece(lower)
        elif latin and text.isprintable() and not self.special.search(text):
            packed = b"".join([self._piece(p) for p in self.pattern.findall(lower)])
        else:
            packed = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(word) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split()))


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition, kept between batches and tasks."""
    return WordEncoder(definition)
