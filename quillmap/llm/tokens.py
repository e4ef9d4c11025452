"""Token ids of words, as a public tokenizer file gives them inside a text.

The byte-level tokenizers here never make a token that reaches from a character
into the white space after it.  A text is therefore cut before its white space,
and a word's ids are worked out once and reused wherever the word occurs.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Letters that every Unicode version treats alike: no normal form or case rule changes their number.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(f" ?[{LETTERS}]+")
ENDED = re.compile(f"( ?[{LETTERS}]+)([.,;:!?|*$%&#]+)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds:
    """Looks up the ids of one word at a time."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and b"Lowercase" in normalizer.__getstate__()
        self.bytes = byte_characters()

    def ids(self, word: str) -> list[int]:
        """Ids of a word with at most one space before it.

        Plain words go straight to the merge table, which takes a third of the
        time; all others take the tokenizer's whole path.
        """
        if ended := ENDED.fullmatch(word):
            return self.ids(ended[1]) + self.ids(ended[2])
        if not PLAIN.fullmatch(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        if self.lower:
            word = word.lower().lstrip(" ")
        return [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.bytes))]


@lru_cache(maxsize=4)
def word_ids(path: str) -> WordIds:
    """The file's `WordIds`, loaded once per Python process."""
    return WordIds(path)


class EncodedWords(dict):
    """Words and their ids as little-endian 32-bit integers, filled in as words are asked for.

    Every Python worker keeps one until it ends, so it starts afresh at `most` words, which take about 60 MB.
    """

    def __init__(self, path: str, most: int = 300_000):
        super().__init__()
        self.source, self.most = word_ids(path), most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        if ended := ENDED.fullmatch(word):
            found = self[ended[1]] + self[ended[2]]
        else:
            found = np.array(self.source.ids(word), dtype="<u4").tobytes()
        if len(word) <= 64:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text for a tokenizer that drops white space."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def encoded_words(path: str) -> EncodedWords:
    """The file's `EncodedWords`, shared by all tasks of a Python process."""
    return EncodedWords(path)
