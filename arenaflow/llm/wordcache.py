"""Tokenizer results remembered per word, so that a text costs one lookup for each word it repeats."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from unicodedata import is_normalized

#: Something followed by full stops and commas; after a letter, every supported tokenizer separates the two.
PUNCTUATED = re.compile(r"(.*[^.,])([.,]+)", re.S)


class WordCache(dict):
    """Looks up what ``encode`` gives for a word, and asks it only for words not yet known.

    Holds at most ``limit`` words at a time, then starts afresh. The values of a
    word's parts add up to that of the word.
    """

    def __init__(self, encode: Callable, limit: int = 600_000):
        super().__init__()
        self.encode = encode
        self.limit = limit

    def __missing__(self, word: str):
        if len(self) >= self.limit:
            self.clear()
        parts = PUNCTUATED.fullmatch(word) if word[-1:] in (".", ",") else None
        value = self[parts[1]] + self[parts[2]] if parts and parts[1][-1].isalpha() else self.encode(word)
        self[word] = value
        return value


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell each byte: printable ones as themselves, the others from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ByteLevelWords:
    """Ids of one word under a byte-level tokenizer of the ``tokenizers`` library.

    A word of letters is a single unit of the merge model, which is asked directly;
    all else goes through the whole tokenizer, special strings included.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.spelling = byte_letters()

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def word(self, word: str) -> list[int]:
        """Ids of ``word``, which may begin with one space if the tokenizer keeps spaces."""
        if word.removeprefix(" ").isalpha() and (word.isascii() or is_normalized("NFC", word)):
            return [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.spelling))]
        return self.whole(word)
