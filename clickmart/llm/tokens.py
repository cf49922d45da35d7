"""Token ids of whole texts, with the ids of words remembered.

A byte-level BPE never merges across the point where white space follows another
character, so a text's ids are those of its words, each with the white space before
it. Most words of a corpus repeat, and only new ones are encoded.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

REMEMBERED = 250_000
# The characters that Unicode calls white space.
WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a" \
        "\u2028\u2029\u202f\u205f\u3000"
UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
LONG_GAP = re.compile(f"\n\n(?:[{WHITE}]|$)")
LATIN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
MARKS = ".,;:!?"


class OddGap(ValueError):
    """White space other than one space or line break between two words."""


class ByteNames(dict):
    """How a byte-level BPE writes each character, by code point."""

    def __missing__(self, code: int) -> str:
        self[code] = name = ByteLevel(add_prefix_space=False).pre_tokenize_str(chr(code))[0][0]
        return name


class TextTokens(dict):
    """Encodes texts as little-endian 32-bit ids; maps remembered words to theirs.

    A word's ids include those of the space before it, or of the line break that it is
    remembered with. ``path`` is a tokenizer file. Tokens that it declares beyond the
    vocabulary are recognised in texts; none are added. Files of other kinds than
    byte-level BPE, or whose added tokens could begin inside a word, are applied to texts
    as a whole.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer, self.older, self.names = Tokenizer.from_file(path), {}, ByteNames()
        self.after: dict[str, bytes] = {}
        self.model, split = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = (isinstance(split, ByteLevel) and split.use_regex
                        and not split.add_prefix_space and self.tokenizer.normalizer is None
                        and not any(re.search(f"^[\\w{MARKS}]|[{WHITE}]", t) for t in self.added))

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word:
            return self.encode(text)
        if not any(t in text for t in self.added) and not ("\n\n" in text and LONG_GAP.search(text)):
            try:
                first, *words = text.replace("\n", " \n").split(" ")
                return (self.encode(first) if first else b"") + b"".join(map(self.__getitem__, words))
            except OddGap:
                pass
        return b"".join(map(self.unit, UNIT.findall(text)))

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def unit(self, unit: str) -> bytes:
        """Ids of a word with any white space before it."""
        if unit[0] == " " and len(unit) > 1 and unit[1] not in WHITE:
            return self[unit[1:]]
        return self.encode(unit)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.new(word)
        if len(self) >= REMEMBERED:  # forget what isn't used again soon
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def new(self, word: str) -> bytes:
        if word == "\n":
            return self.encode(word)
        if not word or word[-1] in WHITE or word.lstrip("\n")[0] in WHITE:
            raise OddGap
        start, lead = (b"", " ") if word[0] != "\n" else (self["\n"], "")
        word = lead + word.removeprefix("\n")
        plain = word.rstrip(MARKS)
        if not LATIN.fullmatch(plain):
            return start + self.encode(word)
        found = self.model.tokenize(plain.translate(self.names))
        ids = start + array("I", [t.id for t in found]).tobytes()
        return ids if plain == word else ids + self.marks(word[len(plain):])

    def marks(self, marks: str) -> bytes:
        """Ids of marks that follow a letter."""
        if marks not in self.after:
            self.after[marks] = self.encode(marks)
        return self.after[marks]


@lru_cache(maxsize=1)
def text_tokens(path: str) -> TextTokens:
    """The encoder of a tokenizer file, shared by the tasks of one Python process."""
    return TextTokens(path)


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
