"""Token ids of texts, word by word, for tokenizers that drop white space.

With such a tokenizer a text's ids are those of its words in turn, so each task encodes
every different word once and looks up the rest.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words kept by each worker, about 200 bytes each, and the longest kept.
MOST_WORDS, LONGEST_WORD = 1_000_000, 64
#: Letters up to here have one form only and a lower case of their own.
_LATIN = "ɏ"


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = byte_letters()


class WordIds(dict):
    """Maps words, as UTF-8 bytes, to their ids, as little-endian 32-bit integers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        if self._whole("One, two\n\tthree") != b"".join(map(self._whole, ("One,", "two", "three"))):
            raise ValueError(f"{path} doesn't drop white space")
        #: Words of Latin letters go to the model at once if that gives the same ids.
        self.direct = all(self._whole(w) == self._letters(w.lower()) for w in ("The", "straße", "Élève", "a"))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        found = self.model.tokenize(word.encode().decode("latin-1").translate(BYTE_LETTERS))
        return np.array([t.id for t in found], "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        low = text.lower()
        if self.direct and text.isalpha() and low.isalpha() and max(low) <= _LATIN:
            ids = self._letters(low)
        elif self.direct and text[-1] in ".,;:!?" and text[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self._whole(text)
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """This worker's word table for a tokenizer file."""
    return WordIds(path)
