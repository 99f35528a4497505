"""Recompression: a grammar over words in which equal passages share symbols.

A sequence of symbols is shortened in rounds.  Each round first replaces every run of
one symbol by a new symbol, then every pair of neighbours whose first is a left and
whose second is a right symbol.  Which symbols are left or right, and the names of the
new ones, come from hashes, so all tasks name equal runs and pairs alike without
asking each other, and a passage that occurs twice gets the same symbols inside.

Only near its edges can a passage's symbols depend on what stands around it.  Every
symbol therefore carries its support: the words that decide that it is there.
Wherever the words of the support occur, the symbol occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sectorlens.llm.tokens import combine, mix

_U64 = np.uint64


@dataclass
class Symbols:
    """Symbols of several texts in order; ``low`` to ``high`` (excluded) is a symbol's support in words."""

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray

    def take(self, at: np.ndarray) -> Symbols:
        return Symbols(self.name[at], self.low[at], self.high[at], self.text[at])


def _neighbours(s: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Start of the support of what stands before each symbol and end of that behind it.

    Beside a text's edge stands a word outside the text: no passage holds it.
    """
    same = s.text[1:] == s.text[:-1]
    before, behind = s.low - 1, s.high + 1
    before[1:] = np.where(same, s.low[:-1], before[1:])
    behind[:-1] = np.where(same, s.high[1:], behind[:-1])
    return before, behind


def _join_runs(s: Symbols, salt: int) -> Symbols:
    before, behind = _neighbours(s)
    new = np.ones(len(s.name), bool)
    new[1:] = (s.name[1:] != s.name[:-1]) | (s.text[1:] != s.text[:-1])
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(new)))
    name = np.where(length > 1, combine(s.name[first], length.astype(_U64), salt), s.name[first])
    return Symbols(name, before[first], behind[first + length - 1], s.text[first])


def _join_pairs(s: Symbols, salt: int) -> Symbols:
    right = (mix(s.name + _U64(salt)) & _U64(1)).astype(bool)
    pair = np.zeros(len(right), bool)  # of a symbol and the next
    pair[:-1] = ~right[:-1] & right[1:] & (s.text[1:] == s.text[:-1])
    before, behind = _neighbours(s)
    second = np.zeros(len(right), bool)
    second[1:] = pair[:-1]
    nxt = np.minimum(np.arange(len(right)) + 1, len(right) - 1)
    name = np.where(pair, combine(s.name, s.name[nxt], salt), s.name)
    # A left symbol alone tells that no right one follows, a right one that no left one precedes.
    low = np.where(right, before, s.low)
    high = np.where(pair, s.high[nxt], np.where(right, s.high, behind))
    return Symbols(name, low, high, s.text).take(~second)


def recompress(words: np.ndarray, text: np.ndarray, rounds: int) -> Symbols:
    """Symbols after some rounds; ``text`` numbers the text of each word, in order."""
    place = np.arange(len(words))
    s = Symbols(words, place, place + 1, text)
    for k in range(rounds if len(words) else 0):
        s = _join_pairs(_join_runs(s, 2 * k + 1), 2 * k + 2)
    return s
