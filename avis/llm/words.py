"""Per-word values for whole texts, computed once per distinct word.

Texts repeat their words far more often than they bring new ones. The
operators that need something for every word (a hash, subword sums, token
ids) therefore keep a table of the words a Python worker has met and look
texts up in it, so the costly part runs once per distinct word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np

# Characters handled at once and words remembered, which bound a worker's
# memory whatever the length of a text or the number of its words.
SLICE_CHARS = 2_000_000
MAX_WORDS = 600_000

_tables: dict[tuple[str, str], object] = {}


def kept(kind: str, key: str, make: Callable[[], object]) -> object:
    """An object that outlives a task in its Python worker.

    ``key`` names the model or vocabulary. The two of one kind used last are
    kept; another kind replaces them.
    """
    found = _tables.pop((kind, key), None)
    if found is None:
        while len(_tables) > 1 or any(other != kind for other, _ in _tables):
            del _tables[next(iter(_tables))]
        found = make()
    _tables[kind, key] = found
    return found


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``chars`` characters at most.

    A longer text stands alone.
    """
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


# A space beside other white space; the pattern starts with a plain space because that is quick to search.
_UNEVEN = re.compile(r" (?:\s|(?<=\s\s))")
_CUT = re.compile(r"(?<=\S) (?=\S)")


def units(text: str) -> list[str]:
    """``text`` cut at every space that stands alone between two words.

    Common subword tokenizers give a word the space before it and never join
    a word's end with the next space, so the tokens of a text are those of its
    first unit and of all others, each after a space.
    """
    even = not (text[:1].isspace() or text[-1:].isspace() or _UNEVEN.search(text))
    return text.split(" ") if even else _CUT.split(text)


class Numbers(dict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordValues:
    """Rows of numbers by word: ``compute`` gets a list of new words and
    returns one row for each."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], max_words: int = MAX_WORDS):
        self.compute, self.max_words = compute, max_words
        self._numbers, self._rows, self._known = Numbers(), None, 0

    def __call__(self, words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all words in order, and how many each text has."""
        if len(self._numbers) > self.max_words:
            self._numbers, self._rows, self._known = Numbers(), None, 0
        counts = np.fromiter(map(len, words), np.int64, len(words))
        at = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))
        self._learn()
        return self._rows[at], counts

    def _learn(self) -> None:
        known, total = self._known, len(self._numbers)
        if self._rows is not None and total == known:
            return
        new = np.asarray(self.compute(list(self._numbers)[known:]))
        if self._rows is None or total > len(self._rows):
            rows = np.zeros((max(1024, 2 * total), *new.shape[1:]), new.dtype)
            if known:
                rows[:known] = self._rows[:known]
            self._rows = rows
        self._rows[known:total] = new
        self._known = total


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows, ``counts[i]`` of them for text ``i``."""
    ends = np.cumsum(counts)
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=total[1:], dtype=np.float64)
    return total[ends] - total[ends - counts]


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words' characters in one array, and each word's length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    joined = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32), lengths


_BASE = np.uint64(0x9E3779B97F4A7C15)
# Which characters are white space; none lies beyond this table.
_WHITE = np.array([chr(c).isspace() for c in range(0x3002)])


def hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and how many each text has.

    Words are runs of characters other than white space. All are hashed at
    once, as polynomials of their characters.
    """
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = ~_WHITE[np.minimum(codes, len(_WHITE) - 1)]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(lengths.max(), _BASE))
        value = np.add.reduceat((codes[inside] + np.uint64(1)) * powers[place], first)
        for shift in (29, 32):
            value = (value ^ (value >> np.uint64(shift))) * _BASE
    return value ^ (value >> np.uint64(32)), counts
