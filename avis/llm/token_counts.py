"""Numbers of tokens of whole texts under a byte-level BPE vocabulary.

Most words of ordinary text are vocabulary entries themselves. Before the job
starts, every entry is encoded alone; those that stay one token need no
merging when a text has them, and only the other pre-tokens are merged.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from avis.llm import samples
from avis.llm import words as W


# Characters counted at once, so that units repeat, and pre-tokens remembered by a task.
SLICE_CHARS = 8_000_000
KNOWN = 500_000
# Where byte-level vocabularies cut ASCII text before merging; the library cuts all other text.
_ASCII_CUTS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
# The letters that stand for white space and control characters in a vocabulary.
_LETTERS = {byte: 256 + byte for byte in range(33)} | {127: 289}


def whole_tokens(vocabulary: str) -> frozenset[str]:
    """Entries of a tokenizer file's text that encode alone as themselves.

    They are written as the vocabulary writes them, a letter for each byte.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    entries = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(e for e in entries if [t.value for t in tokenizer.model.tokenize(e)] == [e])


class Counter:
    """Counts tokens with the tokenizer whose file's text is ``vocabulary``.

    Added tokens, such as end marks, count as one wherever a text spells them.
    """

    def __init__(self, vocabulary: str, whole: frozenset[str]):
        from tokenizers import Tokenizer

        self.tokenizer, self.whole = Tokenizer.from_str(vocabulary), whole
        self.known: dict[str, int] = {}
        added = self.tokenizer.get_added_tokens_decoder().values()
        if self.tokenizer.normalizer or any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError("only vocabularies that keep texts as they are can be counted word by word")
        marks = sorted((t.content for t in added), key=len, reverse=True)
        self.marks = re.compile("|".join(map(re.escape, marks)) or "(?!)")

    def cut(self, unit: str) -> list[str]:
        """``unit`` cut into the pre-tokens that are merged alone."""
        if unit.isascii():
            return _ASCII_CUTS.findall(unit)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(unit)]

    def of_units(self, units: list[str]) -> np.ndarray:
        """The number of tokens of each of ``units``."""
        if len(self.known) > KNOWN:
            self.known.clear()
        known, merge, counts = self.known, self.tokenizer.model.tokenize, []
        for unit in units:
            total = 0
            for word in self.cut(unit):
                n = known.get(word)
                if n is None:
                    entry = word.translate(_LETTERS)
                    known[word] = n = 1 if entry in self.whole else len(merge(entry))
                total += n
            counts.append(total)
        return np.array(counts, np.int64)

    def __call__(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text; units that repeat are counted once."""
        between = [self.marks.split(text) for text in texts]
        units = [W.units(part) for parts in between for part in parts]
        first, later = W.Numbers(), W.Numbers()
        starts = np.fromiter((first[own[0]] for own in units), np.int64, len(units))
        at = np.fromiter(map(later.__getitem__, chain.from_iterable(own[1:] for own in units)), np.int64)
        n_later = np.fromiter(map(len, units), np.int64, len(units)) - 1
        sums = np.append(0, np.cumsum(self.of_units([" " + unit for unit in later])[at]))
        ends = np.cumsum(n_later)
        by_part = self.of_units(list(first))[starts] + sums[ends] - sums[ends - n_later]
        n_parts = np.fromiter(map(len, between), np.int64, len(between))
        return np.add.reduceat(by_part, np.cumsum(n_parts) - n_parts) + n_parts - 1


def token_count(text: Column | str, tokenizer_path: str | None = None) -> Column:
    """The number of tokens of whole ``text``; null and empty texts have none.

    ``tokenizer_path`` names a byte-level BPE vocabulary of the tokenizers
    library. Counts equal its own with default settings, without the tokens
    it would add around a text.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    shipped = samples.session().sparkContext.broadcast((vocabulary, whole_tokens(vocabulary)))

    @F.pandas_udf("long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(*shipped.value)
        for texts in parts:
            yield pd.Series(np.concatenate([np.zeros(0, np.int64), *map(counter, W.slices(list(texts.fillna("")), SLICE_CHARS))]))

    return count(text)
