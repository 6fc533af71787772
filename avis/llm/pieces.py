"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text's characters start as symbols. An agenda holds every pair of
neighbours that forms a piece, best score first and leftmost among equals;
the top pair merges, brings its new neighbours to the agenda, and outdated
entries are passed over. Characters no piece covers become byte pieces. The
SentencePiece library encodes and decodes the same new words of every Arrow
batch, and each result says whether both agree.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from itertools import chain

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from avis.llm import samples
from avis.llm import words as W

SPACE = "▁"
NEVER = float("inf")
# Words up to this length keep their agenda in a list, longer ones in a heap.
SHORT = 64
# Words that a Python worker remembers, at about 400 bytes each.
KNOWN = 900_000
_RUNS = re.compile(f"{SPACE}+[^{SPACE}]*")


def piece_bytes(library) -> list[bytes]:
    """What each piece of a SentencePiece model spells; control pieces spell nothing."""
    names = map(library.id_to_piece, range(library.get_piece_size()))
    return [b"" if library.is_control(i) or library.is_unknown(i) else bytes([int(name[3:5], 16)])
            if library.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]


class Vocabulary:
    """Pieces with their scores, and the library's view of the same model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(self.library.get_piece_size())
        special = {i for i in numbers if self.library.is_control(i) or self.library.is_unknown(i)}
        self.names = [self.library.id_to_piece(i) for i in numbers]
        self.bytes = {int(self.names[i][3:5], 16): i for i in numbers if self.library.is_byte(i)}
        self.ids = {name: i for i, name in enumerate(self.names)
                    if i not in special and not self.library.is_byte(i)}
        self.costs = {name: -self.library.get_score(i) for name, i in self.ids.items()}
        self.joined = {a + b for name in self.ids for a, b in zip(name, name[1:])}
        self.end = self.library.eos_id()
        self.raw = piece_bytes(self.library)

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``, whose spaces are already marked."""
        symbols = self.merge_short(list(text)) if len(text) <= SHORT else self.merge_long(list(text))
        ids = self.ids
        try:
            return [ids[s] for s in symbols]
        except KeyError:
            return list(chain.from_iterable((ids[s],) if s in ids else (self.bytes[b] for b in s.encode())
                                            for s in symbols))

    def parts(self, text: str) -> list[str]:
        """``text`` cut between neighbours that no piece holds side by side."""
        cuts = [i for i, pair in enumerate(map(str.__add__, text, text[1:]), 1) if pair not in self.joined]
        return [text[i:j] for i, j in zip([0, *cuts], [*cuts, len(text)])] if cuts else [text]

    def merge_short(self, symbols: list[str]) -> list[str]:
        """Merge with the agenda as a list of costs by place."""
        cost = self.costs.get
        agenda = [cost(left + right, NEVER) for left, right in zip(symbols, symbols[1:])]
        while agenda:
            best = min(agenda)
            if best == NEVER:
                break
            at = agenda.index(best)
            del agenda[at]
            symbols[at] += symbols.pop(at + 1)
            if at < len(agenda):
                agenda[at] = cost(symbols[at] + symbols[at + 1], NEVER)
            if at:
                agenda[at - 1] = cost(symbols[at - 1] + symbols[at], NEVER)
        return symbols

    def merge_long(self, symbols: list[str]) -> list[str]:
        """Merge with the agenda as a heap, in steps of logarithmic time."""
        costs, n = self.costs, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(costs[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
                  if pair in costs]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if right >= n or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < n:
                before[following] = left
            for first, second in ((before[left], left), (left, following)):
                longer = symbols[first] + symbols[second] if first >= 0 and second < n else ""
                if longer in costs:
                    heapq.heappush(agenda, (costs[longer], first, longer))
        return [s for s in symbols if s]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, spaces marked before the first word included."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")


class Encoder(dict):
    """Ids in decimal of words that follow a space, remembered by word.

    No piece reaches from a word into the space after it, so a text's ids are
    those of its words in a row.
    """

    def __init__(self, model: bytes):
        self.vocabulary = Vocabulary(model)
        self.parts: dict[str, tuple[int, ...]] = {}
        self.decoded: dict[str, str] = {}
        self.unchecked: dict[str, list[int]] = {}
        self.wrong: set[str] = set()

    def __missing__(self, word: str) -> str:
        ids = self.unchecked[word] = []
        for part in self.vocabulary.parts(SPACE + word):
            if part not in self.parts:
                self.parts[part] = tuple(self.vocabulary.encode(part))
            ids += self.parts[part]
        self.decoded[word] = self.vocabulary.decode(ids)
        self[word] = found = " ".join(map(str, ids))
        return found

    def check(self) -> None:
        """Compare all words learned since the last check with the library."""
        library = self.vocabulary.library
        plain = [word.replace(SPACE, " ") for word in self.unchecked]
        for word, ids, expected, text in zip(self.unchecked, self.unchecked.values(),
                                             library.encode(plain, num_threads=1), library.decode(
                                                 list(self.unchecked.values()), num_threads=1)):
            # The library puts no space before an empty text, which is then the marked space alone.
            if word and (ids != expected or self.decoded[word][1:] != text):
                self.wrong.add(word)
        self.unchecked.clear()

    def __call__(self, texts: list[str]) -> list[tuple[str, int, str, bool]]:
        """Per text: ids in decimal with the end id, their number, the decoded
        text, and whether the library agrees on all of its words."""
        if len(self) > KNOWN:
            for known in (self, self.parts, self.decoded, self.wrong):
                known.clear()
        end, words, out = str(self.vocabulary.end), [], []
        for text in texts:
            own = text.replace(SPACE, " ").split(" ") if text else []
            if "" in own:
                own = [run[1:] for run in _RUNS.findall(SPACE + text.replace(" ", SPACE))]
            words.append(own)
            ids = " ".join([*map(self.__getitem__, own), end])
            out.append((ids, ids.count(" ") + 1, "".join(map(self.decoded.__getitem__, own))[1:]))
        self.check()
        return [(*found, self.wrong.isdisjoint(own)) if self.wrong else (*found, True)
                for found, own in zip(out, words)]


def encoded(text: Column | str, model_path: str | None = None) -> Column:
    """``struct(n_tokens, ids_sha256, decoded_sha256, agrees)`` of ``text``.

    Ids end with the end id. Null counts as empty text. The digests are of the
    decimal ids joined by spaces and of the decoded text in UTF-8.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        content = file.read()
    key, model = hashlib.sha256(content).hexdigest(), samples.session().sparkContext.broadcast(content)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, agrees boolean")
    def encode(texts: pd.Series) -> pd.DataFrame:
        encoder = W.kept("pieces", key, lambda: Encoder(model.value))
        rows = [(n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), agrees)
                for part in W.slices(list(texts.fillna(""))) for ids, n, decoded, agrees in encoder(part)]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "agrees"])

    return encode(text)
