"""Toxicity scores from class-conditional Kneser-Ney character models.

Two models of how words are spelled, one of toxic and one of ordinary
labelled documents, share backoff counts taken over the whole corpus. A word's evidence
is the difference of its log-likelihoods under both, so an insult met once, or
a new ending of a known stem, still counts, while a spelling neither class
knows is judged alike by both. A document's score comes from its length-normalised
difference, over the whole text and over its most toxic words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avis.llm import samples
from avis.llm import words as W
from avis.llm.storage import stored

ORDER = 9
DISCOUNT = 0.9
# Probability of a character before anything is counted.
LEAST = 1e-5
# Labelled documents that fit the model: about twice as many of each class. The
# sample is bounded because the model is broadcast.
SAMPLE = 2000
# Distinct words whose sequences are counted at once.
TOGETHER = 100_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Characters dropped at both ends of a word.
AROUND = "\"'.,;:!?()[]{}<>|*#$%&-_~"


def bare(word: Column) -> Column:
    """``word`` as :func:`spelling` reads it, so that counts can be merged before."""
    inner = F.btrim(F.lower(word), F.lit(AROUND))
    return F.when(inner == "", F.left(word, F.lit(1))).otherwise(inner)


def spelling(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each word's characters between start marks and an end mark.

    Letters are lower-cased; other characters around the word are dropped
    when it has letters.
    """
    inner = (w.lower().strip(AROUND) or w[:1] for w in words)
    return W.code_points(["\x01" * (ORDER - 1) + w + "\x02" for w in inner])


def places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the real characters of all words are, and the word of each."""
    real = lengths - (ORDER - 1)
    word = np.repeat(np.arange(len(lengths), dtype=np.int32), real)
    return np.arange(real.sum()) + (ORDER - 1) * (word + 1), word


def extended(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Hashes of sequences with one more character before them."""
    with np.errstate(over="ignore"):
        value = (hashes ^ characters) * _MIX
    return value ^ (value >> np.uint64(29))


def sequences(codes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` characters up to each of ``ends``."""
    value = np.zeros(len(ends), np.uint64)
    for k in range(size):
        value = extended(value, codes[ends - k])
    return value


@dataclass
class Table:
    """Numbers by hash, with a default for hashes it does not hold."""

    keys: np.ndarray
    values: np.ndarray
    default: float

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(hashes), self.default)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.values[at], self.default)


def _level(counts: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, Table]:
    """Discounted probabilities of sequences, and backoff weights by context.

    ``counts`` has how often a class has each sequence, ``contexts`` what all
    but its last character are.
    """
    held = np.flatnonzero(counts)
    seen, inverse = np.unique(contexts[held], return_inverse=True)
    totals, kinds = np.bincount(inverse, counts[held], len(seen)), np.bincount(inverse, minlength=len(seen))
    probability = np.zeros(len(counts))
    probability[held] = np.maximum(counts[held] - DISCOUNT, 0) / totals[inverse]
    return probability, Table(seen, np.minimum(1, DISCOUNT * kinds / totals), 1.0)


def count_models(words: list[str], counts: np.ndarray, shared: Table) -> tuple[Table, Table]:
    """Log-likelihood differences of the two classes' models.

    ``counts`` has each word's number in ordinary and in toxic text, ``shared``
    the probability of each sequence to which both classes back off.
    The first table has them by sequence of ``ORDER`` characters. A sequence
    that neither class has seen gets both classes' backoff weights times the
    same shared probability, so its difference depends on its context alone;
    the second table has that.
    """
    codes, lengths = spelling(words)
    ends, word = places(lengths)
    if not len(ends):
        return Table(ends, ends, 0.0), Table(ends, ends, 0.0)
    seen, first, inverse = np.unique(sequences(codes, ends, ORDER), return_index=True, return_inverse=True)
    by_class = [np.bincount(inverse, own[word], len(seen)) for own in counts.T]
    del inverse, word
    before, p = sequences(codes, ends[first] - 1, ORDER - 1), shared(seen)
    known, logs = np.unique(before), []
    for own in by_class:
        probability, backoff = _level(own, before)
        logs.append((np.log(probability + backoff(before) * p), np.log(backoff(known))))
    return Table(seen, logs[1][0] - logs[0][0], np.nan), Table(known, logs[1][1] - logs[0][1], 0.0)


def gathered(parts: Iterator[pd.DataFrame]) -> Iterator[list[str]]:
    """The words of all ``parts`` in lists of about ``TOGETHER``, since the
    more are handled at once the more of their sequences coincide."""
    words: list[str] = []
    for part in parts:
        words += part["word"].tolist()
        if len(words) >= TOGETHER:
            yield words
            words = []
    if words:
        yield words


def shared_probabilities(docs: DataFrame, words: list[str]) -> Table:
    """Kneser-Ney probabilities, over the words of all ``docs``, of the
    sequences of ``ORDER`` characters that ``words`` have.

    A shorter sequence counts once for each character that stands before it
    anywhere in the corpus. Executors count them over every distinct word,
    naming a sequence by its context's number among those of ``words`` and its
    last character. Only numbers for ``words``, which the labelled sample
    bounds, come back, one length at a time.
    """
    codes, lengths = spelling(words)
    ends, _ = places(lengths)
    if not len(ends):
        return Table(ends.astype(np.uint64), ends.astype(float), LEAST)
    seen, first = np.unique(sequences(codes, ends, ORDER), return_index=True)
    ends, p = ends[first], np.full(len(seen), LEAST)

    def named(context: np.ndarray, last: np.ndarray) -> np.ndarray:
        return context.astype(np.int64) << 21 | last

    contexts, own = [], []
    for k in range(1, ORDER):
        known, at = np.unique(sequences(codes, ends - 1, k - 1), return_inverse=True)
        contexts.append(known)
        own.append(named(at, codes[ends]))
    wanted = docs.sparkSession.sparkContext.broadcast([(c, np.unique(o)) for c, o in zip(contexts, own)])

    def found(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in gathered(parts):
            codes, lengths = spelling(words)
            at, _ = places(lengths)
            context = sequences(codes, at, 0)
            for k, (known, asked_for) in enumerate(wanted.value, 1):
                # Where a context is unknown to the sample, longer ones are too.
                number = np.minimum(np.searchsorted(known, context), len(known) - 1)
                is_known = known[number] == context
                at, context, number = at[is_known], context[is_known], number[is_known]
                before, name = codes[at - k], named(number, codes[at])
                first = np.unique(extended(extended(context, codes[at]), before), return_index=True)[1]
                name = name[first]
                asked = asked_for[np.minimum(np.searchsorted(asked_for, name), len(asked_for) - 1)] == name
                yield pd.DataFrame({"sequence": name, "kind": before[first].astype(np.int32) << 5 | k << 1 | asked})
                context = extended(context, before)

    every = docs.select(F.explode(F.split("text", r"\s+")).alias("word")).where("word != ''").select(
        bare(F.col("word")).alias("word")).distinct()
    counted = stored(every.mapInPandas(found, "sequence long, kind int")
                     .distinct().groupBy("sequence", F.expr("kind & 31").alias("kind")).agg(F.count("*").alias("n")),
                     "continuations")
    for k in range(1, ORDER):
        of_size = counted.where(F.expr(f"kind >> 1 = {k}"))
        by_context = of_size.groupBy(F.shiftright("sequence", 21).alias("context")).agg(F.sum("n"), F.count("*"))
        number, total, distinct = (column.to_numpy() for column in by_context.toArrow().columns)
        totals, kinds = np.ones(len(contexts[k - 1])), np.full(len(contexts[k - 1]), 1 / DISCOUNT)
        totals[number], kinds[number] = total, distinct
        name, n = (column.to_numpy() for column in of_size.where("kind & 1 = 1").select("sequence", "n").toArrow().columns)
        order, at = np.argsort(name), own[k - 1] >> 21
        count = Table(name[order], n[order], 0)(own[k - 1])
        p = np.maximum(count - DISCOUNT, 0) / totals[at] + np.minimum(1, DISCOUNT * kinds / totals)[at] * p
    return Table(seen, p, LEAST)


FEATURES = 5


def _features(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Of each text: the difference per character, how often words speak
    clearly for toxic text (per word and in all), by how much, and length."""
    evidence, n = values[:, 0], np.maximum(counts, 1)
    whole = W.sums_by_text(values, counts)
    clear = W.sums_by_text(np.column_stack([evidence > 2.5, evidence > 4, np.maximum(evidence - 2, 0)]), counts)
    return np.column_stack([whole[:, 0] / np.maximum(whole[:, 1], 1), clear[:, 0] / n, np.log1p(clear[:, 1]),
                            clear[:, 2] / n, np.log(n)])


def evidence(differences: tuple[Table, Table], words: list[str]) -> np.ndarray:
    """Per word: log-likelihood difference of the classes and length in characters."""
    codes, lengths = spelling(words)
    ends, word = places(lengths)
    by_sequence, by_context = differences
    found = by_sequence(sequences(codes, ends, ORDER))
    unseen = np.flatnonzero(np.isnan(found))
    found[unseen] = by_context(sequences(codes, ends[unseen] - 1, ORDER - 1))
    return np.column_stack([np.bincount(word, found, len(words)), lengths - (ORDER - 1)]).astype(np.float32)


@dataclass
class ToxicityModel:
    """The class models' differences and the calibration of text scores."""

    differences: tuple[Table, Table]
    weights: np.ndarray | None = None

    @cached_property
    def by_word(self) -> W.WordValues:
        """Evidence of the words met so far, which goes when the model goes."""
        return W.WordValues(partial(evidence, self.differences))

    def features(self, texts: list[str]) -> np.ndarray:
        return np.concatenate([np.zeros((0, FEATURES)),
                               *(_features(*self.by_word([t.split() for t in part])) for part in W.slices(texts))])

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that a text is toxic; 0 where no toxic text was learned."""
        if self.weights is None:
            return np.zeros(len(texts))
        x = self.features(texts) @ self.weights[1:] + self.weights[0]
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights (intercept first) of a ridge logistic regression by Newton steps."""
    mean, deviation = x.mean(0), x.std(0) + 1e-6
    x = np.column_stack([np.ones(len(x)), (x - mean) / deviation])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(w)), x.T @ (p - y) + ridge @ w)
    w[1:] /= deviation
    w[0] -= w[1:] @ mean
    return w


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    About ``2 * sample`` documents of each class are used, drawn by a hash of
    their id; the backoff counts cover all ``docs``. Scores are calibrated on each half of them with models that
    counted the other half; the final models count both. Null texts and null
    labels are left out. Without both classes every score is 0.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("string").alias("label")).where("label in ('0', '1')")
    rows = samples.labelled(docs, labels, sample)
    rows = rows.select((F.col("label") == "1").cast("int").alias("toxic"), "half", "text").persist()
    numbers = [F.count_if(F.expr(f"half = {half} and toxic = {toxic}")).alias(f"in_{half}_{toxic}")
               for half in (0, 1) for toxic in (0, 1)]
    counted = (rows.select("half", "toxic", F.explode(F.split("text", r"\s+")).alias("word")).where("word != ''")
               .groupBy(bare(F.col("word")).alias("word")).agg(*numbers).toArrow().to_pandas().sort_values("word"))
    words, by_half = counted["word"].to_numpy(), counted.drop(columns="word").to_numpy(float).reshape(-1, 2, 2)

    shared = shared_probabilities(docs, list(words))

    def counting(*halves: int) -> ToxicityModel:
        counts = by_half[:, halves].sum(1)
        used = counts.any(1)
        return ToxicityModel(count_models(list(words[used]), counts[used], shared))

    crossed = rows.sparkSession.sparkContext.broadcast([counting(1), counting(0)])

    def features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for half, own in part.groupby("half"):
                found = crossed.value[half].features(list(own["text"]))
                yield pd.DataFrame({"toxic": own["toxic"], "x": list(found)})

    held = rows.mapInPandas(features, "toxic int, x array<double>").toArrow().to_pandas()
    rows.unpersist()
    model = counting(0, 1)
    if held["toxic"].nunique() == 2:
        held = held.assign(order=held["x"].map(tuple)).sort_values(["toxic", "order"])
        model.weights = logistic(np.array(held["x"].tolist()), held["toxic"].to_numpy(float))
        # The sample holds more of the rarer class than the labels do.
        counts = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
        drawn = held["toxic"].value_counts()
        model.weights[0] += np.log(counts["1"] / counts["0"]) - np.log(drawn[1] / drawn[0])
    return model


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """The probability that ``text`` is toxic; null counts as empty text."""
    shipped = samples.session().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shipped.value.score(list(texts.fillna(""))))

    return score(text)
