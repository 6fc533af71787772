"""Language of whole texts from averaged hashed subword embeddings.

Every word is cut into its character sequences of two to four characters,
each hashed to a row of an embedding table. A text is the average of its
subwords' embeddings, and a linear softmax over that average gives the
language. Embeddings and softmax are learned together by stochastic gradient
descent. A temperature fitted on documents kept from training makes the score
a probability, and the smallest score that keeps the wanted accuracy on them
marks which answers are reliable.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avis.llm import samples
from avis.llm import words as W

UNKNOWN = "und"
BUCKETS = 1 << 15
WIDTH = 16
SIZES = (2, 3, 4)
# Documents per language and purpose (training, calibration) that fit the model.
SAMPLE = 400
# Accuracy that answers marked reliable have on the calibration documents.
RELIABLE = 0.99
SNIPPET_WORDS = 8


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of all words' subwords, and the word of each."""
    codes, lengths = W.code_points([f"\x01{w.lower()}\x02" for w in words])
    word = np.repeat(np.arange(len(words)), lengths)
    rows, owners = [], []
    with np.errstate(over="ignore"):
        value = codes * np.uint64(0x9E3779B97F4A7C15)
        for size in range(2, max(SIZES) + 1):
            value = (value[:-1] ^ codes[size - 1:]) * np.uint64(0x9E3779B97F4A7C15)
            inside = word[:len(value)] == word[size - 1:]
            if size in SIZES:
                rows.append((value[inside] >> np.uint64(40)) % np.uint64(BUCKETS))
                owners.append(word[:len(value)][inside])
    return np.concatenate(rows).astype(np.int64), np.concatenate(owners)


@dataclass
class LanguageModel:
    """Per subword its part in each language's logit, and the calibration."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def _word_rows(self, words: list[str]) -> np.ndarray:
        """Per word: sums of its subwords' logits, their number, has a letter."""
        rows, owner = subwords(words)
        sums = [np.bincount(owner, self.logits[rows, k], len(words)) for k in range(len(self.languages))]
        letters = np.fromiter((any(map(str.isalpha, w)) for w in words), bool, len(words))
        return np.column_stack([*sums, np.bincount(owner, minlength=len(words)), letters]).astype(np.float32)

    def averages(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's logits, and whether it has a letter."""
        table = W.kept("language", self.key, lambda: W.WordValues(self._word_rows))
        sums = np.concatenate([np.zeros((0, len(self.languages) + 2)),
                               *(W.sums_by_text(*table([t.split() for t in part])) for part in W.slices(texts))])
        return sums[:, :-2] / np.maximum(sums[:, -2:-1], 1) + self.bias, sums[:, -1] > 0

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language and its probability; ``und`` and 0 without a letter."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        logits, letters = self.averages(texts)
        p = softmax(logits / self.temperature)
        names = np.array([*self.languages, UNKNOWN], object)
        return list(names[np.where(letters, p.argmax(1), -1)]), np.where(letters, p.max(1, initial=0), 0.0)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True, initial=-np.inf))
    return e / e.sum(1, keepdims=True)


def train(bags: list[np.ndarray], counts: list[np.ndarray], labels: np.ndarray, n_labels: int,
          epochs: int = 8, rate: float = 0.5, batch: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings times softmax weights, and the bias, by gradient descent.

    ``bags[i]`` has the distinct subword rows of text ``i`` and ``counts[i]``
    how often each occurs.
    """
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    weights, bias = rng.normal(0, 0.1, (WIDTH, n_labels)), np.zeros(n_labels)
    shares = [c / c.sum() for c in counts]
    steps, step = epochs * -(-len(bags) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            now = rate * (1 - step / steps)
            step += 1
            x = np.stack([shares[i] @ embeddings[bags[i]] for i in chosen])
            error = softmax(x @ weights + bias)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            back = error @ weights.T
            weights -= now * x.T @ error / len(chosen)
            bias -= now * error.mean(0)
            for i, g in zip(chosen, back):
                embeddings[bags[i]] -= now * len(bags[i]) ** 0.5 * shares[i][:, None] * g
    return embeddings @ weights, bias


def calibrate(logits: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Temperature of the highest likelihood, and the reliable score."""
    def loss(t: float) -> float:
        return -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = min(np.geomspace(0.02, 5, 60), key=loss)
    p = softmax(logits / temperature)
    order = np.argsort(-p.max(1))
    right = np.cumsum(p.argmax(1)[order] == truth[order]) / np.arange(1, len(truth) + 1)
    enough = np.flatnonzero(right >= RELIABLE)
    return float(temperature), float(p.max(1)[order][enough[-1]]) if len(enough) else 1.0


def snippet(text: str) -> str:
    """A few words from the middle, so that short texts are learned as well."""
    parts = text.split()
    middle = len(parts) // 2
    return " ".join(parts[middle:middle + SNIPPET_WORDS])


def _bags(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for _, row in part.iterrows():
            for text in (row["text"], snippet(row["text"])):
                rows, n = np.unique(subwords(text.split())[0], return_counts=True) if text.strip() else ([], [])
                if len(rows):
                    yield pd.DataFrame({"label": [row["label"]], "rows": [rows.astype(np.int32)],
                                        "n": [n.astype(np.int32)]})


def fit(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``docs(doc_id, text, lang)``; null texts and languages are
    left out. About ``sample`` documents of each language train the model and
    as many calibrate it."""
    rows = samples.labelled(docs, docs.select("doc_id", F.col("lang").alias("label")), sample).persist()
    bags = rows.where("half = 0").mapInPandas(_bags, "label string, rows array<int>, n array<int>").toArrow().to_pandas()
    languages = sorted(bags["label"].unique())
    if not languages:
        rows.unpersist()
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    bags = bags.assign(size=bags["rows"].map(len), first=bags["rows"].map(sum)).sort_values(["label", "size", "first"])
    number = {name: k for k, name in enumerate(languages)}
    model = LanguageModel(languages, *train(list(bags["rows"]), list(bags["n"]),
                                            bags["label"].map(number).to_numpy(), len(languages)))

    def logits(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = [*part["text"], *part["text"].map(snippet)]
            found, letters = model.averages(texts)
            yield pd.DataFrame({"label": [*part["label"]] * 2, "x": list(found)})[letters]

    held = rows.where("half = 1").mapInPandas(logits, "label string, x array<double>").toArrow().to_pandas()
    held = held[held["label"].isin(languages)]
    rows.unpersist()
    if len(held):
        model.temperature, model.threshold = calibrate(np.array(held["x"].tolist()),
                                                       held["label"].map(number).to_numpy())
    return model


def language(model: LanguageModel, text: Column | str) -> Column:
    """``struct(lang, score, reliable)`` of ``text``.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shipped = samples.session().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, reliable boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shipped.value.predict(list(texts.fillna("")))
        return pd.DataFrame({"lang": names, "score": scores,
                             "reliable": (scores >= shipped.value.threshold) & (scores > 0)})

    return predict(text)
