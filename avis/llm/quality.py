"""Quality rules for documents, applied as a short-circuit cascade.

Each rule rejects documents by one measure of their text. Rules are timed on
a sample, ordered by how many documents they reject per second, and evaluated
in that order until one rejects, so that costly rules see only what cheap ones
let pass. The order changes the cost of a verdict, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avis.llm.samples import share

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
# Up to so many repeated windows are looked up one by one; more are sorted.
FEW = 64
# Documents on which rules are timed.
SAMPLE = 2000


@dataclass(frozen=True)
class Rule:
    """A named condition that rejects a document. Null does not reject."""

    name: str
    rejects: Column


def spaced(text: Column) -> Column:
    """``text`` with every white-space character as a space."""
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return text


def words(text: Column) -> Column:
    """Runs of characters other than white space."""
    return F.array_remove(F.split(spaced(text), " "), "")


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def word_characters(text: Column) -> Column:
    return F.length(F.replace(spaced(text), F.lit(" "))).cast("long")


def count_of(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` match ``pattern``."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.ltrim(spaced(line)) != "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return (F.size(lines(text)) - F.size(F.array_distinct(lines(text)))).cast("long")


def repeated_words(text: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Windows are compared by 64-bit hashes.
    """
    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)))

    def repeated(hashes: Column) -> Column:
        return with_value(F.sort_array(hashes), lambda s: F.array_distinct(
            F.filter(s, lambda h, i: h == F.get(s, i - 1))))

    return with_value(words(text), lambda w: with_value(windows(w), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(with_value(repeated(h), lambda again: F.when(
            F.size(again) <= FEW, covered(F.filter(F.transform(h, lambda x, i: F.when(
                F.array_contains(again, x), i)), F.isnotnull))).otherwise(covered(places(h))))))).cast("long")


def places(hashes: Column) -> Column:
    """Places of values that occur twice or more, by sorting them together."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return with_value(placed, lambda p: F.sort_array(F.filter(F.transform(p, lambda x, i: F.when(
        (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"]), x["i"])), F.isnotnull)))


def covered(starts: Column) -> Column:
    """Words covered by three-word windows at ascending ``starts``."""
    return with_value(starts, lambda at: F.aggregate(
        F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(x - F.get(at, i - 1), F.lit(3)))),
        F.lit(0), lambda total, x: total + x))


def with_value(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def basic_rules(text: Column) -> list[Rule]:
    """Too few words, or over half of them in repeated phrases."""
    return [Rule("short", count_words(text) < MIN_WORDS),
            Rule("repetitive", 100 * repeated_words(text) > 50 * count_words(text))]


def form_rules(text: Column) -> list[Rule]:
    """Texts that are not prose by their characters and lines."""
    n = F.greatest(word_characters(text), F.lit(1))
    return [Rule("symbols", count_of(text, SYMBOLS) > 0.03 * n),
            Rule("shouting", count_of(text, "!") > 0.05 * n),
            Rule("capitals", count_of(text, r"\p{Lu}") > 0.4 * n),
            Rule("long words", n > 20 * F.greatest(count_words(text), F.lit(1))),
            Rule("repeated lines", repeated_lines(text) > 0.7 * F.size(lines(text)))]


def ordered(docs: DataFrame, rules: list[Rule], sample: int = SAMPLE) -> list[Rule]:
    """``rules`` by documents rejected per second on about ``sample`` rows."""
    n = docs.count()
    part = docs.where(share("doc_id", "rules") < min(1.0, sample / max(n, 1))).persist()
    part.count()
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = part.agg(F.count_if(rule.rejects)).first()[0]
        worth[rule.name] = rejected / (time.perf_counter() - began)
    part.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def rejected(rules: list[Rule]) -> Column:
    """Whether any rule rejects, asked in order until one does."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, True).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents of ``docs(doc_id, text, ...)`` that no rule rejects.

    Null counts as empty text, which is too short.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.where(~rejected(ordered(docs.select("doc_id", "text"), basic_rules(text) + form_rules(text))))


def measured(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every document of ``docs(doc_id, text)``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    order = ordered(docs.select("doc_id", "text"), form_rules(text))
    base = docs.select("doc_id", "text", count_words(text).alias("n_words"), word_characters(text).alias("word_chars"),
                       count_of(text, SYMBOLS).alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"),
                       repeated_words(text).alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return base.withColumn("base_failed", failed).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(~rejected(order))).drop("text")
