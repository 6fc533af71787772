"""The scoring dictionaries: raw lines in, one lexicon table out.

Six small files make up a lexicon, each in its own layout:

* ``emoticons-positive.txt`` / ``emoticons-negative.txt``: one emoticon per
  line, kept exactly as written (no trimming or case change);
* ``intensifiers-fr.csv`` / ``diminishers-fr.csv``: ``term tag`` separated by
  white space, with tag ``incr`` or ``decre``;
* ``negation-fr.csv``: a header, then ``term;negationAV`` or
  ``term;negationAP`` (``:`` is accepted as the separator as well);
* ``polarity-fr.csv``: a header, then ``term;integer``; blank lines and
  ``#`` comment lines are skipped.

The lexicon table has one row per distinct ``(lang, term, kind)`` with kinds
``emoticon``, ``intensifier``, ``diminisher``, ``neg_av``, ``neg_ap`` and
``word``. Parsing keeps every line together with the reason it yields no
entry, so the loader and its validation report never disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from avis.functions.columns import trim_whitespace

LEXICON_SCHEMA = "lang string, term string, kind string, polarity int"

# Emoticon files and the polarity of their entries.
POSITIVE_EMOTICONS_FILE = "emoticons-positive.txt"
NEGATIVE_EMOTICONS_FILE = "emoticons-negative.txt"
# Degree modifier files (``term tag``) and the kinds their tags give.
MODIFIER_FILES = ("intensifiers-fr.csv", "diminishers-fr.csv")
MODIFIER_TAGS = {"incr": "intensifier", "decre": "diminisher"}
# Negator file (``term;tag`` after a header) and the kinds of its tags.
NEGATION_FILE = "negation-fr.csv"
NEGATION_TAGS = {"negationAV": "neg_av", "negationAP": "neg_ap"}
# The user's word-polarity list (``term;integer`` after a header).
POLARITY_FILE = "polarity-fr.csv"
# Language of every entry that is not an emoticon.
DICTIONARY_LANG = "fr"


def _tag_kind(tag, mapping: dict[str, str]):
    expr = None
    for k, v in mapping.items():
        expr = (F.when(tag == k, F.lit(v)) if expr is None
                else expr.when(tag == k, F.lit(v)))
    return expr


def parse_lexicon_lines(lines: DataFrame) -> DataFrame:
    """Annotate every dictionary line with the entry it gives or why it gives none.

    Input columns ``file, line_no, line``. Output adds ``lang, term, kind,
    polarity, reason``; ``reason`` is null exactly for lines that yield an
    entry, and is one of ``header``, ``blank``, ``comment``, ``malformed``,
    ``bad polarity``, ``duplicate`` and ``conflict`` otherwise.
    """
    file = F.col("file")
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    stripped = trim_whitespace(body)
    is_blank = F.coalesce(stripped == F.lit(""), F.lit(True))

    is_pos_emo = file == F.lit(POSITIVE_EMOTICONS_FILE)
    is_neg_emo = file == F.lit(NEGATIVE_EMOTICONS_FILE)
    is_emo = is_pos_emo | is_neg_emo
    is_mod = file.isin(*MODIFIER_FILES)
    is_neg = file == F.lit(NEGATION_FILE)
    is_pol = file == F.lit(POLARITY_FILE)
    has_header = is_neg | is_pol

    # 'term tag' split at white space.
    mod_parts = F.split(stripped, r"\s+")
    mod_ok = F.size(mod_parts) == 2
    mod_term = F.lower(F.get(mod_parts, 0))
    mod_kind = _tag_kind(F.get(mod_parts, 1), MODIFIER_TAGS)
    # 'term;tag' split at the first ';' or ':'.
    neg_match = body.rlike(r"[;:]")
    neg_term = F.lower(trim_whitespace(F.regexp_extract(body, r"\A([^;:]*)[;:]", 1)))
    neg_kind = _tag_kind(trim_whitespace(F.regexp_extract(body, r"\A[^;:]*[;:](.*)\z", 1)),
                         NEGATION_TAGS)
    # 'term;value' split at the first ';'.
    pol_match = body.contains(";")
    pol_term = F.lower(trim_whitespace(F.regexp_extract(body, r"\A([^;]*);", 1)))
    pol_text = trim_whitespace(F.regexp_extract(body, r"\A[^;]*;(.*)\z", 1))
    pol_value = F.when(pol_text.rlike(r"\A[+-]?[0-9]+\z"), pol_text.try_cast("int"))

    term = (F.when(is_emo, body)
            .when(is_mod, F.when(mod_ok, mod_term))
            .when(is_neg, F.when(neg_match, neg_term))
            .when(is_pol, F.when(pol_match, pol_term)))
    kind = (F.when(is_emo, F.lit("emoticon"))
            .when(is_mod, F.when(mod_ok, mod_kind))
            .when(is_neg, F.when(neg_match, neg_kind))
            .when(is_pol, F.lit("word")))
    polarity = (F.when(is_pos_emo, F.lit(1)).when(is_neg_emo, F.lit(-1))
                .when(is_pol, pol_value))
    lang = F.when(~is_emo, F.lit(DICTIONARY_LANG))

    reason = (F.when(has_header & (F.col("line_no") == 1), F.lit("header"))
              .when(is_blank, F.lit("blank"))
              .when(is_pol & stripped.startswith("#"), F.lit("comment"))
              .when(~(is_emo | is_mod | is_neg | is_pol), F.lit("malformed"))
              .when(term.isNull() | (term == F.lit("")) | kind.isNull(), F.lit("malformed"))
              .when(is_pol & pol_value.isNull(), F.lit("bad polarity")))

    parsed = lines.select("file", "line_no", "line",
                          lang.alias("lang"), term.alias("term"), kind.alias("kind"),
                          polarity.cast("int").alias("polarity"), reason.alias("reason"))

    # A term listed with two different polarities is a conflict on every such
    # line; otherwise a repeat of an entry within one file is a duplicate.
    valid = F.col("reason").isNull()
    by_entry = Window.partitionBy("lang", "term", "kind")
    polarities = F.collect_set(F.when(valid, F.col("polarity"))).over(by_entry)
    first_line = (Window.partitionBy("file", "lang", "term", "kind", "polarity", valid)
                  .orderBy("line_no"))
    seen_before = F.row_number().over(first_line) > 1
    return (parsed
            .withColumn("reason", F.when(~valid, F.col("reason"))
                        .when(F.size(polarities) > 1, F.lit("conflict"))
                        .when(seen_before, F.lit("duplicate"))))


def load_lexicon(lines: DataFrame) -> DataFrame:
    """One lexicon row per distinct (lang, term, kind) from raw dictionary lines."""
    return (parse_lexicon_lines(lines)
            .where(F.col("reason").isNull())
            .select("lang", "term", "kind", "polarity")
            .dropDuplicates(["lang", "term", "kind"]))


def validate_lexicon(lines: DataFrame) -> DataFrame:
    """Dictionary lines that give no entry, each with its reason."""
    return (parse_lexicon_lines(lines)
            .where(F.col("reason").isNotNull())
            .select("file", "line_no", "line", "reason"))


def read_lexicon_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Raw dictionary files to ``file, line_no, line`` rows.

    Lines are split at line feeds only, so a trailing CR stays with its line
    as in the stored dictionaries; a final line feed does not start an extra
    line. Each file is one small dictionary and is read whole.
    """
    raw = spark.read.text(list(paths), wholetext=True)
    pieces = F.split(F.col("value"), "\n")
    # Drop the empty piece after a final line feed.
    lines = F.when(F.col("value").endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return (raw.select(F.regexp_extract(F.input_file_name(), r"([^/]+)\z", 1).alias("file"),
                       F.posexplode(lines).alias("idx", "line"))
            .select("file", (F.col("idx") + 1).cast("int").alias("line_no"), "line"))


def read_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon built from the stored ``lexicon_lines`` table."""
    from avis.sources.tables import read_table
    return load_lexicon(read_table(spark, tables_dir, "lexicon_lines"))
