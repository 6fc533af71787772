"""The opinion report and the building blocks it is made of, as jobs.

Every function here takes a session and the folder holding the input
tables (``<name>.parquet``) and returns a DataFrame. A comment is a
``blog_comments`` row_key's newest stored version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from avis.functions.columns import count_char, is_french, trim_control
from avis.operators import scoring
from avis.operators.counts import count_orientations, merge_counts, sort_counts
from avis.operators.filters import filter_date_range, filter_present, matches_keyword, selection
from avis.operators.sinks import read_counts, read_lines, write_counts
from avis.plans.params import REPORT_END, REPORT_KEYWORD, REPORT_START, REPORT_TZ, window_bounds
from avis.session import run_dir
from avis.sources.lexicon import read_lexicon
from avis.sources.tables import newest_versions, newest_where, read_comments, read_table

SCORING_COLUMNS = ("row_key", "version", "date_ms", "text", "lang")


def feed(spark: SparkSession, tables_dir: str, columns=SCORING_COLUMNS) -> DataFrame:
    """All stored versions of the comment feed, limited to ``columns``."""
    cols = list(dict.fromkeys(["row_key", "version", *columns]))
    return read_table(spark, tables_dir, "blog_comments").select(*cols)


def labelled(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Comments (``row_key`` unique) with ``score`` (French gate, lexicon scorer) and ``orientation``."""
    return scoring.label_orientation(scoring.score_in_one_pass(comments, lexicon))


def labelled_comments(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    """Every comment, labelled; ``extra`` columns are carried along."""
    comments = read_comments(spark, tables_dir, (*SCORING_COLUMNS, *extra))
    return labelled(comments, read_lexicon(spark, tables_dir))


def selected_counts(rows: DataFrame, lexicon: DataFrame, lo: int, hi: int,
                    keyword: str) -> DataFrame:
    """``orientation, n`` of the newest versions passing the selection."""
    selected = newest_where(rows, selection(lo, hi, keyword))
    return count_orientations(labelled(selected, lexicon))


def opinion_report(spark: SparkSession, tables_dir: str, out: str | None = None,
                   start: str = REPORT_START, end: str = REPORT_END, tz: str = REPORT_TZ,
                   keyword: str = REPORT_KEYWORD) -> DataFrame:
    """Opinion counts for one keyword over one period, written as a counts file.

    Comments are the newest version of each key; those posted within
    ``[start, end]`` (local times in ``tz``, both inclusive) whose text
    matches ``keyword`` are selected; French ones are scored with the
    lexicon, others count as neutral. The counts file at ``out`` is replaced
    (without ``out``, it goes to a fresh folder under the shared folder) and
    the counts are returned as read back from it.
    """
    lo, hi = window_bounds(start, end, tz)
    counts = selected_counts(feed(spark, tables_dir), read_lexicon(spark, tables_dir),
                             lo, hi, keyword)
    path = out or run_dir(spark, "opinion_report")
    write_counts(counts, path)
    return read_counts(spark, path)


# --- the building blocks, each over the whole comment table ---------------

def comments(spark: SparkSession, tables_dir: str, columns=SCORING_COLUMNS) -> DataFrame:
    return newest_versions(feed(spark, tables_dir, columns))


def filter_present_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_present(comments(spark, tables_dir))


def filter_date_range_job(spark: SparkSession, tables_dir: str, start: str = REPORT_START,
                          end: str = REPORT_END, tz: str = REPORT_TZ) -> DataFrame:
    lo, hi = window_bounds(start, end, tz)
    return filter_date_range(comments(spark, tables_dir, ("date_ms",)), lo, hi) \
        .select("row_key", "date_ms")


def filter_keyword_job(spark: SparkSession, tables_dir: str,
                       keyword: str = REPORT_KEYWORD) -> DataFrame:
    return newest_where(feed(spark, tables_dir, ("text",)), matches_keyword(keyword)).select("row_key", "text")


def select_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lo, hi = window_bounds()
    return newest_where(feed(spark, tables_dir), selection(lo, hi, REPORT_KEYWORD)) \
        .select("row_key", "date_ms", "text", "lang")


def trim_lang_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments(spark, tables_dir, ("lang",)).select("row_key", trim_control("lang").alias("lang"))


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.tokenize(comments(spark, tables_dir, ("text",)))


def _lexicon_and_texts(spark: SparkSession, tables_dir: str):
    return comments(spark, tables_dir, ("text",)), scoring.prepare_lexicon(read_lexicon(spark, tables_dir))


def score_emoticons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_emoticons(*_lexicon_and_texts(spark, tables_dir))


def match_polarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.match_polarity(*_lexicon_and_texts(spark, tables_dir))


def weight_intensifiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.weight_intensifiers(*_lexicon_and_texts(spark, tables_dir))


def weight_diminishers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.weight_diminishers(*_lexicon_and_texts(spark, tables_dir))


def mark_negation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.mark_negation(*_lexicon_and_texts(spark, tables_dir))


def score_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_comments(*_lexicon_and_texts(spark, tables_dir))


def score_by_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = comments(spark, tables_dir, ("text", "lang"))
    scorer = scoring.lexicon_scorer(read_lexicon(spark, tables_dir))
    return scoring.score_by_language(c, scorer).select("row_key", "score")


def label_orientation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_comments(spark, tables_dir).select("row_key", "score", "orientation")


def plus_minus_score(text: Column, lang: Column) -> Column:
    """A plain example scorer: ``+`` characters minus ``-`` characters."""
    return count_char(text, "+") - count_char(text, "-")


def apply_scorer_job(spark: SparkSession, tables_dir: str, fn=plus_minus_score) -> DataFrame:
    return scoring.apply_scorer(comments(spark, tables_dir, ("text", "lang")), fn) \
        .select("row_key", "score")


def count_orientations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_orientations(labelled_comments(spark, tables_dir))


def merge_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of all comments, assembled from one partial run per source.

    The partial runs are the counts of each stored ``source`` value (null
    included), computed in one grouped pass; merging them must equal the
    counts over all comments.
    """
    per_source = count_orientations(labelled_comments(spark, tables_dir, ("source",)), "source")
    return merge_counts(per_source)


def sort_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_counts(count_orientations(labelled_comments(spark, tables_dir)))


def write_counts_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Counts of all comments written as a counts file; returns its lines."""
    path = out or run_dir(spark, "write_counts")
    write_counts(count_orientations(labelled_comments(spark, tables_dir)), path)
    return read_lines(spark, path)


def lang_variants_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored language value, what it trims to and whether it is French."""
    c = comments(spark, tables_dir, ("lang",))
    return (c.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
            .select("lang", trim_control("lang").alias("lang_trimmed"),
                    is_french("lang").alias("gated"), "n"))


def load_lexicon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lexicon(spark, tables_dir)


def validate_lexicon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from avis.sources.lexicon import validate_lexicon
    return validate_lexicon(read_table(spark, tables_dir, "lexicon_lines"))
