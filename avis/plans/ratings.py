"""Human orientation ratings: consensus labels, agreement, evaluation and learning.

Raters label comments ``positive``, ``negative`` or ``neutral``. A rater's
vote on a comment is their latest clean rating of it; a comment's majority
label is the label with most votes (null on a tie). The consensus labels
then serve to evaluate the lexicon scorer, to estimate the polarity of
frequent words and to train a classifier that can replace the lexicon as
the report's scorer.

Every grouping here is keyed by comment, by (comment, rater) or by word and
combines partial aggregates map-side. Comment texts are fetched only for
rated keys (a semi-join before the newest-version step), so the cost grows
with the number of ratings rather than with the whole feed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, UnivariateFeatureSelector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from avis.functions.columns import MS_PER_DAY, ORIENTATIONS, trim_whitespace
from avis.operators import scoring
from avis.operators.counts import count_orientations
from avis.operators.filters import selection
from avis.operators.sinks import read_counts, write_counts
from avis.plans.opinion import feed, labelled
from avis.plans.params import REPORT_END, REPORT_KEYWORD, REPORT_START, REPORT_TZ, window_bounds
from avis.session import job_dir, run_dir, shared_dir
from avis.sources.lexicon import read_lexicon
from avis.sources.tables import newest_versions, newest_where, read_table

# Comments whose key ends in one of these characters are held out from
# training and used to measure the classifier.
HELD_OUT_SUFFIXES = ("0", "1", "2")
# Least number of labelled comments a word must occur in to get a polarity.
MIN_WORD_DOCS = 20
# The classifier's numeric classes, in this order.
CLASS_LABELS = ORIENTATIONS


def clean_label(c) -> F.Column:
    """The rating trimmed and lower-cased if it is one of the three labels, else null."""
    t = F.lower(trim_whitespace(c))
    return F.when(t.isin(*ORIENTATIONS), t)


def votes(ratings: DataFrame) -> DataFrame:
    """``row_key, rater, label``: each rater's latest clean rating of each comment."""
    clean = ratings.select("row_key", "rater", "rated_at", clean_label("orientation").alias("label")) \
        .where(F.col("label").isNotNull())
    return clean.groupBy("row_key", "rater").agg(F.max_by("label", "rated_at").alias("label"))


def majority_labels(ratings: DataFrame) -> DataFrame:
    """``row_key, label, votes, top_votes``: the most voted label, null on a tie.

    A comment has at most three distinct labels, so the per-comment list of
    label counts that decides the winner is bounded.
    """
    per_label = votes(ratings).groupBy("row_key", "label").agg(F.count(F.lit(1)).alias("n"))
    ranked = per_label.groupBy("row_key").agg(
        F.sum("n").cast("int").alias("votes"),
        F.sort_array(F.collect_list(F.struct(F.col("n"), F.col("label"))), asc=False).alias("tally"))
    first, second = F.get(F.col("tally"), 0), F.get(F.col("tally"), 1)
    tie = F.coalesce(second["n"] == first["n"], F.lit(False))
    return ranked.select("row_key", F.when(~tie, first["label"]).alias("label"), "votes",
                         first["n"].cast("int").alias("top_votes"))


def rater_agreement(ratings: DataFrame) -> DataFrame:
    """``rater, rated, agreed, agreement`` against the non-null majority labels."""
    v = votes(ratings)
    majority = majority_labels(ratings).select("row_key", F.col("label").alias("majority"))
    joined = v.join(majority, "row_key")
    return joined.groupBy("rater").agg(
        F.count(F.lit(1)).alias("rated"),
        F.count_if(F.col("label") == F.col("majority")).alias("agreed"),
        F.count_if(F.col("majority").isNotNull()).alias("_decided")) \
        .select("rater", "rated", "agreed",
                F.when(F.col("_decided") > 0, F.col("agreed") / F.col("_decided")).alias("agreement"))


def labelled_examples(rows: DataFrame, ratings: DataFrame) -> DataFrame:
    """``row_key, label, text, lang``: rated comments with a majority label and their newest text."""
    majority = majority_labels(ratings).where(F.col("label").isNotNull()).select("row_key", "label")
    rated_rows = rows.join(majority.select("row_key"), "row_key", "left_semi")
    newest = newest_versions(rated_rows.select("row_key", "version", "text", "lang"))
    return majority.join(newest, "row_key").select("row_key", "label", "text", "lang")


def seen_versions(ratings: DataFrame, rows: DataFrame) -> DataFrame:
    """Each rating with the comment version that was stored when it was made.

    Returns ``row_key, rater, rated_at, orientation, seen_version, text,
    outdated``; the last three are null for a comment that was not stored yet.
    ``outdated`` tells whether the newest text is another one.

    A version's number is its time, so the version seen is the greatest one up
    to the rating: found within the rating's day, else among the greatest of
    the days before. A comment with very many ratings or versions is thus
    split by day, and texts join only the versions that were seen.
    """
    # The stored times have no zone; they are UTC.
    instant = F.concat(F.col("rated_at").cast("string"), F.lit(" UTC")).cast("timestamp")
    ratings = (ratings.withColumn("rated_at", instant).groupBy("row_key", "rater", "rated_at")
               .agg(F.first("orientation").alias("orientation")).withColumn("at", F.unix_millis("rated_at")))
    rated = rows.select("row_key", "version", "text").join(ratings.select("row_key"), "row_key", "left_semi")
    day = F.floor(F.col("at") / MS_PER_DAY)
    events = ratings.select("row_key", "at", F.lit(None).cast("long").alias("version")).distinct() \
        .unionByName(rated.select("row_key", F.col("version").alias("at"), "version").distinct()).withColumn("day", day)
    before = Window.partitionBy("row_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("row_key", "day").agg(F.max("version").alias("last")) \
        .select("row_key", "day", F.max("last").over(before).alias("earlier"))
    same_day = F.max("version").over(Window.partitionBy("row_key", "day").orderBy("at"))
    seen = (events.withColumn("same_day", same_day).where(F.col("version").isNull()).join(days, ["row_key", "day"])
            .select("row_key", "at", F.coalesce("same_day", "earlier").alias("seen_version")))
    texts = rated.groupBy("row_key", F.col("version").alias("seen_version")).agg(F.first("text").alias("text"))
    newest = newest_versions(rated).select("row_key", F.col("text").alias("newest"))
    outdated = F.when(F.col("seen_version").isNotNull(), ~F.col("text").eqNullSafe(F.col("newest")))
    return (ratings.join(seen, ["row_key", "at"]).join(texts, ["row_key", "seen_version"], "left")
            .join(newest, "row_key", "left")
            .select("row_key", "rater", "rated_at", "orientation", "seen_version", "text", outdated.alias("outdated")))


def rating_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with the text its rater saw, so that later edits don't spoil training."""
    return seen_versions(_ratings(spark, tables_dir), feed(spark, tables_dir, ("text",)))


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rated_comments")


def majority_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return majority_labels(_ratings(spark, tables_dir))


def rater_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rater_agreement(_ratings(spark, tables_dir))


def evaluate_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``label, predicted, n``: majority labels against the lexicon scorer's labels."""
    examples = labelled_examples(feed(spark, tables_dir), _ratings(spark, tables_dir))
    predicted = labelled(examples.select("row_key", "text", "lang"), read_lexicon(spark, tables_dir))
    return (examples.select("row_key", "label")
            .join(predicted.select("row_key", F.col("orientation").alias("predicted")), "row_key")
            .groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n")))


def learn_word_polarity(spark: SparkSession, tables_dir: str,
                        min_docs: int = MIN_WORD_DOCS) -> DataFrame:
    """``token, docs, pos_docs, neg_docs, log_odds`` for words in ``min_docs`` labelled comments.

    ``log_odds = ln((pos_docs + 1) / (neg_docs + 1))``; a comment counts
    once per word however often the word occurs in it.
    """
    examples = labelled_examples(feed(spark, tables_dir), _ratings(spark, tables_dir))
    tokens = scoring.tokenize(examples.select("row_key", "text")).select("row_key", "token").distinct()
    per_doc = tokens.join(examples.select("row_key", "label"), "row_key")
    per_token = per_doc.groupBy("token").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(F.col("label") == "positive").alias("pos_docs"),
        F.count_if(F.col("label") == "negative").alias("neg_docs"))
    return (per_token.where(F.col("docs") >= min_docs)
            .withColumn("log_odds", F.log((F.col("pos_docs") + 1) / (F.col("neg_docs") + 1))))


# --- the classifier --------------------------------------------------------

def held_out(row_key="row_key") -> F.Column:
    return F.substring(F.col(row_key), -1, 1).isin(*HELD_OUT_SUFFIXES)


# Hashed terms, those kept for telling orientations apart, and the fewest
# training comments such a term is in.
HASHED_TERMS = 1 << 15
KEPT_TERMS = 60
MIN_TERM_DOCS = 5


def text_terms(text="text") -> F.Column:
    """The distinct words of a text, its pairs of neighbouring words and its emoticons.

    Pairs tell ``pas bon`` from ``bon``. Pieces between white space without
    two letters in a row stand for emoticons, whatever list they are on.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(F.lower(t), F.lit(scoring.WORD), 0)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    pieces = F.filter(F.split(t, scoring.PIECE_BREAKS), lambda p: (p != "") & ~p.rlike(r"\p{L}{2}"))
    return F.array_distinct(F.filter(F.concat(words, pairs, pieces), lambda term: term.isNotNull()))


def orientation_pipeline() -> Pipeline:
    """A multinomial logistic regression over the terms that tell orientations apart best.

    Labelled comments are few and words many, so only the terms with the
    highest chi-squared statistic on the training comments are used.
    """
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="hashed", numFeatures=HASHED_TERMS, binary=True),
        IDF(inputCol="hashed", outputCol="weighted", minDocFreq=MIN_TERM_DOCS),
        UnivariateFeatureSelector(featuresCol="weighted", labelCol="class", outputCol="features",
                                  selectionMode="numTopFeatures").setFeatureType("categorical")
        .setLabelType("categorical").setSelectionThreshold(KEPT_TERMS),
        LogisticRegression(labelCol="class", family="multinomial", maxIter=100, regParam=0.01)])


def label_class(label="label") -> F.Column:
    c = F.col(label)
    expr = None
    for i, name in enumerate(CLASS_LABELS):
        expr = F.when(c == name, F.lit(float(i))) if expr is None else expr.when(c == name, F.lit(float(i)))
    return expr


def class_label(prediction="prediction") -> F.Column:
    p = F.col(prediction)
    expr = None
    for i, name in enumerate(CLASS_LABELS):
        expr = F.when(p == float(i), F.lit(name)) if expr is None else expr.when(p == float(i), F.lit(name))
    return expr


def model_path(spark: SparkSession) -> str:
    return f"{job_dir(spark, 'orientation_model')}/model"


def train_orientation_classifier(spark: SparkSession, tables_dir: str,
                                 out: str | None = None) -> DataFrame:
    """Train on the non-held-out labelled comments, save the model, predict the held-out ones.

    It learns from the comments' newest texts alone; a missing text has no terms.

    Returns ``row_key, label, predicted`` for every held-out example.
    """
    examples = labelled_examples(feed(spark, tables_dir), _ratings(spark, tables_dir)) \
        .select("row_key", "label", label_class().alias("class"), text_terms().alias("terms"))
    shared_dir(spark)
    examples = examples.checkpoint()
    train = examples.where(~held_out())
    test = examples.where(held_out())
    model = orientation_pipeline().fit(train)
    path = out or model_path(spark)
    model.write().overwrite().save(path)
    saved = PipelineModel.load(path)
    return saved.transform(test).select("row_key", "label", class_label().alias("predicted"))


def model_scorer(model: PipelineModel) -> scoring.Scorer:
    """A scorer from a trained classifier: +1 positive, -1 negative, 0 neutral."""
    def score(comments: DataFrame) -> DataFrame:
        pred = model.transform(comments.select("row_key", text_terms().alias("terms")))
        return pred.select("row_key", (F.col("prediction") - F.lit(1.0)).cast("int").alias("score"))
    return score


def score_with_model(spark: SparkSession, tables_dir: str, model: str | None = None,
                     out: str | None = None, start: str = REPORT_START, end: str = REPORT_END,
                     tz: str = REPORT_TZ, keyword: str = REPORT_KEYWORD) -> DataFrame:
    """The opinion report with the trained classifier as its scorer.

    ``model`` names a saved model; without one, the classifier is trained
    on the tables' ratings first and saved. Selection, the French gate and
    the counts file are those of the opinion report.
    """
    path = model
    if path is None:
        path = model_path(spark)
        train_orientation_classifier(spark, tables_dir, path).count()
    shared_dir(spark)
    lo, hi = window_bounds(start, end, tz)
    selected = newest_where(feed(spark, tables_dir), selection(lo, hi, keyword)).checkpoint()
    lab = scoring.label_orientation(scoring.score_by_language(selected, model_scorer(PipelineModel.load(path))))
    dest = out or run_dir(spark, "score_with_model")
    write_counts(count_orientations(lab), f"{dest}/counts")
    return read_counts(spark, f"{dest}/counts")
