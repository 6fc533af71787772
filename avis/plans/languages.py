"""Languages of comments stored without a usable language code.

Comments whose code is known teach a naive Bayes model of character
trigrams. It needs one pass of counting, so all of them can be used, and its
size depends on the number of features and languages only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from avis.functions.columns import trim_control
from avis.plans.ratings import held_out
from avis.session import run_dir
from avis.sources.tables import read_comments

FEATURES = 1 << 14


def language_code(lang: str = "lang") -> Column:
    """The stored code without padding, case and region; null if nothing is left."""
    code = F.substring_index(F.lower(trim_control(lang)), "-", 1)
    return F.when(code != "", code)


def trigrams(text: str = "text") -> Column:
    """All runs of three characters of the lower-cased words, a space around each word."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"\P{L}+", " "), F.lit(" "))
    return F.regexp_extract_all(words, F.lit("(?=(...))"), F.lit(1))


def language_model(examples: DataFrame) -> PipelineModel:
    """Learn ``code`` from ``text``."""
    index = StringIndexer(inputCol="code", outputCol="class", handleInvalid="keep").fit(examples)
    learned = Pipeline(stages=[HashingTF(inputCol="trigrams", outputCol="features", numFeatures=FEATURES),
                               NaiveBayes(labelCol="class")]).fit(
        index.transform(examples.withColumn("trigrams", trigrams())))
    names = IndexToString(inputCol="prediction", outputCol="detected", labels=index.labels)
    return PipelineModel([*learned.stages, names])


def detect_comment_language(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``row_key, lang, detected`` for comments without a code and for those held out.

    Comments with letters in their newest text take part. The model goes to
    ``<out>/model`` and the result, from which it is returned, to
    ``<out>/languages`` for scoring jobs to join on ``row_key``; without
    ``out`` both go to a fresh folder under the shared folder. If no comment
    has a code there is nothing to learn, and the result is empty.
    """
    path = out or run_dir(spark, "comment_language")
    comments = read_comments(spark, tables_dir, ("text", "lang")).where(F.col("text").rlike(r"\p{L}")).select(
        "row_key", "text", language_code().alias("code"))
    open_ = F.col("code").isNull() | held_out()
    examples, asked = comments.where(~open_), comments.where(open_)
    if examples.isEmpty():
        found = asked.where(F.lit(False)).select("row_key", F.col("code").alias("lang"), F.col("code").alias("detected"))
    else:
        language_model(examples).write().overwrite().save(f"{path}/model")
        found = PipelineModel.load(f"{path}/model").transform(asked.withColumn("trigrams", trigrams())).select(
            "row_key", F.col("code").alias("lang"), "detected")
    found.write.mode("overwrite").parquet(f"{path}/languages")
    return spark.read.parquet(f"{path}/languages")
