"""Hit classifier: the chance that an entry is a hit, from its title words and artist.

Features are the member words of the title plus one ``artist=<name>`` token,
hashed into a fixed number of buckets, so the model has a fixed size however
large the vocabulary and the artist list grow. A multinomial naive Bayes model
is fitted on the entries of earlier chart weeks: training is a single
aggregation pass over the training rows (per-class feature sums), so it costs
one scan however large the history, and scoring ships only the fixed-size
model to the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.text import member_title, words

SPLIT_WEEK = _dt.date(2021, 1, 1)
NUM_FEATURES = 1 << 18
# Additive smoothing of the per-class feature counts.
SMOOTHING = 0.1


def labelled(entries: DataFrame) -> DataFrame:
    """Rows usable for learning: a non-null title and a flag of 0 or 1."""
    return entries.where(F.col("title").isNotNull() & F.col("flag").isin(0, 1))


def feature_tokens(entries: DataFrame) -> DataFrame:
    """Add ``tokens``: the title's member words and an artist token."""
    titled = entries.withColumn("_member", member_title("title"))
    artist_token = F.concat(F.lit("artist="), F.coalesce(F.col("artist"), F.lit("")))
    # Never null, even for a null title: filters on the scores may be pushed
    # below the filters that drop such rows, so the hashing sees every row.
    title_tokens = F.coalesce(
        F.transform(words("_member"), lambda w: F.concat(F.lit("word="), w)),
        F.array().cast("array<string>"),
    )
    return titled.withColumn(
        "tokens", F.concat(title_tokens, F.array(artist_token))
    ).drop("_member")


def hit_probabilities(entries: DataFrame, split_week=SPLIT_WEEK) -> DataFrame:
    """entry_id, p_hit for every labelled entry from ``split_week`` on.

    The model learns only from labelled entries before ``split_week``; the
    scored entries' flags are never read. Exact copies of an entry are scored
    once.
    """
    rows = labelled(entries)
    split = F.lit(split_week).cast("date")
    # binary: a word counts once per title, as membership does.
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES,
                        binary=True)
    train = hashing.transform(
        feature_tokens(rows.where(F.col("chart_week") < split))
        .select("tokens", F.col("flag").cast("double").alias("label"))
    )
    if train.isEmpty():
        raise ValueError(f"no labelled entries before {split_week} to learn from")
    model = NaiveBayes(
        featuresCol="features", labelCol="label", smoothing=SMOOTHING, modelType="multinomial"
    ).fit(train)
    # Copies share their entry_id and every column, so a hash-based distinct
    # over the scored columns keeps one row per entry.
    test = rows.where(F.col("chart_week") >= split).select("entry_id", "artist", "title").distinct()
    scored = model.transform(hashing.transform(feature_tokens(test)))
    return scored.select(
        "entry_id", vector_to_array("probability").getItem(1).alias("p_hit")
    )


def quality(entries: DataFrame, split_week=SPLIT_WEEK) -> DataFrame:
    """One row: auc (area under the ROC curve of the scores of the later weeks
    against their hit flags), n_train and n_test labelled entries.

    The flags of the later weeks are read only here, after scoring, to grade
    the model; the area is computed by Spark's distributed evaluator.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = labelled(entries)
    split = F.lit(split_week).cast("date")
    truth = (
        rows.where(F.col("chart_week") >= split)
        .select("entry_id", F.col("flag").cast("double").alias("label"))
        .distinct()
    )
    scored = hit_probabilities(entries, split_week).join(truth, "entry_id")
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="p_hit", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)
    counts = rows.agg(
        F.count_if(F.col("chart_week") < split).alias("n_train"),
        F.count_distinct(F.when(F.col("chart_week") >= split, F.col("entry_id"))).alias("n_test"),
    )
    return counts.select(F.lit(float(auc)).alias("auc"), "n_train", "n_test")
