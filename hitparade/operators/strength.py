"""One scale for all artists, from whom they outranked each week.

Every two rows of one chart week are a comparison, won by the better position. An
artist who never met another can still be compared with it through those that both
met. Strengths are those of the Bradley-Terry model with a normal prior: the chance
to win is an artist's share in the sum of both strengths. That is a logistic
regression without intercept, whose features are +1 for one artist and -1 for the
other, so Spark's own solver fits it: the comparisons stay distributed, and only
one number per artist is sent around.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StructField, StructType

from hitparade.plans.workspace import checkpointed, new_run_dir

#: Relative change of the likelihood at which the solver stops, far below what shows in the strengths.
_TOLERANCE = 1e-12
_ROUNDS = 1000


def comparisons(chart: DataFrame) -> DataFrame:
    """winner, loser and n: how often an artist had a better position than another in one chart week.

    ``chart`` has one row per slot, so a week has few rows to pair.
    """
    rows = chart.where("artist is not null").select("chart_code", "chart_week", "position", "artist")
    weeks = rows.groupBy("chart_code", "chart_week").agg(F.sort_array(F.collect_list(F.struct("position", "artist"))).alias("w"))
    pairs = F.flatten(F.transform("w", lambda a, i: F.transform(
        F.slice("w", i + 2, F.size("w")), lambda b: F.struct(a["artist"].alias("winner"), b["artist"].alias("loser")))))
    return (
        weeks.select(F.explode(pairs).alias("p")).select("p.*").where("winner != loser")
        .groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("n"))
    )


def artist_strengths(chart: DataFrame) -> DataFrame:
    """artist and strength of every artist of a chart; 1 for those never compared.

    Strengths multiply to 1. Only the order of positions counts, not their distance.
    """
    artists = chart.where("artist is not null").select("artist").distinct()
    # Numbers from 0 on; Spark gives them without gathering the artists. Pairs of numbers are far smaller than pairs of names.
    numbered = checkpointed(artists.rdd.map(lambda r: r[0]).zipWithIndex().toDF("artist string, number long"))
    pairs = checkpointed(comparisons(chart.join(numbered, "artist").drop("artist").withColumnRenamed("number", "artist")))
    total = pairs.agg(F.sum("n")).first()[0]
    if not total:
        return artists.select("artist", F.lit(1.0).alias("strength"))
    size = numbered.count()

    # Every comparison is told once, from its winner's side. One of nobody with nobody joins them: it pulls at no
    # strength, but the solver leaves out features that are the same in all rows.
    # Written as the parts of a sparse vector and read as one, which takes no Python per row.
    parts = {"type": F.lit(0).cast("byte"), "size": F.lit(size).cast("int"),
             "indices": F.array(F.least("winner", "loser").cast("int"), F.greatest("winner", "loser").cast("int")),
             "values": F.when(F.col("winner") < F.col("loser"), F.array(F.lit(1.0), F.lit(-1.0))).otherwise(
                 F.array(F.lit(-1.0), F.lit(1.0)))}
    nobody = {**parts, "indices": F.array().cast("array<int>"), "values": F.array().cast("array<double>")}
    features, none = (F.struct(*[v.alias(k) for k, v in p.items()]).alias("features") for p in (parts, nobody))
    told = pairs.select(features, F.lit(1.0).alias("label"), F.col("n").cast("double").alias("weight")).unionByName(
        chart.sparkSession.range(1).select(none, F.lit(0.0).alias("label"), F.lit(1.0).alias("weight")))
    path = new_run_dir(chart.sparkSession, "comparisons")
    told.write.parquet(path)
    vectors = StructType([StructField("features", VectorUDT()), StructField("label", DoubleType()),
                          StructField("weight", DoubleType())])
    solver = LogisticRegression(
        fitIntercept=False, standardization=False, regParam=1 / (total + 1), tol=_TOLERANCE, maxIter=_ROUNDS, weightCol="weight")
    logs = solver.fit(chart.sparkSession.read.schema(vectors).parquet(path)).coefficients.toArray()
    sent = chart.sparkSession.sparkContext.broadcast(logs)

    @pandas_udf("double")
    def log_strength(number: pd.Series) -> pd.Series:
        return number.map(lambda i: float(sent.value[int(i)]))

    return numbered.select("artist", F.exp(log_strength("number")).alias("strength"))
