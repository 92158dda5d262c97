"""Predictive models over the sentiment tables (Spark ML pipelines).

The training sets are aggregates -- one example per riding and party, or per
province, party and month -- so they are small whatever the post volume; the
heavy work is the aggregation that builds them, which runs as ordinary
DataFrame jobs.  They are stored first, so that training does not score the posts again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.plans.analysis import sentiment_shift_by_month
from hustings.plans.common import Inputs
from hustings.plans.votes import sentiment_vote_pairs
from hustings.session import shared_dir
from hustings.sources import tables

HOLDOUT_SEED = 20191021
HOLDOUT_FRACTION = 0.2


def _holdout_ridings(examples: DataFrame, seed: int, fraction: float) -> DataFrame:
    """``riding, held_out``: a random ``fraction`` of the distinct ridings.

    Ridings are ordered by a seeded hash, so the choice is random but
    repeatable; ``orderBy().limit()`` runs as a distributed top-k.
    """
    ridings = examples.select("riding").distinct().withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col("riding")))
    k = int(round(ridings.count() * fraction))
    held = ridings.orderBy("_h", "riding").limit(k).select("riding", F.lit(True).alias("_held"))
    return (ridings.join(held, "riding", "left")
            .select("riding", F.coalesce(F.col("_held"), F.lit(False)).alias("held_out")))


def vote_share_model(spark: SparkSession, data_dir: str, seed: int = HOLDOUT_SEED,
                     fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    """Predict a party's vote share in a riding from the sentiment of its riding posts.

    Features: the cell's positive, negative and neutral shares, the log of
    its row count and one indicator per party (so the model can learn each
    party's base level).  A ridge-regularised linear regression is trained on
    the ridings not held out; predictions are clipped to [0, 1].
    """
    parties = Inputs(spark, data_dir).parties()
    shared_dir(spark)
    examples = sentiment_vote_pairs(spark, data_dir).checkpoint()
    examples = examples.join(_holdout_ridings(examples, seed, fraction), "riding")
    party_cols = [f"_is_{p.party_ord}" for p in parties]
    for p, c in zip(parties, party_cols):
        examples = examples.withColumn(c, (F.col("party") == p.party).cast("double"))
    examples = examples.withColumn("_log_n", F.log1p(F.col("n").cast("double")))
    features = ["pos_share", "neg_share", "neut_share", "_log_n", *party_cols]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="y", predictionCol="_pred",
                         regParam=0.001, elasticNetParam=0.0),
    ]).fit(examples.where(~F.col("held_out")))
    scored = model.transform(examples)
    clipped = F.least(F.greatest(F.col("_pred"), F.lit(0.0)), F.lit(1.0))
    return scored.select("riding", "party", F.col("y").alias("actual_share"),
                         clipped.alias("predicted_share"), "held_out")


def sentiment_change_forecast(spark: SparkSession, data_dir: str,
                              holdout_fraction: float = 1 / 3) -> DataFrame:
    """Forecast next month's change in a party's positive share from market changes.

    Examples are (province, party, month): the label is ``pos_shift`` of that
    month; the features are each indicator's change over the previous month
    (mean of restated values), plus the party.  The latest ``holdout_fraction``
    of the months (at least one, leaving at least one for training) is held out
    and forecast by a linear model trained on the earlier months.  Months after the last
    one with posts are forecast too, as far as the indicators reach; their actual shift is null.
    """
    parties = Inputs(spark, data_dir).parties()
    shared_dir(spark)
    shifts = (sentiment_shift_by_month(spark, data_dir).where(F.col("pos_shift").isNotNull())
              .select("province", "party", "month", "pos_shift").checkpoint())
    market = (tables.market_indicators(spark, data_dir).where(F.col("value").isNotNull())
              .groupBy("province", "month", "indicator").agg(F.avg("value").alias("v")))
    w = Window.partitionBy("province", "indicator").orderBy("month")
    changes = (market.withColumn("dv", F.col("v") - F.lag("v").over(w))
               .where(F.col("dv").isNotNull())
               .groupBy("province", "month").pivot("indicator").agg(F.first("dv")))
    indicators = [c for c in changes.columns if c not in ("province", "month")]
    # The market change of the month before predicts the sentiment shift.
    lagged = changes.withColumn("month", F.add_months(F.col("month"), 1))
    known = shifts.join(lagged, ["province", "month"])
    # One row per month: a bounded list (the months of the campaign).
    months = sorted(r[0] for r in known.select("month").distinct().collect())
    ahead = (shifts.select("province", "party").distinct().withColumn("pos_shift", F.lit(None).cast("double"))
             .join(lagged.where(F.col("month") > F.lit(months[-1] if months else None)), "province"))
    data = known.unionByName(ahead)
    for c in indicators:
        data = data.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    party_cols = [f"_is_{p.party_ord}" for p in parties]
    for p, c in zip(parties, party_cols):
        data = data.withColumn(c, (F.col("party") == p.party).cast("double"))
    n_held = min(max(1, int(len(months) * holdout_fraction)), len(months) - 1)
    if n_held > 0:
        data = data.withColumn("held_out", F.col("month") >= F.lit(months[-n_held]))
    else:
        data = data.withColumn("held_out", F.col("pos_shift").isNull())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[*indicators, *party_cols], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="pos_shift", predictionCol="_pred",
                         regParam=0.01, elasticNetParam=0.0),
    ]).fit(data.where(~F.col("held_out")))
    return model.transform(data).select(
        "province", "party", "month", F.col("pos_shift").alias("actual_shift"),
        F.col("_pred").alias("predicted_shift"), "held_out")
