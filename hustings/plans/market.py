"""Economic shifts beside what people post about them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.misc import utc_month
from hustings.operators import sentiment as S
from hustings.operators.parties import parties_frame
from hustings.plans.common import Inputs, explode_parties, judged_posts
from hustings.sources import tables

# The indicator that goes with each topic.
TOPIC_INDICATORS = {"housing": "housing_price_index", "tax": "tax_refund_rate", "insurance": "insurance_rate"}

# A party needs this many months for a fit, and differences below this are rounding.
LEAST_MONTHS, ROUNDING = 5, 1e-12


def indicator_shifts(indicators: DataFrame) -> DataFrame:
    """``indicator, month, shift``: the mean change since the previous calendar month.

    A province's value is the mean of its restated values.  Only provinces with a value
    in both months count, so a gap in the figures gives no shift instead of a larger one.
    """
    values = (indicators.where(F.col("value").isNotNull())
              .groupBy("province", "indicator", "month").agg(F.avg("value").alias("value")))
    before = values.select("province", "indicator", F.add_months("month", 1).alias("month"),
                           F.col("value").alias("_before"))
    return (values.join(before, ["province", "indicator", "month"])
            .groupBy("indicator", "month").agg(F.avg(F.col("value") - F.col("_before")).alias("shift")))


def market_shift_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, month and party: the indicator's shift and the month's posts on the topic.

    Every party has a row for each month with posts on the topic, also without any of
    its own.  ``opinionated`` posts are positive or negative; ``political`` ones of
    these mention any party.
    """
    inp = Inputs(spark, data_dir)
    parties = inp.parties()
    posts = (judged_posts(inp, parties, ["created_at"], tuple(TOPIC_INDICATORS))
             .select("label", "party_mask", utc_month(F.col("created_at")).alias("month"), F.explode("topics").alias("topic")))
    opinion = F.col("label") != "neut"

    def mentioning(place: int, label: str):
        return F.count_if((F.col("label") == label) & F.col("party_mask").bitwiseAND(F.lit(1 << place)).cast("boolean"))

    own = [F.struct(F.lit(p.party).alias("party"), mentioning(k, "pos").alias("pos"), mentioning(k, "neg").alias("neg"))
           for k, p in enumerate(parties)]
    counts = posts.groupBy("topic", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(opinion).alias("opinionated"),
        F.count_if(opinion & (F.col("party_mask") != 0)).alias("political"), F.array(*own).alias("own"))
    topic = F.element_at(F.create_map(*[F.lit(x) for t, i in TOPIC_INDICATORS.items() for x in (i, t)]), F.col("indicator"))
    shifts = (indicator_shifts(tables.market_indicators(spark, data_dir)).withColumn("topic", topic)
              .where(F.col("topic").isNotNull()).select("topic", "month", "shift"))
    return (counts.join(shifts, ["topic", "month"], "left").select("*", F.inline("own"))
            .select("topic", "month", "party", "shift", "n", "opinionated", "political", "pos", "neg"))


def explained(y: np.ndarray, x: np.ndarray) -> float:
    """Share of the variance of ``y`` that a linear fit on the columns of ``x`` with a constant explains."""
    x = x - x.mean(axis=0)
    spread = np.abs(x).max(axis=0)
    x = x[:, spread > ROUNDING] / spread[spread > ROUNDING]
    y = y - y.mean()
    # Shifts that move together have many best fits, which all explain the same.
    left = y - x @ np.linalg.lstsq(x, y, rcond=1e-9)[0] if x.size else y
    return float(np.clip(1 - left @ left / (y @ y), 0, 1))


def combined_market_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party, how much of its monthly shifts in positive share each market shift explains, and all together.

    A month counts if it and the month before have posts naming the party and every
    indicator has a shift.
    """
    inp = Inputs(spark, data_dir)
    parties = inp.parties()
    posts = explode_parties(judged_posts(inp, parties, ["created_at"]), parties)
    counts = S.label_counts(posts.withColumn("month", utc_month(F.col("created_at"))), ["party", "month"])
    shares = counts.select("party", "month", S.share(F.col("pos"), F.col("n")).alias("share"))
    before = shares.select("party", F.add_months("month", 1).alias("month"), F.col("share").alias("_before"))
    topics = list(TOPIC_INDICATORS)
    shifts = (indicator_shifts(tables.market_indicators(spark, data_dir)).groupBy("month")
              .agg(*[F.max(F.when(F.col("indicator") == TOPIC_INDICATORS[t], F.col("shift"))).alias(t) for t in topics]).dropna())
    months = shares.join(before, ["party", "month"]).join(shifts, "month").select(
        "party", (F.col("share") - F.col("_before")).alias("y"), *topics)

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        """One party's row; there is one input row for each month."""
        y, x = rows["y"].to_numpy(), rows[topics].to_numpy()
        r2 = [None] * (len(topics) + 1)
        if len(y) >= LEAST_MONTHS and np.ptp(y) > ROUNDING:
            r2 = [explained(y, x[:, [k]]) for k in range(len(topics))]
            r2.append(max(explained(y, x), *r2))
        return pd.DataFrame([[rows["party"].iloc[0], len(y), *r2]])

    columns = [f"r2_{t}" for t in [*topics, "all"]]
    fits = months.groupBy("party").applyInPandas(
        fitted, "party string, n_months long, " + ", ".join(f"{c} double" for c in columns))
    return (parties_frame(spark, parties).select("party").join(fits, "party", "left")
            .select("party", F.coalesce("n_months", F.lit(0)).cast("long").alias("n_months"), *columns))
