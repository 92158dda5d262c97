"""How sure a province's leading party is, given that a few users write many of the posts.

Users, not posts, are drawn again and again with replacement, and each draw names its
own leader.  Users with the same number of positive posts for each party are
interchangeable, so Spark first counts them by these numbers.  Draws then run in
parallel over chunks of what is left: how many of a draw's users fall into each chunk
follows from a seed, so the chunks agree on it without talking to each other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators import sentiment as S
from hustings.plans.common import Inputs
from hustings.session import shared_dir
from hustings.sources import collections as C

# The share of 2,000 draws is within 0.05 of the true one but for one case in 100,000.
DRAWS = 2000
DRAW_SEED = 20191021
# Different vectors of a province that one task draws from.
CHUNK_ROWS = 2000


def _drawn(draws: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        """Positive posts per party and draw, from the users of one chunk of a province."""
        province, chunk = rows["province"].iloc[0], int(rows["chunk"].iloc[0])
        rows = rows.sort_values("mark")
        key = [seed, *province.encode()]
        sizes = np.asarray(rows["sizes"].iloc[0], np.float64)
        taken = np.random.default_rng(key).multinomial(int(sizes.sum()), sizes / sizes.sum(), size=draws)[:, chunk]
        users = rows["users"].to_numpy(np.float64)
        times = np.random.default_rng([*key, chunk]).multinomial(taken, users / users.sum())
        pos = times @ np.stack(rows["pos"].to_list()).astype(np.int64)
        return pd.DataFrame({"province": province, "draw": np.arange(draws), "pos": list(pos)})
    return draw


def leader_shares(users: DataFrame, n_parties: int, draws: int = DRAWS, seed: int = DRAW_SEED,
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``province, place, lead_share``: the share of draws that each party leads, by its place in ``pos``.

    ``users`` has a row for each user of a ``province``, with the array ``pos`` of positive
    posts per party.  A tie goes to the earlier place; parties that never lead have no row.
    """
    alike = users.groupBy("province", "pos").agg(F.count(F.lit(1)).alias("users")).withColumn("mark", F.xxhash64("pos"))
    parts = alike.groupBy("province").agg(F.ceil(F.count(F.lit(1)) / chunk_rows).alias("chunks"))
    cut = alike.join(parts, "province").withColumn("chunk", F.pmod("mark", "chunks").cast("int"))
    filled = cut.groupBy("province", "chunks", "chunk").agg(F.sum("users").alias("n"))
    by_chunk = (filled.groupBy("province", "chunks").agg(F.map_from_entries(F.collect_list(F.struct("chunk", "n"))).alias("n"))
                .select("province", F.transform(F.sequence(F.lit(0), F.col("chunks").cast("int") - 1),
                                                lambda c: F.coalesce(F.try_element_at("n", c), F.lit(0))).alias("sizes")))
    drawn = (cut.join(by_chunk, "province").select("province", "chunk", "mark", "pos", "users", "sizes")
             .groupBy("province", "chunk").applyInPandas(_drawn(draws, seed), "province string, draw int, pos array<long>"))
    sums = drawn.groupBy("province", "draw").agg(*[F.sum(F.col("pos")[k]).alias(f"p{k}") for k in range(n_parties)])
    best = F.greatest(*[F.struct(F.col(f"p{k}").alias("pos"), F.lit(-k).alias("place")) for k in range(n_parties)]) \
        if n_parties > 1 else F.struct(F.col("p0").alias("pos"), F.lit(0).alias("place"))
    return (sums.select("province", best.alias("best")).where("best.pos > 0")
            .groupBy("province", (-F.col("best.place")).alias("place")).agg((F.count(F.lit(1)) / draws).alias("lead_share")))


def leader_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and party: the province's users, the party's positive posts and how often it leads a draw."""
    inp = Inputs(spark, data_dir)
    parties = inp.parties()
    cells = C.province_cells(spark, C.MAP_PROVINCES, parties)
    rows = C.cell_rows(inp.posts().select("source_file", "tweet", "user_id"), cells, broadcast_cells=True)
    labelled = S.with_label(rows, inp.lexicon())
    shared_dir(spark)
    pos = F.array(*[F.count_if((F.col("label") == "pos") & (F.col("party") == p.party)) for p in parties])
    users = labelled.groupBy(F.col("region").alias("province"), "user_id").agg(pos.alias("pos")).checkpoint()
    own = F.array(*[F.struct(F.lit(p.party).alias("party"), F.lit(k).alias("place"), F.sum(F.col("pos")[k]).alias("pos"))
                    for k, p in enumerate(parties)])
    totals = users.groupBy("province").agg(F.count(F.lit(1)).alias("n_users"), own.alias("own")).select(
        "province", "n_users", F.inline("own"))
    return (totals.join(leader_shares(users, len(parties)), ["province", "place"], "left")
            .select("province", "party", "n_users", "pos", F.coalesce("lead_share", F.lit(0.0)).alias("lead_share")))
