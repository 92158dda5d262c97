"""Held-out accuracy of language prediction, and odd rows."""

from pyspark.sql import functions as F

from hustings.llm import language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    network = language.trained(docs.where(~held_out))
    found = (docs.where(held_out & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .select("lang", language.predicted(network).alias("p")))
    right, n = found.agg(F.avg((F.col("lang") == F.col("p.lang")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.95


def test_odd_rows(spark):
    rows = [(None, "en", 1.0), ("", "en", 1.0), ("123 !", None, 1.0), ("the cat sat", "en", 1.0), ("le chat noir", "fr", 1.0),
            ("le chat noir", "fr", 1.0), ("x", None, 1.0)]
    docs = spark.createDataFrame(rows, "text string, lang string, score double")
    found = docs.select("text", language.predicted(language.trained(docs)).alias("p")).collect()
    assert [r.p.lang == "und" for r in found] == [True, True, True, False, False, False, False]
    assert [r.p.lang for r in found[3:6]] == ["en", "fr", "fr"] and all(0 <= r.p.score <= 1 for r in found)
    assert language.trained(docs.limit(0)) is None
    assert docs.select(language.predicted(None).alias("p")).where("p.lang = 'und'").count() == len(rows)


def test_a_language_is_ranked_in_parts(spark):
    windows = (spark.range(4000).selectExpr("if(id % 4 = 0, 'fr', 'en') AS language", "concat('text ', id) AS piece")
               .repartition(4))
    hashed = windows.selectExpr("*", "xxhash64(piece) AS place").collect()
    first = language.first_windows(windows, 50)
    for name in ("en", "fr"):
        expected = sorted((r.place, r.piece) for r in hashed if r.language == name)[:50]
        assert {r.piece for r in first.where(F.col("language") == name).collect()} == {p for _, p in expected}
    # One exchange deals out the buckets, the next brings together what is left of a language.
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(language") == 2
