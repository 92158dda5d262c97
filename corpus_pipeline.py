"""Prepares a document collection for training: each stage filters or rewrites what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hustings.llm import bpe, language, mixing, repeats, simhash
from hustings.llm.tables import stored


def _set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with neutral names for all columns but those ``used``, and what brings the old names back."""
    names = {c: c if c in used else f"column {n}" for n, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(f"`{new}`").alias(old) for old, new in names.items()]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter; one without a language gets the predicted one, if others have any to learn from."""
    network = language.trained(docs)
    if network is None:
        return docs.where(language.has_letter())
    # One pass in Python tells both: only texts without a letter have the score 0.
    rows, columns = _set_aside(docs, "text", "lang")
    found = F.filter(F.array(language.predicted(network)), lambda p: p["score"] > 0)
    return (rows.withColumn("found", F.explode(found)).withColumn("lang", F.coalesce("lang", "found.lang"))
            .select(*columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows, columns = _set_aside(docs, "text")
    # Ids may repeat, so two hashes of all columns name a row.  The documents need no copy with numbers of its own.
    values = [v for c in rows.columns for v in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    rows = rows.withColumns({f"hash {n}": F.xxhash64(F.lit(n), *values) for n in (1, 2)})
    numbered = rows.select(F.struct(F.monotonically_increasing_id().alias("n"), "hash 1", "hash 2").alias("row"), "text")
    first = simhash.near_duplicates(numbered, "row").where("row = component_id").select("row.*").drop("n")
    names = first.columns
    # Of rows that are equal in every column one stays.
    return rows.join(first, names, "left_semi").dropDuplicates(names).select(*columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once; characters cut in half go too."""
    rows, columns = _set_aside(docs, "text")
    return (repeats.remove_repeats(rows, decoded=True).withColumnRenamed("kept", "text").select(*columns)
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    rows, columns = _set_aside(docs, "text", "source")
    return (mixing.mixed(rows).where("mix.copies > 0")
            .withColumn("mix", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix.copies")))).select(*columns))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return bpe.encode_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("language", known_language), ("near_duplicates", one_of_each), ("repeats", without_repeats),
          ("mix", weighted_mix), ("encode", encoded)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
