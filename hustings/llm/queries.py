"""Named jobs over the text tables: one function ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hustings.llm import (bpe, codes, filter_audit, html_text, language, mixing, ngrams, part_codes, repeats, shards,
                          simhash, vectors)
from hustings.llm.tables import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _digest(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def _fold(folds: int) -> Column:
    """Number of the fold a document is in, by its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)), F.lit(-1))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of each document's tokens and of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.encode_decode(_table(spark, data_dir, "documents"), tokenizer)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        _digest("decoded").alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of each document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _fold(4) == 2)
    network = language.trained(docs.where(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", language.predicted(network).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once all repeated passages are gone."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                               F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", html_text.extracted("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each document under a model trained on four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = ngrams.trained(docs.where(_fold(5) != 1))
    return ngrams.scored(docs, model).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.words).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of nearly equal embeddings with the same label."""
    return vectors.near_duplicates(_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes of each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mixed(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target",
                                     (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes for every fiftieth embedding, among all of them."""
    coded = _table(spark, data_dir, "embeddings").select("vec_id", codes.sign_code("embedding").alias("code"))
    return codes.nearest(coded, coded.where("vec_id % 50 = 0"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of each embedding, what the codes lose in all and by label, and a digest of the codebooks."""
    table = _table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    books = part_codes.codebooks(table)
    coded = stored(part_codes.coded(table, books), "vector_codes")
    lost = coded.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    return (coded.join(lost, F.col("label").eqNullSafe(F.col("group")))
            .select("vec_id", "code", "error", "label_error", F.lit(part_codes.digest(books)).alias("codebooks_sha256")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of each document out of eight that hold equally many, and its number in the shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"))
    return shards.sharded(docs, "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove of the documents of each language, in every order."""
    return filter_audit.audited(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
