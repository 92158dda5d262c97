"""Readers for the Parquet tables a job folder holds.

Every reader applies the explicit schema from :mod:`hustings.schemas`, so a
file with a drifted type fails at read time instead of mid-job, and Catalyst
still prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hustings import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def riding_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "riding_points")


def parties(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parties")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "count_lines")


def vote_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vote_tallies")


def market_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_indicators")


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidates")


def candidate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_posts")


def stream_path(data_dir: str, name: str) -> str:
    """Path pattern for streaming table ``name``.

    The file-stream source treats a plain path as its base folder, so a table
    stored as a single file is named through a one-entry glob instead.
    """
    return os.path.join(data_dir, "{" + f"{name}.parquet" + "}")
