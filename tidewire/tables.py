"""Loading the headline tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.session import ensure_utc

TABLES = ("feed_registry", "feed_fetches", "headlines", "headline_lines", "model_replies")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read `<root>/<name>.parquet`; column pruning and filters reach the scan."""
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def headlines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "headlines")


def headline_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "headline_lines")


def feed_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_registry")


def feed_fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_fetches")


def model_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_replies")
