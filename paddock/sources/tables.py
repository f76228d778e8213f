"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named `<table>.parquet`.
Reads are lazy; column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from data folder `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def envelope(spark: SparkSession, root: str) -> DataFrame:
    """The stored item envelope (`raw_scraped_data`)."""
    return read_table(spark, root, "raw_scraped_data")


def crawl_items(spark: SparkSession, root: str) -> DataFrame:
    """Spider items as delivered."""
    return read_table(spark, root, "crawl_items")


def crawl_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_runs")


def stored_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_pages")


def crawl_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_events")


def metric_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def exporter_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "exporter_samples")
