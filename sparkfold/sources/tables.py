"""Scans of collections stored as one Parquet (or other format) folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the Parquet collection ``name`` under ``root``.

    Column pruning and filter pushdown are left to Catalyst: callers select
    the columns they need and the scan reads only those.
    """
    return spark.read.parquet(table_path(root, name))


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Scan a whole collection in parallel with any Spark data source."""
    return spark.read.format(fmt).options(**(options or {})).load(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, terminators removed."""
    return spark.read.text(path)
