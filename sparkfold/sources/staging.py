"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sparkfold.session import workspace_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and scan it again.

    Every later use reads the same rows: nothing upstream runs twice, and a
    lost executor costs a re-read instead of a recomputation.
    """
    spark = df.sparkSession
    path = f"{workspace_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
