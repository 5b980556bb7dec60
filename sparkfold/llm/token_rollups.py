"""Token totals by source, language and tokenizer version, kept by signed changes.

Every batch of changes is summed and written under its own name; the totals
are the sum of all batches.  A batch that was committed before is not written
again, so a job that is repeated after a failure changes nothing.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.packing import document_ids
from sparkfold.llm.words import text_blocks
from sparkfold.sources.batches import append_batch, read_batches

KEYS = ("source", "lang", "tokenizer")
_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``source, lang, tokenizer, tokens`` for every row; null and empty texts have none.

    The file name of the tokenizer without its ending is its version.
    """

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([len(ids) // 4 - 1 for block in text_blocks(texts) for ids in document_ids(block, tokenizer)],
                         dtype="int64")

    version = os.path.splitext(os.path.basename(tokenizer))[0]
    return docs.withColumn("tokenizer", F.lit(version)).withColumn("tokens", tokens(text))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add counted documents."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), F.col("tokens").cast("long").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take counted documents away."""
    return inserted(counts).select(*KEYS, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace old counts of documents by new ones."""
    return deleted(before).unionByName(inserted(after))


def _sums(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit_batch(changes: DataFrame, path: str, batch: str) -> bool:
    """Add a batch of changes to the rollup at ``path``; False if it is there already."""
    return append_batch(_sums(changes), path, batch)


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all finished batches.

    Null sources and languages are groups of their own; groups whose documents
    were all deleted are left out; a rollup without batches has no rows.
    """
    return _sums(read_batches(spark, path, _SCHEMA)).where((F.col("documents") != 0) | (F.col("tokens") != 0))
