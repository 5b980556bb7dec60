"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns
documents; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.language import UNKNOWN, identify_languages, train_language_model
from sparkfold.llm.line_chunks import remove_repeated_chunks
from sparkfold.llm.packing import pack_documents
from sparkfold.llm.queries import TOXIC_FROM, tokenizer_file
from sparkfold.llm.simhash import simhash_groups
from sparkfold.llm.toxicity import score_toxicity, train_toxicity_model
from sparkfold.sources.staging import staged
from sparkfold.sources.tables import read_table

# Documents whose likeliest language has a lower probability are rejected.
LANGUAGE_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't find toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = train_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, model, name="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones teach."""
    model = train_language_model(docs, tokenizer_file("piece_bpe_32k.model"))
    judged = identify_languages(docs, model, names=("_language", "_sure"))
    return judged.where((F.col("_language") != UNKNOWN) & (F.col("_sure") >= LANGUAGE_FROM)).select(*docs.columns)


def _with_copies(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``_row``, which tells documents apart by id and text, and the ``_row`` of each group's first one."""
    marked = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text")))
    groups = simhash_groups(marked, key="_row")
    return marked, groups.where(F.col("_row") == F.col("component_id")).select("_row").distinct()


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that another one keeps.

    Near copies go in the next stage, so they are the last to keep a passage.
    """
    marked, first = _with_copies(docs)
    marked = marked.join(first.withColumn("_first", F.lit(True)), "_row", "left").withColumn("_copy", F.col("_first").isNull())
    stripped = remove_repeated_chunks(marked.drop("_row", "_first"), last="_copy")
    return stripped.select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies; null and shared ids lose none."""
    marked, first = _with_copies(docs)
    return marked.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
