"""The operators applied to the tables under a root folder."""

from __future__ import annotations

import os
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.byte_bpe import load_byte_bpe
from sparkfold.llm.cover_tree import vector_links
from sparkfold.llm.fingerprints import compare_with_next
from sparkfold.llm.language import identify_languages, train_language_model
from sparkfold.llm.line_chunks import remove_repeated_chunks
from sparkfold.llm.packing import pack_documents
from sparkfold.llm.ranked_search import search
from sparkfold.llm.sentence_pieces import load_piece_model
from sparkfold.llm.simhash import simhash_groups
from sparkfold.llm.toxicity import score_toxicity, train_toxicity_model
from sparkfold.llm.url_reputation import judge_pages
from sparkfold.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    groups = simhash_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and the next document."""
    compared = compare_with_next(read_table(spark, root, "documents"))
    return compared.withColumns({name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")})


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return remove_repeated_chunks(read_table(spark, root, "documents"))


PAGE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
              ("allow", "com/fr/"), ("block", "com/de/"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages judged by url rules and host reputation."""
    return judge_pages(read_table(spark, root, "pages"), PAGE_RULES)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe = load_byte_bpe(ranks)
        return pd.DataFrame([(len(ids), sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(),
                              sha256(bpe.decode(ids)).hexdigest()) for ids in bpe.encode(texts)],
                            columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return read_table(spark, root, "documents").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of what they decode to.

    ``n_bytes`` counts the bytes of the text that the pieces stand for.
    """
    path = tokenizer_file("piece_bpe_32k.model")

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, n_bytes long")
    def digests(texts: pd.Series) -> pd.DataFrame:
        model = load_piece_model(path)
        return pd.DataFrame([(len(ids), sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(),
                              sha256(model.decode(ids).encode()).hexdigest(), int((ends - begins).sum()))
                             for ids, begins, ends in model.encode(texts)],
                            columns=["n_tokens", "ids_sha256", "decoded_sha256", "n_bytes"])

    return read_table(spark, root, "documents").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def _fold(key: str, folds: int) -> Column:
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang",
                                                       (_fold("doc_id", 4) == 2).alias("held_out"))
    model = train_language_model(docs.where(~F.col("held_out")), tokenizer_file("piece_bpe_32k.model"))
    return identify_languages(docs.drop("lang"), model).drop("text")


TOXIC_FROM = 0.7


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", (_fold("doc_id", 3) == 1).alias("held_out"))
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    model = train_toxicity_model(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    return (score_toxicity(docs, model).drop("text")
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings with their near-duplicate links."""
    return vector_links(read_table(spark, root, "embeddings"))
