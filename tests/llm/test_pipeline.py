"""Each stage of the corpus pipeline, and all of them, on documents made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkfold.sources.tables import read_table

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, count, stem="w"):
    pick = random.Random(seed)
    return " ".join(f"{stem}{pick.randrange(900)}" for _ in range(count))


def table(spark, texts, columns=COLUMNS):
    return spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in texts.items()], columns)


def test_a_passage_survives_the_loss_of_a_near_copy(spark):
    base = [sentence(n, 12, f"b{n}x") for n in range(60)]
    passage = "\n".join(sentence(90 + n, 15, "p") for n in range(4))
    docs = table(spark, {1: "\n".join(base), 2: "\n".join([*base[:30], passage, *base[30:]]), 3: f"{sentence(7, 300)}\n{passage}"})
    stripped = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert stripped.columns == docs.columns
    kept = corpus_pipeline.drop_near_copies(spark, stripped, "").collect()
    assert sum(passage in row.text for row in kept) == 1
    assert all(row.n_chars == len(row.text) for row in kept)


def test_stages_keep_further_columns(spark, root):
    docs = read_table(spark, root, "documents").withColumns({"score": F.lit(1), "lang_pred": F.lit("x")})
    clean = corpus_pipeline.drop_toxic(spark, docs, root)
    assert clean.columns == docs.columns and 0.8 * docs.count() < clean.count() < docs.count()
    known = corpus_pipeline.keep_known_languages(spark, clean, root)
    assert known.columns == docs.columns and 0.9 * clean.count() < known.count() <= clean.count()


def test_packing_places_every_document(spark):
    docs = table(spark, {1: "one two", 2: None, 3: "three"})
    assert {row.doc_id for row in corpus_pipeline.pack(spark, docs, "").collect()} == {1, 2, 3}


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_whole_run(spark, folder, request):
    root = request.getfixturevalue(folder)
    packed = corpus_pipeline.run(spark, root)
    total = read_table(spark, root, "documents").select("doc_id").distinct().count()
    assert 0.4 * total < packed.select("doc_id").distinct().count() < total
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048
