import os
import random

import numpy as np
import pytest
import sentencepiece

from sparkfold.llm.sentence_pieces import (Normalizer, byte_offsets, decode_documents, encode_documents,
                                           load_piece_model)

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LETTERS = "ab the  \n\t▁é你好\U0001F9FF\x00  ,.'\"09<0x0A></s>ÀThion"


def random_texts(letters, count, longest):
    pick = random.Random(5)
    return ["".join(pick.choices(letters, k=pick.randint(0, longest))) for _ in range(count)]


def test_ids_and_spans_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    model = load_piece_model(MODEL)
    texts = ["", " ", "▁", "word " * 3000, "unbroken" * 500, *random_texts(LETTERS, 2000, 80)]
    for text, (ids, begins, ends) in zip(texts, model.encode(texts)):
        pieces = library.encode(text, return_type="proto").pieces
        assert list(zip(ids, begins, ends)) == [(p.id, p.begin, p.end) for p in pieces], text
        assert model.decode(ids) == library.decode(ids.tolist())


def test_decoding_any_ids_equals_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    model = load_piece_model(MODEL)
    pick = random.Random(6)
    for _ in range(3000):
        ids = [pick.choice([pick.randrange(4), pick.randrange(259), pick.randrange(32000), 28705])
               for _ in range(pick.randint(0, 7))]
        assert model.decode(np.array(ids, np.int64)) == library.decode(ids), ids


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
def test_longest_rules_of_a_compiled_map(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    spec = library.serialized_normalizer_spec
    normalize = Normalizer(spec() if callable(spec) else spec)
    for text in random_texts("ａＡ  ｶﾞ①éA ̈ẞßﬃ½　 ¨x\t\n한글​", 1500, 12):
        want, places = library.normalize(text, with_offsets=True)
        got, source = normalize(text)
        assert got == want
        if want:
            assert np.searchsorted(byte_offsets(text), source).tolist() == list(places), text


def test_null_empty_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", None), (2, "", None), (None, " two  words", "y")],
                                 "doc_id long, text string, ids string")
    rows = decode_documents(encode_documents(docs, MODEL), MODEL, "pieces.ids").collect()
    assert sorted(map(str, (r.decoded for r in rows))) == ["", "", "", " two  words"]
    assert {len(r.pieces.ids) for r in rows if not r.text} == {0}
    assert encode_documents(docs.limit(0), MODEL).count() == 0
