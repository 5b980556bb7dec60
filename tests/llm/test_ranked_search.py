import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sparkfold.llm import ranked_search
from sparkfold.llm.ranked_search import search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def ranked(docs, queries, top):
    """Every document scored for every query."""
    held = [(key, Counter(TERMS((text or "").translate(LOWER)))) for key, text in docs]
    documents, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    uses = Counter(term for _, c in held for term in c)
    out = []
    for name, query in queries:
        found = []
        for key, count in held:
            m = 25 + 75 * count.total() * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * uses[t] + 1)))
                        * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                        for t in TERMS((query or "").translate(LOWER)) if count[t])
            if score > 0:
                found.append((-score, -1 if key is None else key))
        out += [(name, rank, None if key < 0 else key, -score) for rank, (score, key) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=str)


def random_rows(seed, count, longest):
    pick = random.Random(seed)
    words = [f"{stem}{end}" for stem in ("Tal", "öre", "mi", "x", "数") for end in range(40)]
    return [(n, pick.choice([" ", ", ", "_"]).join(pick.choices(words, [1 / (i + 1) for i in range(200)], k=pick.randint(0, longest))))
            for n in range(count)]


@pytest.mark.parametrize("query_chars, block_bits", [(1 << 16, 1 << 23), (200, 20000)])
def test_results_equal_scoring_everything(spark, monkeypatch, query_chars, block_bits):
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", query_chars)
    monkeypatch.setattr(ranked_search, "BLOCK_BITS", block_bits)
    docs = random_rows(1, 300, 60) + [(1000, "tal0 " * 5000), (1001, None), (1002, ""), (None, "Tal1 tal2"), (7, "tal1 tal3"), (7, "tal1 tal3")]
    queries = random_rows(2, 12, 15) + [(3, "tal1 TAL1 nowhere"), (None, None), (99, "-")]
    table = spark.createDataFrame([(*row, "z") for row in docs], "doc_id long, text string, mark string")
    got = search(table, spark.createDataFrame(queries, "item_id long, text string"), top=5).collect()
    assert sorted(map(tuple, got), key=str) == ranked(docs, queries, 5)


def test_bounds_never_lie_below_the_score():
    pick = random.Random(8)
    terms = [b"t%d" % n for n in range(60)]
    counts = [Counter(pick.choices(terms, k=pick.randint(1, 300))) for _ in range(50)]
    known = ranked_search.WordTable(lambda new: map(ranked_search.xxhash.xxh64_intdigest, new))
    known.learn(terms)
    queries = ranked_search.Queries(terms, [Counter(pick.choices(terms, k=9)) for _ in range(20)],
                                    {term: pick.randint(0, 9000) for term in terms}, 50, sum(c.total() for c in counts))
    hashes = np.array([known.known[term] for term in terms], np.uint64)
    for block in ranked_search._signatures(np.arange(50), counts, known):
        bits = np.frombuffer(block["bits"], np.uint8).reshape(block["rows"], -1)
        bounds = ranked_search.upper_bounds(queries, queries.matrix(), hashes, bits, block["sizes"])
        for column, number in enumerate(block["marks"]):
            norm = queries.norm(counts[number].total())
            assert all(queries.score(q, counts[number], norm) <= bounds[q, column] for q in range(20))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    query = some.withColumnRenamed("doc_id", "item_id")
    assert search(none, query).collect() == []
    assert search(some, query.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in search(some, query).collect()] == [(1, 1, 1)]
