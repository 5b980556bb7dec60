import random
import re
from collections import Counter

import pytest

from sparkfold.llm import spelling
from sparkfold.llm.spelling import PositionIndex, near_words, spelling_variants


def one_apart(a, b):
    """Plain comparison: skip the common start, then one character."""
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def random_words(letters, count, shortest, longest, seed=3):
    pick = random.Random(seed)
    return sorted({"".join(pick.choices(letters, k=pick.randint(shortest, longest))) for _ in range(count)})


def test_bit_sets_find_every_word_one_character_away():
    words = random_words("abé", 900, 1, 8)
    index = PositionIndex(words)
    for word in [*words[::3], "aaaaaaaaa", "aaaaaaaaaaaa", "zz"]:
        assert {words[n] for n in index.near(word)} == {other for other in words if one_apart(word, other)}


@pytest.mark.parametrize("block, crowd", [(4096, 1 << 15), (7, 5)])
def test_blocks_and_parts_find_each_pair_once(spark, block, crowd):
    words = random_words("abc", 700, 6, 9)
    table = spark.createDataFrame([(word, len(word)) for word in words], "word string, n long")
    found = sorted((r.word, r.near) for r in near_words(table, block=block, crowd=crowd).collect())
    assert found == sorted((a, b) for a in words for b in words if one_apart(a, b))


def test_variants_equal_a_plain_version(spark):
    pick = random.Random(4)
    words = random_words("aeionrst", 60, 6, 10) + ["Straße", "ÉCOLEs", "naïveté"]
    common = [word for word in words for _ in range(pick.choice([5, 30, 200]))]
    typos = [word[:at] + pick.choice(["", "x"]) + word[at + 1:] for word in pick.choices(words, k=300) for at in [pick.randrange(5)]]
    texts = [" ".join(pick.sample(common + typos * 4, 400)) for _ in range(12)]
    rows = [(n, text, "x") for n, text in enumerate(texts)] + [(0, texts[0], "x"), (None, None, "y"), (5, "", "y")]
    got = spelling_variants(spark.createDataFrame(rows, "doc_id long, text string, word string")).collect()

    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(run for _, text, _ in rows for run in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(lower)))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: sorted((-counts[other], other) for other in counts if one_apart(word, other)) for word in counts}
    form = {word: others[0][1] if others and -others[0][0] >= 5 * counts[word] else None for word, others in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    assert any(form.values()) and {tuple(row) for row in got} == want and len(got) == len(want)


def test_roots_follow_long_chains(spark):
    forms = [(f"w{n}", f"w{n + 1}") for n in range(13)]
    roots = spelling._roots(spark.createDataFrame(forms, "word string, form string")).collect()
    assert {tuple(row) for row in roots} == {(word, "w13") for word, _ in forms}


def test_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
