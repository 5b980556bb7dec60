"""Text operators on small tables made up for the tests, odd rows included."""

import base64
import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from sparkfold.llm import byte_bpe, fingerprints, language, line_chunks, packing, simhash, token_rollups, toxicity

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")

ODD = [None, "", " ", "\n\n", "a  b c ", "Ünïcode ΣΑΣ\tx y", "<|endoftext|> it's 12,345!!", "aaaaaaaa" * 40,
       "one two three four five", "one two three four five", "é café", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", -1) for i, text in enumerate(ODD)] + [(3, ODD[3], "x", -1)]
    # Columns named like the operators' own results.
    return spark.createDataFrame(rows, "doc_id long, text string, length string, piece int")


def test_packing_keeps_every_token(docs):
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    want = []
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        for start in range(0, len(ids), 64):
            part = np.array(ids[start:start + 64], "<u4")
            want.append((row.doc_id, start // 64, start, len(part), zlib.crc32(part.tobytes())))
    got = packing.pack_documents(docs, WORDS, capacity=64).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert len(ends) == -(-sum(r.length for r in got) // 64)
    assert packing.pack_documents(docs.limit(0), WORDS).count() == 0


def test_fill_plan_uses_up_the_histogram():
    rng = np.random.default_rng(1)
    counts = Counter(rng.integers(1, 101, 5000).tolist())
    used = Counter()
    plan = packing.fill_plan(dict(counts), 100)
    for times, lengths in plan:
        assert sum(lengths) <= 100
        used.update({length: times * n for length, n in Counter(lengths).items()})
    assert used == counts
    assert sum(times for times, _ in plan) <= 1.005 * sum(k * n for k, n in counts.items()) / 100


def test_byte_bpe_round_trip(docs):
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, RANKS), RANKS)
    for row in coded.collect():
        assert row.ids == other.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def _simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket", [4096, 2])
def test_simhash_groups(spark, docs, bucket):
    rng = np.random.default_rng(2)
    base = [f"w{n}" for n in rng.integers(0, 900, 400)]
    near = [(100 + i, " ".join(base[:i * 7] + [f"new{i}"] + base[i * 7 + 1:]), "x", -1) for i in range(40)]
    table = docs.unionByName(spark.createDataFrame(near, docs.schema))
    rows = table.collect()
    prints = [_simhash(r.text) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    want = sorted((r.doc_id, p, min(x.doc_id for x, c in zip(rows, root) if c == root[i]))
                  for i, (r, p) in enumerate(zip(rows, prints)))
    got = simhash.simhash_groups(table, bucket=bucket).collect()
    assert sorted((r.doc_id, r.simhash % 2 ** 64, r.component_id) for r in got) == want


def test_near_copies_with_null_and_shared_ids(spark):
    texts = [" ".join(f"t{t}w{n}" for n in range(60)) for t in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[3]), (3, texts[4]), (3, texts[4])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, table, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted({*rows} - {(2, texts[3])}, key=str)


def test_fingerprints_add_up():
    whole = fingerprints.fingerprint("one two three\nfour five\nsix")
    assert whole == fingerprints.fingerprint("six\none two three\nfour five")
    assert whole != fingerprints.fingerprint("one two\nthree four five\nsix")
    assert fingerprints.combine(fingerprints.fingerprint("one two three\nfour five"), fingerprints.fingerprint("six")) == whole
    assert fingerprints.combine(whole, fingerprints.fingerprint("six"), -1) == fingerprints.fingerprint("one two three\nfour five")


def test_likeness_of_one_long_line():
    words = [f"w{n}" for n in np.random.default_rng(5).integers(0, 900, 5000)]
    whole, longer, other = (fingerprints.fingerprint(" ".join(w)) for w in (words, ["new", *words], words[::-1]))
    assert fingerprints.likeness(whole, longer) > 0.95
    assert fingerprints.likeness(whole, other) < 0.5
    often, more = (fingerprints.fingerprint("word " * n) for n in (30_003, 40_003))
    assert fingerprints.likeness(often, more) == pytest.approx(0.75)


def test_next_document(docs):
    rows = sorted(docs.dropDuplicates(["doc_id"]).collect(), key=lambda r: r.doc_id)
    texts = [r.text or "" for r in rows]
    want = {r.doc_id: hashlib.sha256((t[:len(t) - len(t) // 2] + n[:len(t) // 2]).encode()).hexdigest()
            for r, t, n in zip(rows, texts, texts[1:] + texts[:1])}
    got = fingerprints.compare_with_next(docs.dropDuplicates(["doc_id"]).repartition(5)).collect()
    assert {r.doc_id: r.edited_sha256 for r in got} == want
    assert [r.near_next for r in got if r.doc_id == 8] == [1.0]
    assert fingerprints.compare_with_next(docs.limit(0)).count() == 0


def test_repeated_passage_stays_once(spark, docs):
    passage = "\n".join(" ".join(f"p{line}w{n}" for n in range(15)) for line in range(6))
    made = [(50 + i, f"start {i}\n{'extra line' + chr(10) if i % 2 else ''}{passage}\nend {i}", "x", -1) for i in range(5)]
    table = docs.unionByName(spark.createDataFrame(made, docs.schema))
    got = line_chunks.remove_repeated_chunks(table)
    assert got.columns == table.columns and got.count() == table.count()
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts[50] == made[0][1]
    for i in range(1, 5):
        left = made[i][1].replace(passage + "\n", "")
        # The extra line of document 51 is repeated in 53, right before the passage.
        assert texts[50 + i] == (left.replace("extra line\n", "") if i == 3 else left)
    for i, text in enumerate(ODD):
        assert texts[i] == text


def test_passage_with_empty_lines_counts_as_one(spark):
    passage = "\n\n".join(" ".join(f"p{line}w{n}" for n in range(15)) for line in range(4))
    table = spark.createDataFrame([(i, f"start {i}\n{passage}\nend {i}") for i in range(3)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(table).collect()}
    assert texts == {0: f"start 0\n{passage}\nend 0", 1: "start 1\nend 1", 2: "start 2\nend 2"}


def test_passage_is_found_whatever_stands_around_it(spark):
    rows = []
    for n in range(12):
        one, two, three, four = (" ".join(f"n{n}p{line}w{k}" for k in range(30)) for line in range(4))
        # A line more inside the first text; the same blocks in another order.
        rows += [(4 * n, f"{one}\nonly {n}\n{two}\n{three}"), (4 * n + 1, f"{one}\n{two}\n{three}"),
                 (4 * n + 2, f"{four}\n{four} a\n{one} b\n{two} b"), (4 * n + 3, f"{one} b\n{two} b\n{four}\n{four} a")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(table).collect()}
    # The first line of every other text is shared, but too short to go by itself.
    assert texts == {i: {0: text, 1: text.split("\n")[0], 2: text, 3: ""}[i % 4] for i, text in rows}


def test_lines_shared_with_different_documents_stay(spark):
    lines = [" ".join(f"p{line}w{n}" for n in range(20)) for line in range(3)]
    rows = [(0, "\n".join(lines)), *((i + 1, f"start {i}\n{line}\nend {i}") for i, line in enumerate(lines))]
    got = line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == rows


def test_removed_lines_stand_in_a_shared_passage(spark):
    rng = np.random.default_rng(12)
    lines = [" ".join(f"l{line}w{n}" for n in range(rng.integers(1, 30))) for line in range(60)]
    blocks = [lines[at:at + 6] for at in range(0, 60, 6)]
    rows = []
    for i in range(60):
        parts = [blocks[b] if rng.random() < 0.5 else [lines[b]] for b in rng.integers(0, 10, 3)]
        rows.append((i, "\n".join(line for part in parts for line in [f"own {i} {rng.integers(99)}", *part])))
    got = dict(line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect())

    def long_runs(at):
        """Lines of a text that stand in a run of 50 words or more which an earlier text has, too."""
        own, found = rows[at][1].split("\n"), set()
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                run = "\n".join(own[start:end])
                if len(run.split()) >= 50 and any(f"\n{run}\n" in f"\n{text}\n" for _, text in rows[:at]):
                    found.update(range(start, end))
        return found

    removed = 0
    for i, text in rows:
        gone = long_runs(i)
        assert got[i] == "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)
        removed += len(gone)
    assert removed > 100


def test_repeated_row_shares_a_passage(spark):
    passage = "\n".join(" ".join(f"p{line}w{n}" for n in range(15)) for line in range(6))
    rows = [(0, f"start 0\n{passage}\nend 0")] + [(1, f"start 1\n{passage}\nend 1")] * 2 + [(None, None)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in line_chunks.remove_repeated_chunks(table).collect()), key=str)
    assert got == [rows[0], (1, "start 1\nend 1"), (1, "start 1\nend 1"), (None, None), (None, None)]


def test_chunks_do_not_depend_on_what_stands_before():
    hashes = np.random.default_rng(3).integers(0, 1 << 60, 200).tolist()
    whole = {h for _, _, h in line_chunks.chunk_lines(range(200), hashes, [2] * 200)}
    later = [h for _, _, h in line_chunks.chunk_lines(range(190), hashes[10:], [2] * 190)]
    assert len(set(later) - whole) <= 1


def test_languages_and_odd_texts(spark, root):
    table = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = language.train_language_model(table.where("doc_id % 2 = 0"), PIECES)
    judged = language.identify_languages(table.where("doc_id % 2 = 1"), model)
    total, right = judged.selectExpr("count(*)", "count_if(lang = lang_pred)").first()
    assert right >= 0.97 * total
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("½ ² Ⅷ",)], "text string")
    assert {tuple(r)[1:] for r in language.identify_languages(odd, model).collect()} == {("und", 0.0)}
    untaught = language.train_language_model(table.limit(0), PIECES)
    assert language.identify_languages(odd, untaught).count() == 4


def test_forward_pass_sums_all_segmentations():
    pieces = language.load_pieces(PIECES)
    table = np.full((len(pieces) + 2, 1), 0.01)
    table[-1] = 0

    def brute(text):
        return 1.0 if not text else sum(
            0.01 * brute(text[size:]) for size in range(1, len(text) + 1)
            if size == 1 or text[:size] in pieces)

    model = language.LanguageModel(["x"], table, np.zeros(1), PIECES)
    got = model.word_scores(["thing", "the", "interna-tional"])[:, 0]
    assert np.allclose(got, np.log([brute("▁thing"), brute("▁the"), brute("▁international")]))
    # Long words keep their place in order, where plain products would end at zero.
    long, longer = model.word_scores(["thing" * 60, "thing" * 4000])[:, 0]
    assert np.isfinite(longer) and longer / long == pytest.approx(4000 / 60, rel=0.01)


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(600):
        words = [f"w{n}" if n > 40 else "plain" for n in rng.integers(0, 300, 60)]
        if i % 5 == 0:  # made-up insults
            words[5:9] = ["blorgh", "snarfle", "blorgh", "grobnik"]
        rows.append((i, " ".join(w.replace("w", "abcdefghij"[i % 10]) for w in words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(table.where("doc_id % 3 <> 1"))
    held = toxicity.score_toxicity(table.where("doc_id % 3 = 1"), model).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in held)
    odd = toxicity.score_toxicity(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert len({r.score for r in odd}) == 1 and odd[0].score < 0.5
    assert toxicity.train_toxicity_model(table.limit(0)).bias == 0


def test_posterior_weighs_voters_by_their_accuracy():
    rng = np.random.default_rng(9)
    truth = rng.random(4000) < 0.3
    good, weak = rng.random((4000, 3)) < np.where(truth, 0.8, 0.02)[:, None], rng.random((4000, 3)) < np.where(truth, 0.3, 0.25)[:, None]
    given = np.where(rng.random(4000) < 0.1, ~truth, truth).astype(int)  # one label in ten is wrong
    # A voter that only repeats another one adds no say.
    votes = np.column_stack([good, weak, good[:, 0]])
    posterior = toxicity.label_posterior(votes, given)
    assert ((posterior > 0.5) == truth).mean() > 0.97 > 0.92 > (given == truth).mean()


@pytest.mark.parametrize("ids", ["id", "1"])
def test_toxicity_with_one_text_repeated_many_times(spark, ids):
    texts = ["blorgh snarfle you grobnik", "a plain and quiet sentence"]  # made-up insults
    rows = spark.range(30000).selectExpr(f"{ids} AS doc_id", f"'{texts[0]}' AS text", "1 AS toxic")
    table = rows.unionByName(spark.range(300).selectExpr("id AS doc_id", f"'{texts[1]}' AS text", "0 AS toxic"))
    model = toxicity.train_toxicity_model(table, sample_rows=2000)
    scores = {r.text: r.score for r in toxicity.score_toxicity(table.dropDuplicates(["text"]), model).collect()}
    assert 0 <= scores[texts[1]] < scores[texts[0]] <= 1


def test_rollup_ignores_a_repeated_batch(spark, docs, tmp_path):
    counts = token_rollups.count_tokens(docs.selectExpr("doc_id", "text", "length AS source", "cast(null AS string) AS lang"), WORDS)
    path = str(tmp_path / "rollup")
    assert token_rollups.token_totals(spark, path).count() == 0
    assert token_rollups.commit_batch(token_rollups.inserted(counts), path, "1")
    before = token_rollups.token_totals(spark, path).collect()
    assert not token_rollups.commit_batch(token_rollups.inserted(counts), path, "1")
    assert token_rollups.token_totals(spark, path).collect() == before
    assert before[0].documents == docs.count()
    # A batch whose write was stopped doesn't count until it is written again.
    token_rollups.commit_batch(token_rollups.deleted(counts), path, "2")
    os.remove(f"{path}/batch=2/_SUCCESS")
    assert token_rollups.token_totals(spark, path).collect() == before
    assert token_rollups.commit_batch(token_rollups.deleted(counts), path, "2")
    assert token_rollups.token_totals(spark, path).count() == 0


def test_rollup_of_many_sources_is_spread_over_tasks(spark, tmp_path):
    counts = spark.range(20000).selectExpr("concat('host', id) AS source", "'en' AS lang", "'t' AS tokenizer", "id AS tokens")
    path = str(tmp_path / "rollup")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # it would merge partitions as small as these
    try:
        token_rollups.commit_batch(token_rollups.inserted(counts), path, "1")
    finally:
        spark.conf.set(merging, before)
    assert len([name for name in os.listdir(f"{path}/batch=1") if name.startswith("part-")]) > 1
    assert token_rollups.token_totals(spark, path).count() == 20000
