"""Remove passages that repeat across documents, as chunks of whole lines.

Lines that occur in more than one document form runs.  A run is cut between two
lines unless they always stand together: every occurrence of the first is
followed by the second, and both occur equally often.  So no chunk crosses the
border of a shared passage, whatever stands around it.  Long chunks are cut
further where a rolling hash over their line hashes says so, which is the same
place in every document.

A passage is the fewest chunks in a row that hold enough words, counted from a
chunk onwards or back from it.  Passages found whole in several documents are
removed from all but the first, after their lines were compared byte for byte.
Empty lines don't count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.functions.text import word_count
from sparkfold.sources.staging import staged

MIN_WORDS = 50
# One cut in this many lines on average.
CUT_EVERY = 4


def chunk_lines(places: Sequence[int], hashes: Sequence[int], uses: Sequence[int],
                forks: Sequence[bool] | None = None, cut_every: int = CUT_EVERY) -> list[tuple[int, int, int]]:
    """``(first line, last line, hash)`` of the chunks of sorted repeated lines.

    A chunk ends where the next repeated line is not the next line of the
    document or has another number of ``uses``, after a line that ``forks`` (not
    all its occurrences have the same next line), or where the hash of the last
    two lines of the chunk says so.
    """
    chunks = []
    start = 0
    for at, place in enumerate(places):
        follows = (at + 1 < len(places) and places[at + 1] == place + 1 and uses[at + 1] == uses[at]
                   and not (forks is not None and forks[at]))
        window = np.array(hashes[max(start, at - 1):at + 1], np.int64).tobytes()
        if not follows or at > start and xxhash.xxh64_intdigest(window) % cut_every == 0:
            whole = np.array(hashes[start:at + 1], np.int64).tobytes()
            chunks.append((int(places[start]), int(place), xxhash.xxh64_intdigest(whole) - (1 << 63)))
            start = at + 1
    return chunks


def passages(chunks: Sequence[tuple[int, int, int]], words: Sequence[int], first: Sequence[int],
             min_words: int) -> list[tuple[int, int]]:
    """Index ranges ``(start, end)`` of repeated lines that form passages of at least ``min_words`` words.

    ``chunks`` are those of ``chunk_lines`` over lines at places ``first``;
    ``words`` has the number of words of each line.
    """
    index = {place: at for at, place in enumerate(first)}
    spans = [(index[a], index[b] + 1) for a, b, _ in chunks]
    total = np.r_[0, np.cumsum(words)]
    # Chunks follow each other when no other line stands between them.
    joined = [at and chunks[at][0] == chunks[at - 1][1] + 1 for at in range(len(chunks))]
    runs = np.flatnonzero(~np.array(joined, bool)).tolist() + [len(chunks)]
    found = set()
    for start, end in zip(runs, runs[1:]):
        bounds = np.array([spans[at][0] for at in range(start, end)] + [spans[end - 1][1]])
        sums = total[bounds]
        # The chunk border where enough words are gathered, onwards and back.
        onward = np.searchsorted(sums, sums[:-1] + min_words)
        back = np.searchsorted(sums, sums[1:] - min_words, side="right") - 1
        found.update((int(bounds[at]), int(bounds[to])) for at, to in enumerate(onward) if to < len(bounds))
        found.update((int(bounds[at]), int(bounds[to])) for to, at in enumerate(back, 1) if at >= 0)
    return sorted(found)


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """``_row, pos, hash, words, next``: all lines but empty ones, numbered without those.

    ``next`` is the hash of the following line; repeated rows give their lines once.
    """
    lines = F.transform(F.split(text, "\n"), lambda line: F.when(
        F.length(line) > 0, F.struct(F.xxhash64(line).alias("hash"), word_count(line).alias("words"))))
    held = staged(docs.select("_row", F.array_compact(lines).alias("lines")).dropDuplicates(["_row"]), "lines")
    pairs = F.arrays_zip(F.col("lines").alias("line"), F.slice("lines.hash", 2, F.size("lines")).alias("next"))
    return (held.select("_row", F.posexplode(pairs).alias("pos", "l"))
                .select("_row", "pos", "l.line.hash", "l.line.words", "l.next"))


def _repeated_passages(docs: DataFrame, text: str, min_words: int) -> DataFrame:
    """``_row, first, last, hashes, keep``: passages that stand in several documents."""
    lines = _lines(docs, text)
    uses = F.count(F.lit(1))
    same_next = (F.count("next") == uses) & (F.min("next") == F.max("next"))
    # Written apart, so that Spark can split the lines of a very common hash over tasks when it joins them.
    common = staged(lines.groupBy("hash").agg(F.min("_row").alias("a"), F.max("_row").alias("b"), uses.alias("uses"),
                                              (~F.coalesce(same_next, F.lit(False))).alias("forks"))
                         .where(F.col("a") != F.col("b")).select("hash", "uses", "forks"), "common")
    fields = ["pos", "hash", "uses", "forks", "words"]
    runs = (lines.drop("next").join(common, "hash").groupBy("_row")
                 .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_lines"))
                 .select("_row", *[F.col("_lines")[name].alias(name) for name in fields]))

    @F.pandas_udf("array<struct<first:int,last:int,hashes:array<long>>>")
    def cut(places: pd.Series, hashes: pd.Series, uses: pd.Series, forks: pd.Series, words: pd.Series) -> pd.Series:
        out = []
        for place, line_hashes, use, fork, count in zip(places, hashes, uses, forks, words):
            chunks = chunk_lines(place, line_hashes, use, fork)
            out.append([{"first": int(place[start]), "last": int(place[end - 1]), "hashes": line_hashes[start:end]}
                        for start, end in passages(chunks, count, place, min_words)])
        return pd.Series(out, dtype=object)

    found = staged(runs.select("_row", F.explode(cut(*fields)).alias("p")).select("_row", "p.*"), "passages")
    seen = staged(found.groupBy("hashes").agg(F.min("_row").alias("_keeper"), F.max("_row").alias("_other"))
                       .where(F.col("_keeper") != F.col("_other")).drop("_other"), "repeated")
    return found.join(seen, "hashes").select("_row", "first", "last", "hashes", (F.col("_row") == F.col("_keeper")).alias("keep"))


def strip_passages(text: str, found: Sequence[dict]) -> tuple[str, dict[int, str]]:
    """The text without the passages that another document keeps, and the lines of all passages by their hash.

    Empty lines within what is removed go, too.
    """
    lines = text.split("\n")
    places = [at for at, line in enumerate(lines) if line]
    gone = np.zeros(len(places), bool)
    used = {}
    for passage in found:
        used.update(zip(passage["hashes"].tolist(), (lines[at] for at in places[passage["first"]:passage["last"] + 1])))
        if not passage["keep"]:
            gone[passage["first"]:passage["last"] + 1] = True
    drop = np.zeros(len(lines), bool)
    for first, end in np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2):
        drop[places[first]:places[end - 1] + 1] = True
    return "\n".join(line for line, out in zip(lines, drop) if not out), used


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           min_words: int = MIN_WORDS, last: str | None = None) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, all columns kept.

    A passage has at least ``min_words`` words.  The document with the smallest
    key keeps it; documents for which the boolean column ``last`` is true keep
    only what no other has.  Repeated rows of one key count as one document and
    are treated alike.  Null and empty texts stay as they are; a text that
    consists of repeated passages becomes empty; a null key sorts before all
    others; an empty table stays empty.
    """
    row = F.struct(F.col(last) if last else F.lit(False).alias("_last"), F.col(key), F.xxhash64(text)).alias("_row")
    plan = _repeated_passages(docs.select(row, text), text, min_words)

    @F.pandas_udf("text string, used array<struct<hash:long,line:string>>")
    def strip(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        done = [(t, None) if f is None else strip_passages(t, f) for t, f in zip(texts, found)]
        return pd.DataFrame({"text": [t for t, _ in done],
                             "used": [None if u is None else [{"hash": h, "line": c} for h, c in u.items()] for _, u in done]},
                            dtype=object)

    packed = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_doc"), row)
    while True:
        by_row = plan.groupBy("_row").agg(F.collect_list(F.struct("first", "last", "hashes", "keep")).alias("_found"))
        result = staged(packed.join(by_row, "_row", "left")
                              .withColumn("_new", strip(F.col("_doc")[text], "_found"))
                              .select(F.col("_doc").withField(f"`{text}`", F.col("_new.text")).alias("_doc"),
                                      F.col("_new.used").alias("_used")), "stripped")
        # Lines of one hash must be equal byte for byte; passages with a hash
        # that two different lines share stay and the texts are done again.
        used = result.select(F.explode("_used").alias("u")).select("u.*")
        clashes = [r.hash for r in used.groupBy("hash").agg(F.min("line").alias("a"), F.max("line").alias("b"))
                                       .where(F.col("a") != F.col("b")).select("hash").collect()]
        if not clashes:
            return result.select("_doc.*")
        plan = plan.where(~F.arrays_overlap("hashes", F.array(*map(F.lit, clashes))))
