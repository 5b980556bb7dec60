"""Exact near-duplicate vectors by dual traversal of cover trees.

A shared top level of centres comes first: every vector belongs to its nearest
centre, and it visits another centre's group only if a near vector could lie
there.  The groups are cut into parts of bounded size.  Each part gets a cover
tree: nested levels whose radii halve, every vector within the radius of its
centre.  The tree of a part and that of its visitors are walked together; a pair
of nodes is dropped when their centres are further apart than both covering
radii and the threshold allow.  Groups that lie apart never meet.  Vectors
without any structure visit every group; no exact method avoids that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.llm.links import connected_components, local_components
from sparkfold.sources.staging import staged

RADII = (1.0, 0.5, 0.25)
GROUP_ROWS = 8192
# Centres of the top level at most; with more vectors the groups have more parts.
MAX_CENTRES = 1024
CELL = ("size", "cell_home", "cell_part", "chunk")
_PAIRS = 1 << 16
# Covers rounding in distances, so a bound never drops a pair at the threshold.
_SLACK = 1e-6


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cover(points: np.ndarray, radii: tuple[float, ...] = RADII) -> np.ndarray:
    """The centre of every point at each level; points of one centre share all centres above."""
    paths = np.zeros((len(points), len(radii)), np.int32)
    sets = [np.arange(len(points))]
    for level, radius in enumerate(radii):
        nearest = 1 - radius * radius / 2
        finer = []
        for left in sets:
            while len(left):
                inside = points[left] @ points[left[0]] >= nearest
                inside[0] = True
                finer.append(left[inside])
                paths[left[inside], level] = left[0]
                left = left[~inside]
        sets = finer
    return paths


class Tree:
    """The nodes of each level over points sorted by their paths."""

    def __init__(self, points: np.ndarray, paths: np.ndarray):
        self.points = points
        self.levels = []
        for level in range(paths.shape[1]):
            change = np.any(paths[1:, :level + 1] != paths[:-1, :level + 1], axis=1)
            first = np.r_[0, np.flatnonzero(change) + 1]
            # A node's first point serves as its centre; its radius is measured.
            away = np.sqrt(np.maximum(0, 2 - 2 * np.einsum(
                "ij,ij->i", points, np.repeat(points[first], np.diff(np.r_[first, len(points)]), axis=0))))
            self.levels.append((first, np.maximum.reduceat(away, first)))
        self.levels.append((np.arange(len(points)), np.zeros(len(points))))

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First child and number of children of nodes, at the next level."""
        first, finer = self.levels[level][0], self.levels[level + 1][0]
        bounds = np.searchsorted(finer, np.r_[first, len(self.points)])
        return bounds[nodes], bounds[nodes + 1] - bounds[nodes]


def _product(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every child of the left node with every child of the right node, pair by pair."""
    sizes = a[1] * b[1]
    pair = np.repeat(np.arange(len(sizes)), sizes)
    nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return a[0][pair] + nth // b[1][pair], b[0][pair] + nth % b[1][pair]


def near_pairs(left: Tree, right: Tree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Point pairs whose cosine is at least ``cosine``; each once when both trees are one."""
    reach = math.sqrt(2 - 2 * cosine) + _SLACK
    one = left is right

    def descend(level: int, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keep the pairs of nodes that may hold near points and go on with their children."""
        (first_a, radius_a), (first_b, radius_b) = left.levels[level], right.levels[level]
        dots = np.einsum("ij,ij->i", left.points[first_a[i]], right.points[first_b[j]])
        if level == len(left.levels) - 1:
            hit = dots >= cosine
            if one:
                hit &= i < j
            yield i[hit], j[hit]
            return
        keep = np.sqrt(np.maximum(0, 2 - 2 * dots)) <= radius_a[i] + radius_b[j] + reach
        yield from expand(level, i[keep], j[keep])

    def expand(level: int, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        a, b = left.children(level, i), right.children(level, j)
        work = np.cumsum(a[1] * b[1])
        start = 0
        while start < len(i):
            done = work[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(work, done + _PAIRS, side="right")))
            x, y = _product((a[0][start:end], a[1][start:end]), (b[0][start:end], b[1][start:end]))
            for part in range(0, len(x), _PAIRS):
                p, q = x[part:part + _PAIRS], y[part:part + _PAIRS]
                ordered = p <= q if one else slice(None)
                yield from descend(level + 1, p[ordered], q[ordered])
            start = end

    (first_a, radius_a), (first_b, radius_b) = left.levels[0], right.levels[0]
    centres = right.points[first_b].T
    for start in range(0, len(first_a), 512):
        rows = slice(start, start + 512)
        away = np.sqrt(np.maximum(0, 2 - 2 * left.points[first_a[rows]] @ centres))
        i, j = np.nonzero(away <= radius_a[rows, None] + radius_b[None] + reach)
        i += start
        if one:
            i, j = i[i <= j], j[i <= j]
        yield from expand(0, i, j)


def _rooted(frame: pd.DataFrame) -> pd.DataFrame:
    """Add each vector's path in its group's tree."""
    return frame.assign(path=list(cover(unit(np.stack(frame["vector"]).astype(np.float64)))))


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * unit(vectors) @ centres.T))


def _choose_centres(usable: DataFrame, count: int) -> dict[int, np.ndarray]:
    """Vectors for the top level, by length; which ones they are changes the work and no result."""
    chosen = usable.orderBy(F.xxhash64("row")).limit(count).select("size", "vector").collect()
    return {size: unit(np.array([r.vector for r in chosen if r.size == size], np.float64)) for size in {r.size for r in chosen}}


def _nearest(centres: dict[int, np.ndarray]):
    @F.pandas_udf("home int, away double")
    def nearest(vectors: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        home, away = np.zeros(len(vectors), np.int32), np.full(len(vectors), 2.0)
        for size, known in centres.items():
            rows = np.flatnonzero(sizes == size)
            if len(rows):
                apart = _distances(np.stack(vectors.iloc[rows]).astype(np.float64), known)
                home[rows], away[rows] = apart.argmin(axis=1), apart.min(axis=1)
        return pd.DataFrame({"home": home, "away": away})

    return nearest


def _visits(centres: dict[int, np.ndarray], radii: dict[tuple[int, int], float], cosine: float):
    """The groups with a higher number in which a vector near this one could lie.

    Such a vector is within its group's radius of that centre and no nearer to
    this one's, which bounds how far this vector can be from that centre.
    """
    reach = math.sqrt(2 - 2 * cosine) + _SLACK

    @F.pandas_udf("array<int>")
    def visits(vectors: pd.Series, sizes: pd.Series, homes: pd.Series, away: pd.Series) -> pd.Series:
        out = pd.Series([[]] * len(vectors), dtype=object)
        for size, known in centres.items():
            rows = np.flatnonzero(sizes == size)
            if len(rows):
                apart = _distances(np.stack(vectors.iloc[rows]).astype(np.float64), known)
                covered = np.array([radii.get((size, centre), -np.inf) for centre in range(len(known))])
                near = apart <= np.minimum(covered + reach, away.to_numpy()[rows, None] + 2 * reach)
                near &= np.arange(len(known)) > homes.to_numpy()[rows, None]
                for row, groups in zip(rows, near):
                    out.iat[row] = np.flatnonzero(groups).tolist()
        return out

    return visits


def _tree(rows: pd.DataFrame) -> tuple[Tree, np.ndarray]:
    """One tree over the vectors of any parts; their top nodes stay apart."""
    paths = np.stack(rows["path"])
    tops = np.column_stack([rows["home"], rows["part"], paths[:, 0]])
    paths[:, 0] = np.unique(tops, axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort(paths.T[::-1])
    return Tree(unit(np.stack(rows["vector"]).astype(np.float64))[order], paths[order]), rows["row"].to_numpy()[order]


def _meet(cosine: float):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        """Links of a part with itself and its visitors: their number by vector, and a star per local component."""
        stored = frame["stored"].to_numpy()
        if not stored.any():
            return pd.DataFrame({"row": [], "links": [], "root": []}, dtype=np.int64)
        own, names = _tree(frame[stored])
        # Parts with many visitors stand in several cells and are compared with themselves in the first.
        walks = [(own, own, 0)] if frame["chunk"].iloc[0] == 0 else []
        if not stored.all():
            guests, others = _tree(frame[~stored])
            walks.append((own, guests, len(names)))
            names = np.r_[names, others]
        count = np.zeros(len(names), np.int64)
        root = np.arange(len(names))
        for left, right, shift in walks:
            for i, j in near_pairs(left, right, cosine):
                j = j + shift
                count += np.bincount(i, minlength=len(names)) + np.bincount(j, minlength=len(names))
                seen = np.arange(len(names))
                root = local_components(len(names), np.r_[i, seen], np.r_[j, root])
        linked = count > 0
        return pd.DataFrame({"row": names[linked], "links": count[linked], "root": names[root[linked]]})

    return run


def placed_vectors(usable: DataFrame, cosine: float, group_rows: int) -> DataFrame:
    """Every vector in the part that stores it, and copies of it where it visits.

    ``usable`` holds ``row, vector, size``.  Vectors with the same ``CELL``
    columns meet; a cell holds at most about twice ``group_rows`` of them.
    """
    centres = _choose_centres(usable, min(MAX_CENTRES, max(1, math.ceil(usable.count() / group_rows))))
    homes = staged(usable.withColumn("_near", _nearest(centres)("vector", "size")).select("row", "vector", "size", "_near.*"), "homes")
    groups = homes.groupBy("size", "home").agg(F.max("away").alias("radius"), F.ceil(F.count(F.lit(1)) / group_rows).cast("int").alias("parts"))
    # One row per centre and vector length.
    known = groups.collect()
    parts = groups.select("size", F.col("home").alias("cell_home"), "parts")
    dealt = homes.join(groups.select("size", "home", "parts"), ["size", "home"]).withColumn(
        "part", F.pmod(F.xxhash64("row"), "parts").cast("int")).drop("parts")
    schema = T.StructType([*dealt.schema.fields, T.StructField("path", T.ArrayType(T.IntegerType()))])
    visits = _visits(centres, {(r.size, r.home): r.radius + _SLACK for r in known}, cosine)("vector", "size", "home", "away")
    trees = staged(dealt.groupBy("size", "home", "part").applyInPandas(_rooted, schema)
                        .withColumn("groups", F.concat(F.array("home"), visits)).drop("away"), "trees")
    same_group = F.col("home") == F.col("cell_home")
    copies = (trees.withColumn("cell_home", F.explode("groups")).drop("groups").join(parts, ["size", "cell_home"])
                   .withColumn("cell_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                   # Two parts of one group meet in the later of them.
                   .where(~same_group | (F.col("part") <= F.col("cell_part")))
                   .withColumn("stored", same_group & (F.col("part") == F.col("cell_part"))).drop("parts"))
    chunks = (copies.groupBy("size", "cell_home", "cell_part").agg(F.count_if(~F.col("stored")).alias("guests"))
                    .select("size", "cell_home", "cell_part", F.greatest(F.ceil(F.col("guests") / group_rows), F.lit(1)).alias("chunks")))
    places = F.when(F.col("stored"), F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("row", F.lit(1)), "chunks")))
    return copies.join(chunks, ["size", "cell_home", "cell_part"]).withColumn("chunk", F.explode(places)).drop("chunks")


def vector_links(vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding",
                 group_rows: int = GROUP_ROWS) -> DataFrame:
    """``key, n_links, component_id, kept`` for every row of ``vectors``.

    Null and zero vectors, and those with null or non-finite components, link
    with nothing; nor do vectors of different lengths.  Repeated rows are
    vectors of their own and link with each other; an empty table gives no
    rows; other columns are ignored.
    """
    rows = staged(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("_key"),
                                 F.col(vector).alias("vector")), "vectors")
    number = F.col("vector").cast("array<double>")
    usable = rows.where(F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(number, lambda x: x != 0))
    copies = placed_vectors(usable.select("row", "vector", F.size("vector").alias("size")), cosine, group_rows)
    links = staged(copies.groupBy(*CELL)
                         .applyInPandas(_meet(cosine), "row long, links long, root long"), "near")
    roots = connected_components(links.select(F.col("row").alias("src"), F.col("root").alias("dst")))
    named = (rows.select("row", "_key").join(links.groupBy("row").agg(F.sum("links").alias("n_links")), "row", "left")
                 .join(roots.withColumnRenamed("id", "row"), "row", "left")
                 .withColumn("root", F.coalesce("root", "row")))
    smallest = named.groupBy("root").agg(F.min("_key").alias("component_id"))
    return (named.join(smallest, "root")
                 .select(F.col("_key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         "component_id", F.col("_key").eqNullSafe(F.col("component_id")).alias("kept")))
