"""Toxicity scores from weak supervision.

Terms that toxic texts use far more often than others become voters: each one
votes "toxic" on the texts where it stands.  A generative label model learns
how often every voter fires on toxic and on clean texts and how voters repeat
each other, treats the given label as one more fallible voter, and turns all
votes into a posterior.  A linear classifier fitted to the posteriors scores
whole texts by the density of the terms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.words import WordVectors, text_blocks
from sparkfold.sources.staging import staged

SAMPLE_ROWS = 10000
SAMPLE_SEED = 11
MAX_VOTERS = 500
MIN_TEXTS = 4
# A term counts by its occurrences in a hundred words; short texts are read as
# if they had this many clean words more.
PADDING = 20
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_STEMS = (5, 7)


def terms_of(word: str) -> list[str]:
    """A word without its punctuation, and the stems it starts with."""
    letters = word if word.isalpha() else _NOT_LETTERS.sub("", word)
    return [letters, *(letters[:size] + "*" for size in _STEMS if len(letters) > size)] if letters else []


@dataclass
class ToxicityModel:
    """Weights of the terms and the intercept of the linear classifier."""

    weights: dict[str, float]
    bias: float

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        weight = self.weights.get
        scores = (sum(map(weight, terms_of(word), repeat(0.0))) for word in words)
        return np.fromiter(scores, float, len(words)).reshape(-1, 1)

    def score(self, texts: Iterable[str | None], known: WordVectors) -> list[float]:
        """Probability that each whole text is toxic."""
        out = []
        for block in text_blocks(texts):
            split = [text.lower().split() for text in block]
            known.learn(word for words in split for word in words)
            for words in split:
                odds = self.bias + 100 * known.total(words)[0] / (len(words) + PADDING)
                out.append(float(1 / (1 + np.exp(-np.clip(odds, -30, 30)))))
        return out


def label_posterior(votes: np.ndarray, given: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability of class 1 per row from one-sided votes and fallible labels.

    Expectation maximisation over each voter's firing rate in both classes.
    Voters that fire together beyond what the class explains share one say.
    """
    all_votes = np.column_stack([votes, given]).astype(float)
    posterior = np.where(given == 1, 0.95, 0.05)
    say = np.ones(all_votes.shape[1])
    for step in range(rounds):
        rates = [((weight @ all_votes) + 0.5) / (weight.sum() + 1.0) for weight in (1 - posterior, posterior)]
        fired = np.log(rates[1] / rates[0])
        silent = np.log((1 - rates[1]) / (1 - rates[0]))
        odds = np.log(posterior.mean() / (1 - posterior.mean())) + all_votes @ (say * (fired - silent)) + say @ silent
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if step == rounds // 2:
            rest = all_votes - (np.outer(posterior, rates[1]) + np.outer(1 - posterior, rates[0]))
            spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
            together = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
            say = 1 / np.where(together > 0.2, together, 0).sum(axis=0).clip(1)
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 0.15, steps: int = 1500) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Adam on the whole sample."""
    data = np.column_stack([features, np.ones(len(features))])
    weights, mean, square = (np.zeros(data.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(data @ weights, -30, 30))) - target
        slope = (data.T @ error + penalty * np.r_[weights[:-1], 0]) / len(data)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        weights -= 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(frame["text"], frame["label"]):
            counts[label].update({term for word in set(text.lower().split()) for term in terms_of(word)})
        for label, found in counts.items():
            yield pd.DataFrame({"term": list(found), "label": label, "texts": list(found.values())}, dtype=object)


def _densities(terms: list[str]):
    index = {term: number for number, term in enumerate(terms)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for text, label in zip(frame["text"], frame["label"]):
                words = text.lower().split()
                found = Counter(index[t] for word in words for t in terms_of(word) if t in index)
                rows.append((label, list(found), [100 * n / (len(words) + PADDING) for n in found.values()]))
            yield pd.DataFrame(rows, columns=["label", "terms", "density"])

    return run


def train_toxicity_model(labelled: DataFrame, text: str = "text", label: str = "toxic",
                         sample_rows: int = SAMPLE_ROWS, max_voters: int = MAX_VOTERS) -> ToxicityModel:
    """Fit on about ``sample_rows`` of the labelled texts, chosen by a hash of everything but the label.

    Rows with a null text or label are not used; without any the model scores
    every text 0.5.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    total = usable.count()
    if not total:
        return ToxicityModel({}, 0.0)
    share = min(1.0, sample_rows / total)

    def drawn(by: Column) -> DataFrame:
        """The sample, written once: it is small and read three times; all the texts are not."""
        return staged(usable.where(by < share).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")), "toxicity-sample")

    # The hash doesn't use the label, so texts are sampled before they are joined with theirs.
    others = [F.col(f"`{name}`") for name in labelled.columns if name != label]
    sample = drawn(F.pmod(F.xxhash64(*others), F.lit(1 << 20)) / (1 << 20))
    if not 0.5 < sample.count() / (share * total) < 2:
        # Many rows are equal in everything and share a hash.
        sample = drawn(F.rand(SAMPLE_SEED))
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return ToxicityModel({}, 0.0)
    counts = (sample.mapInPandas(_term_counts, "term string, label int, texts long")
                    .groupBy("term").agg(F.sum(F.when(F.col("label") == 1, F.col("texts")).otherwise(0)).alias("toxic"),
                                         F.sum(F.when(F.col("label") == 0, F.col("texts")).otherwise(0)).alias("clean")))
    lift = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1))
    best = (counts.withColumn("lift", lift).where((F.col("toxic") >= MIN_TEXTS) & (F.col("lift") > 1.5))
                  .orderBy(F.desc(F.col("toxic") * F.col("lift")), "term").limit(max_voters))
    terms = [r.term for r in best.select("term").collect()]
    found = sample.mapInPandas(_densities(terms), "label int, terms array<int>, density array<double>").toPandas()
    features = np.zeros((len(found), len(terms)))
    for row, (numbers, density) in enumerate(zip(found["terms"], found["density"])):
        features[row, np.asarray(numbers, int)] = density
    posterior = label_posterior(features > 0, found["label"].to_numpy())
    weights, bias = fit_linear(features, posterior)
    return ToxicityModel(dict(zip(terms, weights.tolist())), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add each whole text's toxicity, 0 to 1; null and empty texts have no
    terms and get the score of a text without any.  Repeated rows score alike."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordVectors(shared.value.word_scores, 1)
        for batch in texts:
            yield pd.Series(shared.value.score(batch, known), dtype=float)

    return docs.withColumn(name, score(text))
