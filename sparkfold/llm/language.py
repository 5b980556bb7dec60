"""Language identification by segmentation-marginalised unigrams.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by
a forward pass; a text's is the product over its words.  The piece
probabilities are fitted by expectation maximisation on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.words import WordVectors, text_blocks

UNKNOWN = "und"
SAMPLE_ROWS = 1600
SAMPLE_SEED = 11
# The piece probabilities are fitted on words of up to this many letters.
FIT_LETTERS = 64
_START = "▁"
# Forward values are brought back to 1 after this many characters, before they get too small.
_RESCALE = 16
# Characters of words that are scored side by side.
_LATTICE = 1 << 17


@lru_cache(maxsize=2)
def load_pieces(path: str) -> dict[str, int]:
    """Lower-case pieces of a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    kept = dict.fromkeys(p for p in pieces if p == p.lower() and not p.startswith("<"))
    return {piece: number for number, piece in enumerate(kept)}


@lru_cache(maxsize=2)
def longest_piece(path: str) -> int:
    return max(map(len, load_pieces(path)))


def _by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Numbers and marked letters of the words of each length; words without letters are left out."""
    groups: dict[int, tuple[list[int], list[str]]] = {}
    for number, word in enumerate(words):
        letters = word if word.isalpha() else "".join(filter(str.isalpha, word))
        if letters:
            numbers, marked = groups.setdefault(len(letters), ([], []))
            numbers.append(number)
            marked.append(_START + letters)
    for numbers, marked in groups.values():
        yield np.array(numbers), marked


def _lattice(words: list[str], vocabulary: str) -> np.ndarray:
    """Piece numbers by end, length and word; one past the last piece for single
    characters outside the vocabulary and two past it for other strings."""
    pieces = load_pieces(vocabulary)
    size, length, longest = len(pieces), len(words[0]), longest_piece(vocabulary)
    out = np.full((length, longest, len(words)), size + 1, np.int32)
    find = pieces.get
    for end in range(1, length + 1):
        for span in range(1, min(end, longest) + 1):
            missing = size if span == 1 else size + 1
            out[end - 1, span - 1] = [find(word[end - span:end], missing) for word in words]
    return out


def _step(alpha: np.ndarray, end: int, lattice: np.ndarray, table: np.ndarray) -> None:
    """Sum over the pieces that end here, by word and language."""
    for span in range(1, min(end, lattice.shape[1]) + 1):
        places = lattice[end - 1, span - 1]
        # Most longer strings are no piece of any word.
        if span == 1 or places.min() < len(table) - 1:
            alpha[end] += alpha[end - span] * table[places]


def _forward(lattice: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations up to each end, by word and language."""
    alpha = np.zeros((len(lattice) + 1, lattice.shape[2], table.shape[1]))
    alpha[0] = 1
    for end in range(1, len(alpha)):
        _step(alpha, end, lattice, table)
    return alpha


def _log_probability(lattice: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Log of the summed probability of all segmentations of words of any length."""
    alpha = np.zeros((len(lattice) + 1, lattice.shape[2], table.shape[1]))
    alpha[0] = 1
    scale = np.zeros(alpha.shape[1:])
    for end in range(1, len(alpha)):
        _step(alpha, end, lattice, table)
        if end % _RESCALE == 0:
            now = alpha[end].copy()
            scale += np.log(now)
            alpha[max(0, end - lattice.shape[1]):end + 1] /= now
    return np.log(alpha[-1]) + scale


@dataclass
class LanguageModel:
    """Learned languages with their piece probabilities and log priors."""

    languages: list[str]
    table: np.ndarray
    prior: np.ndarray
    vocabulary: str

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        """Log probability of each word by language, and 1 if it has letters."""
        out = np.zeros((len(words), len(self.languages) + 1))
        for numbers, marked in _by_length(words):
            # A block's share of the lattice stays small for long words, too.
            for start in range(0, len(marked), part := max(1, _LATTICE // len(marked[0]))):
                held = slice(start, start + part)
                out[numbers[held], :-1] = _log_probability(_lattice(marked[held], self.vocabulary), self.table)
            out[numbers, -1] = 1
        return out

    def predict(self, texts: Iterable[str | None], known: WordVectors | None = None) -> list[tuple[str, float]]:
        """The likeliest language of each whole text and its posterior probability."""
        known = known or WordVectors(self.word_scores, len(self.languages) + 1)
        out = []
        for block in text_blocks(texts):
            split = [text.lower().split() for text in block]
            known.learn(word for words in split for word in words)
            for words in split:
                total = known.total(words)
                if not total[-1]:
                    out.append((UNKNOWN, 0.0))
                    continue
                odds = total[:-1] + self.prior
                best = int(odds.argmax())
                out.append((self.languages[best], float(1 / np.exp(odds - odds[best]).sum())))
        return out


def fit_pieces(counts: dict[str, np.ndarray], languages: list[str], prior: np.ndarray, vocabulary: str,
               rounds: int = 3) -> LanguageModel:
    """Piece probabilities from word counts by language, by expectation maximisation."""
    size = len(load_pieces(vocabulary))
    words, weights = list(counts), np.array(list(counts.values()), float)
    groups = [(weights[numbers], _lattice(marked, vocabulary)) for numbers, marked in _by_length(words)
              if len(marked[0]) <= FIT_LETTERS + 1]
    table = np.full((size + 2, len(languages)), 1.0 / (size + 1))
    for _ in range(rounds):
        table[-1] = 0
        found = np.full(table.shape, 0.01)
        for weight, lattice in groups:
            alpha = _forward(lattice, table)
            beta = np.zeros_like(alpha)
            beta[-1] = weight / alpha[-1]
            for end in range(len(lattice), 0, -1):
                for span in range(1, min(end, lattice.shape[1]) + 1):
                    place = lattice[end - 1, span - 1]
                    passed = beta[end] * table[place]
                    for language in range(len(languages)):
                        found[:, language] += np.bincount(
                            place, alpha[end - span][:, language] * passed[:, language], len(found))
                    beta[end - span] += passed
        found[-1] = 0
        table = found / found.sum(axis=0)
    table[-1] = 0
    return LanguageModel(languages, table, prior, vocabulary)


def train_language_model(labelled: DataFrame, vocabulary: str, text: str = "text", lang: str = "lang",
                         sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on about ``sample_rows`` of the labelled texts, drawn at random by row.

    Rows with a null text or language are not used.  Only word counts of the
    sample reach the driver.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 0)), np.zeros(0), vocabulary)
    languages = sorted(sizes)
    # The same number of texts from each language, so rare ones are learned too.
    share = F.element_at(F.create_map(*[F.lit(x) for name in languages for x in (
        name, min(1.0, sample_rows / len(languages) / sizes[name]))]), F.col("lang"))
    sample = rows.where(F.rand(SAMPLE_SEED) < share)
    words = (sample.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
                   .groupBy("word").pivot("lang", languages).count().na.fill(0).toPandas())
    counts = dict(zip(words["word"], words[languages].to_numpy()))
    total = np.array([sizes[name] for name in languages], float)
    return fit_pieces(counts, languages, np.log(total / total.sum()), vocabulary)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the predicted language and its probability (0 to 1) to every row.

    Texts that are null or have no letter get ``und`` and 0, as all do when the
    model has learned no language.  Repeated rows are judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        learned = shared.value
        known = WordVectors(learned.word_scores, len(learned.languages) + 1)
        for batch in texts:
            found = learned.predict(batch, known) if learned.languages else [(UNKNOWN, 0.0)] * len(batch)
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return (docs.withColumn("_lang", predict(text))
                .withColumns({names[0]: F.col("_lang.lang_pred"), names[1]: F.col("_lang.score")}).drop("_lang"))
