"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.text_batches import map_texts, release_memory, slices

UNDETERMINED = "und"
NOT_LETTERS = regex.compile(r"\P{L}+")
FEATURE_BITS = 16
NGRAM_SIZES = (2, 3)
# Odd multipliers that spread neighbouring code points over the hash range.
MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


def ngram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts in one array, and how many each text has.

    Letters are lower-cased and everything between them counts as one space, so markup,
    digits and punctuation say nothing about the language. A text without letters has none.
    """
    plain = [NOT_LETTERS.sub(" ", t.lower()).strip() for t in texts]
    longest = max(NGRAM_SIZES)
    padded = [f" {p}{' ' * (longest - 1)}" if p else "" for p in plain]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(p) for p in padded], np.int64)
    if not len(points):
        return np.empty(0, np.uint32), lengths
    codes = []
    for size in NGRAM_SIZES:
        mixed = np.full(len(points), size, np.uint32)
        for i in range(size):
            mixed[: len(points) - i] += points[i:] * MULTIPLIERS[i]
        mixed ^= mixed >> 15
        codes.append((mixed * MULTIPLIERS[0]) >> np.uint32(32 - FEATURE_BITS))
    # The last positions of a text reach into the next one: leave them out.
    ends = np.cumsum(lengths)[lengths > 0]
    inside = np.ones(len(points), bool)
    for back in range(1, longest):
        inside[ends - back] = False
    return np.column_stack(codes)[inside].ravel(), np.maximum(lengths - longest + 1, 0) * len(NGRAM_SIZES)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and log probabilities with one row per n-gram feature and one column per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its posterior probability."""
        features, counts = ngram_features(texts)
        held = np.flatnonzero(counts)
        labels, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not len(held) or not self.languages:
            return labels, scores
        starts = np.concatenate([[0], np.cumsum(counts[held])[:-1]])
        total = np.column_stack([np.add.reduceat(column[features], starts) for column in self.log_likelihoods.T])
        total += self.log_priors
        total -= total.max(axis=1, keepdims=True)
        posterior = np.exp(total)
        best = posterior.argmax(axis=1)
        scores[held] = posterior.max(axis=1) / posterior.sum(axis=1)
        for at, language in zip(held.tolist(), best.tolist()):
            labels[at] = self.languages[language]
        return labels, scores


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    rows_per_language: int = 4000,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit the model on the rows of ``docs`` with a label and a text.

    Languages with more than about ``rows_per_language`` rows are sampled to that number by
    a hash of the text, which bounds the fit at any corpus size; priors come from all rows.
    N-grams are counted in the tasks and added up by Spark; the driver gets one count per
    language and feature. Without any labelled row every text is ``und``.
    """
    labelled = docs.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(label_column).alias("label"), F.col(text_column).alias("text")
    )
    rows = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(rows))
    if not languages:
        return LanguageModel((), np.empty(0), np.empty((0, 0)))
    share = F.create_map(*(F.lit(x) for k, n in rows.items() for x in (k, min(1.0, rows_per_language / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < share[F.col("label")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << FEATURE_BITS), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                labels = np.array([languages.index(x) for x in part.column(0).to_pylist()])
                features, sizes = ngram_features(part.column(1).to_pylist())
                owner = np.repeat(labels, sizes)
                for k in np.unique(labels):
                    counts[k] += np.bincount(features[owner == k], minlength=1 << FEATURE_BITS)
        language, feature = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language), pa.array(feature), pa.array(counts[language, feature])], names=["k", "f", "n"]
        )
        release_memory()

    summed = sample.mapInArrow(count, "k long, f long, n long").groupBy("k", "f").agg(F.sum("n").alias("n"))
    table = summed.toArrow()
    counts = np.full((1 << FEATURE_BITS, len(languages)), smoothing)
    counts[table["f"].to_numpy(), table["k"].to_numpy()] += table["n"].to_numpy()
    priors = np.array([rows[k] for k in languages], float)
    return LanguageModel(
        languages, np.log(priors / priors.sum()), np.log(counts / counts.sum(axis=0)).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: list[str], text_column: str = "text"
) -> DataFrame:
    """The ``keep`` columns of every row, ``lang_pred`` and ``score`` (0 to 1).

    A NULL text or one without a letter is ``und`` with score 0. The model is broadcast;
    its size depends on the number of languages only (256 kB each).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup() -> Callable[[list[str]], list[pa.Array]]:
        model = shared.value

        def predict(texts: list[str]) -> list[pa.Array]:
            labels, scores = model.predict(texts)
            return [pa.array(labels, pa.string()), pa.array(scores, pa.float64())]

        return predict

    return map_texts(docs, text_column, keep, setup, "lang_pred string, score double")


def in_training_part(id_column: Column, parts: int = 3, held_out: int = 1) -> Column:
    """Whether a document may be learned from: a checksum of its id, modulo ``parts``, is not ``held_out``."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % parts != held_out
