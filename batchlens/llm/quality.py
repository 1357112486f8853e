"""Text quality: counts for fixed rules, and a calibrated classifier for what the rules let pass."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.text_batches import map_texts

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WINDOW_WORDS = 8
FEATURE_BITS = 16  # for each kind of feature
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found twice or more."""
    windows = len(words) - WINDOW_WORDS + 1
    if windows < 2:
        return 0
    # Python's own hash is enough: codes are only compared within one text.
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(windows, np.uint64)
    for i in range(WINDOW_WORDS):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + windows]
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[twice] += 1
    edges[twice + WINDOW_WORDS] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words of a text.

    Words are runs without ASCII white space. A repeated line has a word and equals an
    earlier line.
    """
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - (len(raw) - len(raw.translate(None, WHITE_SPACE))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def hashed_features(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text's words and of its three-byte sequences; case and signs count."""
    words = [xxhash.xxh32_intdigest(w) for w in raw.split()]
    grams = np.frombuffer(raw, np.uint8).astype(np.uint32)
    mixed = (grams[:-2] << 16 | grams[1:-1] << 8 | grams[2:]) * np.uint32(2654435761) if len(grams) > 2 else grams[:0]
    return (
        np.array(words, np.uint32) >> np.uint32(32 - FEATURE_BITS),
        (mixed >> np.uint32(32 - FEATURE_BITS)) + np.uint32(1 << FEATURE_BITS),
    )


@dataclass(frozen=True)
class QualityModel:
    """Weights of a text's mean features, and the slope and intercept that calibrate their sum."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, text: str) -> float:
        """The probability that a text is good."""
        total = sum(float(self.weights[f].mean()) for f in hashed_features(text.encode()) if len(f))
        return float(1 / (1 + np.exp(-np.clip(self.slope * total + self.intercept, -50, 50))))


def _sparse_rows(docs: DataFrame) -> DataFrame:
    """Features of each text with their share, as packed arrays: at most 2^17 a row."""

    def setup() -> Callable[[list[str]], list[pa.Array]]:
        def pack(texts: list[str]) -> list[pa.Array]:
            features, shares = [], []
            for text in texts:
                parts = [np.unique(f, return_counts=True) for f in hashed_features(text.encode())]
                features.append(np.concatenate([f for f, _ in parts]).astype(np.int32).tobytes())
                shares.append(np.concatenate([n / max(1, n.sum()) for _, n in parts]).astype(np.float32).tobytes())
            return [pa.array(features, pa.binary()), pa.array(shares, pa.binary())]

        return pack

    return map_texts(docs, "text", ["label"], setup, "features binary, shares binary")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    rows_per_class: int = 1000,
    steps: int = 200,
) -> QualityModel | None:
    """Fit a logistic regression on labelled documents and calibrate its probabilities.

    Of each class (1 good, 0 poor) about ``rows_per_class`` rows are drawn by a hash of the
    id, which bounds the fit at any corpus size; every fourth drawn row is left out of the
    fit and calibrates it, with classes weighted alike. Returns None if a class has no row.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("label") == 1, rows_per_class / sizes[1]).otherwise(rows_per_class / sizes[0])
    drawn = F.broadcast(known.where(draw < share).dropDuplicates(["id"]))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(drawn, "id")
    rows = _sparse_rows(texts).toArrow().sort_by([("label", "ascending"), ("features", "ascending")])
    truth = rows["label"].to_numpy().astype(float)
    if len(set(truth.tolist())) < 2:
        return None
    features = [np.frombuffer(x, np.int32) for x in rows["features"].to_pylist()]
    shares = [np.frombuffer(x, np.float32) for x in rows["shares"].to_pylist()]
    owner = np.repeat(np.arange(len(truth)), [len(f) for f in features])
    feature, value = np.concatenate(features), np.concatenate(shares)
    fitted = np.arange(len(truth)) % 4 != 0
    balance = np.where(truth == 1, 0.5 / max(1, truth.sum()), 0.5 / max(1, (1 - truth).sum()))

    weights, scale, bias = np.zeros(2 << FEATURE_BITS), np.full(2 << FEATURE_BITS, 1e-8), 0.0
    for _ in range(steps):
        total = np.bincount(owner, weights[feature] * value, len(truth)) + bias
        error = (1 / (1 + np.exp(-total)) - truth) * balance * fitted
        slope = np.bincount(feature, error[owner] * value, len(weights))
        scale += slope**2
        weights -= slope / np.sqrt(scale)  # each feature has its own pace, rare ones a faster one
        bias -= error.sum()

    total = np.bincount(owner, weights[feature] * value, len(truth))
    aside = ~fitted if len(set(truth[~fitted].tolist())) == 2 else np.ones(len(truth), bool)
    return QualityModel(weights.astype(np.float32), *_calibrate(total[aside], truth[aside], balance[aside]))


def _calibrate(total: np.ndarray, truth: np.ndarray, balance: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve through held-out sums, by Newton's method."""
    centre, width = total.mean(), total.std() or 1.0
    x = np.column_stack([(total - centre) / width, np.ones(len(total))])
    balance = balance / balance.sum()
    line = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ line))
        # The small penalty keeps the curve finite when the classes separate perfectly.
        slope = x.T @ ((p - truth) * balance) + 1e-3 * line
        curve = (x.T * (p * (1 - p) * balance)) @ x + 1e-3 * np.eye(2)
        line -= np.linalg.solve(curve, slope)
    return float(line[0] / width), float(line[1] - line[0] * centre / width)


def judge_quality(
    docs: DataFrame,
    model: QualityModel | None,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 20,
    max_repeated_percent: int = 30,
    min_probability: float = 0.5,
) -> DataFrame:
    """Counts, probability and verdict of every row of ``docs``.

    ``base_failed`` marks texts with fewer than ``min_words`` words or more than
    ``max_repeated_percent`` percent repeated words; ``kept`` ones pass that and have at
    least ``min_probability`` of being good. A NULL text counts as empty and fails. Without
    a model (no labelled rows) the rules alone decide.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup() -> Callable[[list[str]], list[pa.Array]]:
        model = shared.value

        def judge(texts: list[str]) -> list[pa.Array]:
            columns = [*zip(*map(text_counts, texts))] if texts else [()] * 5
            good = [model.probability(t) if model else 1.0 for t in texts]
            return [*(pa.array(c, pa.int64()) for c in columns), pa.array(good, pa.float64())]

        return judge

    counted = map_texts(docs, text_column, [id_column], setup, f"{COUNTS}, probability double")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= min_probability)
    )
