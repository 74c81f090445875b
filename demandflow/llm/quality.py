"""Text quality by a linear-chain conditional random field over lines.

Every line of a document is labelled good or bad from its own features and
those of the lines around it, while the chain weighs how likely the label is
to change from line to line.  Forward-backward gives each line's probability
of being good; their mean, weighted by line length, is the document's quality,
mapped to a probability by a logistic curve fitted on the training documents.

Only documents are labelled, so the labels of their lines are hidden.  A plain
classifier of lines, fitted to their documents' labels, first tells which lines
look unlike their document; the field then learns from lines that carry the
more likely label, and so how often good and bad text alternate.

The field is fitted on a bounded sample of labelled documents
(``TRAINING_DOCS``); every document is scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from demandflow.llm.common import id_bucket, read_corpus, tidy

TRAINING_DOCS = 4000
STEPS = 200
# Log odds that a document's label lends to each of its lines.
DOCUMENT_SAYS = 1.0
GOOD = 0.7
HOLD_OUT_FOLDS, HELD_OUT = 4, 2
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = b"0123456789"
STOPS = b".,;:'\"-()?"
SPACES = b" \t\r\x0b\x0c"


def line_features(line: bytes) -> tuple[float, ...]:
    """Length, character mix and repetition of one line; zeros for an empty one."""
    words = line.split()
    if not words:
        return (0.0,) * 9
    size, count = len(line), len(words)
    upper, lower, digits, stops, spaces = (
        (size - len(line.translate(None, chars))) / size for chars in (UPPER, LOWER, DIGITS, STOPS, SPACES)
    )
    return (
        min(size, 1000) / 1000, upper, digits, stops, 1 - upper - lower - digits - stops - spaces,
        min(size / count, 40) / 10, len(set(words)) / count, min(count, 50) / 50, 1.0,
    )


@dataclass
class Lines:
    """The lines of several documents end to end, documents with most lines first."""

    features: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Lines:
        split = [(t or "").encode("utf-8", "surrogatepass").split(b"\n") for t in texts]
        order = np.argsort([-len(x) for x in split], kind="stable")
        lines = [line for k in order for line in split[k]]
        return cls.join(np.array([line_features(x) for x in lines]), np.array([len(x) + 1.0 for x in lines]),
                        np.array([len(split[k]) for k in order]), order)

    @classmethod
    def join(cls, own: np.ndarray, sizes: np.ndarray, counts: np.ndarray, order: np.ndarray) -> Lines:
        """Adds to each line's features those of its neighbours within the document."""
        starts = np.cumsum(counts) - counts
        before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
        before[starts] = 0
        after[starts + counts - 1] = 0
        return cls(np.hstack((own, before, after)), sizes, starts, counts, order)


def forward_backward(lines: Lines, evidence: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of good over bad from the lines up to each one, and from those after it.

    All documents advance together, one line at a time.
    """
    forward, backward = evidence.copy(), np.ones_like(evidence)
    active = np.searchsorted(-lines.counts, -np.arange(1, lines.counts.max() + 1), side="right")
    for t in range(1, len(active)):
        at = lines.starts[: active[t]] + t
        odds = forward[at - 1]
        forward[at] *= (moves[0, 1] + odds * moves[1, 1]) / (moves[0, 0] + odds * moves[1, 0])
    for t in range(len(active) - 1, 0, -1):
        at = lines.starts[: active[t]] + t
        odds = evidence[at] * backward[at]
        backward[at - 1] = (moves[1, 0] + odds * moves[1, 1]) / (moves[0, 0] + odds * moves[0, 1])
    return forward, backward


@dataclass
class QualityModel:
    """Fitted weights; the defaults score every text 0.5."""

    weights: np.ndarray
    log_moves: np.ndarray
    slope: float = 0.0
    offset: float = 0.0

    def evidence(self, lines: Lines) -> np.ndarray:
        return np.exp(np.clip(lines.features @ self.weights, -30, 30))

    def good_lines(self, lines: Lines) -> np.ndarray:
        """Each line's probability of being good."""
        forward, backward = forward_backward(lines, self.evidence(lines), np.exp(self.log_moves))
        return forward * backward / (1 + forward * backward)

    def line_odds(self, lines: Lines) -> np.ndarray:
        """Log odds per document of the length-weighted share of good lines."""
        good = self.good_lines(lines)
        share = np.add.reduceat(good * lines.sizes, lines.starts) / np.add.reduceat(lines.sizes, lines.starts)
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not len(texts):
            return np.empty(0)
        lines = Lines.of(texts)
        out = np.empty(len(texts))
        out[lines.order] = 1 / (1 + np.exp(-(self.slope * self.line_odds(lines) + self.offset)))
        return out


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Maximum of a function by its gradient, with Adam's step sizes."""
    x, mean, square = start.astype(float), 0.0, 0.0
    for k in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = x + rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return x


def fit_field(lines: Lines, labels: np.ndarray, steps: int = STEPS, penalty: float = 1e-3) -> QualityModel:
    """Maximum-likelihood field for documents with 0/1 labels, whose lines' own labels are hidden."""
    width, n = lines.features.shape[1], len(lines.sizes)
    given = np.repeat(labels, lines.counts)

    def fit_lines(x: np.ndarray) -> np.ndarray:
        return lines.features.T @ (given - logistic(lines.features @ x)) / n - penalty * x

    looks = lines.features @ _ascend(fit_lines, np.zeros(width), steps, 0.1)
    truth = logistic(looks + DOCUMENT_SAYS * (2 * given - 1))
    later = np.setdiff1d(np.arange(n), lines.starts)
    before, after = (np.stack((1 - t, t)) for t in (truth[later - 1], truth[later]))
    seen = before @ after.T

    def gradient(x: np.ndarray) -> np.ndarray:
        model = QualityModel(x[:width], x[width:].reshape(2, 2))
        moves, evidence = np.exp(model.log_moves), model.evidence(lines)
        forward, backward = forward_backward(lines, evidence, moves)
        odds = forward * backward
        left, right = forward[later - 1], evidence[later] * backward[later]
        pairs = np.stack((np.full(len(later), moves[0, 0]), moves[0, 1] * right, moves[1, 0] * left,
                          moves[1, 1] * left * right))
        expected = (pairs / pairs.sum(0)).sum(1).reshape(2, 2)
        return np.concatenate((lines.features.T @ (truth - odds / (1 + odds)), (seen - expected).ravel())) / n - penalty * x

    x = _ascend(gradient, np.zeros(width + 4), steps, 0.1)
    model = QualityModel(x[:width], x[width:].reshape(2, 2))
    odds = model.line_odds(lines)

    def fit_curve(x: np.ndarray) -> np.ndarray:
        miss = labels - 1 / (1 + np.exp(-(x[0] * odds + x[1])))
        return np.array([np.mean(miss * odds), np.mean(miss)]) - penalty * x

    model.slope, model.offset = _ascend(fit_curve, np.array([1.0, 0.0]), steps, 0.05)
    return model


def _measure(texts: pd.Series) -> pd.DataFrame:
    """Line count and the lines' features and sizes of each text, as arrays of 32-bit floats."""
    rows = []
    for text in texts:
        split = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
        rows.append((len(split), np.array([line_features(x) for x in split], np.float32).tobytes(),
                     np.array([len(x) + 1 for x in split], np.float32).tobytes()))
    return pd.DataFrame(rows, columns=["lines", "own", "sizes"])


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on at most ``max_docs`` labelled documents, picked by a hash of their id.

    Only line measurements reach the driver, no text.  Without labels of both
    kinds the model scores every text alike: 0.5, or towards the only label.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    picked = marked.orderBy(F.xxhash64("id"), "id", "label").limit(max_docs)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    measured = pandas_udf(_measure, "lines int, own binary, sizes binary")
    rows = texts.join(F.broadcast(picked), "id").select("id", "label", measured("text").alias("m")).select("id", "label", "m.*")
    sample = rows.toPandas().sort_values(["lines", "id", "own"], ascending=[False, True, True], ignore_index=True)
    width = len(line_features(b""))
    if sample.empty:
        return QualityModel(np.zeros(3 * width), np.zeros((2, 2)))
    lines = Lines.join(
        np.frombuffer(b"".join(sample["own"]), np.float32).reshape(-1, width).astype(float),
        np.frombuffer(b"".join(sample["sizes"]), np.float32).astype(float),
        sample["lines"].to_numpy(), np.arange(len(sample)),
    )
    return fit_field(lines, sample["label"].to_numpy(float))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good; null and empty texts count as one empty line."""

    @pandas_udf("double")
    @tidy
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(list(batch)))

    return scored(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labelled ones."""
    docs, labels = read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels")
    model = fit_quality(docs, labels.where(id_bucket("doc_id", HOLD_OUT_FOLDS) != HELD_OUT))
    held_out = F.coalesce(id_bucket("doc_id", HOLD_OUT_FOLDS) == HELD_OUT, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
