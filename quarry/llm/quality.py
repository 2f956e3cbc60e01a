"""Text quality by supervised subword embeddings.

A document is the mean of the vectors of its words, immediate word repetitions and
character n-grams, which are hashed into a fixed number of rows; a softmax layer turns it into a score.
Because that layer is linear, a trained model needs only one number for each row
to score texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled import in_fold, training_texts
from quarry.llm.words import slices, span_hashes, text_bytes, word_hashes
from quarry.sources.tables import read_table

ROWS = 2**17
DIMENSIONS = 8
GRAMS = (4,)
#: Labelled documents that the model learns from at most.
TRAINING_DOCUMENTS = 3_000
THRESHOLD = 0.3


def repetitions(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each word one of two hashes: the word before it is the same, or not."""
    same = np.append(False, words[1:] == words[:-1])[: len(words)]
    same[at[:-1][at[:-1] < len(words)]] = False
    return np.where(same, np.uint64(1 << 63), np.uint64(0))


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all words and character n-grams (of bytes, case kept), and each text's first."""
    _, at = text_bytes(texts)
    span = span_hashes(texts)
    _, words_at, first, end = word_hashes(texts)
    words = span(first, end)
    parts, counts = [words, repetitions(words, words_at)], [np.diff(words_at)] * 2
    for n in GRAMS:
        size = np.maximum(np.diff(at) - n + 1, 0)
        start = np.arange(size.sum()) + np.repeat(at[:-1] - (np.cumsum(size) - size), size)
        parts.append(span(start, start + n))
        counts.append(size)
    owner = np.concatenate([np.repeat(np.arange(len(c)), c) for c in counts])
    rows = (np.concatenate(parts) >> np.uint64(47)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    return rows[order], np.concatenate([[0], np.cumsum(np.sum(counts, axis=0))])


@dataclass
class QualityModel:
    value: np.ndarray  # of each row: its vector times the output layer
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; one without characters gets the bias alone."""
        _, at = text_bytes(texts)
        span = span_hashes(texts)
        _, words_at, first, end = word_hashes(texts)
        sums, counts = np.zeros(len(texts)), np.zeros(len(texts))

        def add(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
            total = np.concatenate([[0.0], np.cumsum(self.value[(hashes >> np.uint64(47)).astype(np.int64)])])
            np.add(sums, total[ends] - total[starts], out=sums)
            np.add(counts, ends - starts, out=counts)

        words = span(first, end)
        add(words, words_at[:-1], words_at[1:])
        add(repetitions(words, words_at), words_at[:-1], words_at[1:])
        for n in GRAMS:
            start = np.arange(max(at[-1] - n + 1, 0))
            last = np.maximum(np.minimum(at[1:] - n + 1, len(start)), 0)
            add(span(start, start + n), np.minimum(at[:-1], last), last)
        return 1 / (1 + np.exp(-np.clip(sums / np.maximum(counts, 1) + self.bias, -30, 30)))


def train_quality(texts: list[str], labels: list[int], epochs: int = 8, rate: float = 0.5, seed: int = 5) -> QualityModel:
    """Stochastic gradient descent over one document at a time. Without texts of
    both labels the model gives every text the share of label 1."""
    y = np.array(labels, float)
    share = (y.sum() + 1) / (len(y) + 2)
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(ROWS), float(np.log(share / (1 - share))))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (ROWS, DIMENSIONS))
    layer, bias = np.zeros((2, DIMENSIONS)), np.zeros(2)
    docs = []
    for text in texts:
        rows, count = np.unique(subwords(pa.array([text], pa.string()))[0], return_counts=True)
        docs.append((rows, (count / max(count.sum(), 1))[:, None]))
    steps = epochs * len(docs)
    for step in range(steps):
        if step % len(docs) == 0:
            order = random.permutation(len(docs))
        at = order[step % len(docs)]
        rows, weight = docs[at]
        hidden = (vectors[rows] * weight).sum(0)
        out = np.exp((z := layer @ hidden + bias) - z.max())
        error = out / out.sum()
        error[int(y[at])] -= 1
        error *= rate * (1 - step / steps)
        back = error @ layer
        layer -= error[:, None] * hidden
        bias -= 0.1 * error
        vectors[rows] -= np.minimum(200 * weight, 1) * back  # rare rows learn as fast as common ones
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def with_quality(docs: DataFrame, model: QualityModel, out: str = "quality_score") -> DataFrame:
    """Add the probability that a text is good (0 to 1). A null text counts as an
    empty one; all other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts], names=["text"])
        parts = [shared.value.scores(piece.column(0)) for piece in slices(batch, "text")]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(out, score(F.col("text").cast("string")))


def fitted_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of ``labels.quality``, learned outside the held-out fifth of the documents."""
    learned = labels.where(F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), 5, 0))
    return train_quality(*training_texts(docs, learned, "quality", TRAINING_DOCUMENTS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its labels were held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fitted_quality(docs, read_table(spark, data_dir, "labels"))
    return with_quality(docs, model, "score").select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
