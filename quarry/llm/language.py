"""Language of each word in mixed text by a linear-chain conditional random field.

A word's features are its first and last letters, its inner n-grams and the word
itself; learned transitions tie neighbours together. Forward-backward gives each
word a probability for each language, and a document takes the language with the
highest mean. Chains of a fixed length are computed side by side with numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled import in_fold, training_texts
from quarry.llm.words import slices, span_hashes, word_hashes
from quarry.sources.tables import read_table

ROWS = 2**16
#: Words in a chain; a longer text has several.
CHAIN = 32
#: Labelled documents that the model learns from at most, and steps of training.
TRAINING_DOCUMENTS = 2_000
UNKNOWN = "und"


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of every word (first 2 and 3 bytes, last 2 and 3, an inner n-gram,
    the word), and the place of each text's first word."""
    words, at, first, end = word_hashes(texts, punctuation=False)
    span = lambda a, b, seed: (mixed_span(np.maximum(a, first), np.minimum(b, end)) + np.uint64(seed << 48)) >> np.uint64(48)
    mixed_span = span_hashes(texts)
    middle = (first + end) // 2
    rows = [span(first, first + 2, 1), span(first, first + 3, 2), span(end - 2, end, 3), span(end - 3, end, 4),
            span(middle - 2, middle + 2, 5), words >> np.uint64(48)]
    return np.stack(rows, 1).astype(np.int64) % ROWS, at


def _chains(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of every chain, text by text."""
    count = -(-np.diff(at) // CHAIN)
    first = np.repeat(at[:-1], count) + CHAIN * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    return first, np.minimum(np.repeat(at[1:], count) - first, CHAIN)


@dataclass
class LanguageModel:
    languages: list[str]
    emission: np.ndarray  # feature rows x languages
    transition: np.ndarray  # languages x languages, logarithms

    def marginals(self, rows: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities by chain, place and language, and of neighbours summed over
        all chains. Places beyond a chain's end are zero."""
        place = first[:, None] + np.arange(CHAIN)
        inside = np.arange(CHAIN) < size[:, None]
        score = self.emission[rows[np.where(inside, place, 0)]].sum(2)
        local = np.exp(score - score.max(2, keepdims=True)) * inside[:, :, None]
        move = np.exp(self.transition)
        ahead = np.zeros_like(local)
        behind = np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for n in range(1, CHAIN):
            now = (ahead[:, n - 1] @ move) * local[:, n]
            ahead[:, n] = now / np.maximum(now.sum(1, keepdims=True), 1e-30)
        for n in range(CHAIN - 2, -1, -1):
            now = (behind[:, n + 1] * local[:, n + 1]) @ move.T
            now /= np.maximum(now.sum(1, keepdims=True), 1e-30)
            behind[:, n] = np.where(inside[:, n + 1, None], now, 1)
        both = ahead * behind
        both /= np.maximum(both.sum(2, keepdims=True), 1e-30)
        pair = np.einsum("cni,cnj->cnij", ahead[:, :-1], behind[:, 1:] * local[:, 1:]) * move
        pair /= np.maximum(pair.sum((2, 3), keepdims=True), 1e-30)
        return both, pair.sum((0, 1))

    def word_languages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For every word its probability for each language, and each text's first word."""
        rows, at = _features(texts)
        if not len(rows):
            return np.zeros((0, len(self.languages))), at
        first, size = _chains(at)
        both, _ = self.marginals(rows, first, size)
        return both[np.arange(CHAIN) < size[:, None]], at

    def predictions(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` and 0 for null or without a letter."""
        words, at = self.word_languages(texts)
        total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(words, 0)])
        mean = (total[at[1:]] - total[at[:-1]]) / np.maximum(np.diff(at), 1)[:, None]
        best = mean.argmax(1)
        known = np.array([t.is_valid and any(map(str.isalpha, t.as_py())) for t in texts], bool)
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                np.where(known, np.clip(mean.max(1), 0, 1), 0.0))


def train_language(texts: list[str], labels: list[str], epochs: int = 2, rate: float = 0.3, seed: int = 3) -> LanguageModel:
    """Stochastic gradient ascent on the likelihood of the texts' languages, each
    language weighing the same. All words of a text carry its label."""
    languages = sorted(set(labels)) or [UNKNOWN]
    model = LanguageModel(languages, np.zeros((ROWS, len(languages))), np.zeros((len(languages),) * 2))
    if not texts:
        return model
    rows, at = _features(pa.array(texts, pa.large_string()))
    first, size = _chains(at)
    label = np.repeat([languages.index(x) for x in labels], -(-np.diff(at) // CHAIN))
    weight = 1 / np.bincount(label, minlength=len(languages)).clip(1)
    weight *= len(label) / max(weight[label].sum(), 1e-9)
    random = np.random.default_rng(seed)
    order = np.concatenate([random.permutation(len(first)) for _ in range(epochs)])
    for batch in np.array_split(order, max(len(order) // 64, 1)):
        both, pair = model.marginals(rows, first[batch], size[batch])
        inside = np.arange(CHAIN) < size[batch][:, None]
        error = -both
        error[np.arange(len(batch)), :, label[batch]] += 1
        error *= weight[label[batch]][:, None, None]
        at_word = (first[batch][:, None] + np.arange(CHAIN))[inside]
        np.add.at(model.emission, rows[at_word], rate * error[inside][:, None, :] / 4)
        seen = np.diag(np.bincount(label[batch], np.maximum(size[batch] - 1, 0), len(languages)))
        model.transition = np.clip(model.transition + rate * (seen - pair) / max(seen.sum(), 1), -4, 4)
    return model


def with_language(docs: DataFrame, model: LanguageModel, out: str = "language") -> DataFrame:
    """Add a struct of ``lang`` and ``score`` (0 to 1) for whole texts; all other
    columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        lang, score = [], [np.zeros(0)]
        for piece in slices(pa.record_batch([texts], names=["text"]), "text"):
            found = shared.value.predictions(piece.column(0))
            lang += found[0]
            score.append(found[1])
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(np.concatenate(score))], ["lang", "score"])

    return docs.withColumn(out, predict(F.col("text").cast("string")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    known = docs.select("doc_id", "lang").where(F.col("doc_id").isNotNull() & ~held_out)
    model = train_language(*training_texts(docs, known, "lang", TRAINING_DOCUMENTS))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
