"""Toxicity by a weighted lexicon, found with an Aho-Corasick automaton.

Texts are folded first: letters of other scripts that look Latin and digits that
stand for letters become those letters, and punctuation becomes blanks. The
weights of the matches, less those inside exception phrases, are divided by the
number of words, and a logistic curve turns that rate into a score.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled import in_fold, training_texts
from quarry.sources.tables import read_table

#: Labelled documents that the lexicon is learned from at most.
TRAINING_DOCUMENTS = 12_000
#: Entries of the learned lexicon at most, the strongest first.
LEXICON_ENTRIES = 5_000
THRESHOLD = 0.7

#: Letters and signs on the left are read as the letter on the right.
LOOKALIKES = {
    "аɑα@4": "a", "вβ8": "b", "сϲ": "c", "ԁ": "d", "еє3€": "e", "ɡ": "g", "һ": "h", "іιı1!|": "i", "ј": "j",
    "кκ": "k", "ӏ": "l", "м": "m", "п": "n", "оοσ0": "o", "рρ": "p", "ԛ": "q", "г": "r", "ѕ5$": "s", "тτ7": "t",
    "υ": "u", "ν": "v", "ԝω": "w", "хχ": "x", "уγ": "y",
}


class _Folding(dict):
    """A table for str.translate that is filled as characters occur."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        out = next((to for group, to in LOOKALIKES.items() if char.lower() in group), None)
        if out is None:
            plain = unicodedata.normalize("NFKC", char).lower()
            out = plain if plain.isalnum() or unicodedata.combining(char) else " "
        self[code] = out
        return out


_FOLDING = _Folding()


def folded(text: str) -> str:
    """The text as lower-case words between single blanks, one at either end."""
    return f" {' '.join(text.translate(_FOLDING).split())} "


@dataclass
class ToxicLexicon:
    """Weights of words and phrases; exceptions are phrases whose entries don't count."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    slope: float = 400.0
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry} ", weight)
        for phrase in self.exceptions:
            words = phrase.split()
            inside = sum(self.weights.get(" ".join(words[i:j]), 0.0) for i in range(len(words)) for j in range(i + 1, len(words) + 1))
            found.add_word(f" {phrase} ", -inside)
        found.make_automaton()
        return found if len(found) else None

    def score(self, rate: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * rate + self.offset, -30, 30))))


def weight_rate(text: str, automaton: ahocorasick.Automaton | None) -> float:
    """Weight of all matches for each word of the text."""
    text = folded(text)
    return sum(w for _, w in automaton.iter(text)) / max(text.count(" ") - 1, 1) if automaton else 0.0


def learned_lexicon(texts: list[str], labels: list[int], entries: int = LEXICON_ENTRIES) -> ToxicLexicon:
    """Words much more frequent among toxic texts, weighted by their log odds.

    The logistic curve is fitted on texts that the words were not taken from. A
    pair of words is an exception if it has a lexicon word and occurs three times
    in clean texts and never in toxic ones. Without toxic texts the lexicon is empty.
    """
    y = np.array(labels, bool)
    halves = np.where(y, np.cumsum(y), np.cumsum(~y)) % 2 == 0  # each with half of either label

    def lexicon(use: np.ndarray) -> ToxicLexicon:
        toxic, clean, total = Counter(), Counter(), [max((use & y).sum(), 1), max((use & ~y).sum(), 1)]
        for i in np.flatnonzero(use):
            (toxic if y[i] else clean).update(set(folded(texts[i]).split()))
        odds = {w: np.log((n + 0.1) / total[0]) - np.log((clean[w] + 0.1 + total[1] / total[0] * 0.3) / total[1]) for w, n in toxic.items() if n >= 3}
        best = sorted((w for w in odds if odds[w] > 1.5), key=lambda w: (-odds[w], w))[:entries]
        weights = {w: float(odds[w]) for w in best}
        pairs, toxic_pairs = Counter(), set()
        for i in np.flatnonzero(use):
            words = folded(texts[i]).split()
            found = {f"{a} {b}" for a, b in zip(words, words[1:]) if a in weights or b in weights}
            toxic_pairs.update(found) if y[i] else pairs.update(found)
        return ToxicLexicon(weights, {p for p, n in pairs.items() if n >= 3 and p not in toxic_pairs})

    if not y.any():
        return ToxicLexicon({})
    rates = np.zeros(len(y))
    for part in (halves, ~halves):
        automaton = lexicon(part).automaton()
        rates[~part] = [weight_rate(texts[i], automaton) for i in np.flatnonzero(~part)]
    scale = 100.0
    slope, offset = 1.0, -2.0
    for _ in range(50):  # Newton's method for two parameters
        x = rates * scale
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        v = p * (1 - p) + 1e-6
        hessian = np.array([[(v * x * x).sum() + 0.1, (v * x).sum()], [(v * x).sum(), v.sum() + 0.1]])
        step = np.linalg.solve(hessian, [((y - p) * x).sum() - 0.1 * slope, (y - p).sum()])
        slope, offset = slope + np.clip(step[0], -1, 1), offset + np.clip(step[1], -1, 1)
    whole = lexicon(np.ones(len(y), bool))
    return ToxicLexicon(whole.weights, whole.exceptions, float(slope * scale), float(offset))


def with_toxicity(docs: DataFrame, lexicon: ToxicLexicon, out: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 for whole texts; null and empty ones get that of a text
    without matches. All other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        automaton = shared.value.automaton()
        return pa.array([shared.value.score(weight_rate(t.as_py() or "", automaton)) for t in texts], pa.float64())

    return docs.withColumn(out, score(F.col("text").cast("string")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned outside the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    lexicon = learned_lexicon(*training_texts(docs, labels.where(F.col("doc_id").isNotNull() & ~held_out), "toxic", TRAINING_DOCUMENTS))
    return with_toxicity(docs, lexicon, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
