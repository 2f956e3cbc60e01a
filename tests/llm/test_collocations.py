"""Phrases against plain counting; the small texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import collocations as col
from quarry.sources.tables import read_table


def plain(rows, min_count, best):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i: i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {p: f for p, f in counts.items() if f >= min_count and len(p) > 2}
    inner = {}
    for (lang, *words), f in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                inner[lang, *words[i: i + n]] = max(f, inner.get((lang, *words[i: i + n]), 0))
    found = {}
    for (lang, *words), a in frequent.items():
        if 100 * inner.get((lang, *words), 0) < 80 * a or (lang, *words) not in inner:
            score, _, l, r = min((2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k, counts[lang, *words[:k]], counts[lang, *words[k:]])
                                 for k in range(1, len(words)))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for lang, ps in found.items() for i, (s, a, p, l, r) in enumerate(sorted(ps)[:best]))


def texts():
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "é", "ß", "x", "hall"]
    rows = [(rng.choice(["en", "de", None, ""]), "".join(rng.choice(words) + rng.choice(["  ", " ", " ", "\t", ", ", "\n", "!"]) for _ in range(rng.randrange(60))))
            for _ in range(150)]
    return rows + [("en", None), ("en", ""), ("en", " .\n"), ("en", "new york city hall " * 2_000), ("fr", "a")]


@pytest.mark.parametrize("min_count, shards, bits", [(30, 4, 2**16), (3, 1, 2**16), (3, 3, 64), (12, 7, 2**12)])
def test_phrases_equal_plain_counting(spark, min_count, shards, bits):
    rows = texts()
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "lang string, text string, score string").repartition(3)
    got = sorted(tuple(r) for r in col.collocations(docs, min_count, 50, shards=shards, filter_bits=bits).collect())
    assert got == plain(rows, min_count, 50)


def test_no_texts_give_no_phrases(spark):
    docs = spark.createDataFrame([("en", None)], "lang string, text string")
    assert col.collocations(docs).count() == col.collocations(docs.where(F.lit(False))).count() == 0


def test_documents_of_smallest_tables(spark, sf001):
    rows = [tuple(r) for r in read_table(spark, sf001, "documents").select("lang", "text").collect()]
    got = sorted(tuple(r) for r in col.document_collocations(spark, sf001).collect())
    assert got == plain(rows, 30, 2_000)
