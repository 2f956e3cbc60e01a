"""From raw documents to token ids in five stages.

Each stage takes (spark, docs, sf_dir) and returns the documents that go on, with
all their columns; the last adds the token ids. ``run`` writes every stage's
result as Parquet under ``spark.checkpoint.dir`` and reads it again, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, decontamination, ngram_join, quality, surrogates
from quarry.session import new_run_dir
from quarry.sources.tables import read_table


def _unused_name(docs: DataFrame, name: str) -> str:
    """A column name that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fitted_quality(docs, read_table(spark, sf_dir, "labels"))
    score = _unused_name(docs, "quality")
    return quality.with_quality(docs, model, score).where(F.col(score) >= quality.THRESHOLD).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents only the one with the smallest id. Documents
    without an id stay. Rows that share an id are one document, which keeps each of
    its different texts once."""
    grouped = ngram_join.similar_documents(docs)
    first = grouped.where("doc_id = component_id").select("doc_id").distinct()
    known = docs.where("doc_id IS NOT NULL").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return known.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    matches = _unused_name(docs, "matches")
    found = decontamination.with_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"), out=matches)
    return found.where(F.size(matches) == 0).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by surrogates."""
    return surrogates.with_surrogates(docs, surrogates.surrogate_key(spark))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return bpe.with_tokens(docs, bpe.read_vocabulary())


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data surrogates", without_personal_data),
    ("BPE encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
