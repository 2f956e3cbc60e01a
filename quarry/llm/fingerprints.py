"""Document fingerprints: all word shingles whose hash is below a fixed threshold.

The threshold keeps the same share of the shingles of every text, so a fingerprint
grows with its text, fingerprints merge by union, and the overlap of two estimates
how much of the shorter text the longer one contains, however unequal they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import shingle_hashes, slices, word_hashes
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
#: One shingle in so many is kept; the smallest always is, so that short texts have one.
SCALE = 2
_DIGITS = 16


def fingerprint_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Sorted hashes kept of each text; none for a null or blank one."""
    words, at, _, _ = word_hashes(texts)
    hashes, at = shingle_hashes(words, at, SHINGLE_WORDS)
    least = np.minimum.reduceat(hashes, at[:-1][np.diff(at) > 0]) if len(hashes) else hashes
    kept = hashes <= np.repeat(np.maximum(least, np.uint64(2**64 // SCALE)), np.diff(at)[np.diff(at) > 0])
    total = np.concatenate([[0], np.cumsum(kept)])[at]
    hashes = hashes[kept]
    return [np.unique(hashes[a:b]) for a, b in zip(total, total[1:])]


def as_text(hashes: np.ndarray) -> str:
    """16 hexadecimal digits for each hash, in ascending order."""
    return hashes.astype(">u8").tobytes().hex()


def merged(fingerprints: list[str]) -> str:
    """The fingerprint of several texts together."""
    parts = {f[i: i + _DIGITS] for f in fingerprints for i in range(0, len(f), _DIGITS)}
    small = {p for p in parts if int(p, 16) <= 2**64 // SCALE}
    return "".join(sorted(small or ({min(parts)} if parts else parts)))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other has, too; 1 for
    two texts without words."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def with_fingerprint(docs: DataFrame, out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text; all other columns stay."""
    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts], names=["text"])
        return pa.array([as_text(h) for piece in slices(batch, "text") for h in fingerprint_hashes(piece.column(0))], pa.string())

    return docs.withColumn(out, fingerprint(F.col("text").cast("string")))


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list]]:
    """Rows to judge, each with the text of the next row of its range."""
    held = None
    for batch in batches:
        for piece in slices(batch, "text"):
            rows = pa.Table.from_batches([piece])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            held = rows.slice(rows.num_rows - 1)
            if rows.num_rows > 1:
                yield rows.slice(0, rows.num_rows - 1), rows.column("text").to_pylist()
    if held is not None:
        yield held, [held.column("text")[0].as_py(), None]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in _with_next(batches):
        own = [t or "" for t in texts[: rows.num_rows]]
        after = [(t or "") if ordered else None for t, ordered in zip(texts[1:], rows.column("doc_id").is_valid().to_pylist())]
        edited = [t[: len(t) - len(t) // 4] + (n or "")[: len(t) // 4] for t, n in zip(own, after)]
        prints, next_prints, edited_prints = (
            fingerprint_hashes(pa.array(x, pa.large_string())) for x in (own, [n or "" for n in after], edited))
        wanted = pa.array([not g for g in rows.column("guest").to_pylist()], pa.bool_())
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id").combine_chunks(), pa.array(map(len, own), pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array(map(as_text, prints), pa.string()), pa.array(map(as_text, edited_prints), pa.string()),
            pa.array(map(containment, prints, edited_prints), pa.float64()),
            pa.array([containment(p, q) if n is not None else 0.0 for p, q, n in zip(prints, next_prints, after)], pa.float64()),
        ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]).filter(wanted)


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit and to an unrelated text.

    Every text loses its last quarter and gets as much from the start of the next
    document by doc_id (after the last, the first; equal ids in order of their
    text). The result has both fingerprints and the containment of the text with
    its edit and with the next document. A row without doc_id has no next one:
    its edit is only shorter and near_next is 0. Null texts count as empty.

    Documents are dealt out by ranges of ids. The first id of a range also goes to
    the range before it, as a guest, so that no order spans all rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit(i / parts) for i in range(parts)))
    heads = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares)).first()
    heads = np.unique([heads[0], *heads[1]]) if heads[0] is not None else np.zeros(1, np.int64)

    @F.arrow_udf("array<struct<range:int,guest:boolean>>")
    def ranges(ids: pa.Array) -> pa.Array:
        out = []
        for i in ids.to_pylist():
            own = -1 if i is None else int(np.searchsorted(heads, i, "right")) - 1
            out.append([{"range": own, "guest": False}] if i is None or heads[own] != i else
                       [{"range": own, "guest": False}, {"range": (own - 1) % len(heads), "guest": True}])
        return pa.array(out, pa.list_(pa.struct([("range", pa.int32()), ("guest", pa.bool_())])))

    alone = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.lit(0))
    return (
        docs.withColumn("r", F.explode(ranges("doc_id"))).select("doc_id", "text", "r.range", "r.guest", alone.alias("alone"))
        .repartition(parts, "range", "alone").sortWithinPartitions("range", "guest", "doc_id", "text")
        .select("doc_id", "text", "guest")
        .mapInArrow(_compared, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                               "edited_fingerprint string, near_edited double, near_next double")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with the effect of an edit."""
    return edit_sensitivity(read_table(spark, data_dir, "documents"))
