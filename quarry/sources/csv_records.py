"""Records of CSV files whose quoted fields may hold line breaks, read by many tasks.

Spark splits a large text file at any line break. Whether a line break ends a record
depends on the quotes before it. So each piece of a file first says how it ends, for
both states in which it may begin; those few rows, in order, tell how every piece really
begins. Then each task puts its lines together to records, and only records that run
over the end of a piece are joined across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

Piece = tuple[int, int]  # file and first byte


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``, given whether one was before it.
    A quote opens a field only as its first character."""
    if '"' not in line:
        return inside
    at = 0
    while True:
        if not inside:
            if line[at: at + 1] != '"':
                at = line.find(',"', at) + 1
                if not at:
                    return False
            at += 1
        while True:
            at = line.find('"', at)
            if at < 0:
                return True
            if line[at + 1: at + 2] != '"':
                break
            at += 2
        inside = False
        at = line.find(",", at) + 1
        if not at:
            return False


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Piece, str]]:
    for batch in batches:
        files, starts, lines = (batch.column(c).to_pylist() for c in ("file", "start", "value"))
        yield from zip(zip(files, starts), lines)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece: whether it ends in a quoted field if it begins outside one, the
    same if it begins inside, and whether in that case the first record ends in it."""
    found: dict[Piece, list[bool]] = {}
    for piece, line in _lines(batches):
        state = found.setdefault(piece, [False, True, False])
        if '"' in line:
            state[:2] = ends_inside(line, state[0]), ends_inside(line, state[1])
        state[2] |= not state[1]
    if found:
        columns = zip(*((*piece, *state) for piece, state in found.items()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["file", "start", "outside", "inside", "closes"])


def _records(opened: dict[Piece, int], header: bool, cut: bool) -> Callable:
    """The whole records of each piece or, with ``cut``, the parts of records that run over
    its ends. ``opened`` names, for pieces that begin inside a record, the piece where that
    record begins."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int, int, str]] = []
        held: list[str] = []
        now, first, inside, skip = None, None, False, False

        def end(whole: bool) -> None:
            nonlocal first, skip
            if whole and skip:
                skip = False
            elif (whole and first is None) != cut:
                out.append((now[0], now[1] if first is None else first, now[1], "\n".join(held)))
            held.clear()
            first = None

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 4
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                names=["file", "first", "start", "value"])

        for piece, line in _lines(batches):
            if piece != now:
                if held:
                    end(False)
                now, first = piece, opened.get(piece)
                inside, skip = first is not None, header and piece[1] == 0
            held.append(line)
            inside = ends_inside(line, inside)
            if not inside:
                if held in ([""], ["\r"]):
                    held.clear()
                else:
                    end(True)
            if len(out) >= 10_000:
                yield batch()
        if held:
            end(False)
        if out:
            yield batch()
    return run


def csv_records(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """(value) for every record of the UTF-8 CSV files in ``path``, line breaks in quoted
    fields included. Lines end with LF or CRLF. With ``header`` the first record of each
    file is left out. The lines are kept in the checkpoint folder, so that all passes see
    the same pieces."""
    ensure_checkpoint_dir(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value").checkpoint()
    ends = lines.mapInArrow(_ends, "file bigint, start bigint, outside boolean, inside boolean, closes boolean")
    opened: dict[Piece, int] = {}
    running: set[Piece] = set()
    file, first = None, None
    # One row for each piece of a file.
    for r in sorted(ends.collect()):
        if r.file != file:
            file, first = r.file, None
        if first is not None:
            opened[r.file, r.start] = first
            running |= {(r.file, r.start), (r.file, first)}
        if not (r.outside if first is None else r.inside):
            first = None
        elif first is None or r.closes:
            first = r.start
            running.add((r.file, r.start))

    schema = "file bigint, first bigint, start bigint, value string"
    records = lines.mapInArrow(_records(opened, header, cut=False), schema).select("value")
    if running:
        pieces = F.broadcast(spark.createDataFrame(sorted(running), "file bigint, start bigint"))
        parts = lines.join(pieces, ["file", "start"], "left_semi").mapInArrow(_records(opened, header, cut=True), schema)
        joined = parts.groupBy("file", "first").agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("parts"))
        records = records.union(joined.select(F.array_join("parts.value", "\n")))
    return records.select(F.regexp_replace("value", "\r$", "").alias("value"))
