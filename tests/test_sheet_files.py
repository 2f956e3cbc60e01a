"""Order sheets as CSV files."""

import pytest

from quarry.sources.csv_records import csv_records
from quarry.sources.sheets import SHEET_CSV_COLUMNS, infer_csv_types, read_order_csv, write_order_csv


def test_each_partition_is_a_file(spark, tmp_path):
    rows = [tuple(f"{i}, {c}" for c in SHEET_CSV_COLUMNS) for i in range(9)]
    sheet = spark.createDataFrame(rows, SHEET_CSV_COLUMNS).repartition(3)
    write_order_csv(sheet, str(tmp_path / "sheet"), header=True)
    assert len(list((tmp_path / "sheet").glob("*.csv"))) == 3
    assert sorted(map(tuple, read_order_csv(spark, str(tmp_path / "sheet"), header=True).collect())) == sorted(rows)


@pytest.mark.parametrize("piece", [200, 3_000])
def test_one_file_with_quoted_line_breaks_is_read_by_many_tasks(spark, tmp_path, piece):
    # Made-up cells: line breaks, quotes, commas and a record longer than several pieces.
    cells = ["x", 'say "hi"', "two\nlines", "a,\n\n\"b\",\r\nc", None, " y ", "long\n" * 60, '"', "5"]
    rows = [tuple(f"{i}" if k == 0 else cells[(i * k) % 9] for k in range(9)) for i in range(12)]
    folder = str(tmp_path / "sheet")
    write_order_csv(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SHEET_CSV_COLUMNS)).coalesce(1), folder, header=True)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, str(piece))
        assert csv_records(spark, folder, header=True).rdd.getNumPartitions() > 1
        got = read_order_csv(spark, folder, header=True).collect()
        types = [tuple(r) for r in infer_csv_types(spark, folder).collect()] if piece == 3_000 else None
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, got), key=lambda r: int(r[0])) == rows
    assert types is None or types == [(i + 1, c, "string" if i else "int") for i, c in enumerate(SHEET_CSV_COLUMNS)]
