"""CSV round trips of awkward text, name-bound columns, layer choice."""

import pytest

from churnlens.operators.clean import CLEAN_NAMES
from churnlens.sources import csv, layers
from churnlens.sources.tables import RAW_NAMES
from tests.compare import rows_of_spark

SCHEMA = "id string, note string, score double, n bigint, ok boolean"

# Made-up rows with awkward text: quotes, commas, line breaks, padding, Unicode.
ROWS = [("1", 'say "hi", then leave', 1.5, 3, True),
        ("2", "  padded  ", None, None, None),
        ("3", "line one\nline two", float("nan"), 0, False),
        ("4", "Zürich, 東京 ✓", -0.0, -7, True),
        ("5", "N/A", 2.0, 1, False),
        ("5", "N/A", 2.0, 1, False)]


def test_csv_round_trip_by_header_name(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "out")
    csv.write_csv(df.select("score", "ok", "note", "id", "n"), path)
    back = csv.read_like(spark, path, df.schema)
    assert back.columns == df.columns
    _, got = rows_of_spark(back)
    by_id = sorted(got, key=lambda r: (r[0], repr(r)))
    assert len(by_id) == 6
    assert by_id[0] == ("1", 'say "hi", then leave', 1.5, 3, True)
    assert by_id[1] == ("2", "  padded  ", None, None, None)
    assert by_id[2][1] == "line one\nline two" and by_id[2][2] is None
    assert by_id[3][1] == "Zürich, 東京 ✓"
    assert by_id[4] == ("5", None, 2.0, 1, False) == by_id[5]


def test_csv_missing_file_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        csv.read_csv(spark, str(tmp_path / "nothing-here"), {"id": "string"}).collect()


def _write_layer(spark, folder, names, rows=1):
    for n in names:
        spark.range(rows).selectExpr("cast(id as string) as account_id").write.parquet(f"{folder}/{n}")


def test_layer_choice(spark, tmp_path):
    raw, c1, c2 = (str(tmp_path / n) for n in ("raw", "c1", "c2"))
    (tmp_path / "c1").mkdir()  # an empty first layer is skipped
    _write_layer(spark, c2, [CLEAN_NAMES[n] for n in RAW_NAMES], rows=2)
    assert layers.choose_layer(spark, [c1, c2], raw) == ("cleaned_2", c2)
    _write_layer(spark, c1, [CLEAN_NAMES[n] for n in RAW_NAMES[:2]])
    assert layers.choose_layer(spark, [c1, c2], raw)[0] == "cleaned_1"
    with pytest.raises(FileNotFoundError):
        layers.load_tables(spark, [c1, c2], raw)  # no fallback to another layer
    assert layers.choose_layer(spark, [str(tmp_path / "x"), None], raw) == ("raw", raw)
