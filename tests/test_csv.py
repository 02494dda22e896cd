"""CSV extracts: awkward text survives, empty slices, type detection."""

from __future__ import annotations

from tillstar.schemas import PRODUCTS
from tillstar.session import run_folder
from tillstar.sources.csv import detect_column_types, load_csv_inferred, read_csv_as_text, read_csv_extract, write_csv_extract

# Product rows made up for the test, with text that CSV must quote or keep.
AWKWARD = [
    (1, 'comma, "quote"', "line\nbreak", 1.5),
    (2, "  padded  ", "back\\slash", 0.1),
    (3, "", None, None),
    (4, "Crème brûlée 抹茶", "Dairy ", 1e-7),
    (5, "crlf\r\nline", "tab\there", 123456789.125),
]


def test_round_trip(spark):
    folder = f"{run_folder(spark, 'csv-test')}/products"
    df = spark.createDataFrame(AWKWARD, PRODUCTS)
    first = write_csv_extract(df, folder)
    path = write_csv_extract(df, folder)
    assert path != first and read_csv_extract(spark, first, PRODUCTS).count() == len(AWKWARD)
    back = sorted(tuple(r) for r in read_csv_extract(spark, path, PRODUCTS).collect())
    expected = sorted((a, b if b != "" else None, c if c != "" else None, d) for a, b, c, d in AWKWARD)
    assert back == expected


def test_empty_slice_gives_typed_empty_table(spark):
    path = write_csv_extract(spark.createDataFrame([], PRODUCTS), f"{run_folder(spark, 'csv-test')}/empty")
    df = read_csv_extract(spark, path, PRODUCTS)
    assert df.count() == 0 and df.schema == PRODUCTS
    assert read_csv_as_text(spark, path, PRODUCTS.fieldNames()).count() == 0


def test_type_detection(spark):
    rows = [("1", "1.5", "2025-01-31", "x", None, "-7"), ("-2", "3", "2025-02-01", "7", "", "9223372036854775807"),
            (None, "1e3", None, None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    assert detect_column_types(df) == {"a": "bigint", "b": "double", "c": "date", "d": "string", "e": "string",
                                       "f": "bigint"}
    over = spark.createDataFrame([("9223372036854775808",), ("2025-02-30",)], "a string")
    assert detect_column_types(over) == {"a": "string"}


def test_load_inferred(spark):
    path = write_csv_extract(spark.createDataFrame(AWKWARD, PRODUCTS), f"{run_folder(spark, 'csv-test')}/inferred")
    typed, types = load_csv_inferred(spark, path)
    assert types == {"product_id": "bigint", "product_name": "string", "category": "string", "price": "double"}
    assert typed.where("price IS NULL").count() == 1
