"""Tests for CSV ingestion. Input lines are synthetic, and some are deliberately malformed."""

import csv as python_csv
from itertools import product

from pyspark.sql import functions as F

from almoner.sources import csv
from tests import made_up
from tests.comparing import collect_sorted

COLUMNS = ["a", "b", "c"]


def parse(spark, files):
    return csv.parse_lines(
        made_up.frame(
            spark, made_up.make_file_line_rows(files), "beneficiary_file_lines"
        ),
        len(COLUMNS),
    )


def test_parsing_matches_python_csv_on_complete_and_truncated_lines(spark):
    fields = [
        "",
        "x",
        " x ",
        "#",
        "\\",
        "None",
        "₹🙂",
        '""',
        '" "',
        '"x,y"',
        '""""',
        '"x""y"',
        '""","""',
        '"\\"',
        '"\\"""',
    ]
    full_lines = [",".join(row) for row in product(fields, repeat=3)] + [
        "x,x,x,",
        "x,x,x,x",
    ]
    lines = sorted(
        {line[:end] for line in full_lines for end in range(1, len(line) + 1)}
    )
    parsed = parse(spark, {"f": ["header", *lines]})
    _, *actual = collect_sorted(parsed, "line_no", "malformed", "fields")

    for line, (_, malformed, values) in zip(lines, actual, strict=True):
        expected = [field or None for field in next(python_csv.reader([line]))]
        assert malformed == (len(expected) != 3), line
        assert values == expected, line


def test_parsing_preserves_special_characters_and_very_long_lines(spark):
    rows = [
        ["\ufeffa", "b\uffffb", "\x00c\r\n"],
        ['x"y,' * 100_000, "\t", " "],
        ["x"] * 30_000,
    ]
    stray_quotes = '5" nail,"a"b,c'
    parsed = parse(
        spark,
        {
            "f": [
                "header",
                *[made_up.csv_line(dict(enumerate(row))) for row in rows],
                stray_quotes,
            ]
        },
    )
    _, *actual = collect_sorted(parsed, "line_no", "fields")
    assert [fields for _, fields in actual] == [*rows, stray_quotes.split(",")]


def test_long_field_does_not_affect_parsing_of_other_fields(spark):
    suffixes = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a",', repeat=length)
    ]
    prefixes = {"f": "x", "g": "x" * 25_000}
    files = {
        name: ["header", *[f"{prefix},{suffix}" for suffix in suffixes]]
        for name, prefix in prefixes.items()
    }
    actual = collect_sorted(
        parse(spark, files),
        "file_name",
        "line_no",
        "malformed",
        F.slice("fields", 2, 9),
    )
    short_rows, long_rows = (
        [row[1:] for row in actual if row[0] == name] for name in files
    )
    assert short_rows == long_rows
    assert short_rows[suffixes.index('a""a') + 1][2] == ['a""a']


def test_rejects_file_with_more_than_100_malformed_lines(spark):
    parsed = parse(
        spark,
        {
            "at_limit": ["a,b,c", "1,2,3", *["short"] * 100, None, ""],
            "beyond": ["a,b,c", *["short"] * 101, "4,5,6"],
            "bare": ["a,b,c"],
        },
    )
    assert collect_sorted(csv.csv_error_budget(parsed)) == [
        ("at_limit", 101, 100, 3, True, 1),
        ("bare", 0, 0, None, True, 0),
        ("beyond", 102, 101, 2, False, 0),
    ]
    assert collect_sorted(
        csv.csv_stage(parsed, COLUMNS, csv.refused_files(parsed))
    ) == [(2, "at_limit", "1", "2", "3")]


def test_line_numbers_are_consecutive_across_file_splits(shuffling, tmp_path):
    shuffling.conf.set("spark.sql.files.maxPartitionBytes", "900")
    shuffling.conf.set("spark.sql.files.openCostInBytes", "0")
    files = {
        name: ["" if i % 50 == 0 else f"{name} – {i}" for i in range(1, 400)]
        for name in ("a.csv", "b +%é.csv")
    }
    for (name, lines), line_end in zip(files.items(), ("\n", "\r\n"), strict=True):
        (tmp_path / name).write_bytes(line_end.join(lines).encode("utf-8-sig"))
    (tmp_path / "notes.csv").write_text("skipped")

    text = csv.read_text(shuffling.read, str(tmp_path), "*.csv")
    lines = csv.parse_text(text, 1, wanted=F.col("file_name") != "notes.csv")

    expected = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    assert (
        collect_sorted(
            lines, "file_name", "line_no", F.concat_ws("", "header", "fields")
        )
        == expected
    )
    assert lines.select("line_id").distinct().count() == len(expected)


def test_schema_inference_uses_all_values_in_each_file(spark):
    files = {
        "one": ["id,,rate", "1, ,2", "-" + "9" * 30 + ",,2.5", "cut"],
        "two": ["x,y", "1,2024-07-01,1e3"],
    }
    lines = made_up.frame(
        spark, made_up.make_file_line_rows(files), "beneficiary_file_lines"
    )
    assert collect_sorted(csv.csv_infer_schema(csv.parse_lines(lines, 3))) == [
        ("one", 1, "id", 2, 2, "integer"),
        ("one", 2, None, 0, 0, "empty"),
        ("one", 3, "rate", 2, 2, "fractional"),
        ("two", 1, "x", 1, 1, "integer"),
        ("two", 2, "y", 1, 0, "text"),
        ("two", 3, None, 1, 0, "text"),
    ]


def test_read_csv_uses_header_and_infers_types(spark, tmp_path):
    (tmp_path / "look.csv").write_text('no,note,share\n1,"a ""b"", c",0.5\n')
    df = csv.read_csv_with_inferred_types(spark, str(tmp_path))
    assert df.dtypes == [("no", "int"), ("note", "string"), ("share", "double")]
    assert collect_sorted(df) == [(1, 'a "b", c', 0.5)]
