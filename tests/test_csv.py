"""Tests for writing and reading CSV. The corrupt files are synthetic test data."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan, get_shuffled_columns
from touchline.plans.match_files import validate_records, infer_column_types, load_files
from touchline.sources import csv_text
from touchline.sources.catalog import read_table
from touchline.sources.csv_folder import publish_csv, read_csv, read_published_csv
from touchline.sources.csv_text import parse_csv_records, read_csv_texts

SCHEMA = "label bigint, first string, last string"


def make_random_rows() -> list[tuple]:
    rng = random.Random(1)
    fragments = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "é",
        chr(0x1F981),
        "null",
        "\\N",
        "'",
    ]
    return [
        (i, *("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(2)))
        for i in range(3000)
    ]


def test_special_characters_round_trip_with_library_and_stdlib_readers(spark, tmp_path):
    rows = make_random_rows()
    output_dir = publish_csv(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert_same_rows(read_published_csv(spark, str(tmp_path), SCHEMA), rows)

    string_rows = [(str(label), *texts) for label, *texts in rows]
    records_df = parse_csv_records(read_csv_texts(spark, output_dir), {}).dropna(
        subset="record"
    )
    assert_same_rows([record.fields for record in records_df.collect()], string_rows)

    stdlib_rows = []
    for file in Path(output_dir).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as handle:
            header, *file_records = csv.reader(handle)
        assert header == ["", "first", "last"]
        stdlib_rows += file_records
    assert_same_rows(stdlib_rows, string_rows)


def test_shuffles_records_only_for_oversized_files(spark, awkward_dir, monkeypatch):
    files_df = read_table(spark, awkward_dir, "match_files")
    unshuffled_df = validate_records(files_df)
    monkeypatch.setattr(csv_text, "MAX_UNSHARED_FILE_BYTES", 80)
    shuffled_df = validate_records(files_df)
    assert "record" in get_shuffled_columns(
        get_plan(shuffled_df)
    ) - get_shuffled_columns(get_plan(unshuffled_df))
    assert_same_rows(shuffled_df, unshuffled_df)


def test_type_inference_splits_each_file_once(spark, awkward_dir):
    plan = get_plan(infer_column_types(read_table(spark, awkward_dir, "match_files")))
    assert plan.count("regexp_extract_all(CASE WHEN StartsWith(csv_text") == 1


def test_republishing_overwrites_existing_rows(spark, tmp_path):
    for rows in ([(1, "a", "b"), (2, "c", "d")], [(3, None, "e")], []):
        publish_csv(
            spark.createDataFrame(rows, "label bigint, First string, LAST string"),
            str(tmp_path),
        )
        assert_same_rows(read_published_csv(spark, str(tmp_path), SCHEMA), rows)


def test_rejects_case_insensitive_column_name_collisions(spark, tmp_path):
    with pytest.raises(ValueError, match="collide"):
        publish_csv(
            spark.range(1).select("id", F.lit(1).alias("Sh"), F.lit(2).alias("SH")),
            str(tmp_path),
        )


def test_read_fails_on_header_mismatch_or_malformed_value(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",last,first\nx,a,b\n")
    with pytest.raises(ValueError, match="don't start with"):
        read_csv(spark, str(tmp_path), SCHEMA)
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        read_csv(
            spark, str(tmp_path), "label bigint, last string, first string"
        ).collect()


def test_load_uses_per_file_headers_and_quarantines_bad_records_with_reason(
    spark, tmp_path
):
    (tmp_path / "in/deeper").mkdir(parents=True)
    (tmp_path / "in/a.csv").write_text(",team,gf\n0,Alpha,2.0\n1,Alpha,two\n2,Alpha\n")
    (tmp_path / "in/deeper/b.csv").write_text(
        ',GF,Date,Team\r\n0,1,,"Beta, B"\r\n1,1,TBD,Beta\r\n', "utf-8-sig"
    )
    (tmp_path / "in/readme.txt").write_text("not\nCSV\n")
    result = load_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_same_rows(
        result.matches.select("src_index", "team", "gf"),
        [(0, "Alpha", 2.0), (0, "Beta, B", 1.0)],
    )
    assert_same_rows(
        result.quarantine.select(
            F.substring_index("file_name", "/", -1), "record_no", "record", "reason"
        ),
        [
            ("a.csv", 2, "1,Alpha,two", "bad_gf"),
            ("a.csv", 3, "2,Alpha", "field_count"),
            ("b.csv", 2, "1,1,TBD,Beta", "bad_date"),
        ],
    )
