import datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from touchline.functions.cells import parse_date, parse_field, parse_number
from touchline.functions.dates import day_of_week, hour_from_text, utc_week_start
from touchline.functions.urls import absolute_url, name_from_url
from touchline.functions.values import binary_label, finite_or_null

MONDAY = datetime.date(2022, 1, 3)

CASES = {
    "hour": (
        hour_from_text,
        {
            "09:05": 9,
            "20:00 (21:00)": 20,
            "25:10": 25,
            " 7": 7,
            "16:": -1,
            "19.45": -1,
            "12\n": -1,
            "": -1,
            None: -1,
        },
    ),
    "date": (
        parse_date,
        {
            "2022-01-03": MONDAY,
            "2022-02-30": None,
            "2022-1-3": None,
            "2022-01-03 ": None,
            "0000-01-01": None,
        },
    ),
    "number": (
        parse_number,
        {
            "1,234.5": 1234.5,
            "-2": -2.0,
            "1 (4)": None,
            "12,34": None,
            "1e3": None,
            "NaN": None,
        },
    ),
    "integer field": (
        lambda text: parse_field(text, "int"),
        {"-7": -7, "7.0": None, " 7": None, "9" * 12: None},
    ),
    "weekday": (
        lambda text: day_of_week(parse_date(text)),
        {"2022-01-03": 0, "2022-01-02": 6, None: -1},
    ),
    "label": (lambda text: binary_label(text, "W"), {"W": 1, "w": 0, "D": 0, None: 0}),
    "url": (
        lambda text: absolute_url("https://a", text),
        {"/x/../y": "https://a/x/../y", "": "https://a", None: None},
    ),
    "name": (
        lambda text: name_from_url(text, "-Stats"),
        {
            "/s/Alpha-United-Stats": "Alpha United",
            "/x/A-Stats-B-Stats": "A B",
            "/squads/": "",
            "/-%41": " %41",
        },
    ),
    "finite": (
        lambda text: finite_or_null(text.cast("double")),
        {"-1.5": -1.5, str(nan): None, str(inf): None, str(-inf): None, None: None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(spark, case):
    function, expected = CASES[case]
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
    assert dict(input_df.select("text", function(F.col("text"))).collect()) == expected


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland", "America/Los_Angeles"])
def test_week_starts_at_utc_midnight_regardless_of_session_timezone(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [
        "2022-01-02T23:59:59Z",
        "2022-01-03T00:00:00Z",
        "1969-12-28T23:59:59.5Z",
    ]
    week_starts = (
        spark.range(1)
        .select(*(utc_week_start(F.lit(text).cast("timestamp")) for text in timestamps))
        .first()
    )
    assert list(week_starts) == [
        datetime.date(2021, 12, 27),
        MONDAY,
        datetime.date(1969, 12, 22),
    ]
