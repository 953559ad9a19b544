import random
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, struct

from housemill.functions import calendar, formatting, parsing
from housemill.functions.aggregates import deterministic_mean
from housemill.functions.identity import fingerprint
from housemill.functions.vectors import is_valid_vector
from housemill.schemas import column_name

# This timestamp falls in a daylight saving time gap in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 59, 999_990)
NAN, INFINITY = float("nan"), float("inf")


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            parsing.parse_price,
            {
                "85,000 QRD": 85_000,
                "1,250.50": 125_050,
                "١٢٣": 123,
                "-5": 5,
                "Ask": 0,
                None: 0,
            },
        ),
        (
            parsing.parse_area,
            {
                "150 m²": 150,
                "150 m2": 1502,
                "0" * 20 + "7": 7,
                "2147483648": None,
                "": None,
            },
        ),
        (
            parsing.first_integer,
            {"Ad 12, seen 3 times": 12, "none": None, "9" * 19: None},
        ),
        (
            parsing.parse_decimal,
            {" 140 ": 140, "1.5e2": 150, ".5": 0.5, "+5.": 5}
            | dict.fromkeys(
                ["35,9", "NaN", "95d", "1e999", "1\n", "\t1", "١٢٠", ".", ""]
            ),
        ),
        (parsing.parse_integer, {"+3": 3, " -2 ": -2, "1.0": None, "2147483648": None}),
        (
            parsing.parse_instant,
            {"2025-03-09 02:30:59.99999": DST_GAP_TIMESTAMP}
            | dict.fromkeys(["12:30.5", "2024", "2024-01-05", "2024-02-30 00:00:00"]),
        ),
        (parsing.id_from_href, {"/en/search/123456789/flat": "123456789", "/en": ""}),
    ],
)
def test_parsing(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_extract_coordinates_returns_both_values_or_nulls(spark):
    links = ["?q=31.95,-35.91&z=1.5", "?q=31.95", "?q=31,35", None]
    pairs = evaluate(
        spark, lambda link: array(*parsing.extract_coordinates(link)), links
    )
    assert pairs == [[31.95, -35.91], [None, None], [None, None], [None, None]]


def test_label_normalization_matches_in_python_and_spark(spark):
    labels = ["Property Mortgaged?", " City", "Street Width (m.)"]
    names = ["property_mortgaged", "_city", "street_width_(m.)"]
    assert (
        evaluate(spark, parsing.label_to_name, labels)
        == list(map(column_name, labels))
        == names
    )


def test_list_to_text_uses_single_quotes(spark):
    formatted = evaluate(
        spark, formatting.list_to_text, [["a", "b'c"], [], None], "array<string>"
    )
    assert formatted == ["['a', 'b'c']", "[]", None]


def test_format_fixed_point_avoids_scientific_notation(spark):
    numbers = [12e6, 0.25, -0.25, 1e40, None]
    formatted = evaluate(
        spark, lambda value: formatting.format_fixed_point(value, 1), numbers, "double"
    )
    assert formatted == ["12000000.0", "0.3", "-0.3", "1" + "0" * 40 + ".0", None]


def test_money_formatting_matches_python(spark):
    amounts = [1234.5, 0.125, 2.675, -1e7]
    assert evaluate(spark, formatting.money, amounts, "double") == [
        f"${a:,.2f}" for a in amounts
    ]


def test_timestamp_functions_ignore_session_time_zone(spark):
    def describe_timestamp(timestamp):
        fields = array(*calendar.calendar_fields(timestamp).values())
        return struct(
            fields,
            calendar.hour_start(timestamp),
            formatting.format_timestamp(timestamp),
        )

    assert evaluate(
        spark, describe_timestamp, [DST_GAP_TIMESTAMP], "timestamp_ntz"
    ) == [
        ([2025, 3, 9, 2, 30, 59], datetime(2025, 3, 9, 2), "2025-03-09 02:30:59.999990")
    ]


def test_valid_vectors_are_complete_and_finite(spark):
    vectors = [[1.0, 2.0], [1.0], [], None, [1.0, None], [1.0, NAN], [-INFINITY, 1.0]]
    valid_flags = evaluate(
        spark, lambda _: is_valid_vector("value", 2), vectors, "array<float>"
    )
    assert valid_flags == [True] + [False] * 6


def test_fingerprints_are_equal_exactly_when_values_are(spark):
    timestamp = datetime(2025, 1, 1, microsecond=1)
    distinct_rows = [
        ("a", None, 0.0, timestamp),
        (None, "a", 0.0, timestamp),
        ("a", "", 0.0, timestamp),
        ('a","b":"', None, 0.0, timestamp),
        ("a", None, 5e-324, timestamp),
        ("a", None, 0.0, timestamp.replace(microsecond=2)),
    ]
    df = spark.createDataFrame(
        [*distinct_rows, ("a", None, -0.0, timestamp)],
        "a string, b string, c double, d timestamp_ntz",
    )
    fingerprints = [
        bytes(row[0]) for row in df.select(fingerprint(df.columns)).collect()
    ]
    assert len(set(fingerprints)) == len(distinct_rows)
    assert fingerprints[-1] == fingerprints[0]


def test_deterministic_mean_is_independent_of_order_and_partitioning(spark):
    rng = random.Random(1)
    values = [rng.uniform(-170, 180) for _ in range(5_000)]
    means = set()
    for num_partitions in (1, 3, 7):
        rng.shuffle(values)
        df = spark.createDataFrame([(value,) for value in values], "x double")
        means.add(
            df.repartition(num_partitions).agg(deterministic_mean("x")).first()[0]
        )
    assert list(means) == [pytest.approx(sum(values) / len(values), rel=1e-13)]
