import math

import pytest
from pyspark.sql.functions import array, col, expr, lit

from buscadence.functions import labels, parsing, sql_text
from buscadence.functions.geo import haversine_km
from buscadence.sources.tables import create_local_df
from tests.support import configured


def assert_column_mapping(spark, column_fn, input_type, expected):
    input_df = create_local_df(
        spark, [(value,) for value in expected], f"value {input_type}"
    )
    assert [
        row[0] for row in input_df.select(column_fn(col("value"))).collect()
    ] == list(expected.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parses_only_finite_decimal_strings(spark, ansi):
    valid = {"7": 7.0, " \t-1.5e2\r\n": -150.0, "+.5": 0.5, "5.": 5.0, "007": 7.0}
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1,5",
        "1d",
        "0x10",
        "1 2",
        " 1",
        "١",
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_column_mapping(
            spark, parsing.number, "string", valid | dict.fromkeys(invalid)
        )


def test_service_seconds_parses_times_past_midnight(spark):
    valid = {
        "00:00:00": 0,
        "7:30:0": 27000,
        "24:20:00": 87600,
        "\t25:05:30 ": 90330,
        "100:099:61": 366001,
    }
    invalid = [
        None,
        "07:30",
        "07:30:00:00",
        "1000:00:00",
        "-1:00:00",
        "7: 30:00",
        "07:30:00.5",
        "7:0:0 ",
    ]
    assert_column_mapping(
        spark, parsing.service_seconds, "string", valid | dict.fromkeys(invalid)
    )


def test_sequence_numbers_have_up_to_nine_digits(spark):
    expected = {" 010 ": 10, "999999999": 999999999} | dict.fromkeys(
        ["1234567890", "+1", "1.0", "", None]
    )
    assert_column_mapping(spark, parsing.sequence_number, "string", expected)


def test_category_casts_to_string_and_maps_missing_values_to_null(spark):
    def category_expr(_):
        return expr(sql_text.category("value"))

    assert_column_mapping(spark, category_expr, "int", {3: "3", None: None})
    assert_column_mapping(spark, category_expr, "double", {1.5: "1.5", math.nan: None})
    assert_column_mapping(
        spark, category_expr, "string", {"NaN": "NaN", " a": " a", "": ""}
    )


def test_large_lookup_table_resolves_every_key(spark):
    mapping = {f"é '{i}' \\ ${{x}}": i / 7 for i in range(200)} | {
        "": -0.5,
        "🚌": 1e-300,
    }
    lookup_expr = expr(sql_text.lookup("value", mapping, default=9.0))
    assert_column_mapping(
        spark, lambda _: lookup_expr, "string", mapping | {"other": 9.0, None: 9.0}
    )


def test_every_hour_maps_to_a_day_period(spark):
    periods = (
        ["madrugada"] * 5
        + ["pico_manha"] * 4
        + ["entrepico"] * 8
        + ["pico_tarde"] * 3
        + ["noite"] * 4
    )
    assert_column_mapping(
        spark, labels.day_period, "int", dict(enumerate(periods)) | {None: "entrepico"}
    )
    assert_column_mapping(
        spark, labels.clock_hour, "int", {3599: 0, 86399: 23, 90300: 1, None: None}
    )


def test_codes_map_to_labels(spark):
    assert_column_mapping(
        spark,
        labels.day_type,
        "string",
        {"US_": "util_e_sabado", "us_": "outro", None: "outro"},
    )
    assert_column_mapping(
        spark,
        labels.day_classes_served,
        "string",
        {"_SD": ["S", "D"], "SUN": None, None: None},
    )
    assert_column_mapping(
        spark,
        labels.direction_label,
        "string",
        {"0": "ida", "00": "volta", None: "volta"},
    )


def test_route_codes_split_into_area_and_line_type(spark):
    def split_route_code(short_name):
        code = labels.route_code(short_name, lit("5-fallback"))
        return array(labels.operating_area(code), labels.line_type(code))

    expected = {
        " 8000-10\t": ["8", "10"],
        "8000": ["8", "8000"],
        "a-b- c": ["a", "c"],
        "🚌1-": ["🚌", None],
        " ": [None, None],
        None: ["5", "fallback"],
    }
    assert_column_mapping(spark, split_route_code, "string", expected)


def test_haversine_returns_great_circle_distance(spark):
    coordinate_pairs = [
        (-23.55, -46.63, -22.55, -46.63),
        (0.0, 179.5, 0.0, -179.5),
        (12.3, 4.0, -12.3, -176.0),
        (None, 0.0, 0.0, 0.0),
    ]
    df = create_local_df(
        spark, coordinate_pairs, "a double, b double, c double, d double"
    )
    km_per_degree = 6371 * math.pi / 180
    distances = [row[0] for row in df.select(haversine_km(*map(col, "abcd"))).collect()]
    assert distances == [
        pytest.approx(km_per_degree),
        pytest.approx(km_per_degree),
        pytest.approx(180 * km_per_degree),
        None,
    ]
