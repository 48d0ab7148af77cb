import re
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecast_lake.functions import geometry, measures, names, times
from forecast_lake.functions.strict_json import parse_document


@pytest.fixture
def evaluate(frame):
    """Apply a column function to each input, unpacking tuples into multiple arguments."""

    def apply(column_func, data_type, inputs):
        rows = [item if isinstance(item, tuple) else (item,) for item in inputs]
        df = frame({f"c{n}": data_type for n in range(len(rows[0]))}, rows)
        results = df.select(column_func(*map(F.col, df.columns))).collect()
        return {item: row[0] for item, row in zip(inputs, results, strict=True)}

    return apply


def exists(*fields) -> bool:
    try:
        datetime(*fields)
    except ValueError:
        return False
    return True


@given(
    st.tuples(*[st.integers(0, max_value) for max_value in (9999, 13, 32, 25, 61, 61)])
)
def test_time_pattern_matches_datetime_validation(fields):
    text = "{:04d}{:02d}{:02d}{:02d}{:02d}{:02d}".format(*fields)
    assert bool(re.fullmatch(times.VALID_TIME_PATTERN, text)) == exists(*fields)


def test_day_pattern_handles_all_leap_years_and_month_lengths():
    leap_days = [(year, 2, 29) for year in range(10_000)]
    month_days = [(2023, month, day) for month in range(100) for day in range(100)]
    for fields in leap_days + month_days:
        text = "{:04d}{:02d}{:02d}".format(*fields)
        assert bool(re.fullmatch(times.VALID_DAY_PATTERN, text)) == exists(
            *fields
        ), text


def test_time_number_validation_matches_time_pattern(evaluate):
    leap_days = [f"{year:04d}0229000000" for year in range(10_000)]
    month_days = [
        f"0987{month:02d}{day:02d}235959" for month in range(14) for day in range(33)
    ]
    valid_time = "20241231235959"
    mutations = [
        valid_time[:n] + char + valid_time[n + 1 :]
        for n in range(14)
        for char in "046 +-.\n\x7f２"
    ]
    inputs = [
        *leap_days,
        *month_days,
        *mutations,
        "",
        valid_time[1:],
        f"{valid_time}0",
        f"２{valid_time[3:]}",
    ]

    def round_trip_if_valid(text):
        number = times.parse_time_number(text)
        return F.when(
            times.is_valid_time_number(number), times.format_time_number(number)
        )

    expected = {
        text: text if re.fullmatch(times.VALID_TIME_PATTERN, text) else None
        for text in inputs
    }
    assert evaluate(round_trip_if_valid, "string", inputs) == expected


def test_parse_day_accepts_only_valid_yyyymmdd_dates(evaluate):
    expected = {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "15821010": date(1582, 10, 10),
    }
    expected |= dict.fromkeys(
        ["20230229", "20240229\n", " 2024022", "2024011", "２０２４", "", None]
    )
    assert evaluate(times.parse_day, "string", expected) == expected


def test_hours_between_ignores_dst_and_rounds_down(evaluate):
    def compute_hours_between(start, end):
        return times.hours_between(times.to_time(start), times.to_time(end))

    expected = {
        ("20240310013000", "20240310033000"): 2,
        ("20240310023000", "20240310033000"): 1,
        ("20241103000000", "20241103025959"): 2,
        ("20240101000001", "20240101000000"): -1,
    }
    assert evaluate(compute_hours_between, "string", expected) == expected


def test_measure_name_removes_only_first_point_suffix(evaluate):
    expected = {
        "min_temp_point": "min_temp",
        "a\n_point_point": "a\n_point",
        "sky": "sky",
        "": "",
    }
    assert evaluate(measures.measure_name, "string", expected) == expected


def test_file_name_validation_requires_exact_match(evaluate):
    valid_name = "20240909080000-20240910000000-min_temp_point.geojson"
    invalid_names = [
        f"{valid_name}\n",
        f"x{valid_name}",
        valid_name.replace(".", "_"),
        valid_name.replace("0909", "0931"),
    ]
    expected = {valid_name: True, **dict.fromkeys(invalid_names, False)}
    assert evaluate(names.is_good_name, "string", expected) == expected


def test_point_wkt_has_no_exponent_trailing_zero_or_signed_zero(evaluate):
    expected = {
        (141.0, 43.0625): "POINT (141 43.0625)",
        (100.0, -1e-4): "POINT (100 -0.0001)",
        (-5e-11, -4e-11): "POINT (-0.0000000001 0)",
        (1e30, -0.0): f"POINT (1{'0' * 30} 0)",
    }
    assert evaluate(geometry.point_wkt, "double", expected) == expected


def test_round_down_rounds_towards_negative_infinity(evaluate):
    expected = {0.49: 0.0, 0.5: 0.5, -1e-20: -0.5, -1.0: -1.0, 1e300: 1e300}
    assert (
        evaluate(lambda x: geometry.round_down(x, 0.5), "double", expected) == expected
    )


def test_parse_document_rejects_malformed_json_and_type_mismatches(evaluate):
    # The malformed documents are synthetic test data.
    malformed_docs = [
        "[1] x",
        "[1]]",
        "[1",
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
        '[1],"seal":0}',
        "[1][2]",
    ]
    expected = {
        " [1, {}]\n": 2,
        "[]": 0,
        **dict.fromkeys([*malformed_docs, '{"a": 1}', "null", "", None]),
    }

    def get_array_size(text):
        return F.array_size(parse_document(text, "array<variant>"))

    assert evaluate(get_array_size, "string", expected) == expected
