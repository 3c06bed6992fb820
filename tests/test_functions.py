import csv
import statistics
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.building import NAN, at
from tests.comparison import collect_rows
from waferline.functions import clock, moments, naming, text
from waferline.schemas import BIGINT, DOUBLE, TEXT, TIME, struct
from waferline.sources.tables import create_small_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, *values):
        df = create_small_df(
            spark, [(value,) for value in values], struct(value=data_type)
        )
        return [row[0] for row in collect_rows(df.select(column_fn(F.col("value"))))]

    return evaluate


def test_parse_timestamp_requires_strict_format_and_valid_value(apply):
    valid = ["2025-03-09T02:00:00", "2025-03-09T02:00:00.25"]
    assert apply(text.parse_timestamp, TEXT, *valid) == [at(0), at(0.25)]
    invalid = [
        "2025-03-09",
        "2025-03-09 02:00:00",
        "2025-02-30T02:00:00",
        "2025-03-09T02:00:00.",
        None,
    ]
    assert apply(text.parse_timestamp, TEXT, *invalid) == [None] * len(invalid)


def test_parse_date_requires_strict_format_and_valid_value(apply):
    date_strings = ["2024-02-29", "2025-02-29", "2025-3-9", "2025-03-09\n"]
    assert apply(text.parse_date, TEXT, *date_strings) == [
        date(2024, 2, 29),
        None,
        None,
        None,
    ]


def test_format_timestamp_includes_microseconds_only_when_nonzero(apply):
    formatted = apply(text.format_timestamp, TIME, at(0), at(0.25), None)
    assert formatted == ["2025-03-09T02:00:00", "2025-03-09T02:00:00.250000", None]


def test_percentages_have_two_decimals(apply):
    assert apply(text.format_percent, DOUBLE, 92.5, NAN, None) == ["92.50%", None, None]


def test_split_csv_matches_standard_library(apply):
    lines = [
        'a,"b,""c""",',
        ',"",""""',
        '12" kit, x ',
        '"' + 'long ""text"", ' * 5000 + '",1',
    ]
    assert apply(text.split_csv, TEXT, *lines) == list(csv.reader(lines))


def test_split_csv_returns_null_for_malformed_quoting(apply):
    assert apply(text.split_csv, TEXT, 'a,"cut off', '"a"b,c') == [None, None]


def test_timestamp_arithmetic_is_independent_of_time_zone_and_epoch(apply):
    timestamps = at(59.5), datetime(1969, 1, 1, 5, 9)
    hours = apply(lambda ts: clock.floor_time(ts, 3600), TIME, *timestamps)
    assert hours == [at(0), datetime(1969, 1, 1, 5)]
    seconds_since_midnight = apply(
        lambda ts: clock.seconds_between(clock.start_of_day(clock.date_of(ts)), ts),
        TIME,
        at(7200.5),
    )
    assert seconds_since_midnight == [4 * 3600 + 0.5]


def test_wafer_ids_contain_their_batch_id(apply):
    assert apply(lambda number: naming.wafer_id(number, number), BIGINT, 7) == [
        "W-B-1007-107"
    ]


def test_weighted_stddev_is_numerically_stable_with_large_mean(spark):
    weighted_values = [(1e7 + i / 100, i % 4 + 1) for i in range(50)]
    df = create_small_df(spark, weighted_values, struct(value=DOUBLE, copies=BIGINT))
    sum_of_squares = moments.weighted_comoment("value", "value", "copies")
    stddev = df.agg(moments.sample_stddev(sum_of_squares, F.sum("copies"))).first()[0]
    expanded_values = [
        value for value, weight in weighted_values for _ in range(weight)
    ]
    assert stddev == pytest.approx(statistics.stdev(expanded_values), rel=1e-6)
