"""Test column functions against their Python and NumPy equivalents."""

import csv
import io
from datetime import date, datetime
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from barlake.functions import csv_text, dates, numbers
from barlake.sources.tables import create_local_dataframe


@pytest.fixture(scope="session")
def apply(spark):
    """Return a helper that evaluates a column function on rows of arguments with the Spark types in ``dtypes``."""

    def evaluate(function, dtypes: str, rows):
        schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes.split()))
        df = create_local_dataframe(
            spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
        )
        return (
            df.select(function(*map(col, df.columns))).toArrow().column(0).to_pylist()
        )

    return evaluate


@given(st.lists(st.integers(-(10**7), 10**7), min_size=50))
def test_rounding_matches_numpy(apply, thousandths):
    values = [number / 1000 for number in thousandths] + [1.015, 0.125, 10.005, 2.675]
    assert (
        apply(numbers.round_to_hundredths, "double", values)
        == np.round(values, 2).tolist()
    )


def test_rounding_never_returns_negative_zero(apply):
    assert str(apply(numbers.round_to_hundredths, "double", [-0.001])[0]) == "0.0"


def test_percent_change_is_null_for_null_input_or_invalid_base(apply):
    pairs = [
        (3.0, 2.0),
        (1.0, 0.0),
        (0.0, 0.0),
        (None, 1.0),
        (1.0, None),
        (1.0, np.inf),
    ]
    assert apply(numbers.percent_change, "double double", pairs) == [
        50.0,
        None,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            numbers.parse_decimal,
            {"1": 1, "-.5": -0.5, "+2.": 2, "1e2": 100},
            [" 1", "1\n", "1,5", "1d", "inf", ".", ""],
        ),
        (
            numbers.parse_integer,
            {"+7": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", " 1", "1e2", "-"],
        ),
        (
            dates.parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2022-3-05", "2022-03-05\n", "0000-01-01"],
        ),
        (
            dates.parse_timestamp,
            {
                "2023-03-26 02:30:00": datetime(2023, 3, 26, 2, 30),
                "2023-03-26": datetime(2023, 3, 26),
            },
            [
                "2023-03-26 24:00:00",
                "2023-03-26T02:30:00",
                "2023-03-26 02:30",
                "2023-03-26 02:30:00.5",
            ],
        ),
        (
            dates.minute_of_day,
            {"00:00": 0, "23:59": 1439},
            ["24:00", "9:05", "09:60", "09:05\n", "09:05:00"],
        ),
    ],
)
def test_text_is_parsed_strictly(apply, function, readable, unreadable):
    assert apply(function, "string", [*readable, *unreadable]) == [
        *readable.values(),
        *[None] * len(unreadable),
    ]


def test_horizon_date_for_leap_day_is_end_of_february(apply):
    assert apply(
        dates.horizon_date, "timestamp_ntz", [datetime(2024, 2, 29, 23, 59)]
    ) == [date(2023, 2, 28)]


def test_reversed_date_range_has_no_days(apply):
    start, end = date(2022, 3, 26), date(2022, 3, 28)
    ranges = [(start, end), (start, start), (end, start)]
    assert apply(dates.calendar_days, "date date", ranges) == [
        [start, date(2022, 3, 27), end],
        [start],
        None,
    ]
    assert apply(dates.days_in_range, "date date", ranges) == [3, 1, 0]


def test_format_time_matches_strftime(apply):
    timestamp = datetime(2023, 3, 26, 2, 3, 4, 999_999)
    patterns = ["%Y%m%d_%H%M%S", "%d.%m.%Y 'at' %H", "plain"]
    formatted = apply(
        dates.format_time,
        "timestamp_ntz string",
        [(timestamp, pattern) for pattern in patterns],
    )
    assert formatted == [timestamp.strftime(pattern) for pattern in patterns]


def _parse_fields(line, separator):
    return transform(
        csv_text.fields_if_well_formed(csv_text.split_fields(line, separator)),
        csv_text.field_text,
    )


@given(
    st.lists(
        st.lists(st.text('ab ,;|"\\\t#é😀', max_size=6), min_size=1, max_size=5),
        min_size=30,
    ),
    st.sampled_from(",;|\t\\ "),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(apply, records, separator, quoting):
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=separator, quoting=quoting, lineterminator="\n"
    ).writerows(records)
    assert (
        apply(
            _parse_fields,
            "string string",
            [(line, separator) for line in buffer.getvalue().splitlines()],
        )
        == records
    )


def test_line_with_malformed_quoting_parses_to_null(apply):
    lines = ['"a', 'a,"b,c', '"a"b,c', '"a""', '"a""b"c']
    assert apply(_parse_fields, "string string", [(line, ",") for line in lines]) == [
        None
    ] * len(lines)


def test_split_fields_matches_csv_reader_on_all_short_lines(apply):
    def parse_line(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product('a,"', repeat=length)
    ]
    assert apply(
        _parse_fields, "string string", [(line, ",") for line in lines]
    ) == list(map(parse_line, lines))


def test_duplicate_names_are_suffixed_without_collisions(apply):
    headers = [["a", "b"], ["a", "a", "a.1", "a", "a.1"]]
    assert apply(csv_text.unique_names, "array<string>", headers) == [
        ["a", "b"],
        ["a", "a.2", "a.1", "a.3", "a.1.1"],
    ]


def test_very_long_field_is_not_truncated(apply):
    field = 'a"' * 100_000
    line = '"' + field.replace('"', '""') + '",b'
    assert apply(_parse_fields, "string string", [(line, ",")]) == [[field, "b"]]


@given(st.lists(st.text("a\r\n", max_size=7), min_size=60))
def test_has_second_line_agrees_with_split_lines(apply, texts):
    counts = [
        sum(map(bool, lines)) for lines in apply(csv_text.split_lines, "string", texts)
    ]
    assert apply(csv_text.has_second_line, "string", texts) == [
        count > 1 for count in counts
    ]
