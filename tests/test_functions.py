"""Tests for type conversions, measures and time arithmetic."""

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from orderloom.functions import conversion, measures, text, times
from tests.builders import parse_datetime, day, make_df

D = Decimal


def values(df, column):
    return [value for (value,) in df.select(column).collect()]


# Synthetic inputs, many deliberately malformed, mapped to their expected values per target type.
CONVERSION_CASES = {
    "AMOUNT": {
        " 12.5 ": D("12.5"),
        "+1e2": D(100),
        "0.00005": D("0.0001"),
        "-0.00005": D("-0.0001"),
        "12345678901234.12345": D("12345678901234.1235"),
        "99999999999999.99995": None,
        "98765432109876543210": None,
        "1e999999999": None,
        "1e-999999999": D(0),
        "0e50": D(0),
        **dict.fromkeys(
            ["1,234.50", "inf", "NaN", ".5", "1.5\n", "\t1", "１２", "", None]
        ),
    },
    "QUANTITY": {
        "2.5": D(2),
        "3.5": D(4),
        "-2.5": D(-2),
        "2.5000000000000001": D(3),
        "999999999999999999.5": None,
    },
    "MONEY": {"1.005": D("1.01"), "-1.005": D("-1.01")},
    "INTEGER": {"50.0": 50, "5e1": 50, "50.5": 51, "2147483648": None},
    "TIME": {
        " 2025-06-01 08:30:00 ": parse_datetime("2025-06-01 08:30"),
        "2025-06-01": parse_datetime("2025-06-01"),
        **dict.fromkeys(
            ["2025", "2025-02-30 00:00:00", "0000-00-00 00:00:00", "2025-06-01T08:30"]
        ),
        **dict.fromkeys(["2025-06-01 24:00:00", "45809.5", "today"]),
    },
    "SHEET_TIME": {
        "45809.5": parse_datetime("2025-06-01 12:00"),
        "45809.99999999": parse_datetime("2025-06-02"),
        "2025-06-01 08:30:00": parse_datetime("2025-06-01 08:30"),
        "99999999": None,
    },
    "DATE": {"2025-06-01 23:59:59": day("2025-06-01"), "2025-06-01 25:00:00": None},
}


@pytest.mark.parametrize("target", CONVERSION_CASES)
def test_strings_are_parsed_strictly(spark, target):
    cells = make_df(
        spark, "cell string", *((cell,) for cell in CONVERSION_CASES[target])
    )
    converted = values(
        cells, conversion.parse_column("cell", getattr(conversion, target))
    )
    assert dict(zip(CONVERSION_CASES[target], converted)) == CONVERSION_CASES[target]


def test_cast_outcome_classifies_each_cell(spark):
    expected = {
        None: "missing",
        "\\N": "missing",
        " nan": "unreadable",
        "1e14": "overflowing",
    }
    expected[" 1 "] = "converted"
    cells = make_df(spark, "cell string", *((cell,) for cell in expected))
    outcome = expr(conversion.cast_outcome_sql("cell", conversion.AMOUNT))
    assert values(cells, outcome) == list(expected.values())


def test_null_markers_match_exactly_and_blanks_include_unicode_whitespace(spark):
    cells = make_df(
        spark, "cell string", *zip([None, "", "nan", "NaN", " ", "\t\u3000", "\\N"])
    )
    assert values(cells, text.is_missing("cell")) == [
        True,
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert values(cells, text.is_blank("cell")) == [
        True,
        True,
        False,
        False,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("given_line", "expected"),
    [
        ((90, 95, 100, 2, 60), (90, 45, 30, "0.333333")),
        ((None, 95, 100, 2, 60), (95, "47.5", 35, "0.368421")),
        ((None, None, 100, 3, 120), (100, "33.3333", -20, "-0.2")),
        ((0, 95, 100, 1, 5), (0, 0, -5, None)),
        ((90, None, None, 0, None), (90, None, None, None)),
        ((None, None, None, 1, 5), (None, None, None, None)),
        (("0.0001", None, None, 2, 0), ("0.0001", "0.0001", "0.0001", 1)),
        (("0.01", None, None, 1, 500), ("0.01", "0.01", "-499.99", None)),
        (("9e13", None, None, "0.5", "-9e13"), ("9e13", None, None, None)),
    ],
)
def test_line_measures(spark, given_line, expected):
    columns = (*measures.NET_FIELDS, "quantity", "cost")
    lines = make_df(
        spark, ", ".join(f"{name} decimal(18,4)" for name in columns), given_line
    )
    net = measures.net_amount()
    profit = measures.gross_profit(net, "cost")
    price = measures.allocated_unit_price(net, "quantity")
    result = lines.select(
        net, price, profit, measures.gross_profit_rate(profit, net)
    ).first()
    assert tuple(result) == tuple(
        None if value is None else D(value) for value in expected
    )


@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(1, 10**12)), max_size=30
    )
)
def test_high_precision_division_avoids_double_rounding(spark, pairs):
    pairs = [*pairs, (149_999, 100_000), (150_000, 100_000), (-150_000, 100_000)]
    rows = [(D(n).scaleb(-8), D(d).scaleb(-4)) for n, d in pairs]
    sums = make_df(spark, "n decimal(38,8), d decimal(28,4)", *rows)
    expected_unscaled = [
        int(Fraction(abs(n), d) + Fraction(1, 2)) * (1 if n > 0 else -1)
        for n, d in pairs
    ]
    quotient = measures.divide_rounded(col("n"), col("d"))
    assert values(sums, quotient) == [
        D(unscaled).scaleb(-4) for unscaled in expected_unscaled
    ]


def test_local_times_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    # 02:45 does not exist in New York on this date because of the DST transition.
    dst_gap_time = times.timestamp_ntz_literal(parse_datetime("2025-03-09 02:45:10.5"))
    df = spark.range(1)
    assert values(df, times.floor_time(dst_gap_time, 30)) == [
        parse_datetime("2025-03-09 02:30")
    ]
    noon = times.timestamp_ntz_literal(parse_datetime("2025-03-09 12:00"))
    assert values(df, times.seconds_between(dst_gap_time, noon)) == [D("33289.5")]


def test_day_bucket_boundaries(spark):
    days = make_df(spark, "days int", *zip([-1, 30, 31, 180, 181, None]))
    expected = ["0-30", "0-30", "31-90", "91-180", "over_180", "unknown"]
    assert values(days, times.bucket_days(col("days"))) == expected
