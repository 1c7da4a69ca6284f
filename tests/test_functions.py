"""Tests that compare column expressions against exact arithmetic and Python's standard library."""

import csv
import io
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, zeroifnull

from tests.support import make_dataframe, records, settings
from tillhouse.functions import cells, clock, money, text


def evaluate_expression(spark, schema, rows, expression):
    return [
        row["result"]
        for row in records(
            make_dataframe(spark, schema, rows).select(expression.alias("result"))
        )
    ]


def parse_texts(spark, parser, texts):
    return dict(
        zip(
            texts,
            evaluate_expression(
                spark, "t string", [(t,) for t in texts], parser(col("t"))
            ),
            strict=True,
        )
    )


def round_half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_session(request, spark):
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    ):
        yield spark


def test_line_total_rounds_decimal_product_half_up(spark):
    rng = Random(1)
    rows = [
        (1, 1.005),
        (3, 12.345),
        (2**31 - 1, 1e-11),
        (1, 12.3449999999999),
        (2**31 - 1, 99.99),
    ]
    rows += [
        (rng.randint(1, 500), round(rng.uniform(0.001, 900), rng.randint(1, 5)))
        for _ in range(500)
    ]
    expected = [round_half_up(units * Decimal(str(price))) for units, price in rows]
    assert (
        evaluate_expression(spark, "u int, p double", rows, money.line_total("u", "p"))
        == expected
    )


def test_line_total_does_not_overflow_on_large_prices(any_session):
    rows = [(2, 1e30), (2, 12345678901.125)]
    totals = evaluate_expression(
        any_session, "u int, p double", rows, money.line_total("u", "p")
    )
    assert totals == pytest.approx([2e30, 24691357802.25], rel=1e-15)


def test_split_amount_parts_sum_to_decimal_representation(any_session):
    amounts = [
        0.1,
        -40.2,
        1.005,
        0.000000000001,
        99999999999.999,
        9999999999999.99,
        123456789012345.6,
        1e20,
    ]
    parts = array(*map(zeroifnull, money.split_amount("a").values()))
    results = evaluate_expression(
        any_session, "a double", [(a,) for a in amounts], parts
    )
    scale_factors = [Decimal("0.01"), Decimal("1e-12"), 1]
    reconstructed = [
        sum(
            Decimal(str(part)) * factor
            for part, factor in zip(row_parts, scale_factors, strict=True)
        )
        for row_parts in results
    ]
    assert reconstructed == [Decimal(str(amount)) for amount in amounts]


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([0.1, 0.2, None], 0.3, 0.15),
        ([1.0025, 1.0025], 2.01, 1.0),
        ([-0.004, -0.001], -0.01, 0.0),
        ([20.0, 2e27], 2e27, 1e27),
        ([8e25, 8e25], 1.6e26, 8e25),
        ([1e17, 20.01, -1e17], 20.01, 6.67),
        ([1e12, 0.02], 1000000000000.02, 500000000000.01),
        ([1e300], 1e300, 1e300),
        ([None], None, None),
    ],
)
def test_amount_total_preserves_precision_across_magnitudes(
    any_session, amounts, total, mean
):
    amount_total = money.AmountTotal.of("a")
    aggregates = array(amount_total.amount(), amount_total.mean(F.count("a")))
    assert evaluate_expression(
        any_session, "a double", [(a,) for a in amounts], aggregates
    ) == [[total, mean]]


def test_rounded_mean_rounds_half_away_from_zero(any_session):
    rng = Random(2)
    rows = [
        (Decimal("0.03"), 2),
        (Decimal("-0.03"), 2),
        (Decimal("49999999999.99"), 10**13),
        (Decimal("5e10"), 10**13),
    ]
    rows += [
        (Decimal(rng.randint(-9000, 9000)) / 1000, rng.randint(1, 8))
        for _ in range(500)
    ]
    with localcontext(prec=60):
        expected = [round_half_up(total / count) for total, count in rows]
    mean = money.rounded_mean(col("t"), col("n"))
    assert evaluate_expression(
        any_session, "t decimal(38,12), n long", [*rows, (Decimal(0), 0)], mean
    ) == [
        *expected,
        None,
    ]


def test_parse_date_requires_valid_full_iso_date(any_session):
    invalid_values = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29T00:00",
        "29/02/2024",
        "0000-01-01",
        "2024-02-29\n",
        "",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_values)
    assert parse_texts(any_session, text.parse_date, expected) == expected


def test_parse_units_truncates_and_requires_positive_int32(any_session):
    invalid_values = [
        "0",
        "0.999999999999999999",
        "-1",
        "2147483648",
        "1,5",
        "3d",
        "dos",
        "",
        None,
    ]
    expected = {
        "3.7": 3,
        "03": 3,
        "+4": 4,
        "2147483647.999999999999": 2**31 - 1,
    } | dict.fromkeys(invalid_values)
    assert parse_texts(any_session, text.parse_units, expected) == expected


def test_parse_price_requires_finite_positive_value(any_session):
    invalid_values = [
        "0.00",
        "-1",
        "NaN",
        "Infinity",
        "1e999",
        "1e-999",
        "12,5",
        "Q12.5",
        "5f",
        ".",
        "",
    ]
    expected = {"12.345": 12.345, ".5": 0.5, "1.0E-4": 0.0001} | dict.fromkeys(
        invalid_values
    )
    assert parse_texts(any_session, text.parse_price, expected) == expected


def test_title_case_splits_on_spaces_only(spark):
    expected = {"  eL  ÑANDÚ ": "El  Ñandú", "a-b y\tc": "A-b Y\tc", "": "", None: None}
    assert parse_texts(spark, text.title_case, expected) == expected


def test_parse_instant_applies_offsets_and_defaults_to_utc(any_session):
    noon = datetime(2025, 4, 1, 12, tzinfo=UTC)
    equivalent_times = [
        "T12:00:00Z",
        "T12:00:00",
        "T12:00",
        "T12:00Z",
        "T06:00:00-06:00",
        "T17:45:00.0+0545",
        "T13:00+01",
    ]
    invalid_times = ["", " 12:00:00", "T25:00:00Z", "T12:00:00 UTC", "T12:00:00Z\n"]
    expected = (
        {f"2025-04-01{time}": noon for time in equivalent_times}
        | {f"2025-04-01{time}": None for time in invalid_times}
        | {"2025-04-01T12:00:00.1234569Z": noon + timedelta(microseconds=123456)}
    )
    assert parse_texts(any_session, clock.parse_instant, expected) == expected


def test_dates_and_periods_use_utc_including_before_epoch(any_session):
    rows = [
        (datetime(2025, 3, 31, 23, 59, 59, tzinfo=UTC),),
        (datetime(1969, 12, 31, 23, 30, tzinfo=UTC),),
    ]
    assert evaluate_expression(
        any_session, "t timestamp", rows, clock.utc_date("t")
    ) == [t.date() for (t,) in rows]
    hours = evaluate_expression(
        any_session, "t timestamp", rows, clock.period_start("t", timedelta(hours=1))
    )
    assert hours == [t.replace(minute=0, second=0) for (t,) in rows]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_cells_round_trips_csv_writer_output(spark, quoting):
    rng = Random(3)
    rows = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    rows.append(['",x' * 50_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    lines = [(line,) for line in buffer.getvalue().splitlines()]
    assert (
        evaluate_expression(spark, "line string", lines, cells.split_cells("line"))
        == rows
    )
