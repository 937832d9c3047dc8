"""Test edge cases of the date, money, JSON, text and search functions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from spend_ledger.functions import dates, json_values, money
from spend_ledger.functions.search import count_at_most
from spend_ledger.functions.text import format_cell
from spend_ledger.settings import Settings
from tests.support import at, make_dataframe, records


def evaluate(spark, column):
    return records(spark.range(1).select(column.alias("value")))[0]["value"]


@pytest.mark.parametrize(
    ("moment", "month"),
    [
        ("2027-01-31 23:59", "202612"),
        ("2027-02-01 00:00", "202701"),
        ("2027-10-15", "202709"),
        ("2028-03-31", "202802"),
    ],
)
def test_previous_month_is_zero_padded_and_handles_year_boundary(moment, month):
    assert dates.previous_month_key(at(moment)) == month


def test_business_month_rolls_over_before_utc_month():
    month_boundary_settings = Settings(as_of=at("2026-01-31 15:00"))
    assert month_boundary_settings.today == date(2026, 2, 1)
    assert (month_boundary_settings.last_month, month_boundary_settings.base_month) == (
        "202601",
        "202512",
    )
    assert dates.previous_month_key(month_boundary_settings.as_of) == "202512"


def test_settings_reject_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        Settings(as_of=datetime.fromisoformat("2026-02-07"))


def test_batch_run_times_use_local_time_zone():
    assert dates.monthly_run_time("202512", "Asia/Tokyo") == at("2026-01-04 18:00")
    assert dates.next_daily_run_time(at("2026-02-07 17:00"), "Asia/Tokyo") == at(
        "2026-02-07 17:00"
    )
    assert dates.next_daily_run_time(at("2026-02-07 17:01"), "Asia/Tokyo") == at(
        "2026-02-08 17:00"
    )


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "Europe/Berlin"])
@pytest.mark.parametrize("month", ["202506", "202511", "202512"])
def test_month_close_time_matches_monthly_run_time(spark, month, zone):
    assert evaluate(
        spark, dates.month_close_time(lit(month), zone)
    ) == dates.monthly_run_time(month, zone)


@pytest.mark.parametrize(
    ("moment", "day"),
    [
        ("2026-04-30 14:59:59.999999", "2026-04-30"),
        ("2026-04-30 15:00", "2026-05-01"),
        ("1969-12-31 14:59", "1969-12-31"),
    ],
)
def test_local_date_rolls_over_at_local_midnight(spark, moment, day):
    assert (
        evaluate(spark, dates.format_local_date(lit(at(moment)), "Asia/Tokyo")) == day
    )


def test_elapsed_time_rounds_down_when_negative(spark):
    start = lit(at("2026-01-01 00:00:00.0005"))
    end = lit(at("2026-01-01"))
    assert evaluate(spark, dates.elapsed(start, end, dates.MILLISECOND)) == -1


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(st.none() | st.integers(-(10**15), 10**15), max_size=30))
def test_exact_sum_matches_integer_arithmetic(spark, millionths):
    df = make_dataframe(
        spark,
        [{"cost": None if value is None else value / 10**6} for value in millionths],
        "cost double",
    )
    non_null_values = [value for value in millionths if value is not None]
    assert df.agg(money.exact_sum()).first()[0] == (
        Decimal(sum(non_null_values)).scaleb(-6) if non_null_values else None
    )


def test_exact_sum_nets_large_charge_and_refunds_to_zero(spark):
    amounts = [
        20_000_000_000.15,
        -7_000_000_000.05,
        -7_000_000_000.05,
        -6_000_000_000.05,
    ]
    assert (
        make_dataframe(spark, [{"cost": amount} for amount in amounts], "cost double")
        .agg(money.exact_sum())
        .first()[0]
        == 0
    )


def test_exact_sum_does_not_overflow_when_millionths_exceed_int64(spark):
    df = spark.range(100_000).selectExpr("999999999.999999D AS cost")
    assert df.agg(money.exact_sum()).first()[0] == Decimal("99999999999999.9")


@pytest.mark.parametrize(
    ("base", "latest", "growth"),
    [
        ("100", "130.05", 30.1),
        ("100000000", "130049999.999999", 30.0),
        ("3", "4", 33.3),
        ("0.000001", "1000", 99999999900.0),
    ],
)
def test_growth_pct_rounds_half_up_without_double_rounding(spark, base, latest, growth):
    amounts = (lit(Decimal(text)).cast(money.MONEY) for text in (base, latest))
    assert evaluate(spark, money.growth_pct(*amounts)) == growth


def test_json_parsing_accepts_only_a_single_well_formed_object(spark):
    # The malformed samples are synthetic.
    valid_texts = [
        "{}",
        ' \n{"a": 1}\t',
        '{"a": 1, "a": 2}',
        '{"unparsed": "x", "items": 1}',
    ]
    invalid_texts = [None, "", "null", "1", "[]", '[{"a": 1}]']
    invalid_texts += [
        '{"a": 1',
        '{"a": 1}x',
        "{},{}",
        "{}]}",
        '{"a": NaN}',
        '{"b": tru}',
    ]
    valid_texts += [
        '{"a": 1, "end": "x", "end of text": "x"}',
        '{"a": {"b": 1, "b": 2}}',
        '{"a": "\\\\", "b\\"": "]}"}',
    ]
    invalid_texts += [
        '{"a": 1},{"end": true}]} junk',
        '{},{"end of text": true}]}',
        '{}],"items":[{}',
    ]
    invalid_texts += ['{"a": "', '"\\' * 50_001]
    df = make_dataframe(
        spark, [{"text": text} for text in valid_texts + invalid_texts], "text string"
    )
    parsed_df = json_values.with_json_object(df, "text", ["a"]).filter(
        "json IS NOT NULL"
    )
    assert sorted(row.text for row in parsed_df.select("text").collect()) == sorted(
        valid_texts
    )


def test_json_extraction_preserves_field_types(spark):
    texts = [
        '{"a": "7"}',
        '{"a": 7}',
        '{"a": 7.0}',
        '{"a": true}',
        '{"A": 7}',
        '{"b": {"a": 7}}',
        '{"a": "\\u00e9"}',
    ]
    df = make_dataframe(spark, [{"text": text} for text in texts], "text string")
    parsed_df = json_values.with_json_object(df, "text", ["a"])
    actual = parsed_df.select(
        json_values.json_string("json.a"), json_values.json_integer("json.a")
    ).collect()
    assert [tuple(row) for row in actual] == [
        ("7", None),
        (None, 7),
        *[(None, None)] * 4,
        ("é", None),
    ]


@pytest.mark.parametrize(
    ("value", "text"),
    [
        ("CAST(NULL AS DOUBLE)", "None"),
        ("NULL", "None"),
        ("true", "True"),
        ("12L", "12"),
        ("1.005D", "1.01"),
        ("-1.005D", "-1.01"),
        ("-0.004D", "0.00"),
        ("1e7D", "10000000.00"),
        ("1e40D", "1" + "0" * 40 + ".00"),
        ("2.5BD", "2.50"),
        ("double('NaN')", "NaN"),
        ("' a|b '", " a|b "),
        ("DATE '2026-02-07'", "2026-02-07"),
    ],
)
def test_cells_are_formatted_by_data_type(spark, value, text):
    df = spark.range(1).selectExpr(f"{value} AS cell")
    assert df.select(format_cell(df.schema["cell"])).first()[0] == text


def test_binary_search_count_matches_linear_scan(spark):
    bounds = [2, 3, 3, 7, 8, 13, 20, 21]
    counts_df = spark.range(24).select(
        "id", count_at_most(lit(bounds), col("id"), len(bounds))
    )
    assert all(
        count == sum(bound <= value for bound in bounds)
        for value, count in counts_df.collect()
    )
