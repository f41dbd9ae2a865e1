"""Edge cases of the scalar functions, on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from reelpulse.functions import casing
from reelpulse.functions.core import (
    churn_risk,
    email_is_valid,
    engagement_rate,
    json_list,
    json_value,
    like_ascii,
    normalize_email,
    round_ratio,
    round_ratio_long,
    user_segment,
    watch_seconds,
)
from reelpulse.functions.periods import period_dates
from reelpulse.operators.content import completion_band

AS_OF = dt.datetime(2025, 12, 31, 23, 59, 59)


def one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_engagement_rate_rounds_half_up_and_is_null_for_zero_views(spark):
    assert one(spark, engagement_rate("l", "s", "v"), [(30, 10, 300), (1, 0, 0)], "l long, s long, v long") == [13.33, None]


def test_round_ratio_is_exact_half_up(spark):
    got = one(spark, round_ratio("n", "d", 2), [(201, 200), (1005, 100000)], "n long, d long")
    assert got == [1.01, 0.01]
    assert one(spark, round_ratio_long("n", "d"), [(5, 2), (3, 2), (1, 3)], "n long, d long") == [3, 2, 0]


def test_watch_seconds_is_exact(spark):
    rows = [(Decimal("50.00"), 199), (Decimal("50.50"), 199), (None, 10), (Decimal("10.00"), None)]
    got = one(spark, watch_seconds("c", "d"), rows, "c decimal(5,2), d long")
    assert got == [99.5, 100.495, None, None]


def test_like_ascii_folds_only_a_to_z_and_keeps_wildcards(spark):
    rows = [("delivery",), ("abc",), ("É",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    assert [r[0] for r in df.select(like_ascii("t", "LIVE")).collect()] == [True, False, False, None]
    assert [r[0] for r in df.select(like_ascii("t", "a_c")).collect()] == [False, True, False, None]
    assert [r[0] for r in df.select(like_ascii("t", "é")).collect()] == [False, False, False, None]


def test_churn_risk_uses_exact_elapsed_time(spark):
    day = dt.timedelta(days=1)
    rows = [(AS_OF - 14 * day,), (AS_OF - 14 * day - dt.timedelta(seconds=1),), (AS_OF - 30 * day,),
            (AS_OF - 30 * day - dt.timedelta(seconds=1),), (None,)]
    got = one(spark, churn_risk("t", AS_OF), rows, "t timestamp_ntz")
    assert got == ["low", "medium", "medium", "high", "high"]


def test_segment_first_match(spark):
    rows = [(61, "low"), (61, "medium"), (61, "high"), (30, "high"), (0, "high"), (0, "low")]
    got = one(spark, user_segment("s", "r"), rows, "s long, r string")
    assert got == ["power_user", "new", "inactive", "casual", "inactive", "new"]


def test_completion_bands(spark):
    rows = [(None,), (Decimal("24.99"),), (Decimal("25"),), (Decimal("75"),), (Decimal("90"),), (Decimal("120"),)]
    got = one(spark, completion_band("c"), rows, "c decimal(5,2)")
    assert got == ["0-25%", "0-25%", "25-50%", "75-90%", "90-100%", "90-100%"]


def test_json_list_parses_arrays_only(spark):
    rows = [('["a"]',), ("a,b",), (None,), ('{"a": 1}',), ('["a", "b"',), ("[]",)]
    assert one(spark, json_list("t"), rows, "t string") == [["a"], [], None, [], [], []]


def test_email_validity_is_checked_before_normalizing(spark):
    # Made-up addresses for the test.
    rows = [("a@b.co",), (" a@b.co",), ("a@b",), ("a@@b.co",), ("a b@c.de",), ("x@y.z ",), ("A@B.CO",)]
    assert one(spark, email_is_valid("e"), rows, "e string") == [True, False, False, False, False, False, True]
    assert one(spark, normalize_email("e"), [(" A@B.Co\t",)], "e string") == ["a@b.co"]


def test_case_conversion_does_not_round_trip_after_a_digit():
    assert casing.to_snake("videoR2Key") == "video_r2key"
    assert casing.to_camel("r2_key") == "r2Key"
    assert casing.to_snake(casing.to_camel("r2_key")) == "r2key"
    assert casing.to_camel("title_km") == "titleKm"


def test_case_conversion_columns_agree_with_python(spark):
    names = ["title_km", "r2_key", "a_b_c", "x__y", "_lead", "videoR2Key", "ageRating", "already"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    camel = [r[0] for r in df.select(casing.camel_case("n")).collect()]
    snake = [r[0] for r in df.select(casing.snake_case("n")).collect()]
    assert camel == [casing.to_camel(n) for n in names]
    assert snake == [casing.to_snake(n) for n in names]


def test_seven_day_period_spans_eight_dates():
    assert period_dates("7d", AS_OF) == (dt.date(2025, 12, 24), dt.date(2025, 12, 31))
    assert period_dates("bogus", AS_OF) == (dt.date(2025, 12, 24), dt.date(2025, 12, 31))


def test_only_text_that_is_one_json_value_is_parsed(spark):
    """Made-up bodies, most of them broken on purpose."""
    good = ['{"a":1}', ' {"a": "x]"} ', '{}', '{"a":[1,{"b":2}]}']
    bad = ['{"a":1}]', '{"a":1}] tail', '{"a":1} tail', '{"a":NaN}', "{'a':1}", '{"a":1},{"b":2}', '{"a":1', '[1]', "", None]
    parsed = one(spark, json_value("t", "{", "map<string,string>"), [(t,) for t in good + bad], "t string")
    assert [p is not None for p in parsed] == [True] * len(good) + [False] * len(bad)
    lists = one(spark, json_list("t"), [('["a"]',), ('["a"]] tail',), ('["a"], "b"',)], "t string")
    assert lists == [["a"], [], []]
