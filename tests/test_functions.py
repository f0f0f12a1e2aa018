import datetime as dt
import math

from pyspark.sql import functions as F

from starload.functions import number_value, parse_registered, parse_stored_date, text_key


def _one(spark, expr, value, schema="v STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_number_value_accepts_plain_decimals(spark):
    assert _one(spark, number_value, " 1.5 ") == 1.5
    assert _one(spark, number_value, "1e1") == 10.0
    assert _one(spark, number_value, "-.5") == -0.5
    assert _one(spark, number_value, "+7.") == 7.0
    assert math.isnan(_one(spark, number_value, "NaN"))
    assert _one(spark, number_value, "-Infinity") == float("-inf")
    assert _one(spark, number_value, "inf") == float("inf")


def test_number_value_rejects_other_forms(spark):
    for text in ["1d", "1f", "0x1p3", "", "  ", "12,5", "north", "1_0", None]:
        assert _one(spark, number_value, text) is None, text


def test_parse_registered_accepts_one_to_six_fraction_digits(spark):
    assert _one(spark, parse_registered, "2001-02-03T04:05:06.789Z") == dt.datetime(2001, 2, 3, 4, 5, 6, 789000)
    assert _one(spark, parse_registered, "2001-02-03T04:05:06.7Z") == dt.datetime(2001, 2, 3, 4, 5, 6, 700000)
    assert _one(spark, parse_registered, "2001-02-03T04:05:06.789123Z") == dt.datetime(2001, 2, 3, 4, 5, 6, 789123)
    for bad in ["2001-02-03T04:05:06Z", "2001-02-30T04:05:06.789Z", "2001-2-3T04:05:06.789Z",
                "not-a-date", "2001-02-03T04:05:06.1234567Z", None]:
        assert _one(spark, parse_registered, bad) is None, bad


def test_stored_dates_take_one_to_three_digits(spark):
    assert _one(spark, parse_stored_date, "2001-02-03T04:05:06.789Z") == dt.date(2001, 2, 3)
    assert _one(spark, parse_stored_date, "2001-02-03T04:05:06.7Z") == dt.date(2001, 2, 3)
    assert _one(spark, parse_stored_date, "2001-02-03T04:05:06.789123Z") is None
    assert _one(spark, parse_stored_date, "unknown") is None


def test_stored_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, parse_stored_date, "2021-01-01T01:00:00.000Z") == dt.date(2021, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_text_key_is_md5_hex_and_null_safe(spark):
    assert _one(spark, text_key, "abc") == "900150983cd24fb0d6963f7d28e17f72"
    assert _one(spark, text_key, None) is None


def test_days_and_hours_are_utc_in_any_session_zone(spark, sf0001):
    from starload.plans import responses, topic
    jobs = [topic.hourly_message_volume, topic.approx_distinct_users_daily, responses.reject_reason_daily]
    utc = [sorted(map(tuple, job(spark, sf0001).collect())) for job in jobs]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = [sorted(map(tuple, job(spark, sf0001).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert other == utc
