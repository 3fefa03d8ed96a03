import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from churnlens.functions import replies as R
from churnlens.functions.dates import parse_iso_date
from churnlens.functions.hashing import bernoulli, pick, uniform_int
from churnlens.functions.numeric import failure_rate, risk_band, risk_percent, utc_date


def test_failure_rate_rounds_half_even_on_the_double(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (5, 8), (23, 40), (0, 7), (7, 7), (1, 0)], "f long, n long")
    got = [r[0] for r in df.select(failure_rate("f", "n")).collect()]
    assert got == [0.12, 0.38, 0.62, 0.57, 0.0, 1.0, None]


def test_failure_rate_matches_python_rounding_for_small_fractions(spark):
    pairs = [(f, n) for n in range(1, 61) for f in range(0, n + 1)]
    df = spark.createDataFrame(pairs, "f long, n long")
    got = df.select("f", "n", failure_rate("f", "n").alias("r")).collect()
    for row in got:
        assert row["r"] == round(row["f"] / row["n"] * 100) / 100


def test_risk_percent_and_band_apply_after_rounding(spark):
    probs = [0.399, 0.4, 0.699, 0.6996, 0.7, float("nan"), None, 0.0, 1.0]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    rows = df.select(risk_percent("p").alias("pct")).select("pct", risk_band("pct").alias("band")).collect()
    assert [r["band"] for r in rows] == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "LOW", "LOW", "LOW", "HIGH"]
    assert rows[3]["pct"] == 70.0
    assert math.isnan(rows[5]["pct"])


def _python_parse(text, error):
    """Brute-force reference: how Python's int() reads a stripped reply."""
    if error is not None or text is None:
        return 5, "fallback"
    try:
        value = int(text.strip())
    except ValueError:
        return 5, "fallback"
    if not -(2**31) <= value < 2**31:
        return 5, "fallback"
    return value, "ok" if 1 <= value <= 10 else "out_of_range"


# Replies made up for the test, including the odd shapes a model sends back.
REPLIES = [
    "7", " 7 ", "\n4 ", "\t3 \n", "10", "0", "11", "42", "100", "-1", "+4", "-0", "09", "000000007",
    "1_0", "1__0", "_1", "1_", "7.5", "7.", ".5", "7/10", "10/10", "Risk: 7", "seven", "ten", "", "   ",
    "１０", "٣", "８", " ８ ", "  6  ", " 9 ", "𝟙", "1-10", "N/A", "2147483647",
    "2147483648", "-2147483648", "-2147483649", "99999999999999999999", "+", "-", "+-1", "1 0",
    "I would rate this a 7 out of 10.", "٣٣", "\x1c5\x1f", "​5",
]


def test_reply_parse_agrees_with_python_int(spark):
    rows = [(i, t, None) for i, t in enumerate(REPLIES)] + [(1000, None, None), (1001, "7", "timeout")]
    df = spark.createDataFrame(rows, "id int, reply_text string, error string")
    parsed = R.parse_reply("reply_text", "error")
    got = df.select("id", "reply_text", "error", parsed["score"].alias("s"), parsed["status"].alias("st")).collect()
    for r in got:
        assert (r["s"], r["st"]) == _python_parse(r["reply_text"], r["error"]), repr(r["reply_text"])


def test_parse_iso_date_is_strict(spark):
    ok = spark.createDataFrame([("2026-07-01",), (None,), ("2024-02-29",)], "t string")
    assert [r[0] for r in ok.select(parse_iso_date("t")).collect()] == [dt.date(2026, 7, 1), None, dt.date(2024, 2, 29)]
    for bad in ["2026-02-30", "2026/07/01", "", "2026-7-1", "20260701"]:
        df = spark.createDataFrame([(bad,)], "t string")
        with pytest.raises(Exception):
            df.select(parse_iso_date("t")).collect()


def test_keyed_draws_do_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(F.format_string("k%05d", "id").alias("k"))
    cols = [uniform_int(42, "u", 1, 12, F.col("k")).alias("u"), bernoulli(42, "b", 0.25, F.col("k")).alias("b"),
            pick(42, "p", ["x", "y", "z"], F.col("k")).alias("p")]
    one = sorted(df.coalesce(1).select("k", *cols).collect())
    many = sorted(df.repartition(7).select("k", *cols).collect())
    assert one == many
    us = [r["u"] for r in one]
    assert min(us) == 1 and max(us) == 12
    share = sum(r["b"] for r in one) / len(one)
    assert 0.2 < share < 0.3
    assert {r["p"] for r in one} == {"x", "y", "z"}


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    prior = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2026, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior)
