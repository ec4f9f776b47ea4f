import datetime as dt

from pyspark.sql import functions as F

from marketmart.functions import percent_change, round_half_up, title_case
from marketmart.plans.facts import build_time_dim
from marketmart.sources import parse_iso_date


def test_title_case_starts_words_after_any_non_alphanumeric(spark):
    df = spark.createDataFrame(
        [(" o'neil-SMITH a&b inc. ",), ("3M co",), (None,), ("",), ("éCOLE  ünï",)], "n string"
    )
    got = [r[0] for r in df.select(title_case(F.col("n"))).collect()]
    assert got == ["O'Neil-Smith A&B Inc.", "3m Co", None, "", "École  Ünï"]


def test_title_case_is_idempotent(spark):
    df = spark.createDataFrame([("ACME  corp.-x",), ("  mixed CASE name ",)], "n string")
    once = df.select(title_case(F.col("n")).alias("n"))
    twice = once.select(title_case(F.col("n")).alias("n"))
    assert once.collect() == twice.collect()


def test_round_half_up_rounds_as_written(spark):
    df = spark.createDataFrame([(0.145,), (0.125,), (-0.125,), (1.005,), (0.197,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up(F.col("x"), 2, "decimal(5,2)")).collect()]
    assert [None if v is None else float(v) for v in got] == [0.15, 0.13, -0.13, 1.01, 0.2, None]


def test_percent_change_handles_zero_and_null(spark):
    df = spark.createDataFrame([(100.0, 106.0), (200.0, 201.0), (0.0, 1.0), (None, 150.0), (50.0, 45.0)], "o double, c double")
    got = [r[0] for r in df.select(percent_change(F.col("o"), F.col("c"))).collect()]
    assert got == [6.0, 0.5, None, None, -10.0]


def test_parse_iso_date_is_strict(spark):
    texts = ["2021-02-03", "2021-02-30", "2021/02/03", "03-02-2021", "", "N/A", "2021-2-3", None, "2021-02-03\n", " 2021-02-03", "12021-2-03"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("t"))).collect()]
    assert got == [dt.date(2021, 2, 3)] + [None] * 10


def test_calendar_rows(spark):
    cal = build_time_dim(spark)
    assert cal.count() == 11323
    first = cal.filter(F.col("date") == "2000-01-01").first()
    assert (first.time_id, first.week_of_year, first.day_of_week, first.is_weekend) == (1, 52, 6, True)
    assert (first.month_name, first.day_name) == ("January  ", "Saturday ")
    late = cal.filter(F.col("date") == "2024-12-30").first()
    assert (late.year, late.week_of_year, late.day_of_week, late.is_weekend) == (2024, 1, 1, False)
