import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from velomart.functions import cents, line_amount, loyalty_points_from_spend, parse_date_text, percent_of


def test_date_text_rule(spark):
    cases = {
        "2017-3-9": dt.date(2017, 3, 9),
        "2017-03-09": dt.date(2017, 3, 9),
        "  2017-03-09  ": dt.date(2017, 3, 9),
        "2016-02-29": dt.date(2016, 2, 29),
        "2017-02-30": None,
        "0000-00-00": None,
        "": None,
        "   ": None,
        "unknown": None,
        "2016/05/04": None,
        "31-12-2017": None,
        "2017-003-09": None,
        "17-03-09": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", parse_date_text("t").alias("d")).collect()}
    assert got == cases


def test_money_rounding(spark):
    df = spark.createDataFrame(
        [(1, D("10.05"), D("0.10")), (3, D("0.35"), D("0.50")), (None, D("1.00"), D("0.00"))],
        "quantity int, list_price decimal(10,2), discount decimal(4,2)",
    )
    got = [r.c for r in df.select(cents(line_amount()).alias("c")).collect()]
    assert got == [D("9.05"), D("0.53"), None]


def test_loyalty_points_round_twice(spark):
    spend = [D("114.96"), D("105.00"), D("125.00"), D("18.09"), D("104.99"), None]
    df = spark.createDataFrame([(s,) for s in spend], "s decimal(38,4)")
    got = [r.p for r in df.select(loyalty_points_from_spend(F.col("s")).alias("p")).collect()]
    assert got == [D("12.00"), D("10.00"), D("12.00"), D("2.00"), D("10.00"), None]


def test_percent_of_zero_whole_is_null(spark):
    df = spark.createDataFrame([(D("1"), D("0")), (D("1"), D("3")), (D("2"), None)], "a decimal(38,4), b decimal(38,4)")
    got = [r.p for r in df.select(percent_of(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [None, D("33.33"), None]
