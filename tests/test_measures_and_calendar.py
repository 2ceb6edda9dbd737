"""Line measures, percentages and calendar attributes."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ingot.functions.ratios import safe_pct, safe_ratio
from ingot.plans.gold import calendar, line_measures


def test_line_measures_round_once_and_propagate_nulls(spark):
    df = spark.createDataFrame([(1, Decimal("1.0050"), Decimal("0.0040"), Decimal("0.00")),
                                (2, Decimal("10"), Decimal("4"), None)],
                               "q int, p decimal(10,4), c decimal(10,4), d decimal(3,2)")
    rows = df.select(*line_measures(F.col("q"), F.col("p"), F.col("c"), F.col("d"))).collect()
    assert tuple(rows[0]) == (Decimal("1.01"), Decimal("0.00"), Decimal("1.00"))
    assert tuple(rows[1]) == (None, Decimal("8.00"), None)


def test_percentages_are_exact_and_half_up(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("8.00")), (Decimal("5"), Decimal("0")),
                                (Decimal("-1.00"), Decimal("8.00")), (None, Decimal("1"))],
                               "x decimal(14,2), y decimal(14,2)")
    got = [tuple(r) for r in df.select(safe_pct(F.col("x"), F.col("y")), safe_ratio(F.col("x"), F.col("y")))
           .collect()]
    assert got == [(Decimal("12.50"), Decimal("0.13")), (None, None), (Decimal("-12.50"), Decimal("-0.13")),
                   (None, None)]


def test_calendar_edges(spark):
    orders = spark.createDataFrame([(dt.date(2020, 2, 15),), (dt.date(2021, 1, 1),)], "order_date date")
    days = {r["full_date"]: r for r in calendar(orders).collect()}
    assert min(days) == dt.date(2020, 2, 1) and max(days) == dt.date(2021, 1, 1)
    assert len(days) == (dt.date(2021, 1, 1) - dt.date(2020, 2, 1)).days + 1
    assert days[dt.date(2020, 2, 29)]["is_last_day_of_month"]
    new_year = days[dt.date(2021, 1, 1)]
    assert (new_year["week"], new_year["year"], new_year["date_id"]) == (53, 2021, 20210101)
    assert new_year["day_of_week"] == "Friday" and new_year["month_name"] == "January"
    assert days[dt.date(2020, 2, 1)]["is_weekend"] and days[dt.date(2020, 2, 1)]["is_first_day_of_month"]
    assert calendar(orders.limit(0)).count() == 0


def test_percentages_are_rounded_once(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from ingot.functions.ratios import safe_pct, safe_ratio
    # 697.90 of 1832.48 lies just below a half; the others are a half, signs, zero, null and large sums.
    pairs = [("697.90", "1832.48"), ("1.00", "8.00"), ("-1.00", "1600.00"), ("1.00", "-3.00"), ("5.00", "0.00"), (None, "1.00"),
             ("99999999999999999999.99", "3.00"), ("0.01", "99999999999999999999.99")]
    rows = spark.createDataFrame([(a and Decimal(a), b and Decimal(b)) for a, b in pairs], "x decimal(24,2), y decimal(24,2)")
    got = rows.select(safe_pct(F.col("x"), F.col("y"), "decimal(30,2)"), safe_ratio(F.col("x"), F.col("y"))).collect()

    def exact(x, y, factor):
        return None if x is None or not Decimal(y) else (Decimal(x) * factor / Decimal(y)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    import decimal
    with decimal.localcontext(prec=60):
        assert [tuple(r) for r in got] == [(exact(a, b, 100), exact(a, b, 1)) for a, b in pairs]
    assert got[0][0] == Decimal("38.08")
