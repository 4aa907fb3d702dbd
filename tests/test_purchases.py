import datetime
from decimal import Decimal

import pytest

from ridgeline.operators.quantiles import exact_median
from ridgeline.plans import purchases as pu
from ridgeline.sources.schemas import AMENITIES, PAYMENT_METHODS, PURCHASES, SHOPPERS
from tests.oracle import assert_same_rows

DAY = datetime.date(2021, 8, 5)


def test_prefixes_are_the_52_vancouver_areas():
    assert len(pu.LOCAL_PREFIXES) == 52 and pu.LOCAL_PREFIXES[0] == "V5A" and pu.LOCAL_PREFIXES[-1] == "V6Z"


def test_payment_type_needs_own_card(spark):
    shoppers = spark.createDataFrame([(1, "ON", "M1A 1A1", DAY), (2, "ON", "M1A 1A1", DAY)], SHOPPERS)
    methods = spark.createDataFrame([(10, 1, "credit"), (20, 2, "debit")], PAYMENT_METHODS)
    purchases = spark.createDataFrame(
        [(1, 1, 10, None, DAY, Decimal("10.00")), (2, 1, 20, None, DAY, Decimal("90.00")),
         (3, 1, None, None, DAY, Decimal("5.00"))], PURCHASES)
    got = [tuple(r) for r in pu.avg_by_payment_type(purchases, shoppers, methods).collect()]
    assert got == [("credit", 10.0)]
    mismatch = [tuple(r) for r in pu.purchase_card_mismatch(purchases, methods).collect()]
    assert mismatch == [(2, 1, 20, 2)]


def test_flags_median_and_cuisine(spark):
    shoppers = spark.createDataFrame(
        [(1, "BC", "V5A 1B2", DAY), (2, "bc", "V5B 1B2", DAY), (3, None, None, DAY), (4, "BC", "v5a 1b2", DAY)],
        SHOPPERS)
    flags = dict(tuple(r) for r in pu.local_customer_flag(shoppers).collect())
    assert flags == {1: 1, 2: 1, 3: 0, 4: 0}
    table = spark.createDataFrame([("V5A",), ("V5A",)], "pcprefix string")
    assert dict(tuple(r) for r in pu.local_customer_flag(shoppers, table).collect()) == {1: 1, 2: 0, 3: 0, 4: 0}
    purchases = spark.createDataFrame(
        [(1, 1, None, 7, DAY, Decimal("1.01")), (2, 1, None, 8, DAY, Decimal("2.02")),
         (3, 4, None, 9, DAY, Decimal("3.00"))], PURCHASES)
    rows = [tuple(r) for r in pu.spend_by_residency(purchases, shoppers, prefixes=["V5A"]).collect()]
    assert rows == [(False, True, 2, pytest.approx(1.515), pytest.approx(1.515)), (True, False, 1, 3.0, 3.0)]
    amenities = spark.createDataFrame(
        [(7, "restaurant", {"cuisine": "Thai,SUSHI"}, 0.0, 0.0), (8, "cafe", {"cuisine": "sushi"}, 0.0, 0.0),
         (9, "restaurant", None, 0.0, 0.0)], AMENITIES)
    assert [tuple(r) for r in pu.cuisine_spend(purchases, shoppers, amenities, prefixes=["V5A"]).collect()] == [
        (1, 1.01)]


def test_exact_median_against_sorting(spark):
    import random

    rng = random.Random(5)
    rows = [("hot", rng.randint(0, 50)) for _ in range(3000)] + [("cold", rng.randint(0, 9)) for _ in range(7)]
    rows += [("even", 1), ("even", 4), ("one", 3), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v", partitions=7).collect()}
    for group in ("hot", "cold", "even", "one"):
        values = sorted(v for g, v in rows if g == group)
        n = len(values)
        assert got[group] == (values[(n - 1) // 2] + values[n // 2]) / 2
    assert "nulls" not in got


@pytest.mark.parametrize(
    "runner, sql",
    [
        (pu.run_avg_by_payment_type, pu.AVG_BY_PAYMENT_TYPE_SQL),
        (pu.run_local_customer_flag, pu.LOCAL_CUSTOMER_FLAG_SQL),
        (pu.run_spend_by_residency, pu.SPEND_BY_RESIDENCY_SQL),
        (pu.run_cuisine_spend, pu.CUISINE_SPEND_SQL),
        (pu.run_early_month_daily_avg, pu.EARLY_MONTH_DAILY_AVG_SQL),
        (pu.run_purchase_card_mismatch, pu.PURCHASE_CARD_MISMATCH_SQL),
    ],
)
def test_runners_match_sql(spark, sf001, runner, sql):
    assert_same_rows(runner(spark, sf001), sf001, sql)


def test_approx_median_rank_error(spark, sf001):
    exact = {(r[0], r[1]): r for r in pu.run_spend_by_residency(spark, sf001).collect()}
    approx = pu.run_spend_by_residency_approx(spark, sf001).collect()
    from ridgeline.sources.tables import read_table

    labelled = pu._residency(read_table(spark, sf001, "purchases"), read_table(spark, sf001, "shoppers"), "BC",
                             pu.LOCAL_PREFIXES)
    for row in approx:
        key = (row[0], row[1])
        assert row["count"] == exact[key]["count"]
        assert row["avg_amount"] == pytest.approx(exact[key]["avg_amount"])
        amounts = sorted(float(r["amount"]) for r in labelled.where(
            (labelled.in_province_non_local == key[0]) & (labelled.is_local == key[1])).collect())
        n = len(amounts)
        ranks = [i + 1 for i, a in enumerate(amounts) if a == row["median_amount"]]
        assert ranks, "the approximate median is a value of the group"
        slack = -(-n // 100)
        assert any(abs(r - (n + 1) / 2) <= slack + 0.5 for r in ranks)


def test_global_row_index_against_sorting(spark):
    import random

    from pyspark.sql import functions as F

    from ridgeline.operators.ranking import global_row_index

    rng = random.Random(11)
    rows = [(f"w{i}", rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "word string, n int")
    got = {r["word"]: r["row_index"] for r in global_row_index(df, [F.desc("n"), F.asc("word")], slices=5).collect()}
    want = {w: i for i, (w, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_median_totals(spark):
    from ridgeline.operators.quantiles import exact_median

    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 4), ("b", 2), ("b", None), (None, 5), (None, 7)], "g string, v int")
    got = {r["g"]: (r["median"], r["count"], r["total"]) for r in exact_median(df, ["g"], "v", with_totals=True).collect()}
    assert got == {"a": (1.0, 3, 6), "b": (2.0, 1, 2), None: (6.0, 2, 12)}


def test_early_month_days_hand_worked(spark):
    days = [datetime.date(2021, 8, 5), datetime.date(2021, 8, 6), datetime.date(2021, 9, 1)]
    purchases = spark.createDataFrame(
        [(i, 1, None, None, d, Decimal("2.00") * (i + 1)) for i, d in enumerate(days)], PURCHASES)
    got = [tuple(r) for r in pu.early_month_daily_avg(purchases).collect()]
    assert got == [(datetime.date(2021, 8, 5), 2.0), (datetime.date(2021, 9, 1), 6.0)]
