"""Customer behaviour over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators.joins import join_small
from ridgeline.sources.tables import read_table


def customer_retention(purchases: DataFrame) -> DataFrame:
    """``(cohort, months_since, customers, share)``: of the customers whose first
    purchase fell in month ``cohort``, how many bought ``months_since`` months later.

    Purchases are first reduced to one row per customer and month, so a buyer
    with very many purchases costs no more than any other. Purchases without a
    customer or a date are left out.
    """
    known = purchases.where(F.col("custid").isNotNull() & F.col("pdate").isNotNull())
    active = known.select("custid", F.trunc("pdate", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("custid"))
    months = F.months_between("month", "cohort").cast("int")
    counts = (
        active.withColumn("cohort", first)
        .groupBy("cohort", months.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("customers") / size)


BREAKDOWN = ["month", "province", "amenity"]


def spend_report(purchases: DataFrame, shoppers: DataFrame, amenities: DataFrame) -> DataFrame:
    """``(breakdown, month, province, amenity, purchases, customers, amount)``:
    purchases, buyers and revenue by every subset of month, province and kind of
    place. ``breakdown`` names the subset, so an unknown province is told apart
    from a subtotal over all provinces.

    Purchases are first summed per buyer, which keeps the eight breakdowns and
    their distinct customers small.
    """
    facts = purchases.select("custid", "amenid", F.trunc("pdate", "month").alias("month"), "amount")
    facts = join_small(facts, shoppers.select("custid", "province"), ["custid"], "left")
    facts = join_small(facts, amenities.select("amenid", "amenity"), ["amenid"], "left")
    per_buyer = facts.groupBy(*BREAKDOWN, "custid").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    names = [F.when(F.grouping(name) == 0, name) for name in BREAKDOWN]
    totals = per_buyer.cube(*BREAKDOWN).agg(
        F.concat_ws(",", *names).alias("breakdown"),
        F.sum("n").alias("purchases"),
        F.count_distinct("custid").alias("customers"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
    )
    # An empty table has no purchases to report, not even a grand total.
    return totals.where(F.col("purchases") > 0).select("breakdown", *BREAKDOWN, "purchases", "customers", "amount")


def run_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of every monthly cohort of buyers."""
    return customer_retention(read_table(spark, tables_dir, "purchases"))


# DuckDB statement over ``purchases`` that states what the job returns.
CUSTOMER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT custid, date_trunc('month', pdate)::DATE AS month FROM purchases
           WHERE custid IS NOT NULL AND pdate IS NOT NULL),
f AS (SELECT custid, min(month) AS cohort FROM a GROUP BY custid),
s AS (SELECT cohort, count(*) AS size FROM f GROUP BY cohort)
SELECT cohort, datediff('month', cohort, month)::INTEGER AS months_since, count(*) AS customers,
       count(*) / any_value(size) AS share
FROM a JOIN f USING (custid) JOIN s USING (cohort) GROUP BY cohort, month
"""


def run_spend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases by month, province and kind of place, with all subtotals."""
    return spend_report(*[read_table(spark, tables_dir, name) for name in ("purchases", "shoppers", "amenities")])


SPEND_REPORT_SQL = """
WITH f AS (SELECT date_trunc('month', pdate)::DATE AS month, province, amenity, p.custid, amount
           FROM purchases p LEFT JOIN shoppers s ON s.custid = p.custid LEFT JOIN amenities a ON a.amenid = p.amenid)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(province) = 0 THEN 'province' END,
                 CASE WHEN grouping(amenity) = 0 THEN 'amenity' END) AS breakdown,
       month, province, amenity, count(*) AS purchases, count(DISTINCT custid) AS customers, sum(amount)::DECIMAL(20, 2) AS amount
FROM f GROUP BY CUBE (month, province, amenity)
"""
