"""Purchase analysis over a star schema: one purchase fact table and the
shopper, payment-method and amenity dimensions.

Every join of the fact table goes through :func:`join_small`: a dimension is
broadcast only after counting it under a row bound, and above the bound the
shuffle join splits hot keys into pieces, so a buyer with far more purchases
than others never lands on a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.joins import join_small
from ridgeline.operators.quantiles import approx_median, exact_median
from ridgeline.sources.tables import read_table

# Local postal-code prefixes: the forward sortation areas V5A to V5Z and V6A to V6Z.
LOCAL_PREFIXES = tuple(f"V{digit}{letter}" for digit in "56" for letter in ascii_uppercase)


def mean_amount(column: str = "amount") -> Column:
    """Mean of a decimal column as a double, from its exact decimal sum."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column).cast("double"))


def is_local(postalcode: Column, prefixes: Sequence[str] = LOCAL_PREFIXES) -> Column:
    """1 when the first three characters of the postal code are a local prefix
    (case-sensitive), else 0; a NULL postal code gives 0."""
    listed = F.substring(postalcode, 1, 3).isin(list(dict.fromkeys(prefixes)))
    return F.when(listed, F.lit(1)).otherwise(F.lit(0))


def local_customer_flag(shoppers: DataFrame, prefixes: Sequence[str] | DataFrame = LOCAL_PREFIXES) -> DataFrame:
    """``(custid, is_local)`` for every shopper.

    ``prefixes`` is a list of three-character strings, checked as an in-list
    predicate with no join, or a one-column ``pcprefix`` table, which is
    de-duplicated and joined on the computed prefix.
    """
    if not isinstance(prefixes, DataFrame):
        return shoppers.select("custid", is_local(F.col("postalcode"), prefixes).alias("is_local"))
    listed = prefixes.select(F.col("pcprefix")).distinct().withColumn("__listed", F.lit(1))
    keyed = shoppers.select("custid", F.substring("postalcode", 1, 3).alias("pcprefix"))
    joined = join_small(keyed, listed, ["pcprefix"], "left")
    return joined.select("custid", F.coalesce(F.col("__listed"), F.lit(0)).alias("is_local"))


def avg_by_payment_type(
    purchases: DataFrame, shoppers: DataFrame, methods: DataFrame, province: str = "ON"
) -> DataFrame:
    """``(mtype, avg_amount)``: mean purchase per payment type, for buyers in
    ``province`` paying with a card they own."""
    buyers = shoppers.where(F.col("province") == province).select("custid")
    owned = methods.select("pmid", "custid", "mtype")
    facts = purchases.where(F.col("pmid").isNotNull()).select("custid", "pmid", "amount")
    counted = join_small(join_small(facts, buyers, ["custid"]), owned, ["pmid", "custid"])
    return counted.groupBy("mtype").agg(mean_amount().alias("avg_amount"))


def _residency(
    purchases: DataFrame, shoppers: DataFrame, province: str, prefixes: Sequence[str]
) -> DataFrame:
    flags = shoppers.select(
        "custid", "province", is_local(F.col("postalcode"), prefixes).alias("local")
    )
    joined = join_small(purchases.select("custid", "amount"), flags, ["custid"])
    in_province = F.coalesce(F.col("province") == province, F.lit(False)) & (F.col("local") == 0)
    return joined.select(
        in_province.alias("in_province_non_local"), (F.col("local") == 1).alias("is_local"), "amount"
    )


RESIDENCY_KEYS = ["in_province_non_local", "is_local"]


def spend_by_residency(
    purchases: DataFrame,
    shoppers: DataFrame,
    province: str = "BC",
    prefixes: Sequence[str] = LOCAL_PREFIXES,
) -> DataFrame:
    """``(in_province_non_local, is_local, count, avg_amount, median_amount)``
    for locals, other residents of ``province`` and everyone else, by median.

    The exact median is computed like a distributed sort (see
    :func:`exact_median`), so a group holding most purchases is never gathered
    on one task; the count and the exact total come from the same pass, so the
    purchases are read once.
    """
    labelled = _residency(purchases, shoppers, province, prefixes)
    summary = exact_median(labelled, RESIDENCY_KEYS, "amount", with_totals=True)
    mean = F.try_divide(F.col("total").cast("double"), F.col("count").cast("double"))
    return summary.select(
        *RESIDENCY_KEYS, "count", mean.alias("avg_amount"), F.col("median").alias("median_amount")
    ).orderBy("median_amount", *RESIDENCY_KEYS)


def spend_by_residency_approx(
    purchases: DataFrame,
    shoppers: DataFrame,
    province: str = "BC",
    prefixes: Sequence[str] = LOCAL_PREFIXES,
    accuracy: int = 10_000,
) -> DataFrame:
    """:func:`spend_by_residency` with a sketch-based median whose rank error
    is at most ``count / accuracy``; one aggregate pass, bounded memory."""
    labelled = _residency(purchases, shoppers, province, prefixes)
    return labelled.groupBy(*RESIDENCY_KEYS).agg(
        F.count(F.lit(1)).alias("count"),
        mean_amount().alias("avg_amount"),
        approx_median("amount", accuracy).cast("double").alias("median_amount"),
    ).orderBy("median_amount", *RESIDENCY_KEYS)


def cuisine_spend(
    purchases: DataFrame,
    shoppers: DataFrame,
    amenities: DataFrame,
    cuisine: str = "sushi",
    prefixes: Sequence[str] = LOCAL_PREFIXES,
) -> DataFrame:
    """``(is_local, avg_amount)``: mean purchase at restaurants whose cuisine
    tag contains ``cuisine`` in any case, for local buyers against others."""
    tag = F.lower(F.col("tags").getItem("cuisine"))
    places = amenities.where((F.col("amenity") == "restaurant") & tag.contains(F.lower(F.lit(cuisine)))).select(
        "amenid"
    )
    flags = local_customer_flag(shoppers, prefixes)
    facts = purchases.select("amenid", "custid", "amount")
    joined = join_small(join_small(facts, places, ["amenid"]), flags, ["custid"])
    return joined.groupBy("is_local").agg(mean_amount().alias("avg_amount")).orderBy("is_local")


def early_month_daily_avg(purchases: DataFrame, last_day: int = 5) -> DataFrame:
    """``(pdate, avg_amount)`` for days 1 to ``last_day`` of every month, by date."""
    early = purchases.where(F.dayofmonth("pdate") <= last_day)
    return early.groupBy("pdate").agg(mean_amount().alias("avg_amount")).orderBy("pdate")


def purchase_card_mismatch(purchases: DataFrame, methods: DataFrame) -> DataFrame:
    """``(purchid, custid, pmid, owner_custid)``: purchases paid with a card
    that is unknown (owner NULL) or belongs to someone other than the buyer."""
    facts = purchases.where(F.col("pmid").isNotNull()).select("purchid", "custid", "pmid")
    owners = methods.select("pmid", F.col("custid").alias("owner_custid"))
    joined = join_small(facts, owners, ["pmid"], "left")
    mismatch = F.col("owner_custid").isNull() | (F.col("owner_custid") != F.col("custid"))
    return joined.where(mismatch).select("purchid", "custid", "pmid", "owner_custid")


# Runners over a folder of tables.


def run_avg_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean purchase per payment type for Ontario buyers using their own card."""
    return avg_by_payment_type(
        read_table(spark, tables_dir, "purchases"),
        read_table(spark, tables_dir, "shoppers"),
        read_table(spark, tables_dir, "payment_methods"),
    )


def run_local_customer_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local flag of every shopper for the Vancouver-area prefixes."""
    return local_customer_flag(read_table(spark, tables_dir, "shoppers"))


def run_spend_by_residency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and exact median spend by residency in British Columbia."""
    return spend_by_residency(read_table(spark, tables_dir, "purchases"), read_table(spark, tables_dir, "shoppers"))


def run_spend_by_residency_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and approximate median spend by residency in British Columbia."""
    return spend_by_residency_approx(
        read_table(spark, tables_dir, "purchases"), read_table(spark, tables_dir, "shoppers")
    )


def run_cuisine_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean spend at sushi restaurants, locals against visitors."""
    return cuisine_spend(
        read_table(spark, tables_dir, "purchases"),
        read_table(spark, tables_dir, "shoppers"),
        read_table(spark, tables_dir, "amenities"),
    )


def run_early_month_daily_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean purchase per date over the first five days of each month."""
    return early_month_daily_avg(read_table(spark, tables_dir, "purchases"))


def run_purchase_card_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases paid with an unknown card or someone else's card."""
    return purchase_card_mismatch(
        read_table(spark, tables_dir, "purchases"), read_table(spark, tables_dir, "payment_methods")
    )


# DuckDB statements over the purchase tables that state what the jobs return.
_LOCAL_LIST = ", ".join(f"'{p}'" for p in LOCAL_PREFIXES)
_FLAGS = f"""
flags AS (SELECT custid, province,
                 CASE WHEN substring(postalcode, 1, 3) IN ({_LOCAL_LIST}) THEN 1 ELSE 0 END AS is_local
          FROM shoppers)
"""

AVG_BY_PAYMENT_TYPE_SQL = """
SELECT m.mtype, avg(p.amount::DOUBLE) AS avg_amount
FROM purchases p JOIN shoppers s ON p.custid = s.custid
JOIN payment_methods m ON p.pmid = m.pmid AND m.custid = p.custid
WHERE s.province = 'ON'
GROUP BY m.mtype
"""

LOCAL_CUSTOMER_FLAG_SQL = f"WITH {_FLAGS} SELECT custid, is_local FROM flags"

SPEND_BY_RESIDENCY_SQL = f"""
WITH {_FLAGS},
labelled AS (
  SELECT coalesce(f.province = 'BC', false) AND f.is_local = 0 AS in_province_non_local,
         f.is_local = 1 AS is_local, p.amount::DOUBLE AS amount
  FROM purchases p JOIN flags f ON p.custid = f.custid)
SELECT in_province_non_local, is_local, count(*) AS count, avg(amount) AS avg_amount, median(amount) AS median_amount
FROM labelled GROUP BY in_province_non_local, is_local
"""

CUISINE_SPEND_SQL = f"""
WITH {_FLAGS}
SELECT f.is_local, avg(p.amount::DOUBLE) AS avg_amount
FROM purchases p JOIN amenities a ON p.amenid = a.amenid JOIN flags f ON p.custid = f.custid
WHERE a.amenity = 'restaurant' AND contains(lower(a.tags['cuisine']), 'sushi')
GROUP BY f.is_local
"""

EARLY_MONTH_DAILY_AVG_SQL = """
SELECT pdate, avg(amount::DOUBLE) AS avg_amount FROM purchases WHERE day(pdate) <= 5 GROUP BY pdate
"""

PURCHASE_CARD_MISMATCH_SQL = """
SELECT p.purchid, p.custid, p.pmid, m.custid AS owner_custid
FROM purchases p LEFT JOIN payment_methods m ON p.pmid = m.pmid
WHERE p.pmid IS NOT NULL AND (m.custid IS NULL OR m.custid <> p.custid)
"""
