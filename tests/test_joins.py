import pytest

from ridgeline.operators.joins import fits_broadcast, join_small, salted_join
from ridgeline.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_equals_a_plain_join(spark, sf001, how):
    purchases = read_table(spark, sf001, "purchases").select("purchid", "custid", "pmid", "amount")
    methods = read_table(spark, sf001, "payment_methods").select("pmid", "mtype")
    plain = purchases.join(methods, ["pmid"], how)
    assert _same(salted_join(purchases, methods, ["pmid"], how, buckets=7), plain.select(*plain.columns))


def test_join_small_takes_either_path(spark, sf001):
    purchases = read_table(spark, sf001, "purchases").select("purchid", "custid", "amount")
    shoppers = read_table(spark, sf001, "shoppers").select("custid", "province")
    assert fits_broadcast(shoppers) and not fits_broadcast(shoppers, max_rows=10)
    wide = join_small(purchases, shoppers, ["custid"])
    salted = join_small(purchases, shoppers, ["custid"], max_broadcast_rows=10, salt_buckets=5)
    assert _same(wide, salted)


def test_salting_refuses_joins_that_drop_large_rows(spark):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    with pytest.raises(ValueError):
        salted_join(df, df, ["k"], "right")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("hot_key_rows", [1, 3, 10**9])
def test_skew_split_join_equals_a_plain_join(spark, how, hot_key_rows):
    from ridgeline.operators.joins import skew_split_join

    # One key holds most rows of the large side; key 9 has no partner.
    large = spark.createDataFrame([(1, i) for i in range(30)] + [(2, 0), (3, 1), (9, 2)], "k int, v int")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k int, label string")
    plain = large.join(small, ["k"], how)
    split = skew_split_join(large, small, ["k"], how, hot_key_rows=hot_key_rows, max_broadcast_rows=2)
    assert _same(split.select(*plain.columns), plain)


def test_skew_split_falls_back_to_salting(spark):
    from ridgeline.operators.joins import skew_split_join

    large = spark.createDataFrame([(k, i) for k in range(5) for i in range(4)], "k int, v int")
    small = spark.createDataFrame([(k, str(k)) for k in range(5)], "k int, label string")
    split = skew_split_join(large, small, ["k"], hot_key_rows=2, max_broadcast_rows=3)
    assert _same(split.select("k", "v", "label"), large.join(small, ["k"]))
