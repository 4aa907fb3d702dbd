"""Property tests of the distributed operators against plain Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridgeline.operators.quantiles import exact_median
from ridgeline.operators.ranking import global_row_index
from ridgeline.operators.upsert import upsert_by_key

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

groups = st.sampled_from(["a", "b", "c", None])
values = st.one_of(st.none(), st.integers(min_value=-50, max_value=50))


@SETTINGS
@given(rows=st.lists(st.tuples(groups, values), min_size=1, max_size=60), slices=st.integers(1, 6))
def test_exact_median_matches_sorting(spark, rows, slices):
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v", partitions=slices).collect()}
    want = {}
    for key in {g for g, _ in rows}:
        vs = sorted(v for g, v in rows if g == key and v is not None)
        if vs:
            want[key] = (vs[(len(vs) - 1) // 2] + vs[len(vs) // 2]) / 2
    assert got == want


@SETTINGS
@given(counts=st.lists(st.integers(0, 5), min_size=1, max_size=40), slices=st.integers(1, 5))
def test_global_row_index_is_the_sorted_position(spark, counts, slices):
    rows = [(f"w{i:02d}", c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "word string, n int")
    got = {r["word"]: r["row_index"] for r in global_row_index(df, [F.desc("n"), F.asc("word")], slices=slices).collect()}
    assert got == {w: i for i, (w, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}


versions = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 4)), min_size=1, max_size=20)


@SETTINGS
@given(rows=versions, cut=st.integers(0, 20))
def test_upsert_in_any_split_keeps_the_newest(spark, rows, cut):
    # The payload is a function of key and version, so equal keys and versions are copies.
    full = [(k, v, f"{k}-{v}") for k, v in rows]
    base_rows = full[:cut] or [("k0", 0, "k0-0")]
    update_rows = full[cut:] or [("k0", 0, "k0-0")]
    base = spark.createDataFrame(base_rows, "k string, v int, p string")
    updates = spark.createDataFrame(update_rows, "k string, v int, p string")
    merged = {tuple(r) for r in upsert_by_key(base, updates, ["k"], ["v"]).collect()}
    everything = base_rows + update_rows
    newest = {}
    for k, v, p in everything:
        if k not in newest or v > newest[k][1]:
            newest[k] = (k, v, p)
    assert merged == set(newest.values())


@SETTINGS
@given(counts=st.lists(st.integers(1, 12), min_size=1, max_size=10), chunk=st.integers(1, 5))
def test_expand_counts_repeats_each_row(spark, counts, chunk):
    from ridgeline.operators.layout import expand_counts

    df = spark.createDataFrame([(f"r{i}", c) for i, c in enumerate(counts)], "key string, n long")
    got = sorted(tuple(r) for r in expand_counts(df, "n", "k", chunk=chunk).collect())
    assert got == sorted((f"r{i}", k) for i, c in enumerate(counts) for k in range(1, c + 1))


def test_upsert_hand_worked(spark):
    base = spark.createDataFrame([("k1", 0, 1), ("k2", 0, 2)], "k string, version int, value int")
    updates = spark.createDataFrame([("k2", 1, 5), ("k2", 2, 7), ("k3", 0, 3)], "k string, version int, value int")
    merged = sorted((r["k"], r["value"]) for r in upsert_by_key(base, updates, ["k"], ["version"]).collect())
    assert merged == [("k1", 1), ("k2", 7), ("k3", 3)]
    # without a version column an update replaces the base row
    plain = sorted((r["k"], r["value"]) for r in upsert_by_key(base, updates.where("version = 0"), ["k"]).collect())
    assert plain == [("k1", 1), ("k2", 2), ("k3", 3)]
