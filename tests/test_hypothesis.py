"""Properties of the maintenance operators on generated tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketmart.operators import assign_keys, insert_missing, update_from

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "hot", "hot", "hot"]))
rows = st.lists(st.tuples(keys, st.integers(-5, 5)), min_size=0, max_size=40)


@SETTINGS
@given(data=rows, parts=st.integers(1, 7))
def test_keys_do_not_depend_on_partitioning(spark, data, parts):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(data)], "g string, v int, i int")
    order = ["g", "v", "i"]
    a = {r.i: r.k for r in assign_keys(df, "k", order, materialize_input=False).collect()}
    b = {r.i: r.k for r in assign_keys(df.repartition(parts), "k", order, materialize_input=False).collect()}
    want = {
        r.i: r.rn
        for r in df.withColumn(
            "rn", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_last() for c in order]))
        ).collect()
    }
    assert a == b == want


@SETTINGS
@given(target=st.lists(st.integers(0, 6), unique=True, max_size=8), source=st.lists(st.tuples(st.integers(0, 9), st.integers(-(2**62), 2**62)), max_size=12))
def test_joined_update_keeps_every_row(spark, target, source):
    t = spark.createDataFrame([(k, "old") for k in target], "id int, v string")
    s = spark.createDataFrame([(k, str(x), x) for k, x in source], "id int, v string, rank long")
    out = update_from(t, s, "id", {"v": "v"}, prefer=["rank"]).collect()
    assert sorted(r.id for r in out) == sorted(target)
    best = {}
    for k, x in source:
        best[k] = max(best.get(k, x), x)
    for r in out:
        assert r.v == (str(best[r.id]) if r.id in best else "old")


@SETTINGS
@given(stored=st.lists(st.text("xyz", min_size=1, max_size=2), unique=True, max_size=5), batch=st.lists(st.text("xyz", min_size=1, max_size=2), max_size=8))
def test_insert_missing_twice_equals_once(spark, stored, batch):
    t = spark.createDataFrame([(k, 0) for k in stored], "k string, v int")
    b = spark.createDataFrame([(k, i + 1) for i, k in enumerate(batch)], "k string, v int")
    once = insert_missing(t, b, "k", prefer=["v"])
    twice = insert_missing(once, b, "k", prefer=["v"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(r.k for r in once.collect()) == sorted(set(stored) | set(batch))
