import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketmart.operators import (
    assign_keys,
    check_constraints,
    check_foreign_keys,
    insert_missing,
    scd2_apply_changes,
    scd2_init,
    scd2_merge_snapshot,
    update_from,
    update_where,
)


def test_assign_keys_equals_a_global_row_number(spark):
    rng = random.Random(7)
    # A skewed leading key with NULLs: one value holds about a third of the rows.
    rows = [
        (rng.choice(["hot"] * 5 + ["a", "b", "c", None, "d", "e", "f", "g", "h", "i"]), i, rng.random())
        for i in range(3000)
    ]
    df = spark.createDataFrame(rows, "g string, i int, x double")
    for shaped in (df, df.repartition(13), df.coalesce(1)):
        keyed = assign_keys(shaped, "k", ["g", "i"])
        expect = shaped.withColumn(
            "want", F.row_number().over(Window.orderBy(F.col("g").asc_nulls_last(), F.col("i")))
        )
        got = keyed.join(expect, ["g", "i"]).filter(F.col("k") != F.col("want")).count()
        assert got == 0
        assert keyed.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first() == (1, 3000, 3000)


def test_assign_keys_start_and_ties_stay_distinct(spark):
    df = spark.createDataFrame([("x", 1)] * 5 + [("y", 2)] * 3, "g string, v int")
    keys = sorted(r.k for r in assign_keys(df, "k", ["g"], start=101).collect())
    assert keys == list(range(101, 109))


def test_update_from_reduces_source_and_lets_null_overwrite(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep"), (3, "old")], "id int, v string")
    source = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (3, None, 1)], "id int, v string, rank int")
    out = {r.id: r.v for r in update_from(target, source, "id", {"v": "v"}, prefer=["rank"]).collect()}
    assert out == {1: "b", 2: "keep", 3: None}


def test_update_where_null_condition_matches_nothing(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "id int, c int")
    out = update_where(df, {"id": F.lit(0)}, F.col("c") > 1).orderBy("c").collect()
    assert [r.id for r in out] == [1, 0]


def test_insert_missing_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 9), ("b", 2), ("b", 3)], "k string, v int")
    once = insert_missing(target, batch, "k", prefer=["v"])
    twice = insert_missing(once, batch, "k", prefer=["v"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [("a", 1), ("b", 3)]


def test_foreign_key_orphans_ignore_null_references(spark):
    child = spark.createDataFrame([(10, 1), (11, 99), (12, None)], "id long, ref long")
    parent = spark.createDataFrame([(1,)], "pid long")
    out = check_foreign_keys(child, parent, "ref", "pid", "id", "child.ref").collect()
    assert [(r.child_key, r.orphan_value) for r in out] == [(11, 99)]


def test_constraint_report(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "b"), (3, None), (4, "toolong")], "id int, name string")
    out = check_constraints(df, "t", primary_key="id", unique=["name"], not_null=["name"], max_length={"name": 3})
    got = sorted((r.constraint_type, r.column_name, r.key_value or "", r.violating_rows) for r in out.collect())
    assert got == [
        ("length", "name", "> 3", 1),
        ("not_null", "name", "", 1),
        ("primary_key", "id", "", 1),
        ("primary_key", "id", "1", 2),
        ("unique", "name", "b", 2),
    ]


HISTORY_SCHEMA = "vk long, key string, attr string, valid_from date, valid_to date, is_current boolean"


def _history(spark):
    first = spark.createDataFrame([(1, "A", "x")], "vk long, key string, attr string")
    return scd2_init(first, dt.date(2024, 1, 1))


def test_scd2_change_then_replay(spark):
    history = _history(spark)
    change = spark.createDataFrame(
        [("A", dt.date(2024, 4, 25), "y", 1)], "key string, changed date, attr string, seq int"
    )
    args = dict(keys=["key"], tracked=["attr"], change_date="changed", version_key="vk", prefer=["seq"])
    after = scd2_apply_changes(history, change, **args)
    rows = sorted(after.collect(), key=lambda r: r.valid_from)
    assert [(r.attr, r.valid_from, r.valid_to, r.is_current) for r in rows] == [
        ("x", dt.date(2024, 1, 1), dt.date(2024, 4, 25), False),
        ("y", dt.date(2024, 4, 25), dt.date(9999, 12, 31), True),
    ]
    replayed = scd2_apply_changes(after, change, **args)
    assert sorted(replayed.collect()) == sorted(after.collect())


def test_scd2_skips_equal_and_earlier_changes(spark):
    history = _history(spark)
    changes = spark.createDataFrame(
        [
            ("A", dt.date(2023, 6, 1), "z", 1),  # before the current version: ignored
            ("A", dt.date(2024, 2, 1), "x", 1),  # equal to the version in force: no change
            ("A", dt.date(2024, 3, 1), "y", 1),
            ("A", dt.date(2024, 3, 1), "w", 2),  # same day, later message wins
            ("B", dt.date(2024, 3, 1), "q", 1),  # unknown key: ignored
        ],
        "key string, changed date, attr string, seq int",
    )
    out = scd2_apply_changes(
        history, changes, keys=["key"], tracked=["attr"], change_date="changed", version_key="vk", prefer=["seq"]
    )
    rows = sorted(out.collect(), key=lambda r: r.valid_from)
    assert [(r.vk, r.attr, r.valid_from, r.is_current) for r in rows] == [
        (1, "x", dt.date(2024, 1, 1), False),
        (2, "w", dt.date(2024, 3, 1), True),
    ]


def test_scd2_merge_snapshot_versions_and_idempotence(spark):
    base = spark.createDataFrame(
        [(1, "same", 1.0), (2, "changed", 1.0), (3, "gone", 1.0)], "vk long, key string, v double"
    )
    history = scd2_init(base, dt.date(1998, 1, 1))
    snapshot = spark.createDataFrame([("same", 1.0), ("changed", 2.0), ("new", 5.0)], "key string, v double")
    after = scd2_merge_snapshot(history, snapshot, ["key"], ["v"], dt.date(2020, 1, 1), "vk")
    got = sorted((r.key, r.v, r.valid_from.year, r.valid_to.year, r.is_current) for r in after.collect())
    assert got == [
        ("changed", 1.0, 1998, 2020, False),
        ("changed", 2.0, 2020, 9999, True),
        ("gone", 1.0, 1998, 2020, False),
        ("new", 5.0, 2020, 9999, True),
        ("same", 1.0, 1998, 9999, True),
    ]
    assert after.select("vk").distinct().count() == 5
    again = scd2_merge_snapshot(after, snapshot, ["key"], ["v"], dt.date(2020, 1, 1), "vk")
    assert sorted(again.collect()) == sorted(after.collect())


def test_exact_median_matches_spark_median_on_skewed_groups(spark):
    from marketmart.operators.quantiles import exact_median

    rng = random.Random(11)
    rows = []
    for i in range(20000):
        g = "hot" if i % 3 else rng.choice(["a", "b", None])
        v = rng.choice([None, 5, 5, 5]) if g == "b" else rng.randint(0, 400)
        rows.append((g, v))
    rows += [("one", 7), ("two", 1), ("two", 4), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", accuracy=1000).collect()}
    want = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect() if r.m is not None}
    assert got == want
    assert got["two"] == 2.5 and got["one"] == 7.0 and "empty" not in got


def test_written_tables_read_back_and_register_as_views(spark, scratch):
    import os

    from marketmart.store import TableStore, register_views, write_table

    df = spark.createDataFrame([(1, dt.date(2020, 1, 1)), (2, dt.date(2021, 5, 1))], "id long, date date")
    store = TableStore(spark, os.path.join(scratch, "store"))
    back = store.write(df, "t", {"year": "year(date)"})
    assert back.schema == df.schema and sorted(back.collect()) == sorted(df.collect())
    path = os.path.join(scratch, "appended")
    write_table(df, path)
    write_table(df, path, mode="append")
    assert spark.read.parquet(path).count() == 4
    register_views({"round_trip": back})
    assert spark.sql("SELECT count(*) FROM round_trip").first()[0] == 2
