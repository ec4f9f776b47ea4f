"""Insert, update and widening rules of the table-maintenance functions (rows made up for the test)."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmart.operators import add_columns, conform, update_where, update_where_exists


def test_conform_rounds_as_an_insert_does(spark):
    rows = spark.createDataFrame([(2.345, 2.5, "7", 1), (-2.345, -2.5, None, 2), (None, None, "x", 3)], "rate double, n double, extra string, id int")
    schema = StructType.fromDDL("id long, rate decimal(5,2), n int, missing date")
    found = conform(rows, schema)
    assert found.schema.simpleString() == schema.simpleString()
    assert [tuple(r) for r in found.orderBy("id").collect()] == [(1, Decimal("2.35"), 3, None), (2, Decimal("-2.35"), -3, None), (3, None, None, None)]


def test_update_where_a_partner_exists(spark):
    target = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "symbol string, volume int")
    partners = spark.createDataFrame([("a", 0), ("a", 0), (None, 0), ("c", 0)], "symbol string, other int")
    found = update_where_exists(target, partners, "symbol", {"volume": F.col("volume") * 10})
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("a", 10), ("a", 20), ("b", 3), (None, 4)], key=str)


def test_new_columns_have_their_default_until_updated(spark):
    wider = add_columns(spark.createDataFrame([(1,), (None,)], "id int"), {"current": ("boolean", True), "since": ("date", None)})
    assert wider.schema.simpleString() == "struct<id:int,current:boolean,since:date>"
    found = update_where(wider, {"current": F.lit(False)}, F.col("id") == 1)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, False, None), (None, True, None)]
