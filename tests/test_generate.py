"""Generated sales are repeatable and do not depend on how the work is split."""

from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.plans import generate
from tests.helpers import diff


def _prices(spark):
    return spark.createDataFrame([(i, Decimal(i) + Decimal("0.25")) for i in range(1, 40)] + [(99, None)],
                                 "product_id long, price decimal(10,2)")


def test_same_rows_for_any_partitioning(spark):
    a = generate.generate_sales(spark, _prices(spark), n=2000, seed=3).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.generate_sales(spark, _prices(spark).repartition(5), n=2000, seed=3).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert not diff(a, b)
    c = generate.generate_sales(spark, _prices(spark), n=2000, seed=4).collect()
    assert diff(a, c)


def test_ranges_and_prices(spark):
    df = generate.generate_sales(spark, _prices(spark), n=5000, seed=1, as_of="2026-07-15 00:00:00")
    s = df.agg(F.min("qty"), F.max("qty"), F.min("cust_id"), F.max("cust_id"), F.min("sales_id"),
               F.max("sales_id"), F.count(F.lit(1)), F.count_if(F.col("product_id") == 99),
               F.count_if(F.col("total_amt") != F.col("qty") * F.col("unit_price")),
               F.countDistinct("product_id")).collect()[0]
    assert (s[0], s[1], s[2] >= 101000, s[3] <= 109999, s[4], s[5], s[6]) == (1, 5, True, True, 1001, 6000, 5000)
    assert s[7] == 0 and s[8] == 0 and s[9] == 39
    minutes = df.select(F.minute("sale_date").alias("m"), F.second("sale_date").alias("s")).distinct().collect()
    assert [(r.m, r.s) for r in minutes] == [(0, 0)]
