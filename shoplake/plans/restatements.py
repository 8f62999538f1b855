"""How monthly revenue changed from one month-end close to the next as sales landed late or corrected.

A close sees all sales landed until its month. The row that counts for a sale can change with
every close, so each sale is turned into intervals: the closes at which one of its rows counts.
An interval adds its quantity where it starts and takes it away where it ends; summing these
changes gives every close at once, however many there are, from one pass over the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoplake.functions.money import line_revenue
from shoplake.functions.time import month_bucket
from shoplake.operators.dedup import first_over_time
from shoplake.operators.joins import SmallSide
from shoplake.plans.marts import newest_sale_first, sales_with_products
from shoplake.plans.staging import stg_sales


def winning_intervals(landed_sales: DataFrame) -> DataFrame:
    """The rows that count for each sale at some close, from ``close_from`` until before ``close_to`` (NULL: ever since)."""
    staged = stg_sales(landed_sales, carry=("sales_id", month_bucket("extracted_at").alias("close_from")))
    return first_over_time(staged, ["sales_id", "product_id"], newest_sale_first(), "close_from", "close_to")


def revenue_restatements(landed_sales: DataFrame, latest: SmallSide) -> DataFrame:
    """Per close and order month with sales: ``total_revenue`` and its ``change`` since the close before.

    ``landed_sales`` are accepted raw sales with ``extracted_at``; ``latest`` has one price per
    product. Only the list of months with landed sales reaches the driver.
    """
    months = landed_sales.select(month_bucket("extracted_at").alias("m")).distinct().orderBy("m").collect()
    closes = F.array(*[F.lit(row["m"]) for row in months]).cast("array<date>")
    edge = lambda month, sign: F.struct(F.col(month).alias("edge"), F.lit(sign).alias("sign"))
    edges = (winning_intervals(landed_sales)
             .select("product_id", month_bucket("dt_ordered").alias("order_month"), F.col("quantity").cast("decimal(20,0)").alias("quantity"),
                     F.inline(F.array(edge("close_from", 1), edge("close_to", -1)))).where("edge is not null"))
    changes = edges.groupBy("product_id", "order_month", "edge").agg(
        F.sum(F.col("quantity") * F.col("sign")).alias("quantity"), F.sum("sign").alias("sales"),
        F.sum(F.when(F.col("quantity").isNotNull(), F.col("sign"))).alias("counted"))
    priced = sales_with_products(changes, latest, ("price",)).groupBy("order_month", "edge").agg(
        F.sum(line_revenue("quantity", "price")).alias("revenue"), F.sum("sales").alias("sales"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("counted"))).alias("priced"))
    # A change holds at its own close and all later ones.
    at_close = (priced.select("*", F.posexplode(closes).alias("close", "close_month")).where("edge <= close_month")
                .groupBy("order_month", "close", "close_month")
                .agg(*[F.sum(c).alias(c) for c in ("revenue", "sales", "priced")]).where("sales > 0")
                .withColumn("total_revenue", F.when(F.col("priced") > 0, F.col("revenue")).cast("decimal(38,2)")))
    before = Window.partitionBy("order_month").orderBy("close")
    earlier = F.when(F.lag("close").over(before) == F.col("close") - 1, F.lag("total_revenue").over(before))
    return at_close.select("order_month", "close_month", "total_revenue", (F.col("total_revenue") - earlier).cast("decimal(38,2)").alias("change"))
