"""Reports on who buys: walk-in share, retention of customer cohorts, and products bought together.

All take deduplicated sales, so a sale landed twice counts once. Purchases without a
customer account carry one shared customer id, which is not a person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoplake.functions.time import month_bucket
from shoplake.operators.joins import join_small, materialize_counted, small_side

WALK_IN_CUSTOMER = 100_000


def walk_in_share(sales: DataFrame, walk_in_customer: int = WALK_IN_CUSTOMER) -> DataFrame:
    """All sales and walk-in sales per calendar month; undated sales form the NULL month."""
    walk_in = F.count_if(F.col("customer_id") == walk_in_customer)
    return (sales.groupBy(month_bucket("dt_ordered").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("sales"), walk_in.alias("walk_in_sales"))
            .withColumn("walk_in_share", F.col("walk_in_sales") / F.col("sales")))


def _known_buyers(sales: DataFrame, walk_in_customer: int) -> DataFrame:
    # Comparing a NULL customer gives NULL, which drops the row as well.
    return sales.where((F.col("quantity") > 0) & F.col("dt_ordered").isNotNull()
                       & (F.col("customer_id") != walk_in_customer))


def customer_cohorts(sales: DataFrame, walk_in_customer: int = WALK_IN_CUSTOMER) -> DataFrame:
    """Customers by month of first purchase, and how many of them bought in each month since.

    A customer's sales shrink to a set of months before the shuffle.
    """
    months = (_known_buyers(sales, walk_in_customer)
              .select("customer_id", month_bucket("dt_ordered").alias("order_month"))
              .groupBy("customer_id")
              .agg(F.min("order_month").alias("cohort_month"), F.collect_set("order_month").alias("months")))
    active = (months.select("cohort_month", F.explode("months").alias("order_month"))
              .groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("active_customers")))
    # Every customer of a cohort is active in its first month.
    first = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers")))
    return (active.withColumn("cohort_customers", first.over(Window.partitionBy("cohort_month")))
            .select("cohort_month", "order_month", "cohort_customers", "active_customers",
                    (F.col("active_customers") / F.col("cohort_customers")).alias("retention")))


def active_customers(sales: DataFrame, walk_in_customer: int = WALK_IN_CUSTOMER, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Different customers per day with purchases, and in the longer periods that end with it.

    A customer is active for a period after each purchase, or until the next one. Each such stretch
    adds one where it starts and takes one away where it ends, so sums over the days are exact.
    """
    days = _known_buyers(sales, walk_in_customer).select("customer_id", F.to_date("dt_ordered").alias("day")).distinct()
    days = days.withColumn("next", F.lead("day").over(Window.partitionBy("customer_id").orderBy("day")))
    counted = [f"customers_{n}d" for n in periods]

    def edge(day, signs):
        return F.struct(day.alias("day"), *[F.lit(sign).alias(name) for name, sign in zip(counted, signs)])

    ends = [edge(F.least(F.date_add("day", n), F.col("next")), [-(m == n) for m in periods]) for n in periods]
    edges = days.select(F.inline(F.array(edge(F.col("day"), [1] * len(periods)), *ends)))
    # One row per day is left, so one task can sum them up.
    by_day = edges.groupBy("day").agg(*[F.sum(c).alias(c) for c in counted], F.count_if(F.col(counted[0]) > 0).alias("bought"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_day.select("day", "bought", *[F.sum(c).over(so_far).alias(c) for c in counted]).where("bought > 0").drop("bought")


def bought_together(sales: DataFrame, walk_in_customer: int = WALK_IN_CUSTOMER) -> DataFrame:
    """Pairs of products in one customer's purchases of one day, with their lift over chance.

    Pairs are formed within a basket, which holds each product once.
    """
    baskets, counts = materialize_counted(
        _known_buyers(sales, walk_in_customer).where("product_id IS NOT NULL")
        .groupBy("customer_id", F.to_date("dt_ordered").alias("day"))
        .agg(F.sort_array(F.collect_set("product_id")).alias("products")).select("products"), "baskets")
    pairs_of = F.flatten(F.transform("products", lambda one, i: F.transform(
        F.slice("products", i + 2, F.size("products")),
        lambda other: F.struct(one.alias("product_id"), other.alias("other_product_id")))))
    pairs = (baskets.where(F.size("products") > 1).select(F.inline(pairs_of))
             .groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("baskets")))
    uses = small_side(baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("uses")))
    for end in ("product_id", "other_product_id"):
        side = type(uses)(uses.df.select(F.col("product").alias(end), F.col("uses").cast("double").alias(f"{end}_uses")), uses.fits)
        pairs = join_small(pairs, side, end)
    lift = F.col("baskets") * F.lit(float(counts["rows"])) / (F.col("product_id_uses") * F.col("other_product_id_uses"))
    return pairs.select("product_id", "other_product_id", "baskets", lift.alias("lift"))
