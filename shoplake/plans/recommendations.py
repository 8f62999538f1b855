"""Products to recommend to each customer: those many others buy, above all in the customer's own categories.

A product scores the number of its buyers, raised by how much more often than others the
customer buys from its category. Within a category the order is thus the same for everyone,
so each customer needs only the first few products of each category they buy from, and the
first few of all: no customer is compared with the whole catalogue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from shoplake.functions.time import ts_literal
from shoplake.operators.joins import SmallSide, join_small, materialize, small_side
from shoplake.operators.ordinal import global_ordinal
from shoplake.plans.customers import WALK_IN_CUSTOMER
from shoplake.sources.raw_load import FILE, RawLoad

# How much one purchase from a category of average size raises the scores of its products.
TASTE = 0.005


def newest_catalogue(load: RawLoad) -> DataFrame:
    """``product_id`` and ``category`` of the products in the files of the newest month with an accepted one."""
    files = load.files.where("status = 'loaded'").select(FILE, F.date_trunc("month", "extracted_at").alias("month"))
    newest = files.agg(F.max("month")).first()[0]
    of_month = files.where(F.col("month") == F.lit(newest)).select(FILE)
    return (join_small(load.traced_rows.select(FILE, "id", "category"), of_month, FILE, "left_semi").where("id IS NOT NULL")
            .groupBy(F.col("id").alias("product_id")).agg(F.coalesce(F.max(F.lower(F.trim("category"))), F.lit("")).alias("category")))


def purchases(sales: DataFrame, walk_in_customer: int = WALK_IN_CUSTOMER) -> DataFrame:
    """Each known customer's products with the days (``first``, ``last``) of their purchases; returns don't count."""
    known = (F.col("quantity") > 0) & F.col("product_id").isNotNull() & (F.col("customer_id") != walk_in_customer)
    return sales.where(known).groupBy("customer_id", "product_id").agg(F.min("dt_ordered").alias("first"), F.max("dt_ordered").alias("last"))


def _ranked(bought: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The catalogue with each product's buyers, its place among all and in its category, and the category's rarity."""
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    counted = (catalogue.join(buyers, "product_id", "left").withColumn("buyers", F.coalesce("buyers", F.lit(0)))
               .withColumn("fewer", -F.col("buyers")))
    placed = global_ordinal(global_ordinal(counted, ["fewer", "product_id"], "place"), ["category", "fewer", "product_id"], "category_place")
    placed = materialize(placed.drop("fewer"), "ranked-products")
    categories = placed.groupBy("category").agg(F.min("category_place").alias("start"), F.sum("buyers").alias("category_buyers"))
    total = placed.agg(F.sum("buyers")).first()[0] or 0
    rarity = F.lit(total) / F.greatest("category_buyers", F.lit(1))
    return (join_small(placed, categories, "category").withColumn("category_place", F.col("category_place") - F.col("start") + 1)
            .withColumn("rarity", rarity).drop("start", "category_buyers"))


def recommend(bought: DataFrame, catalogue: DataFrame, count: int = 10, taste: float = TASTE) -> DataFrame:
    """``customer_id``, ``rank`` and ``product_id``: up to ``count`` products of ``catalogue`` each customer hasn't bought.

    ``bought`` has one row per customer and product. With a ``taste`` of 0 everyone gets the
    products with the most buyers. Ties go to the smaller product id.

    Each product has a place in the list of all products and, if taste matters, in that of its
    category. A customer's best new products are among the first ``count`` places that they don't own
    in each of their lists. All rows of a customer stay in one task, so only the purchases are shuffled.
    """
    ranked = _ranked(bought, catalogue)
    lists = ranked.select("product_id", "buyers", F.lit("").alias("list"), "place", F.lit(0.0).alias("rise"))
    if taste:
        lists = lists.union(ranked.select("product_id", "buyers", F.concat(F.lit("of "), "category"), "category_place", F.lit(taste) * F.col("rarity")))
    lists = small_side(lists)
    # A product outside the catalogue has no place, but its buyer still gets the list of all products.
    owned = (join_small(bought.select("customer_id", "product_id"), SmallSide(lists.df.select("product_id", "list", "place"), lists.fits), "product_id", "left")
             .select("customer_id", F.coalesce("list", F.lit("")).alias("list"), "place").repartition("customer_id")
             .groupBy("customer_id", "list").agg(F.collect_list("place").alias("taken")))
    places = F.sequence(F.lit(1).cast("long"), F.lit(count) + F.size("taken"))
    offered = owned.select("customer_id", "list", F.size("taken").alias("owned"), F.explode(F.slice(F.array_except(places, "taken"), 1, count)).alias("place"))
    score = F.col("buyers") * (1 + F.col("rise") * F.col("owned"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    # A product in two of a customer's lists counts with its category.
    return (join_small(offered, lists, ["list", "place"]).groupBy("customer_id", "product_id").agg(F.max(score).alias("score"))
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= count)
            .select("customer_id", "rank", "product_id"))


def recommendation_quality(bought: DataFrame, catalogue: DataFrame, held_out_from: str | dt.datetime) -> DataFrame:
    """How many recommended products their customers went on to buy, learned from earlier purchases only.

    One row: ``recommended``, ``bought_later``, and ``bought_later_of_most_bought`` for the plain
    advice to buy what has the most buyers. Undated purchases take no part.
    """
    start = ts_literal(held_out_from)
    before = materialize(bought.where(F.col("first") < start), "earlier-purchases")
    later = bought.where(F.col("last") >= start).select("customer_id", "product_id", F.lit(1).alias("hit"))

    def hits(taste: float, name: str) -> DataFrame:
        return recommend(before, catalogue, taste=taste).join(later, ["customer_id", "product_id"], "left").agg(
            F.count("*").alias("recommended"), F.count("hit").alias(name))
    both = hits(TASTE, "bought_later").unionByName(hits(0, "bought_later_of_most_bought"), allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in ("recommended", "bought_later", "bought_later_of_most_bought")])
