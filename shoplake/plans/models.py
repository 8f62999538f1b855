"""All models of one build, derived lazily from the landed feeds.

``SalesModels`` wires the feeds to the raw loads, staging and marts once, so
that jobs and reports can share them. Nothing runs until a DataFrame is
used; the raw loads' per-file status and the staged products (a dimension)
are computed once and written to the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.joins import DEFAULT_BROADCAST_ROWS, SmallSide, materialize, materialize_counted
from shoplake.plans import history, marts, staging
from shoplake.sources.raw_load import DEFAULT_AS_OF, RawLoad, load_raw_products, load_raw_sales
from shoplake.sources import landing_folder
from shoplake.sources.files import few_listing_tasks
from shoplake.sources.tables import read_table


class SalesModels:
    """The raw, staging and mart relations built from the feeds of one landing area."""

    def __init__(self, product_feed: DataFrame | list[DataFrame], sale_feeds: list[DataFrame],
                 as_of: str | dt.datetime = DEFAULT_AS_OF, expected_rows: DataFrame | None = None):
        self.product_feeds = [product_feed] if isinstance(product_feed, DataFrame) else product_feed
        self.sale_feeds = sale_feeds
        self.as_of = as_of
        # Footer row counts per landed file, when the feeds come from real files.
        self.expected_rows = expected_rows
        self.listing: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
                    legacy: bool = True) -> "SalesModels":
        """Models over the product_feed, sale_feed and (optionally) legacy_sale_feed tables."""
        sale_feeds = [read_table(spark, data_dir, "sale_feed")]
        if legacy:
            sale_feeds.append(read_table(spark, data_dir, "legacy_sale_feed"))
        return cls(read_table(spark, data_dir, "product_feed"), sale_feeds, as_of)

    @classmethod
    def from_landing(cls, spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> "SalesModels":
        """Models over a real landing folder (``<root>/raw/<table>/<date>/<file>``)."""
        with few_listing_tasks(spark):
            listing = materialize(landing_folder.list_landing(spark, root), "landing-listing")
            expected = materialize(landing_folder.footer_rows(listing), "footer-rows")
            models = cls(landing_folder.read_landed(spark, listing, "raw_products"),
                         landing_folder.read_landed(spark, listing, "raw_sales"), as_of, expected)
        models.listing = listing
        return models

    @property
    def product_feed(self) -> DataFrame:
        """All product extracts in one, columns that an extract lacks being NULL."""
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), self.product_feeds)

    @cached_property
    def raw_products_load(self) -> RawLoad:
        return load_raw_products(self.product_feeds, self.as_of, self.expected_rows)

    @cached_property
    def raw_sales_load(self) -> RawLoad:
        return load_raw_sales(self.sale_feeds, self.as_of, self.expected_rows)

    @property
    def raw_products(self) -> DataFrame:
        return self.raw_products_load.rows

    @property
    def raw_sales(self) -> DataFrame:
        return self.raw_sales_load.rows

    @cached_property
    def stg_products_side(self) -> SmallSide:
        """Staged products, written once, with their size checked for broadcasting."""
        df, counts = materialize_counted(staging.stg_products(self.raw_products, self.as_of), "stg-products")
        return SmallSide(df, counts["rows"] <= DEFAULT_BROADCAST_ROWS)

    @property
    def stg_products(self) -> DataFrame:
        return self.stg_products_side.df

    @cached_property
    def stg_sales(self) -> DataFrame:
        return staging.stg_sales(self.raw_sales, self.as_of)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products)

    @property
    def dim_products_side(self) -> SmallSide:
        return SmallSide(self.dim_products, self.stg_products_side.fits)

    @cached_property
    def fct_sales(self) -> DataFrame:
        return marts.fct_sales(self.stg_sales)

    @cached_property
    def fct_revenue(self) -> DataFrame:
        return marts.fct_revenue(self.stg_sales, self.stg_products_side)

    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return marts.monthly_revenue_from_sales(self.stg_sales, self.stg_products_side)

    @cached_property
    def sales_by_category(self) -> DataFrame:
        return marts.sales_by_category(self.stg_sales, self.stg_products_side)

    @cached_property
    def latest_products_side(self) -> SmallSide:
        df, counts = materialize_counted(marts.latest_products(self.stg_products), "latest-products")
        return SmallSide(df, counts["rows"] <= DEFAULT_BROADCAST_ROWS)

    @property
    def latest_products(self) -> DataFrame:
        return self.latest_products_side.df

    @cached_property
    def dedup_sales(self) -> DataFrame:
        return marts.dedup_sales(self.stg_sales)

    @cached_property
    def product_history_side(self) -> SmallSide:
        df, counts = materialize_counted(history.product_history(self.raw_products_load.traced_rows, self.as_of),
                                         "product-history")
        return SmallSide(df, counts["rows"] <= DEFAULT_BROADCAST_ROWS)

    @property
    def product_history(self) -> DataFrame:
        return self.product_history_side.df

    @cached_property
    def product_history_no_deletes(self) -> DataFrame:
        return materialize(history.product_history(self.raw_products_load.traced_rows, self.as_of,
                                                   close_missing=False))
