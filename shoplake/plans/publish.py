"""Publishing models as named tables and views in their layer's schema.

A table is first written in full to a new folder and only then (re)pointed to
by its name, so readers never see a half-written table. Views are stored SQL
over the published tables, so they follow those tables without republishing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

DEFAULT_SCHEMA = "default"
STATE = "shoplake.source_state"

# Layer (custom schema) of each model; models without one use the default schema.
MODEL_SCHEMAS = {
    "stg_products": "staging",
    "stg_sales": "staging",
    "dim_products": "analytics",
    "fct_sales": "analytics",
    "fct_revenue": "analytics",
    "vw_mom_revenue": "analytics",
    "vw_sales_by_prod_ctgry": "analytics",
}


def schema_name(custom: str | None, default: str = DEFAULT_SCHEMA) -> str:
    """A custom schema name trimmed and used without prefix; otherwise the default."""
    if custom is None or not custom.strip():
        return default
    return custom.strip()


def ensure_schema(spark: SparkSession, schema: str, root: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{root}/{schema}.db'")


def source_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files under ``paths``: it changes when any of them does."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    each = F.concat_ws(" ", "path", "length", F.unix_micros("modificationTime"))
    return files.select(each.alias("file")).agg(F.md5(F.array_join(F.array_sort(F.collect_list("file")), "\n"))).first()[0]


def published_state(spark: SparkSession, name: str) -> str | None:
    """The ``state`` that table ``name`` was published with; None if there is no table or it had none."""
    if not spark.catalog.tableExists(name):
        return None
    found = [row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if row["key"] == STATE]
    return found[0] or None if found else None


def publish_table(spark: SparkSession, df: DataFrame, schema: str, table: str, root: str, state: str = "") -> str:
    """Write ``df`` in full under ``root``, then point ``schema.table`` at it. Returns the name.

    ``state`` tells what the table was made from, so that a later job can see whether it is up to date.
    """
    ensure_schema(spark, schema, root)
    path = f"{root}/{schema}.db/{table}/v-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    name = f"`{schema}`.`{table}`"
    if spark.catalog.tableExists(f"{schema}.{table}"):
        if spark.table(name).dtypes == df.dtypes:
            # The name never goes away: readers see the old rows or the new ones.
            if published_state(spark, name):
                spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{STATE}' = '')")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(f"{schema}.{table}")
            if state:
                spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{STATE}' = '{state}')")
            return f"{schema}.{table}"
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(f"{schema}.{table}", path=path, source="parquet")
    if state:
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{STATE}' = '{state}')")
    return f"{schema}.{table}"


def point_table(spark: SparkSession, folder: str, columns: StructType, schema: str, table: str, root: str) -> str:
    """Point ``schema.table`` at the Parquet files already written to ``folder``. Returns the name.

    Nothing is copied, so a table can follow each of many small changes. Without ``folder`` it has no rows.
    """
    name = f"{schema}.{table}"
    if spark.catalog.tableExists(name) and spark.table(name).schema == columns:
        spark.sql(f"ALTER TABLE `{schema}`.`{table}` SET LOCATION '{folder}'")
        return name
    ensure_schema(spark, schema, root)
    spark.sql(f"DROP TABLE IF EXISTS `{schema}`.`{table}`")
    spark.catalog.createTable(name, path=folder, source="parquet", schema=columns)
    return name


def view_definitions(staging: str = "staging", analytics: str = "analytics") -> dict[str, str]:
    """SQL of the three view models over the published staging tables."""
    return {
        "fct_revenue": f"""
            SELECT s.order_id, s.product_id, s.dt_ordered AS date, s.quantity, p.price,
                   CAST(CAST(s.quantity AS DECIMAL(20,0)) * p.price AS DECIMAL(38,2)) AS revenue
            FROM `{staging}`.stg_sales s
            LEFT JOIN `{staging}`.stg_products p ON s.product_id = p.product_id""",
        # Quantities and prices are summed per product before they meet in the join.
        "vw_mom_revenue": f"""
            SELECT s.order_month, CAST(sum(s.quantity * p.price) AS DECIMAL(38,2)) AS total_revenue
            FROM (SELECT product_id, trunc(CAST(dt_ordered AS DATE), 'MM') AS order_month,
                         sum(CAST(quantity AS DECIMAL(20,0))) AS quantity
                  FROM `{staging}`.stg_sales GROUP BY ALL) s
            LEFT JOIN (SELECT product_id, sum(price) AS price FROM `{staging}`.stg_products GROUP BY ALL) p
                   ON s.product_id = p.product_id
            GROUP BY s.order_month
            ORDER BY order_month ASC NULLS LAST""",
        "vw_sales_by_prod_ctgry": f"""
            SELECT p.category, CAST(sum(s.quantity * p.price) AS DECIMAL(38,2)) AS total_sales
            FROM (SELECT product_id, sum(CAST(quantity AS DECIMAL(20,0))) AS quantity
                  FROM `{staging}`.stg_sales GROUP BY ALL) s
            LEFT JOIN (SELECT product_id, category, sum(price) AS price
                       FROM `{staging}`.stg_products GROUP BY ALL) p
                   ON s.product_id = p.product_id
            GROUP BY p.category""",
    }


def publish_views(spark: SparkSession, root: str, staging: str = "staging",
                  analytics: str = "analytics") -> list[str]:
    """Create or replace the three views; they read the published tables by name."""
    ensure_schema(spark, analytics, root)
    names = []
    for view, sql in view_definitions(staging, analytics).items():
        spark.sql(f"CREATE OR REPLACE VIEW `{analytics}`.`{view}` AS {sql}")
        names.append(f"{analytics}.{view}")
    return names
