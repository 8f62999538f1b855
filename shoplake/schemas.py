"""Typed layouts of the raw tables and the models built on them."""

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(38, 2)
TS = T.TimestampNTZType()

RAW_PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("updated_at", TS),
    T.StructField("ingestion_ts", TS),
])

RAW_SALES = T.StructType([
    T.StructField("sales_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("total_amt", MONEY),
    T.StructField("sale_date", TS),
    T.StructField("updated_at", TS),
    T.StructField("dbt_updated_at", TS),
])

# Load-time columns filled with the run's as_of timestamp rather than read
# from the landed files.
RAW_PRODUCTS_LOAD_TIME = "ingestion_ts"
RAW_SALES_LOAD_TIME = "dbt_updated_at"

# Landed product extracts as the source table exports them (money as double).
PRODUCT_FILE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("updated_at", TS),
])

# Landed sale extracts in the export's column order.
SALE_FILE = T.StructType([
    T.StructField("sales_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("total_amt", T.DoubleType()),
    T.StructField("sale_date", TS),
    T.StructField("cust_id", T.LongType()),
    T.StructField("updated_at", TS),
])
