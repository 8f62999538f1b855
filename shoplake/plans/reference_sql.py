"""Reference definitions of the models and reports in plain SQL (DuckDB dialect).

They restate, independently of the DataFrame code, what each relation holds,
over the input tables registered as views under their own names. The tests
run them in DuckDB and compare the results with the Spark jobs. They are a
specification aid only; the library never executes them.
"""

from __future__ import annotations

# Double money to decimal(10,2), rounding the shortest decimal text half up;
# NULL when it does not fit (or is NaN/infinite).
_MONEY = "TRY_CAST(TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(10,2))"
# Whole-number, money and date-time text rules of the raw sales load.
_BIGINT_TXT = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
               "THEN TRY_CAST(regexp_extract(trim({c}), '^[+-]?[0-9]+') AS BIGINT) END")
_MONEY_TXT = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]{{1,2}})?') "
              "THEN TRY_CAST(trim({c}) AS DECIMAL(10,2)) END")
_TS_TXT = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
           "THEN TRY_CAST({c} AS TIMESTAMP) END")
AS_OF = "TIMESTAMP '2026-07-15 00:00:00'"


def _bad(raw: str, typed: str) -> str:
    return f"(CASE WHEN {raw} IS NOT NULL AND {typed} IS NULL THEN 1 ELSE 0 END)"


def _m(c):
    return _MONEY.format(c=c)


def _bt(c):
    return _BIGINT_TXT.format(c=c)


def _mt(c):
    return _MONEY_TXT.format(c=c)


def _tt(c):
    return _TS_TXT.format(c=c)


PRODUCT_ROWS_SQL = f"""
SELECT id, title, {_m('price')} AS price, description, category, image, rating, updated_at,
       source_file AS file_path, extracted_at,
       {_bad('price', _m('price'))} AS bad_price
FROM product_feed
"""

SALE_ROWS_SQL = f"""
SELECT sales_id, product_id, cust_id, qty, {_m('unit_price')} AS unit_price, {_m('total_amt')} AS total_amt,
       sale_date, updated_at, source_file AS file_path, extracted_at, CAST(NULL AS VARCHAR) AS channel,
       0 AS bad_sales_id, 0 AS bad_product_id, 0 AS bad_cust_id, 0 AS bad_qty,
       {_bad('unit_price', _m('unit_price'))} AS bad_unit_price,
       {_bad('total_amt', _m('total_amt'))} AS bad_total_amt,
       0 AS bad_sale_date, 0 AS bad_updated_at
FROM sale_feed
UNION ALL
SELECT {_bt('SALES_ID')}, {_bt('PRODUCT_ID')}, {_bt('CUST_ID')}, {_bt('QTY')}, {_mt('UNIT_PRICE')},
       CAST(NULL AS DECIMAL(10,2)), {_tt('SALE_DATE')}, {_tt('UPDATED_AT')}, SOURCE_FILE, EXTRACTED_AT, CHANNEL,
       {_bad('SALES_ID', _bt('SALES_ID'))}, {_bad('PRODUCT_ID', _bt('PRODUCT_ID'))},
       {_bad('CUST_ID', _bt('CUST_ID'))}, {_bad('QTY', _bt('QTY'))},
       {_bad('UNIT_PRICE', _mt('UNIT_PRICE'))}, 0,
       {_bad('SALE_DATE', _tt('SALE_DATE'))}, {_bad('UPDATED_AT', _tt('UPDATED_AT'))}
FROM legacy_sale_feed
"""

SALE_BAD = ("bad_sales_id + bad_product_id + bad_cust_id + bad_qty + bad_unit_price + bad_total_amt"
            " + bad_sale_date + bad_updated_at")

# Models as common table expressions; every query below may use any of them.
MODELS_SQL = f"""
product_rows AS ({PRODUCT_ROWS_SQL}),
product_files AS (SELECT file_path, count(*) AS n, sum(bad_price) AS bad FROM product_rows GROUP BY 1),
raw_products AS (
  SELECT id, title, price, description, category, image, rating, updated_at, {AS_OF} AS ingestion_ts
  FROM product_rows WHERE file_path NOT IN (SELECT file_path FROM product_files WHERE bad > 0)),
sale_rows AS ({SALE_ROWS_SQL}),
sale_files AS (SELECT file_path, count(*) AS n, sum({SALE_BAD}) AS bad FROM sale_rows GROUP BY 1),
raw_sales AS (
  SELECT sales_id, product_id, cust_id, qty, unit_price, total_amt, sale_date, updated_at,
         {AS_OF} AS dbt_updated_at
  FROM sale_rows WHERE file_path NOT IN (SELECT file_path FROM sale_files WHERE bad > 0)),
stg_products AS (
  SELECT id AS product_id, replace(upper(title), 'ẞ', 'SS') AS product_name,
         description AS product_description, price, category, updated_at AS last_updated,
         {AS_OF} AS dbt_updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY title ASC NULLS FIRST,
          price ASC NULLS FIRST, description ASC NULLS FIRST, category ASC NULLS FIRST,
          image ASC NULLS FIRST, rating ASC NULLS FIRST) AS rn FROM raw_products) WHERE rn = 1),
stg_sales AS (
  SELECT md5(coalesce(CAST(sales_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(CAST(product_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS order_id,
         product_id, cust_id AS customer_id, qty AS quantity,
         CAST(coalesce(unit_price, 0) AS DECIMAL(10,2)) AS unit_price,
         CAST(coalesce(total_amt, 0) AS DECIMAL(10,2)) AS total_amt,
         sale_date AS dt_ordered, updated_at AS last_updated, {AS_OF} AS dbt_updated_at
  FROM raw_sales),
dim_products AS (
  SELECT product_id, product_name, product_description, price, category,
         CASE WHEN price < 20 THEN 'Low' WHEN price < 100 THEN 'Medium' ELSE 'High' END AS price_level,
         last_updated
  FROM stg_products),
fct_sales AS (
  SELECT order_id, product_id, customer_id, quantity, unit_price, total_amt, dt_ordered, last_updated
  FROM stg_sales),
fct_revenue AS (
  SELECT s.order_id, s.product_id, s.dt_ordered AS date, s.quantity, p.price,
         CAST(s.quantity * p.price AS DECIMAL(38,2)) AS revenue
  FROM stg_sales s LEFT JOIN stg_products p ON s.product_id = p.product_id),
monthly_revenue AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS order_month,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue
  FROM fct_revenue GROUP BY 1),
sales_by_category AS (
  SELECT p.category, CAST(sum(s.quantity * p.price) AS DECIMAL(38,2)) AS total_sales
  FROM stg_sales s LEFT JOIN stg_products p ON s.product_id = p.product_id GROUP BY 1),
latest_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC NULLS LAST) AS rn
    FROM stg_products) WHERE rn = 1),
dedup_sales AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC NULLS LAST,
      quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, total_amt ASC NULLS FIRST,
      dt_ordered ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS rn
    FROM stg_sales) WHERE rn = 1),
matched_files AS (
  SELECT split_part(file_path, '/', 2) AS table_name,
         TRY_CAST(split_part(file_path, '/', 3) AS DATE) AS batch_date, file_path
  FROM landing_files
  WHERE (starts_with(file_path, 'raw/raw_products/') OR starts_with(file_path, 'raw/raw_sales/'))
    AND ends_with(file_path, '.parquet')),
feed_counts AS (
  SELECT file_path, count(*) AS n FROM (
    SELECT source_file AS file_path FROM product_feed UNION ALL
    SELECT source_file FROM sale_feed UNION ALL SELECT SOURCE_FILE FROM legacy_sale_feed) GROUP BY 1)
"""

QUERIES_SQL = {
    "raw_products_load": "SELECT * FROM raw_products",
    "raw_sales_load": "SELECT * FROM raw_sales",
    "conform_by_name": """
        SELECT sales_id, product_id, cust_id, qty, unit_price, total_amt, sale_date, updated_at,
               file_path AS source_file
        FROM sale_rows WHERE file_path IN (SELECT SOURCE_FILE FROM legacy_sale_feed)""",
    "stage_scan": """
        SELECT m.table_name, m.batch_date, m.file_path, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
        FROM matched_files m LEFT JOIN feed_counts c USING (file_path)""",
    "skip_bad_files": """
        WITH st AS (SELECT file_path, bad FROM product_files UNION ALL SELECT file_path, bad FROM sale_files),
        j AS (SELECT m.table_name, m.file_path, coalesce(c.n, 0) AS n, coalesce(st.bad, 0) AS bad
              FROM matched_files m LEFT JOIN feed_counts c USING (file_path) LEFT JOIN st USING (file_path))
        SELECT table_name, file_path, CASE WHEN bad > 0 THEN 'bad_value' ELSE 'no_rows' END AS reason,
               CAST(bad AS BIGINT) AS bad_values, CAST(n AS BIGINT) AS rows_skipped
        FROM j WHERE bad > 0 OR n = 0""",
    "cast_failures": """
        WITH p AS (SELECT 'raw_products' AS table_name, file_path, 'price' AS column_name, sum(bad_price) AS f
                   FROM product_rows GROUP BY ALL),
        s AS (UNPIVOT (SELECT file_path, sum(bad_sales_id) AS sales_id, sum(bad_product_id) AS product_id,
                 sum(bad_cust_id) AS cust_id, sum(bad_qty) AS qty, sum(bad_unit_price) AS unit_price,
                 sum(bad_total_amt) AS total_amt, sum(bad_sale_date) AS sale_date,
                 sum(bad_updated_at) AS updated_at FROM sale_rows GROUP BY 1)
              ON COLUMNS(* EXCLUDE (file_path)) INTO NAME column_name VALUE f)
        SELECT table_name, file_path, column_name, CAST(f AS BIGINT) AS failures FROM p WHERE f > 0
        UNION ALL
        SELECT 'raw_sales', file_path, column_name, CAST(f AS BIGINT) FROM s WHERE f > 0""",
    "recover_rejected_files": f"""
        SELECT 'raw_products' AS table_name, file_path, count(*) AS landed_rows, count(*) FILTER (bad_price = 0) AS recovered_rows,
               count(*) FILTER (bad_price > 0) AS held_rows FROM product_rows GROUP BY 1, 2 HAVING held_rows > 0
        UNION ALL
        SELECT 'raw_sales', file_path, count(*), count(*) FILTER ({SALE_BAD} = 0), count(*) FILTER ({SALE_BAD} > 0) AS held_rows
        FROM sale_rows GROUP BY 1, 2 HAVING held_rows > 0""",
    "stg_products": "SELECT * FROM stg_products",
    "stg_sales": "SELECT * FROM stg_sales",
    "dim_products": "SELECT * FROM dim_products",
    "fct_sales": "SELECT * FROM fct_sales",
    "fct_revenue": "SELECT * FROM fct_revenue",
    "monthly_revenue": "SELECT * FROM monthly_revenue ORDER BY order_month NULLS LAST",
    "sales_by_category": "SELECT * FROM sales_by_category",
    "latest_products": "SELECT * FROM latest_products",
    "dedup_sales": "SELECT * FROM dedup_sales",
    "monthly_revenue_latest_only": """
        SELECT CAST(date_trunc('month', s.dt_ordered) AS DATE) AS order_month,
               CAST(sum(s.quantity * p.price) AS DECIMAL(38,2)) AS total_revenue
        FROM stg_sales s LEFT JOIN latest_products p ON s.product_id = p.product_id
        GROUP BY 1 ORDER BY 1 NULLS LAST""",
    "monthly_revenue_dedup": """
        SELECT CAST(date_trunc('month', s.dt_ordered) AS DATE) AS order_month,
               CAST(sum(s.quantity * p.price) AS DECIMAL(38,2)) AS total_revenue
        FROM dedup_sales s LEFT JOIN latest_products p ON s.product_id = p.product_id
        GROUP BY 1 ORDER BY 1 NULLS LAST""",
}

QUERIES_SQL.update({
    "active_customers": """
        WITH d AS (SELECT DISTINCT customer_id AS c, CAST(dt_ordered AS DATE) AS day FROM dedup_sales
                   WHERE quantity > 0 AND dt_ordered IS NOT NULL AND customer_id != 100000)
        SELECT a.day, count(DISTINCT b.c) FILTER (b.day = a.day) AS customers_1d,
               count(DISTINCT b.c) FILTER (b.day > a.day - 7) AS customers_7d, count(DISTINCT b.c) AS customers_30d
        FROM (SELECT DISTINCT day FROM d) a JOIN d b ON b.day BETWEEN a.day - 29 AND a.day GROUP BY 1""",
    # Each run on its own: load, stage, join and test everything extracted before it.
    "backfill_runs": f"""
        WITH files AS (
          SELECT 'p' AS source, file_path, min(extracted_at) AS landed, sum(bad_price) AS bad FROM product_rows GROUP BY ALL UNION ALL
          SELECT 's', file_path, min(extracted_at), sum({SALE_BAD}) FROM sale_rows GROUP BY ALL),
        runs AS (SELECT DISTINCT CAST(date_trunc('month', landed) + INTERVAL 1 MONTH AS TIMESTAMP) AS run_time FROM files),
        p AS (SELECT run_time, r.* FROM runs JOIN files f ON landed < run_time AND bad = 0 JOIN product_rows r USING (file_path)),
        s AS (SELECT run_time, r.* FROM runs JOIN files f ON landed < run_time AND bad = 0 JOIN sale_rows r USING (file_path)),
        staged AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY run_time, id, updated_at ORDER BY title ASC NULLS FIRST,
          price ASC NULLS FIRST, description ASC NULLS FIRST, category ASC NULLS FIRST, image ASC NULLS FIRST, rating ASC NULLS FIRST) = 1),
        tests AS (
          SELECT run_time, unnest([count(*) FILTER (id IS NULL), count(*) FILTER (id IS NULL), count(*) FILTER (title IS NULL),
            count(*) FILTER (price IS NULL)]) AS f FROM staged GROUP BY 1 UNION ALL
          SELECT run_time, unnest([count(*) FILTER (product_id IS NULL), count(*) FILTER (cust_id IS NULL), count(*) FILTER (qty IS NULL),
            count(*) FILTER (qty NOT BETWEEN 0 AND 99999999999999), count(*) FILTER (unit_price < 0), count(*) FILTER (total_amt < 0)])
          FROM s GROUP BY 1 UNION ALL
          SELECT s.run_time, count(*) FROM s JOIN staged g ON g.run_time = s.run_time AND g.id = s.product_id WHERE s.qty * g.price < 0 GROUP BY 1),
        counts AS (
          SELECT run_time, count(*) FILTER (landed < run_time AND bad = 0) AS files_loaded, count(*) FILTER (landed < run_time AND bad > 0) AS files_rejected
          FROM runs, files GROUP BY 1),
        age AS (SELECT run_time, (SELECT max(updated_at) FROM p WHERE p.run_time = runs.run_time) AS np,
                       (SELECT max(updated_at) FROM s WHERE s.run_time = runs.run_time) AS ns FROM runs),
        old AS (SELECT run_time, np IS NULL OR ns IS NULL OR least(np, ns) <= run_time - INTERVAL 90 DAY - INTERVAL 1 SECOND AS stale FROM age)
        SELECT c.run_time, files_loaded, files_rejected, (SELECT count(*) FROM p WHERE p.run_time = c.run_time) AS product_rows,
               (SELECT count(*) FROM s WHERE s.run_time = c.run_time) AS sale_rows,
               CASE WHEN stale THEN 'error' WHEN n > 0 THEN 'fail' ELSE 'pass' END AS status,
               CASE WHEN NOT stale THEN n END AS failed_tests, CASE WHEN NOT stale THEN total END AS failures
        FROM counts c JOIN old USING (run_time)
        LEFT JOIN (SELECT run_time, count(*) FILTER (f > 0) AS n, CAST(sum(f) AS BIGINT) AS total FROM tests GROUP BY 1) t USING (run_time)""",
    "compact_landing": """
        SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, count(*) AS row_count,
               count(DISTINCT file_path) AS landed_files, CAST(ceil(count(*) / 1000000) AS BIGINT) AS data_files
        FROM sale_rows WHERE file_path NOT IN (SELECT file_path FROM sale_files WHERE bad > 0) GROUP BY 1""",
    # Each close on its own: all files extracted until then are deduplicated anew.
    "revenue_restatements": """
        WITH accepted AS (
          SELECT *, CAST(date_trunc('month', extracted_at) AS DATE) AS landed_month FROM sale_rows
          WHERE file_path NOT IN (SELECT file_path FROM sale_files WHERE bad > 0)),
        closes AS (SELECT landed_month AS close_month, row_number() OVER (ORDER BY landed_month) AS i
                   FROM (SELECT DISTINCT landed_month FROM accepted)),
        counted AS (
          SELECT * FROM (
            SELECT i, close_month, product_id, qty, sale_date, row_number() OVER (
                PARTITION BY i, sales_id, product_id ORDER BY updated_at DESC NULLS LAST, qty ASC NULLS FIRST,
                coalesce(unit_price, 0), coalesce(total_amt, 0), sale_date ASC NULLS FIRST, cust_id ASC NULLS FIRST) AS rn
            FROM accepted JOIN closes ON landed_month <= close_month) WHERE rn = 1),
        totals AS (
          SELECT i, close_month, CAST(date_trunc('month', sale_date) AS DATE) AS order_month,
                 CAST(sum(qty * price) AS DECIMAL(38,2)) AS total_revenue
          FROM counted s LEFT JOIN latest_products p ON s.product_id = p.product_id GROUP BY ALL)
        SELECT t.order_month, t.close_month, t.total_revenue, t.total_revenue - b.total_revenue AS change
        FROM totals t LEFT JOIN totals b ON b.i = t.i - 1 AND b.order_month IS NOT DISTINCT FROM t.order_month""",
    "total_revenue_metric": """
        SELECT product_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue FROM fct_revenue GROUP BY 1""",
    "revenue_by_order": """
        SELECT order_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue FROM fct_revenue GROUP BY 1""",
    "total_monthly_revenue": """
        SELECT order_month AS month, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_monthly_revenue
        FROM monthly_revenue GROUP BY 1""",
    "total_category_sales": """
        SELECT category, CAST(sum(total_sales) AS DECIMAL(38,2)) AS total_category_sales
        FROM sales_by_category GROUP BY 1""",
    "metric_grand_totals": """
        SELECT (SELECT CAST(sum(revenue) AS DECIMAL(38,2)) FROM fct_revenue) AS total_revenue,
               (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM monthly_revenue) AS total_monthly_revenue,
               (SELECT CAST(sum(total_sales) AS DECIMAL(38,2)) FROM sales_by_category) AS total_category_sales""",
    "mom_growth": """
        SELECT m.order_month, m.total_revenue,
               CAST(CASE WHEN p.total_revenue <> 0 THEN
                 round(CAST(100 * (m.total_revenue - p.total_revenue) AS DECIMAL(38,10))
                       / CAST(p.total_revenue AS DECIMAL(38,10)), 2) END AS DECIMAL(38,2)) AS mom_growth_percentage
        FROM monthly_revenue m LEFT JOIN monthly_revenue p
          ON p.order_month = CAST(m.order_month - INTERVAL 1 MONTH AS DATE)""",
    "monthly_category_revenue": """
        SELECT CAST(date_trunc('month', s.dt_ordered) AS DATE) AS order_month, p.category,
               CAST(sum(s.quantity * p.price) AS DECIMAL(38,2)) AS total_revenue
        FROM stg_sales s LEFT JOIN stg_products p ON s.product_id = p.product_id GROUP BY 1, 2""",
    "category_mom_growth": """
        WITH mc AS (
          SELECT CAST(date_trunc('month', s.dt_ordered) AS DATE) AS order_month, p.category,
                 CAST(sum(s.quantity * p.price) AS DECIMAL(38,2)) AS total_revenue
          FROM stg_sales s LEFT JOIN stg_products p ON s.product_id = p.product_id GROUP BY 1, 2)
        SELECT m.order_month, m.category, m.total_revenue,
               CAST(CASE WHEN p.total_revenue <> 0 THEN
                 round(CAST(100 * (m.total_revenue - p.total_revenue) AS DECIMAL(38,10))
                       / CAST(p.total_revenue AS DECIMAL(38,10)), 2) END AS DECIMAL(38,2)) AS mom_growth_percentage
        FROM mc m LEFT JOIN mc p
          ON p.order_month = CAST(m.order_month - INTERVAL 1 MONTH AS DATE)
         AND p.category IS NOT DISTINCT FROM m.category""",
    "sales_by_price_level": """
        SELECT d.price_level, count(*) AS sale_rows, CAST(sum(s.quantity * d.price) AS DECIMAL(38,2)) AS total_sales
        FROM stg_sales s LEFT JOIN dim_products d ON s.product_id = d.product_id GROUP BY 1""",
    "revenue_vs_recorded_amount": """
        WITH r AS (SELECT CAST(date_trunc('month', dt_ordered) AS DATE) AS order_month,
                          CAST(sum(total_amt) AS DECIMAL(38,2)) AS recorded_amount FROM stg_sales GROUP BY 1)
        SELECT coalesce(m.order_month, r.order_month) AS order_month, m.total_revenue AS catalogue_revenue,
               r.recorded_amount,
               CAST(coalesce(r.recorded_amount, 0) - coalesce(m.total_revenue, 0) AS DECIMAL(38,2)) AS difference
        FROM monthly_revenue m FULL JOIN r ON m.order_month IS NOT DISTINCT FROM r.order_month""",
    "duplicate_landings": """
        WITH ids AS (
          SELECT sales_id, source_file AS f, extracted_at FROM sale_feed
          UNION ALL
          SELECT CASE WHEN regexp_full_match(trim(SALES_ID), '[+-]?[0-9]+(\\.[0-9]+)?')
                      THEN TRY_CAST(regexp_extract(trim(SALES_ID), '^[+-]?[0-9]+') AS BIGINT) END,
                 SOURCE_FILE, EXTRACTED_AT FROM legacy_sale_feed)
        SELECT sales_id, count(DISTINCT f) AS files, count(*) AS landed_rows,
               min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
        FROM ids WHERE sales_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT f) >= 2""",
    "load_selected_batches": """
        SELECT sales_id, product_id, cust_id, qty, unit_price, total_amt, sale_date, updated_at,
               TIMESTAMP '2026-07-15 00:00:00' AS dbt_updated_at
        FROM sale_rows
        WHERE file_path NOT IN (SELECT file_path FROM sale_files WHERE bad > 0)
          AND TRY_CAST(split_part(file_path, '/', 3) AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'""",
    "check_category_values": """
        SELECT category, count(*) AS product_rows FROM stg_products
        WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM category_list)
        GROUP BY 1""",
    "check_not_null": """
        WITH c AS (
          SELECT 'stg_products' AS relation, 'product_id' AS column_name, count(*) FILTER (product_id IS NULL) AS n FROM stg_products
          UNION ALL SELECT 'stg_sales', 'order_id', count(*) FILTER (order_id IS NULL) FROM stg_sales
          UNION ALL SELECT 'dim_products', 'product_id', count(*) FILTER (product_id IS NULL) FROM dim_products
          UNION ALL SELECT 'dim_products', 'product_name', count(*) FILTER (product_name IS NULL) FROM dim_products
          UNION ALL SELECT 'dim_products', 'price', count(*) FILTER (price IS NULL) FROM dim_products
          UNION ALL SELECT 'fct_sales', 'order_id', count(*) FILTER (order_id IS NULL) FROM fct_sales
          UNION ALL SELECT 'fct_sales', 'product_id', count(*) FILTER (product_id IS NULL) FROM fct_sales
          UNION ALL SELECT 'fct_sales', 'customer_id', count(*) FILTER (customer_id IS NULL) FROM fct_sales
          UNION ALL SELECT 'fct_sales', 'quantity', count(*) FILTER (quantity IS NULL) FROM fct_sales
          UNION ALL SELECT 'fct_sales', 'unit_price', count(*) FILTER (unit_price IS NULL) FROM fct_sales
          UNION ALL SELECT 'fct_sales', 'total_amt', count(*) FILTER (total_amt IS NULL) FROM fct_sales)
        SELECT relation, column_name, n AS null_rows, n = 0 AS passed FROM c""",
    "check_range": """
        SELECT order_id, 'quantity' AS column_name, CAST(quantity AS DECIMAL(38,2)) AS value FROM fct_sales
          WHERE quantity < 0 OR quantity > 99999999999999
        UNION ALL SELECT order_id, 'unit_price', CAST(unit_price AS DECIMAL(38,2)) FROM fct_sales
          WHERE unit_price < 0 OR unit_price > 99999999999999
        UNION ALL SELECT order_id, 'total_amt', CAST(total_amt AS DECIMAL(38,2)) FROM fct_sales
          WHERE total_amt < 0 OR total_amt > 99999999999999""",
    "check_negative_revenue": "SELECT order_id, revenue FROM fct_revenue WHERE revenue < 0",
    "check_relationships": """
        SELECT order_id, product_id FROM fct_sales
        WHERE product_id IS NOT NULL
          AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)""",
    "check_unique_order_id": """
        SELECT order_id, count(*) AS occurrences FROM stg_sales WHERE order_id IS NOT NULL
        GROUP BY 1 HAVING count(*) > 1""",
    "check_unique_product_id": """
        SELECT product_id, count(*) AS occurrences FROM dim_products WHERE product_id IS NOT NULL
        GROUP BY 1 HAVING count(*) > 1""",
    "null_counts": """
        WITH p AS (UNPIVOT (SELECT count(*) AS total_rows, count(*) FILTER (id IS NULL) AS id,
            count(*) FILTER (title IS NULL) AS title, count(*) FILTER (price IS NULL) AS price,
            count(*) FILTER (description IS NULL) AS description, count(*) FILTER (category IS NULL) AS category,
            count(*) FILTER (image IS NULL) AS image, count(*) FILTER (rating IS NULL) AS rating,
            count(*) FILTER (updated_at IS NULL) AS updated_at, count(*) FILTER (ingestion_ts IS NULL) AS ingestion_ts
            FROM raw_products) ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE null_rows),
        s AS (UNPIVOT (SELECT count(*) AS total_rows, count(*) FILTER (sales_id IS NULL) AS sales_id,
            count(*) FILTER (product_id IS NULL) AS product_id, count(*) FILTER (cust_id IS NULL) AS cust_id,
            count(*) FILTER (qty IS NULL) AS qty, count(*) FILTER (unit_price IS NULL) AS unit_price,
            count(*) FILTER (total_amt IS NULL) AS total_amt, count(*) FILTER (sale_date IS NULL) AS sale_date,
            count(*) FILTER (updated_at IS NULL) AS updated_at, count(*) FILTER (dbt_updated_at IS NULL) AS dbt_updated_at
            FROM raw_sales) ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE null_rows)
        SELECT 'raw_products' AS relation, column_name, total_rows, null_rows FROM p
        UNION ALL SELECT 'raw_sales', column_name, total_rows, null_rows FROM s""",
    "source_freshness": """
        WITH m AS (SELECT 'raw_products' AS source_name, max(updated_at) AS max_loaded_at FROM raw_products
                   UNION ALL SELECT 'raw_sales', max(updated_at) FROM raw_sales),
        a AS (SELECT *, CAST(trunc(epoch_us(TIMESTAMP '2026-07-15 00:00:00' - max_loaded_at) / 1000000) AS BIGINT) AS age_seconds FROM m)
        SELECT source_name, max_loaded_at, age_seconds,
               CASE WHEN age_seconds IS NULL THEN 'error' WHEN age_seconds <= 2592000 THEN 'pass'
                    WHEN age_seconds <= 7776000 THEN 'warn' ELSE 'error' END AS status
        FROM a""",
    "epoch_rescale": """
        WITH r AS (SELECT 'raw_products' AS source_name,
                     max(make_timestamp(CAST(trunc(epoch_us(updated_at) / 1000000) AS BIGINT))) AS max_loaded_at
                   FROM raw_products
                   UNION ALL SELECT 'raw_sales',
                     max(make_timestamp(CAST(trunc(epoch_us(updated_at) / 1000000) AS BIGINT))) FROM raw_sales),
        a AS (SELECT *, CAST(trunc(epoch_us(TIMESTAMP '2026-07-15 00:00:00' - max_loaded_at) / 1000000) AS BIGINT) AS age FROM r)
        SELECT source_name, max_loaded_at,
               CASE WHEN age IS NULL THEN 'error' WHEN age <= 2592000 THEN 'pass'
                    WHEN age <= 7776000 THEN 'warn' ELSE 'error' END AS status
        FROM a""",
})

_DECLARED_TESTS = """
    SELECT 'not_null' AS test_name, relation, column_name, null_rows AS failures FROM (
      SELECT 'stg_products' AS relation, 'product_id' AS column_name, count(*) FILTER (product_id IS NULL) AS null_rows FROM stg_products
      UNION ALL SELECT 'stg_sales', 'order_id', count(*) FILTER (order_id IS NULL) FROM stg_sales
      UNION ALL SELECT 'dim_products', 'product_id', count(*) FILTER (product_id IS NULL) FROM dim_products
      UNION ALL SELECT 'dim_products', 'product_name', count(*) FILTER (product_name IS NULL) FROM dim_products
      UNION ALL SELECT 'dim_products', 'price', count(*) FILTER (price IS NULL) FROM dim_products
      UNION ALL SELECT 'fct_sales', 'order_id', count(*) FILTER (order_id IS NULL) FROM fct_sales
      UNION ALL SELECT 'fct_sales', 'product_id', count(*) FILTER (product_id IS NULL) FROM fct_sales
      UNION ALL SELECT 'fct_sales', 'customer_id', count(*) FILTER (customer_id IS NULL) FROM fct_sales
      UNION ALL SELECT 'fct_sales', 'quantity', count(*) FILTER (quantity IS NULL) FROM fct_sales
      UNION ALL SELECT 'fct_sales', 'unit_price', count(*) FILTER (unit_price IS NULL) FROM fct_sales
      UNION ALL SELECT 'fct_sales', 'total_amt', count(*) FILTER (total_amt IS NULL) FROM fct_sales)
    UNION ALL SELECT 'accepted_range', 'fct_sales', 'quantity',
      count(*) FILTER (quantity < 0 OR quantity > 99999999999999) FROM fct_sales
    UNION ALL SELECT 'accepted_range', 'fct_sales', 'unit_price',
      count(*) FILTER (unit_price < 0 OR unit_price > 99999999999999) FROM fct_sales
    UNION ALL SELECT 'accepted_range', 'fct_sales', 'total_amt',
      count(*) FILTER (total_amt < 0 OR total_amt > 99999999999999) FROM fct_sales
    UNION ALL SELECT 'assert_negative_revenue', 'fct_revenue', 'revenue', count(*) FILTER (revenue < 0) FROM fct_revenue
"""

_DESCRIBED_TESTS = """
    SELECT 'relationships', 'fct_sales', 'product_id', count(*) FROM fct_sales
      WHERE product_id IS NOT NULL
        AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'unique', r.relation, 'order_id', (SELECT count(*) FROM (
        SELECT order_id FROM stg_sales GROUP BY 1 HAVING count(*) > 1))
      FROM (VALUES ('stg_sales'), ('fct_sales')) r(relation)
    UNION ALL SELECT 'unique', 'dim_products', 'product_id', (SELECT count(*) FROM (
        SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
"""

QUERIES_SQL.update({
    "legacy_channel_sales": """
        SELECT CAST(date_trunc('month', sale_date) AS DATE) AS order_month, lower(trim(channel)) AS channel,
               count(*) AS sale_rows, CAST(sum(qty) AS BIGINT) AS quantity,
               CAST(sum(qty * unit_price) AS DECIMAL(38,2)) AS amount
        FROM sale_rows
        WHERE file_path IN (SELECT SOURCE_FILE FROM legacy_sale_feed)
          AND file_path NOT IN (SELECT file_path FROM sale_files WHERE bad > 0)
        GROUP BY 1, 2""",
    "customer_revenue": """
        SELECT s.customer_id, count(*) AS sale_rows, CAST(sum(s.quantity * p.price) AS DECIMAL(38,2)) AS total_revenue
        FROM stg_sales s LEFT JOIN stg_products p ON s.product_id = p.product_id GROUP BY 1""",
    "customer_walk_in_share": """
        SELECT CAST(date_trunc('month', dt_ordered) AS DATE) AS order_month, count(*) AS sales,
               count(*) FILTER (customer_id = 100000) AS walk_in_sales,
               count(*) FILTER (customer_id = 100000) / count(*) AS walk_in_share
        FROM dedup_sales GROUP BY 1""",
    "customer_cohorts": """
        WITH bought AS (
          SELECT DISTINCT customer_id, CAST(date_trunc('month', dt_ordered) AS DATE) AS order_month
          FROM dedup_sales WHERE quantity > 0 AND dt_ordered IS NOT NULL AND customer_id <> 100000),
        firsts AS (SELECT customer_id, min(order_month) AS cohort_month FROM bought GROUP BY 1),
        sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY 1)
        SELECT cohort_month, order_month, any_value(cohort_customers) AS cohort_customers,
               count(*) AS active_customers, count(*) / any_value(cohort_customers) AS retention
        FROM bought JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2""",
    "bought_together": """
        WITH b AS (
          SELECT DISTINCT customer_id, CAST(dt_ordered AS DATE) AS day, product_id FROM dedup_sales
          WHERE quantity > 0 AND dt_ordered IS NOT NULL AND customer_id <> 100000 AND product_id IS NOT NULL),
        uses AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
        pairs AS (
          SELECT x.product_id, y.product_id AS other_product_id, count(*) AS baskets
          FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.day = y.day AND x.product_id < y.product_id
          GROUP BY 1, 2)
        SELECT p.product_id, other_product_id, baskets,
               CAST(baskets AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT customer_id, day FROM b))
                 / (CAST(one.n AS DOUBLE) * other.n) AS lift
        FROM pairs p JOIN uses one ON one.product_id = p.product_id JOIN uses other ON other.product_id = other_product_id""",
    "late_landings": """
        WITH a AS (
          SELECT file_path, epoch_us(extracted_at) // 1000000 - epoch_us(sale_date) // 1000000 AS s0,
                 (epoch_us(extracted_at) - epoch_us(sale_date)) AS us
          FROM sale_rows WHERE file_path NOT IN (SELECT file_path FROM sale_files WHERE bad > 0)),
        b AS (SELECT file_path,
                     CASE WHEN us >= 0 THEN us // 1000000 ELSE -((-us) // 1000000) END AS sec FROM a)
        SELECT file_path, count(*) AS rows, count(*) FILTER (sec > 2592000) AS late_rows,
               max(CASE WHEN sec >= 0 THEN sec // 86400 ELSE -((-sec) // 86400) END) AS max_delay_days
        FROM b GROUP BY 1""",
    "publish_view": "SELECT * FROM monthly_revenue ORDER BY order_month NULLS LAST",
    "build_marts": f"""
        SELECT test_name, relation, column_name, CAST(failures AS BIGINT) AS failures,
               CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
        FROM ({_DECLARED_TESTS})""",
    "data_test_report": f"""
        SELECT test_name, relation, column_name, CAST(failures AS BIGINT) AS failures,
               CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
        FROM ({_DECLARED_TESTS} UNION ALL {_DESCRIBED_TESTS})""",
})


def reference_sql(name: str) -> str:
    """Self-contained DuckDB SQL for ``name`` over the input tables."""
    body = QUERIES_SQL[name].strip()
    if body.upper().startswith("WITH"):
        body = f"SELECT * FROM ({body})"
    return f"WITH {MODELS_SQL}\n{body}"


def reference_names() -> list[str]:
    return list(QUERIES_SQL)
