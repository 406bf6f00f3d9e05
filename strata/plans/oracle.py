"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is an independent statement of one job's result over the raw
tables ``sale_records``, ``load_batches``, ``silver_snapshot`` and ``feed_lines``,
registered as views. The tests run them in DuckDB and compare with the Spark
jobs. Means are computed in whole cents with integer division, so they round
half up exactly once, as the Spark jobs do.
"""

from __future__ import annotations

# Feed rows typed to bronze: prices rounded half up to cents.
BRONZE_ROWS = """
bronze AS (
  SELECT sale_id, sale_date, product, region, quantity,
         CAST(ROUND(unit_price, 2) AS DECIMAL(10,2)) AS unit_price
  FROM sale_records
)"""

# Silver rows: positive quantity and price, exact revenue.
SILVER_ROWS = BRONZE_ROWS + """,
silver AS (
  SELECT sale_id, sale_date, product, region, quantity, unit_price,
         CAST(quantity * unit_price AS DECIMAL(18,2)) AS revenue
  FROM bronze
  WHERE quantity > 0 AND unit_price > 0
)"""


def _half_up_mean(cents: str, count: str) -> str:
    """SQL for an exact mean of integer cents, rounded half up, as decimal(18,2)."""
    return (
        f"CAST(CAST(sign({cents}) * ((2 * abs({cents}) + {count}) // (2 * {count})) "
        f"AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))"
    )


DAILY_ROWS = SILVER_ROWS + """,
daily AS (
  SELECT sale_date, CAST(SUM(revenue) AS DECIMAL(18,2)) AS daily_revenue
  FROM silver WHERE sale_date IS NOT NULL GROUP BY sale_date
),
daily_frames AS (
  SELECT sale_date, daily_revenue,
         SUM(CAST(daily_revenue * 100 AS HUGEINT)) OVER last7 AS cents7,
         COUNT(daily_revenue) OVER last7 AS n7
  FROM daily
  WINDOW last7 AS (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
summary AS (
  SELECT sale_date, daily_revenue, """ + _half_up_mean("cents7", "n7") + """ AS rolling_7d_rev
  FROM daily_frames
)"""

TOP_ROWS = SILVER_ROWS + """,
top AS (
  SELECT product,
         CAST(SUM(revenue) AS DECIMAL(18,2)) AS total_revenue,
         CAST(SUM(quantity) AS BIGINT) AS total_units,
         CAST(DENSE_RANK() OVER (ORDER BY SUM(revenue) DESC) AS INTEGER) AS rank
  FROM silver WHERE product IS NOT NULL GROUP BY product
)"""

SILVER_SALES = "WITH " + SILVER_ROWS + "\nSELECT * FROM silver"

DAILY_SUMMARY = "WITH " + DAILY_ROWS + "\nSELECT * FROM summary"

TOP_PRODUCTS = "WITH " + TOP_ROWS + "\nSELECT * FROM top"

LATEST_DAILY_SUMMARY = (
    "WITH " + DAILY_ROWS + "\nSELECT * FROM summary ORDER BY sale_date DESC LIMIT 30"
)

TOP_K_PRODUCTS = "WITH " + TOP_ROWS + "\nSELECT * FROM top WHERE rank <= 10"

BRONZE_PREVIEW = "WITH " + BRONZE_ROWS + """
SELECT *, (SELECT COUNT(*) FROM bronze) AS total_rows
FROM bronze ORDER BY sale_id LIMIT 5"""

MONTHLY_REVENUE = "WITH " + SILVER_ROWS + """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(*) AS sales,
       COUNT(DISTINCT product) AS products
FROM silver WHERE sale_date IS NOT NULL GROUP BY 1"""

REGION_DAILY_REVENUE = "WITH " + SILVER_ROWS + """
SELECT sale_date, region,
       CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM silver WHERE sale_date IS NOT NULL GROUP BY sale_date, region"""

CUMULATIVE_DAILY_REVENUE = "WITH " + DAILY_ROWS + """
SELECT sale_date, daily_revenue,
       CAST(SUM(daily_revenue) OVER (ORDER BY sale_date) AS DECIMAL(18,2)) AS cumulative_revenue
FROM daily"""

CALENDAR_ROLLING_7D = "WITH " + DAILY_ROWS + """,
calendar AS (
  SELECT sale_date,
         SUM(CAST(daily_revenue * 100 AS HUGEINT)) OVER days7 AS cents,
         COUNT(daily_revenue) OVER days7 AS n
  FROM daily
  WINDOW days7 AS (ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT s.sale_date, s.daily_revenue, """ + _half_up_mean("c.cents", "c.n") + """ AS calendar_7d_mean,
       s.rolling_7d_rev
FROM summary s JOIN calendar c USING (sale_date)"""

PRODUCT_DAILY_ROLLING = "WITH " + SILVER_ROWS + """,
pd AS (
  SELECT product, sale_date, CAST(SUM(revenue) AS DECIMAL(18,2)) AS daily_revenue
  FROM silver WHERE product IS NOT NULL AND sale_date IS NOT NULL
  GROUP BY product, sale_date
),
frames AS (
  SELECT product, sale_date, daily_revenue,
         SUM(CAST(daily_revenue * 100 AS HUGEINT)) OVER w AS cents,
         COUNT(daily_revenue) OVER w AS n
  FROM pd
  WINDOW w AS (PARTITION BY product ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT product, sale_date, daily_revenue, """ + _half_up_mean("cents", "n") + """ AS rolling_7d_rev
FROM frames"""

REGION_PRODUCT_RANK = "WITH " + SILVER_ROWS + """
SELECT region, product,
       CAST(SUM(revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(SUM(quantity) AS BIGINT) AS total_units,
       CAST(DENSE_RANK() OVER (PARTITION BY region ORDER BY SUM(revenue) DESC) AS INTEGER) AS rank
FROM silver WHERE region IS NOT NULL AND product IS NOT NULL
GROUP BY region, product"""

PRODUCT_REVENUE_SHARE = "WITH " + TOP_ROWS + """
SELECT product, total_revenue, rank,
       CAST(total_revenue AS DOUBLE) / CAST(SUM(total_revenue) OVER () AS DOUBLE) AS share
FROM top"""

MISSING_SALE_DATES = "WITH " + DAILY_ROWS + """,
bounds AS (SELECT MIN(sale_date) AS lo, MAX(sale_date) AS hi FROM daily),
calendar AS (
  SELECT CAST(d AS DATE) AS sale_date
  FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
)
SELECT c.sale_date,
       (SELECT MAX(d.sale_date) FROM daily d WHERE d.sale_date < c.sale_date) AS prior_date
FROM calendar c
WHERE c.sale_date NOT IN (SELECT sale_date FROM daily)"""

SPLIT_REJECTS = "WITH " + BRONZE_ROWS + """,
flagged AS (
  SELECT *, NOT coalesce(quantity > 0, false) AS bad_quantity,
            NOT coalesce(unit_price > 0, false) AS bad_price
  FROM bronze
)
SELECT sale_id, sale_date, product, region, quantity, unit_price,
       CASE WHEN bad_quantity AND bad_price THEN ['quantity > 0', 'unit_price > 0']
            WHEN bad_quantity THEN ['quantity > 0']
            ELSE ['unit_price > 0'] END AS reasons
FROM flagged WHERE bad_quantity OR bad_price"""

# Feed rows typed to bronze, keeping load lineage.
BRONZE_LINEAGE_ROWS = """
bronze AS (
  SELECT sale_id, sale_date, product, region, quantity,
         CAST(ROUND(unit_price, 2) AS DECIMAL(10,2)) AS unit_price, batch_id, loaded_at
  FROM sale_records
)"""

_KEEP = "(coalesce(quantity > 0, false) AND coalesce(unit_price > 0, false))"
_REGIONS = "('EMEA', 'APAC', 'AMER')"


def _report(table: str, source: str, checks: list[tuple[str, str, str]]) -> str:
    """SQL for report rows: one ``(check, column, violation count expression)`` each."""
    parts = [
        f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name, "
        f"CAST(coalesce(({expr}), 0) AS BIGINT) AS violations FROM {source}"
        for check, column, expr in checks
    ]
    return "\nUNION ALL\n".join(parts)


def _count(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def _duplicated(source: str, key: str) -> str:
    return (
        f"(SELECT count(*) FROM (SELECT {key} FROM {source} WHERE {key} IS NOT NULL "
        f"GROUP BY {key} HAVING count(*) > 1))"
    )


_BRONZE_COLS = ("sale_id", "sale_date", "product", "region", "quantity", "unit_price")

LOAD_BRONZE = "WITH " + BRONZE_ROWS + """,
report AS (
""" + _report(
    "bronze_sales",
    "bronze",
    [("not_null", c, _count(f"{c} IS NULL")) for c in _BRONZE_COLS],
) + """
UNION ALL
SELECT 'bronze_sales', 'primary_key', 'sale_id', """ + _duplicated("bronze", "sale_id") + """
)
SELECT DISTINCT table_name, check_name, column_name, violations, violations = 0 AS passed FROM report"""


def _row_rules(columns: list[str], minimum: dict[str, str], enum: bool, length: bool,
               multiple: list[str], derivation: bool) -> list[tuple[str, str, str]]:
    checks = [("not_null", c, _count(f"{c} IS NULL")) for c in columns]
    if enum:
        checks.append(("enum", "region", _count(f"region IS NOT NULL AND region NOT IN {_REGIONS}")))
    checks += [("minimum", c, _count(f"{c} < {bound}")) for c, bound in minimum.items()]
    if length:
        checks.append(("min_length", "product", _count("length(product) < 1")))
    checks += [("multiple_of", c, _count(f"{c} <> ROUND({c}, 2)")) for c in multiple]
    if derivation:
        checks.append(("derivation", "revenue", _count("revenue <> quantity * unit_price")))
    return checks


def _freshness(table: str, source: str, column: str, minutes: int) -> str:
    return (
        f"SELECT '{table}', 'freshness', '{column}', CAST(CASE WHEN max({column}) IS NULL OR "
        f"epoch_us((SELECT as_of FROM clock)) - epoch_us(max({column})) > {minutes * 60_000_000} "
        f"THEN 1 ELSE 0 END AS BIGINT) FROM {source}"
    )


_SNAPSHOT_GOLD = """
snap AS (SELECT * FROM silver_snapshot),
sdaily AS (
  SELECT sale_date, CAST(SUM(revenue) AS DECIMAL(18,2)) AS daily_revenue
  FROM snap WHERE sale_date IS NOT NULL GROUP BY sale_date
),
sframes AS (
  SELECT sale_date, daily_revenue,
         SUM(CAST(daily_revenue * 100 AS HUGEINT)) OVER w AS cents, COUNT(daily_revenue) OVER w AS n
  FROM sdaily WINDOW w AS (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
ssummary AS (
  SELECT sale_date, daily_revenue,
         CASE WHEN n > 0 THEN """ + _half_up_mean("cents", "n") + """ END AS rolling_7d_rev
  FROM sframes
),
stop AS (
  SELECT product, CAST(SUM(revenue) AS DECIMAL(18,2)) AS total_revenue,
         CAST(SUM(quantity) AS BIGINT) AS total_units,
         CAST(DENSE_RANK() OVER (ORDER BY SUM(revenue) DESC NULLS LAST) AS INTEGER) AS rank
  FROM snap WHERE product IS NOT NULL GROUP BY product
)"""

VALIDATE_CONTRACT = "WITH clock AS (SELECT max(loaded_at) AS as_of FROM sale_records),\n" + \
    _SNAPSHOT_GOLD.strip() + """,
report AS (
""" + _report("bronze_sales", "sale_records", _row_rules(
    list(_BRONZE_COLS), {"sale_id": "1", "quantity": "1", "unit_price": "0.01"},
    True, True, ["unit_price"], False)) + """
UNION ALL
SELECT 'bronze_sales', 'primary_key', 'sale_id', """ + _duplicated("sale_records", "sale_id") + """
UNION ALL
""" + _freshness("bronze_sales", "sale_records", "loaded_at", 60) + """
UNION ALL
""" + _report("silver_sales", "snap", _row_rules(
    list(_BRONZE_COLS) + ["revenue"],
    {"sale_id": "1", "quantity": "1", "unit_price": "0.01", "revenue": "0.01"},
    True, True, ["unit_price", "revenue"], True)) + """
UNION ALL
SELECT 'silver_sales', 'primary_key', 'sale_id', """ + _duplicated("snap", "sale_id") + """
UNION ALL
""" + _freshness("silver_sales", "snap", "written_at", 90) + """
UNION ALL
""" + _report("gold_daily_summary", "ssummary", _row_rules(
    ["sale_date", "daily_revenue", "rolling_7d_rev"],
    {"daily_revenue": "0", "rolling_7d_rev": "0"}, False, False, [], False)) + """
UNION ALL
SELECT 'gold_daily_summary', 'primary_key', 'sale_date', """ + _duplicated("ssummary", "sale_date") + """
UNION ALL
""" + _report("gold_top_products", "stop", _row_rules(
    ["product", "total_revenue", "total_units", "rank"],
    {"total_revenue": "0", "total_units": "0", "rank": "1"}, False, True, [], False)) + """
UNION ALL
SELECT 'gold_top_products', 'primary_key', 'product', """ + _duplicated("stop", "product") + """
)
SELECT table_name, check_name, column_name, violations, violations = 0 AS passed FROM report"""

RUN_METRICS = "WITH " + DAILY_ROWS + """,
top AS (
  SELECT product FROM silver WHERE product IS NOT NULL GROUP BY product
),
figures AS (
  SELECT (SELECT count(*) FROM bronze) AS rows_loaded,
         (SELECT min(sale_date) FROM bronze) AS min_sale_date,
         (SELECT max(sale_date) FROM bronze) AS max_sale_date,
         (SELECT count(*) FROM silver) AS rows_enriched,
         (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM silver) AS total_revenue,
         (SELECT CAST(sum(unit_price * 100) AS HUGEINT) FROM silver) AS price_cents,
         (SELECT count(*) FROM daily) AS days_covered,
         (SELECT count(*) FROM top) AS product_count
)
SELECT rows_loaded, min_sale_date, max_sale_date,
       strftime(min_sale_date, '%Y-%m-%d') || ' → ' || strftime(max_sale_date, '%Y-%m-%d') AS date_range,
       rows_enriched, total_revenue,
       CASE WHEN rows_enriched > 0 THEN """ + _half_up_mean("price_cents", "rows_enriched") + """ END
         AS avg_unit_price,
       days_covered, product_count
FROM figures"""

CHECK_VOLUME = "WITH " + DAILY_ROWS + """,
top AS (SELECT product FROM silver WHERE product IS NOT NULL GROUP BY product),
counts AS (
  SELECT 'bronze_sales' AS table_name, (SELECT count(*) FROM bronze) AS row_count, 500 AS at_least
  UNION ALL SELECT 'gold_daily_summary', (SELECT count(*) FROM daily), 80
  UNION ALL SELECT 'gold_top_products', (SELECT count(*) FROM top), 5
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(at_least AS BIGINT) AS at_least,
       CAST(NULL AS BIGINT) AS at_most, row_count >= at_least AS passed
FROM counts"""

CHECK_ROLLING_BOUND = "WITH " + DAILY_ROWS + """
SELECT max(rolling_7d_rev) AS max_rolling, max(daily_revenue) AS max_daily,
       coalesce(max(rolling_7d_rev) <= max(daily_revenue) + 0.01, true) AS passed
FROM summary"""

CHECK_RANK_INTEGRITY = "WITH " + TOP_ROWS + """
SELECT count(*) AS products, min(rank) AS min_rank, max(rank) AS max_rank,
       count(DISTINCT rank) AS distinct_ranks,
       count(*) = 0 OR (min(rank) = 1 AND max(rank) = count(DISTINCT rank)) AS passed
FROM top"""

RECONCILE_COUNTS = "WITH " + BRONZE_ROWS + """,
counts AS (
  SELECT count(*) AS bronze_rows,
         """ + _count(_KEEP) + """ AS silver_rows,
         """ + _count("NOT " + _KEEP) + """ AS rejected_rows
  FROM bronze
)
SELECT bronze_rows, silver_rows, rejected_rows,
       bronze_rows = silver_rows + rejected_rows AS passed, silver_rows = bronze_rows AS no_rejects
FROM counts"""

RECONCILE_SUMS = "WITH " + TOP_ROWS + """,
sums AS (
  SELECT (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM silver) AS silver_revenue,
         (SELECT CAST(sum(total_revenue) AS DECIMAL(18,2)) FROM top) AS leaderboard_revenue
)
SELECT silver_revenue, leaderboard_revenue,
       CAST(abs(silver_revenue - leaderboard_revenue) AS DECIMAL(18,2)) AS difference,
       coalesce(abs(silver_revenue - leaderboard_revenue) < 1.00, false) AS passed
FROM sums"""

DUPLICATE_KEYS = """
WITH versions AS (
  SELECT sale_id, sale_date, product, region, quantity, unit_price, batch_id, loaded_at,
         count(*) AS copies
  FROM sale_records GROUP BY ALL
)
SELECT sale_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       count(DISTINCT batch_id) AS batch_count
FROM versions GROUP BY sale_id HAVING sum(copies) >= 2"""

REGION_VIOLATIONS = """
SELECT region, count(*) AS rows FROM sale_records
WHERE region IS NOT NULL AND region NOT IN """ + _REGIONS + """
GROUP BY region"""

QUALITY_BY_BATCH = """
WITH repeated AS (
  SELECT sale_id FROM sale_records WHERE sale_id IS NOT NULL
  GROUP BY sale_id HAVING count(*) > 1
),
per_batch_repeats AS (
  SELECT batch_id, count(DISTINCT sale_id) AS repeated_ids FROM sale_records
  WHERE sale_id IN (SELECT sale_id FROM repeated) GROUP BY batch_id
),
per_batch AS (
  SELECT batch_id, count(*) AS rows,
         """ + _count(" OR ".join(f"{c} IS NULL" for c in _BRONZE_COLS)) + """ AS null_rows,
         """ + _count(f"region IS NOT NULL AND region NOT IN {_REGIONS}") + """ AS bad_region,
         """ + _count("quantity < 1") + """ AS bad_quantity,
         """ + _count("unit_price < 0.01") + """ AS bad_price,
         """ + _count("unit_price <> ROUND(unit_price, 2)") + """ AS sub_cent,
         """ + _count("product = ''") + """ AS empty_product
  FROM sale_records GROUP BY batch_id
)
SELECT p.*, CAST(coalesce(r.repeated_ids, 0) AS BIGINT) AS repeated_ids
FROM per_batch p LEFT JOIN per_batch_repeats r USING (batch_id)"""

REVENUE_MISMATCHES = """
SELECT sale_id, quantity, unit_price, revenue,
       CAST(quantity * unit_price AS DECIMAL(18,2)) AS expected_revenue,
       CAST(revenue - quantity * unit_price AS DECIMAL(18,2)) AS difference
FROM silver_snapshot
WHERE revenue IS NOT NULL AND abs(revenue - quantity * unit_price) > 0.01"""

_DAY_US = 86_400_000_000

LATE_ARRIVALS = "WITH " + BRONZE_LINEAGE_ROWS + """,
tagged AS (
  SELECT CASE WHEN sale_date IS NULL THEN 'no_date'
              WHEN lateness < 0 THEN 'early'
              WHEN lateness < """ + str(_DAY_US) + """ THEN '0-1d'
              WHEN lateness < """ + str(2 * _DAY_US) + """ THEN '1-2d'
              WHEN lateness < """ + str(7 * _DAY_US) + """ THEN '2-7d'
              WHEN lateness < """ + str(30 * _DAY_US) + """ THEN '7-30d'
              ELSE '30d+' END AS bucket,
         CASE WHEN """ + _KEEP + """ THEN quantity * unit_price ELSE 0 END AS revenue
  FROM (SELECT *, epoch_us(loaded_at) - epoch_us(CAST(sale_date AS TIMESTAMP)) AS lateness
        FROM bronze)
)
SELECT bucket, count(*) AS rows, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) AS DOUBLE) / CAST((SELECT count(*) FROM bronze) AS DOUBLE) AS share
FROM tagged GROUP BY bucket"""

BATCH_ROW_RECONCILE = """
WITH loaded AS (SELECT batch_id, count(*) AS n FROM sale_records GROUP BY batch_id)
SELECT coalesce(b.batch_id, l.batch_id) AS batch_id, b.status,
       CAST(b.declared_rows AS BIGINT) AS declared_rows,
       CAST(coalesce(l.n, 0) AS BIGINT) AS loaded_rows,
       CAST(coalesce(l.n, 0) - b.declared_rows AS BIGINT) AS difference,
       coalesce(coalesce(l.n, 0) = b.declared_rows, false) AS matches
FROM load_batches b FULL OUTER JOIN loaded l ON b.batch_id = l.batch_id"""

REJECTS_BY_BATCH = "WITH " + BRONZE_LINEAGE_ROWS + """,
per_batch AS (
  SELECT batch_id, count(*) AS rows, """ + _count("NOT " + _KEEP) + """ AS rejected
  FROM bronze GROUP BY batch_id
)
SELECT p.batch_id, b.feed, p.rows, p.rejected,
       CAST(p.rejected AS DOUBLE) / CAST(p.rows AS DOUBLE) AS reject_rate
FROM per_batch p LEFT JOIN load_batches b USING (batch_id)"""

FEED_FRESHNESS = """
WITH clock AS (SELECT max(coalesce(finished_at, started_at)) AS as_of FROM load_batches),
per_feed AS (
  SELECT feed, max(finished_at) FILTER (
           WHERE lower(trim(status)) = 'succeeded' AND finished_at IS NOT NULL) AS last_success_at
  FROM load_batches GROUP BY feed
),
staleness AS (
  SELECT feed, last_success_at,
         CAST(floor((epoch_us((SELECT as_of FROM clock)) - epoch_us(last_success_at)) / 60000000.0)
              AS BIGINT) AS minutes_stale
  FROM per_feed
)
SELECT feed, last_success_at, minutes_stale, coalesce(minutes_stale <= 60, false) AS passed
FROM staleness"""

SNAPSHOT_DRIFT = "WITH " + SILVER_ROWS + """,
old AS (SELECT sale_id, sale_date, product, region, quantity, unit_price, revenue FROM silver_snapshot),
new AS (SELECT * FROM silver),
only_old AS (SELECT * FROM old EXCEPT SELECT * FROM new),
only_new AS (SELECT * FROM new EXCEPT SELECT * FROM old),
touched AS (SELECT sale_id FROM only_old UNION SELECT sale_id FROM only_new)
SELECT sale_id,
       CASE WHEN sale_id NOT IN (SELECT sale_id FROM old) THEN 'added'
            WHEN sale_id NOT IN (SELECT sale_id FROM new) THEN 'removed'
            ELSE 'changed' END AS change
FROM touched"""

# Final results of the streams equal these batch statements over the whole feed.
STREAM_BRONZE_INGEST = "WITH " + BRONZE_LINEAGE_ROWS + "\nSELECT * FROM bronze"

STREAM_REJECTS = "WITH " + BRONZE_LINEAGE_ROWS + """,
flagged AS (
  SELECT *, NOT coalesce(quantity > 0, false) AS bad_quantity,
            NOT coalesce(unit_price > 0, false) AS bad_price
  FROM bronze
)
SELECT sale_id, sale_date, product, region, quantity, unit_price, batch_id,
       CASE WHEN bad_quantity AND bad_price THEN ['quantity > 0', 'unit_price > 0']
            WHEN bad_quantity THEN ['quantity > 0']
            ELSE ['unit_price > 0'] END AS reasons
FROM flagged WHERE bad_quantity OR bad_price"""

STREAM_DAILY_REVENUE = "WITH " + SILVER_ROWS + """
SELECT sale_date, CAST(SUM(revenue) AS DECIMAL(18,2)) AS daily_revenue, count(*) AS sales
FROM silver WHERE sale_date IS NOT NULL GROUP BY sale_date"""

STREAM_PRODUCT_TOTALS = "WITH " + TOP_ROWS + "\nSELECT product, total_revenue, total_units FROM top"

STREAM_QUALITY_COUNTS = """
WITH counts AS (
""" + _report("bronze_sales", "sale_records", _row_rules(
    list(_BRONZE_COLS), {"sale_id": "1", "quantity": "1", "unit_price": "0.01"},
    True, True, ["unit_price"], False)) + """
)
SELECT check_name, column_name, violations, (SELECT count(*) FROM sale_records) AS rows
FROM counts"""

# Newest delivered version of each sale (latest load, then latest batch), then the silver rules.
LATEST_SALE_VERSIONS = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC, batch_id DESC) AS n
  FROM sale_records
),
bronze AS (
  SELECT sale_id, sale_date, product, region, quantity,
         CAST(ROUND(unit_price, 2) AS DECIMAL(10,2)) AS unit_price, batch_id, loaded_at
  FROM ranked WHERE n = 1
)
SELECT sale_id, sale_date, product, region, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(18,2)) AS revenue, batch_id, loaded_at
FROM bronze WHERE quantity > 0 AND unit_price > 0"""

# Revenue per month and vocabulary region (others grouped), with the share of the month.
REGION_REVENUE_SHARE = "WITH " + SILVER_ROWS + """,
grouped AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month,
         CASE WHEN region IN """ + _REGIONS + """ THEN region ELSE 'other' END AS region,
         CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue
  FROM silver WHERE sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT month, region, revenue,
       CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM grouped"""

# Per sale date: revenue in the first batch (load order) that delivered it, and the final revenue.
LATE_CORRECTIONS = "WITH " + BRONZE_LINEAGE_ROWS + """,
silver AS (
  SELECT sale_date, batch_id, CAST(quantity * unit_price AS DECIMAL(18,2)) AS revenue
  FROM bronze WHERE quantity > 0 AND unit_price > 0 AND sale_date IS NOT NULL
),
listed AS (SELECT batch_id, min(started_at) AS started_at FROM load_batches GROUP BY batch_id),
every AS (
  SELECT batch_id, started_at, 0 AS unlisted FROM listed
  UNION ALL
  SELECT DISTINCT batch_id, NULL, 1 FROM sale_records WHERE batch_id NOT IN (SELECT batch_id FROM listed)
),
seqs AS (SELECT batch_id, row_number() OVER (ORDER BY unlisted, started_at, batch_id) AS seq FROM every),
per_batch AS (
  SELECT sale_date, s.batch_id, SUM(revenue) AS revenue, min(q.seq) AS seq
  FROM silver s LEFT JOIN seqs q ON s.batch_id = q.batch_id
  GROUP BY sale_date, s.batch_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_date ORDER BY seq) AS n,
         SUM(revenue) OVER (PARTITION BY sale_date) AS final,
         count(*) OVER (PARTITION BY sale_date) AS batches
  FROM per_batch
)
SELECT sale_date, batch_id AS first_batch_id,
       CAST(revenue AS DECIMAL(18,2)) AS first_revenue,
       CAST(final AS DECIMAL(18,2)) AS final_revenue,
       CAST(final - revenue AS DECIMAL(18,2)) AS correction,
       batches - 1 AS later_batches
FROM ranked WHERE n = 1"""

# Silver rows of the newest version of each sale; incomplete newest versions are left out.
CURRENT_SILVER_ROWS = """
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC, batch_id DESC) AS n
  FROM sale_records
),
silver AS (
  SELECT sale_id, sale_date, product, region, quantity,
         CAST(ROUND(unit_price, 2) AS DECIMAL(10,2)) AS unit_price,
         CAST(quantity * CAST(ROUND(unit_price, 2) AS DECIMAL(10,2)) AS DECIMAL(18,2)) AS revenue
  FROM numbered
  WHERE n = 1 AND sale_date IS NOT NULL AND product IS NOT NULL AND region IS NOT NULL
    AND quantity > 0 AND ROUND(unit_price, 2) > 0
)"""

# The snapshot's sales, replaced by their current silver row where there is one.
MERGED_SILVER = "WITH " + CURRENT_SILVER_ROWS + """
SELECT * FROM silver
UNION ALL
SELECT DISTINCT sale_id, sale_date, product, region, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(18,2)) AS revenue
FROM silver_snapshot WHERE sale_id NOT IN (SELECT sale_id FROM silver)"""

# Versions of each sale; a delivery that repeats the values before it starts none.
SALE_HISTORY = """
WITH copies AS (SELECT DISTINCT * FROM sale_records),
steps AS (
  SELECT *, row_number() OVER w AS step, lag(sale_date) OVER w AS d, lag(product) OVER w AS p,
         lag(region) OVER w AS r, lag(quantity) OVER w AS q, lag(unit_price) OVER w AS u
  FROM copies WINDOW w AS (PARTITION BY sale_id ORDER BY loaded_at, batch_id)
),
compared AS (
  SELECT *, CASE WHEN step = 1 THEN [] ELSE [x FOR x IN [
      CASE WHEN sale_date IS DISTINCT FROM d THEN 'sale_date' END,
      CASE WHEN product IS DISTINCT FROM p THEN 'product' END,
      CASE WHEN region IS DISTINCT FROM r THEN 'region' END,
      CASE WHEN quantity IS DISTINCT FROM q THEN 'quantity' END,
      CASE WHEN unit_price IS DISTINCT FROM u THEN 'unit_price' END] IF x IS NOT NULL] END AS changed
  FROM steps
)
SELECT sale_id, row_number() OVER w AS version, sale_date, product, region, quantity, unit_price,
       batch_id, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, changed
FROM compared WHERE step = 1 OR len(changed) > 0
WINDOW w AS (PARTITION BY sale_id ORDER BY loaded_at, batch_id)"""


# Totals by every subset of month, feed and region over the newest complete version of each sale.
SALES_CUBE = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC, batch_id DESC) AS n
  FROM sale_records
),
sales AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, b.feed, region, product, quantity,
         quantity * CAST(ROUND(unit_price, 2) AS DECIMAL(10,2)) AS revenue
  FROM ranked r LEFT JOIN load_batches b ON b.batch_id = r.batch_id
  WHERE n = 1 AND sale_date IS NOT NULL AND product IS NOT NULL AND region IS NOT NULL
    AND quantity > 0 AND ROUND(unit_price, 2) > 0 AND ROUND(unit_price, 2) < 100000000
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(feed) = 0 THEN 'feed' END,
                 CASE WHEN grouping(region) = 0 THEN 'region' END) AS grouped_by,
       month, feed, region, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(DISTINCT product) AS products
FROM sales GROUP BY CUBE (month, feed, region)"""
