"""Customer and purchase report jobs over a folder of tables.

Each job takes (spark, base_dir), reads ``accounts`` and ``purchases`` from
that folder and returns the report as a DataFrame.  Copies of a purchase
(equal tid) always count once.

* customer_totals — per buyer cid: purchases and exact summed total.
* customer_summary — accounts with purchases: name, salary, count, total, fewest items.
* customer_summary_full — the same over account cids and purchase cids alike.
* customers_in_country_range / customers_in_country — account filters by country.
* country_customer_counts — buying customers of one country with their counts.
* customers_per_country — accounts per country, numbered by ascending count.
* country_report — per country: accounts, buyers, purchases, revenue, total range, mean.
* country_customer_spread / country_purchase_range — per country buyers or
  purchases with smallest and largest total.
* top_customers_by_revenue — the ten biggest spenders.
* daily_revenue — per UTC day: purchases, buyers, revenue.
* least_active_customers / least_active_one / least_active_names — fewest
  purchases by customer (all ties, or one), or by looked-up name.
* purchases_with_customer / purchases_with_country / purchases_with_name_default —
  purchases enriched from the account table.
* customer_purchase_bags — each buyer's purchases nested in one list.
* customer_purchase_chunks — the same in lists of bounded length.
* customer_segments — buyers in five groups by how often, how much and how recently they buy.
* customer_visits — each customer's purchases grouped into visits, at most a day between two.
* customer_abc_classes — customers by their weight in revenue: 80%, the next 15%, the rest.
* monthly_sales_cube — sales by month, country and age group with every subtotal.
* least_active_name_chunks — the names tied for the fewest purchases, in lists of bounded length.
* union_tagged_records — customers and purchases stacked with a tag.
* approx_buyers_by_country / approx_total_quantiles — buyers per country and
  median and 90th percentile of totals per country.

The SQL constants state the same reports in plain SQL over tables named
``accounts`` and ``purchases``; tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marmot.operators import reports, sales, sketches
from marmot.operators.segments import segments
from marmot.session import fresh_path
from marmot.sources.materialize import materialize
from marmot.sources.tables import read_table

COUNTRY_CODE = 5
COUNTRY_RANGE = (2, 6)
TOP_K = 10
SEGMENTS = 5
HABITS = {"often": "ln(n)", "much": "mean_total", "recent": "unix_micros(last_ts) / 1e6"}


def _accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "accounts")


def _purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchases")


def customer_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.visits(_purchases(spark, base_dir))


def customer_abc_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.abc_classes(_purchases(spark, base_dir))


def monthly_sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.monthly_sales_cube(_accounts(spark, base_dir), _purchases(spark, base_dir))


def least_active_name_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.least_active_name_chunks(_accounts(spark, base_dir), _purchases(spark, base_dir))


def customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_totals(_purchases(spark, base_dir))


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_summary(_accounts(spark, base_dir), _purchases(spark, base_dir))


def customer_summary_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_summary_full(_accounts(spark, base_dir),
                                         _purchases(spark, base_dir))


def customers_in_country_range(spark: SparkSession, base_dir: str) -> DataFrame:
    lo, hi = COUNTRY_RANGE
    return reports.customers_in_country_range(_accounts(spark, base_dir), lo, hi)


def customers_in_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customers_in_country(_accounts(spark, base_dir), COUNTRY_CODE)


def country_customer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.country_customer_counts(_accounts(spark, base_dir),
                                           _purchases(spark, base_dir), COUNTRY_CODE)


def customers_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customers_per_country(_accounts(spark, base_dir))


def country_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.country_report(_accounts(spark, base_dir), _purchases(spark, base_dir))


def country_customer_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.country_customer_spread(_accounts(spark, base_dir),
                                           _purchases(spark, base_dir))


def country_purchase_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.country_purchase_range(_accounts(spark, base_dir),
                                          _purchases(spark, base_dir))


def top_customers_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_customers_by_revenue(_accounts(spark, base_dir),
                                            _purchases(spark, base_dir), TOP_K)


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_revenue(_purchases(spark, base_dir))


def least_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.least_active_customers(_accounts(spark, base_dir),
                                          _purchases(spark, base_dir))


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_retention(_purchases(spark, base_dir))


def least_active_one(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.least_active_one(_accounts(spark, base_dir), _purchases(spark, base_dir))


def least_active_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.least_active_names(_accounts(spark, base_dir),
                                      _purchases(spark, base_dir))


def purchases_with_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.purchases_with_customer(_accounts(spark, base_dir),
                                           _purchases(spark, base_dir))


def purchases_with_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.purchases_with_country(_accounts(spark, base_dir),
                                          _purchases(spark, base_dir))


def purchases_with_name_default(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.purchases_with_name_default(_accounts(spark, base_dir),
                                               _purchases(spark, base_dir))


def customer_purchase_bags(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_purchase_bags(_purchases(spark, base_dir))


def customer_purchase_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_purchase_chunks(_purchases(spark, base_dir))


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    habits = materialize(reports.buying_habits(_purchases(spark, base_dir)), fresh_path(spark, "buying-habits"))
    return segments(habits, HABITS, SEGMENTS)


def union_tagged_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.union_tagged_records(_accounts(spark, base_dir),
                                        _purchases(spark, base_dir))


def approx_buyers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.buyers_by_country(_accounts(spark, base_dir),
                                             _purchases(spark, base_dir))


def approx_total_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_total_quantiles(_accounts(spark, base_dir),
                                           _purchases(spark, base_dir))


# Plain-SQL statements of the same reports.  Copies of a purchase are equal
# rows, so DISTINCT removes them.
_P = "WITH p AS (SELECT DISTINCT * FROM purchases) "
_PER_CID = (_P + ", agg AS (SELECT cid, count(*) AS n, "
            "CAST(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS total, "
            "count(total) AS n_totals, min(total) AS min_total, max(total) AS max_total, "
            "min(num_items) AS min_items FROM p WHERE cid IS NOT NULL GROUP BY cid) ")

CUSTOMER_TOTALS_SQL = _PER_CID + "SELECT cid, n, total FROM agg"

CUSTOMER_SUMMARY_SQL = (_PER_CID + "SELECT a.cid, a.name, a.salary, g.n, g.total, g.min_items "
                        "FROM agg g JOIN accounts a ON a.cid = g.cid")

CUSTOMER_SUMMARY_FULL_SQL = (
    _PER_CID + "SELECT coalesce(a.cid, g.cid) AS cid, a.name, a.salary, "
    "coalesce(g.n, 0) AS n, CAST(coalesce(g.total, 0) AS DECIMAL(22,2)) AS total, g.min_items "
    "FROM accounts a FULL OUTER JOIN agg g ON a.cid = g.cid")

CUSTOMERS_IN_COUNTRY_RANGE_SQL = (
    "SELECT * FROM accounts WHERE country_code BETWEEN 2 AND 6")

CUSTOMERS_IN_COUNTRY_SQL = (
    "SELECT cid, name, country_code FROM accounts WHERE country_code = 5")

COUNTRY_CUSTOMER_COUNTS_SQL = (
    _PER_CID + "SELECT a.cid, a.name, g.n FROM agg g JOIN accounts a ON a.cid = g.cid "
    "WHERE a.country_code = 5")

CUSTOMERS_PER_COUNTRY_SQL = (
    "SELECT country_code, n, CAST(row_number() OVER (ORDER BY n, country_code NULLS LAST) "
    "AS INTEGER) AS pos FROM (SELECT country_code, count(*) AS n FROM accounts "
    "GROUP BY country_code)")

COUNTRY_REPORT_SQL = (
    _PER_CID + "SELECT a.country_code, count(*) AS customers, count(g.n) AS active, "
    "CAST(coalesce(sum(g.n), 0) AS BIGINT) AS n, "
    "CAST(coalesce(sum(g.total), 0) AS DECIMAL(22,2)) AS revenue, "
    "min(g.min_total) AS min_total, max(g.max_total) AS max_total, "
    "CASE WHEN sum(g.n_totals) > 0 THEN CAST(sum(g.total) AS DOUBLE) / sum(g.n_totals) END "
    "AS avg_total FROM accounts a LEFT JOIN agg g ON a.cid = g.cid GROUP BY a.country_code")

COUNTRY_CUSTOMER_SPREAD_SQL = (
    _P + "SELECT a.country_code, count(DISTINCT p.cid) AS customers, "
    "min(p.total) AS min_total, max(p.total) AS max_total "
    "FROM p JOIN accounts a ON a.cid = p.cid WHERE a.country_code IS NOT NULL "
    "GROUP BY a.country_code")

COUNTRY_PURCHASE_RANGE_SQL = (
    _P + "SELECT a.country_code, count(*) AS n, "
    "min(p.total) AS min_total, max(p.total) AS max_total "
    "FROM p JOIN accounts a ON a.cid = p.cid WHERE a.country_code IS NOT NULL "
    "GROUP BY a.country_code")

TOP_CUSTOMERS_BY_REVENUE_SQL = (
    _PER_CID + "SELECT CAST(row_number() OVER (ORDER BY g.total DESC, g.cid) AS INTEGER) AS rank, "
    "g.cid, a.name, a.country_code, g.total AS revenue "
    "FROM agg g JOIN accounts a ON a.cid = g.cid ORDER BY g.total DESC, g.cid LIMIT 10")

DAILY_REVENUE_SQL = (
    _P + "SELECT CAST(timezone('UTC', ts) AS DATE) AS sale_date, count(*) AS n, "
    "count(DISTINCT cid) AS buyers, CAST(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS revenue "
    "FROM p GROUP BY 1")

_COUNTS = (_PER_CID + ", c AS (SELECT g.cid, a.name, g.n FROM agg g "
           "JOIN accounts a ON a.cid = g.cid) ")

LEAST_ACTIVE_CUSTOMERS_SQL = _COUNTS + "SELECT * FROM c WHERE n = (SELECT min(n) FROM c)"

LEAST_ACTIVE_ONE_SQL = _COUNTS + "SELECT * FROM c ORDER BY n, cid LIMIT 1"

PURCHASES_WITH_CUSTOMER_SQL = (
    _P + "SELECT p.tid, p.cid, p.total, p.num_items, p.description, p.ts, a.name, a.age, "
    "a.country_code, a.salary FROM p JOIN accounts a ON a.cid = p.cid")

PURCHASES_WITH_COUNTRY_SQL = (
    _P + "SELECT p.tid, p.cid, p.total, a.country_code FROM p JOIN accounts a ON a.cid = p.cid")

_NAMED = (_P + ", named AS (SELECT p.tid, p.cid, coalesce(nullif(regexp_replace(a.name, "
          "'^[ \\t]+|[ \\t]+$', '', 'g'), ''), 'NOT-Found') AS name "
          "FROM p LEFT JOIN accounts a ON a.cid = p.cid) ")

PURCHASES_WITH_NAME_DEFAULT_SQL = _NAMED + "SELECT tid, cid, name FROM named"

LEAST_ACTIVE_NAMES_SQL = (
    _NAMED + ", per AS (SELECT name, count(*) AS n FROM named GROUP BY name) "
    "SELECT n, string_agg(name, ',' ORDER BY name COLLATE \"C\") AS names FROM per "
    "WHERE n = (SELECT min(n) FROM per) GROUP BY n")

UNION_TAGGED_RECORDS_SQL = (
    _P + "SELECT 'customer' AS tag, cid, name, age, country_code, salary, "
    "CAST(NULL AS BIGINT) AS tid, CAST(NULL AS DECIMAL(12,2)) AS total, "
    "CAST(NULL AS INTEGER) AS num_items, CAST(NULL AS VARCHAR) AS description, "
    "CAST(NULL AS TIMESTAMPTZ) AS ts FROM accounts UNION ALL "
    "SELECT 'purchase', cid, NULL, NULL, NULL, NULL, tid, total, num_items, description, ts "
    "FROM p")

CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT cid, date_trunc('month', timezone('UTC', ts)) AS month
           FROM purchases WHERE cid IS NOT NULL),
f AS (SELECT cid, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS customers FROM f GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort,
       CAST(datediff('month', cohort, month) AS INTEGER) AS months_later,
       any_value(customers) AS customers, count(*) AS active, count(*) / any_value(customers) AS share
FROM m JOIN f USING (cid) JOIN s USING (cohort) GROUP BY 1, 2
"""

CUSTOMER_VISITS_SQL = """
WITH p AS (SELECT DISTINCT tid, cid, total, ts FROM purchases WHERE cid IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 24 HOURS THEN 0 ELSE 1 END AS begins
      FROM p WINDOW w AS (PARTITION BY cid ORDER BY ts, tid)),
v AS (SELECT *, CAST(sum(begins) OVER (PARTITION BY cid ORDER BY ts, tid) AS BIGINT) AS visit FROM g)
SELECT cid, visit, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n,
       CAST(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS revenue
FROM v GROUP BY 1, 2
"""

CUSTOMER_ABC_CLASSES_SQL = """
WITH p AS (SELECT DISTINCT tid, cid, total FROM purchases WHERE cid IS NOT NULL),
c AS (SELECT cid, CAST(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS revenue FROM p GROUP BY 1),
o AS (SELECT *, row_number() OVER w AS pos, sum(revenue) OVER w - revenue AS before,
             (SELECT sum(revenue) FROM c WHERE revenue > 0) AS earned
      FROM c WINDOW w AS (ORDER BY revenue DESC, cid ROWS UNBOUNDED PRECEDING))
SELECT cid, pos, revenue, CASE WHEN revenue <= 0 THEN 'C' WHEN 100 * before < 80 * earned THEN 'A'
                               WHEN 100 * before < 95 * earned THEN 'B' ELSE 'C' END AS class
FROM o
"""

MONTHLY_SALES_CUBE_SQL = """
WITH s AS (
  SELECT DISTINCT tid, cid, total, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month,
         country_code, CAST(age // 10 * 10 AS INTEGER) AS age_group
  FROM purchases JOIN accounts USING (cid))
SELECT concat_ws(',', CASE grouping(month) WHEN 0 THEN 'month' END,
                 CASE grouping(country_code) WHEN 0 THEN 'country_code' END,
                 CASE grouping(age_group) WHEN 0 THEN 'age_group' END) AS dims,
       month, country_code, age_group, count(*) AS n, count(DISTINCT cid) AS buyers,
       CAST(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS revenue
FROM s GROUP BY CUBE (month, country_code, age_group)
"""
