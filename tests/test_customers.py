import pytest

from marmot.plans import customers
from tests.oracle import assert_same

CASES = [
    ("customer_totals", customers.CUSTOMER_TOTALS_SQL),
    ("customer_summary", customers.CUSTOMER_SUMMARY_SQL),
    ("customer_summary_full", customers.CUSTOMER_SUMMARY_FULL_SQL),
    ("customers_in_country_range", customers.CUSTOMERS_IN_COUNTRY_RANGE_SQL),
    ("customers_in_country", customers.CUSTOMERS_IN_COUNTRY_SQL),
    ("country_customer_counts", customers.COUNTRY_CUSTOMER_COUNTS_SQL),
    ("customers_per_country", customers.CUSTOMERS_PER_COUNTRY_SQL),
    ("country_report", customers.COUNTRY_REPORT_SQL),
    ("country_customer_spread", customers.COUNTRY_CUSTOMER_SPREAD_SQL),
    ("country_purchase_range", customers.COUNTRY_PURCHASE_RANGE_SQL),
    ("top_customers_by_revenue", customers.TOP_CUSTOMERS_BY_REVENUE_SQL),
    ("daily_revenue", customers.DAILY_REVENUE_SQL),
    ("least_active_customers", customers.LEAST_ACTIVE_CUSTOMERS_SQL),
    ("customer_retention", customers.CUSTOMER_RETENTION_SQL),
    ("customer_visits", customers.CUSTOMER_VISITS_SQL),
    ("customer_abc_classes", customers.CUSTOMER_ABC_CLASSES_SQL),
    ("monthly_sales_cube", customers.MONTHLY_SALES_CUBE_SQL),
    ("least_active_one", customers.LEAST_ACTIVE_ONE_SQL),
    ("least_active_names", customers.LEAST_ACTIVE_NAMES_SQL),
    ("purchases_with_customer", customers.PURCHASES_WITH_CUSTOMER_SQL),
    ("purchases_with_country", customers.PURCHASES_WITH_COUNTRY_SQL),
    ("purchases_with_name_default", customers.PURCHASES_WITH_NAME_DEFAULT_SQL),
    ("union_tagged_records", customers.UNION_TAGGED_RECORDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    df = getattr(customers, name)(spark, base)
    assert_same(df, base, sql)


def test_dates_do_not_depend_on_session_time_zone(spark, sf001):
    from marmot.plans import bios

    before = sorted(customers.daily_revenue(spark, sf001).collect())
    years = sorted(bios.ids_by_birth_year(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert sorted(customers.daily_revenue(spark, sf001).collect()) == before
        assert sorted(bios.ids_by_birth_year(spark, sf001).collect()) == years
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bags_flatten_back_to_purchases(spark, odd):
    from marmot.operators import reports
    from marmot.sources.tables import read_table

    purchases = read_table(spark, odd, "purchases")
    bags = reports.customer_purchase_bags(purchases)
    flat = reports.unnest_purchase_bags(bags)
    want = (reports.distinct_purchases(purchases).filter("cid IS NOT NULL")
            .select("tid", "cid", "total", "num_items", "ts"))
    assert sorted(flat.collect()) == sorted(want.collect())
    assert all(r.n == len(r.purchases) for r in bags.collect())
