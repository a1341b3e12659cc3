"""Customer and purchase reports.

Every report counts a purchase once per transaction id: re-delivered copies
share a tid and are exact duplicates.  The purchase table is the large side,
so each report aggregates purchases down to one row per customer (partial
aggregation happens map-side, which also absorbs a customer that makes a
large share of all purchases) before it meets the account table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marmot.operators.chunks import chunked_lists
from marmot.functions.text import blank_to_null, trim_blanks, utc_date

MONEY_SUM = "decimal(22,2)"
NOT_FOUND = "NOT-Found"


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """One row per tid.  Copies are identical, so any one may stay."""
    return purchases.dropDuplicates(["tid"])


def known_buyer_purchases(purchases: DataFrame) -> DataFrame:
    """Distinct purchases with a non-null cid.

    Copies of a tid are identical, so they share their cid: dropping null
    cids before de-duplication gives the same rows and shuffles fewer.
    """
    return distinct_purchases(purchases.filter(F.col("cid").isNotNull()))


def per_customer(purchases: DataFrame) -> DataFrame:
    """Per non-null cid: purchase count, summed total and related statistics.

    Columns: cid, n, total (0.00 when no total is known), n_totals (non-null
    totals), min_total, max_total, min_items.
    """
    return (
        known_buyer_purchases(purchases)
        .groupBy("cid")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("total"), zero_money()).alias("total"),
            F.count("total").alias("n_totals"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
            F.min("num_items").alias("min_items"),
        )
    )


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Per non-null cid, its number of purchases and their exact summed total."""
    return per_customer(purchases).select("cid", "n", "total")


def customer_summary(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Accounts with at least one purchase: name, salary, count, total, fewest items."""
    return (
        per_customer(purchases)
        .join(accounts.select("cid", "name", "salary"), "cid")
        .select("cid", "name", "salary", "n", "total", "min_items")
    )


def customer_summary_full(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Customer summary over the union of account cids and purchase cids.

    Customers without purchases get n = 0 and total = 0.00; purchase cids
    without an account keep their figures with a null name and salary.
    """
    agg = per_customer(purchases).select("cid", "n", "total", "min_items")
    acc = accounts.select("cid", "name", "salary")
    return (
        acc.join(agg, "cid", "full")
        .select(
            "cid", "name", "salary",
            F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
            F.coalesce("total", zero_money()).alias("total"),
            "min_items",
        )
    )


def customers_in_country_range(accounts: DataFrame, lo: int, hi: int) -> DataFrame:
    """Whole account rows with lo <= country_code <= hi; null never matches."""
    return accounts.filter(F.col("country_code").between(lo, hi))


def customers_in_country(accounts: DataFrame, code: int) -> DataFrame:
    """Id, name and country of the accounts of one country."""
    return (accounts.filter(F.col("country_code") == code)
            .select("cid", "name", "country_code"))


def country_customer_counts(accounts: DataFrame, purchases: DataFrame,
                            code: int) -> DataFrame:
    """For one country, each buying customer's id, name and purchase count."""
    buyers = accounts.filter(F.col("country_code") == code).select("cid", "name")
    return (per_customer(purchases).select("cid", "n")
            .join(buyers, "cid").select("cid", "name", "n"))


def customers_per_country(accounts: DataFrame) -> DataFrame:
    """Accounts per country code, numbered by ascending count.

    The ranking window runs over the aggregated rows, one per country code,
    so it never sees more rows than there are countries.
    """
    counts = accounts.groupBy("country_code").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").asc(), F.col("country_code").asc_nulls_last())
    return counts.withColumn("pos", F.row_number().over(order))


def country_report(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per country: accounts, buying accounts, purchases, revenue and total range."""
    agg = per_customer(purchases)
    joined = accounts.select("cid", "country_code").join(agg, "cid", "left")
    revenue = F.coalesce(F.sum("total"), zero_money()).cast(MONEY_SUM)
    n_totals = F.sum("n_totals")
    return (
        joined.groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("n").alias("active"),
            F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("n"),
            revenue.alias("revenue"),
            F.min("min_total").alias("min_total"),
            F.max("max_total").alias("max_total"),
            F.when(n_totals > 0, F.sum("total").cast("double") / n_totals)
            .alias("avg_total"),
        )
    )


def country_customer_spread(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per country: distinct buying customers and smallest and largest total."""
    return (
        _country_matched(accounts, purchases)
        .groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.min("min_total").alias("min_total"),
            F.max("max_total").alias("max_total"),
        )
    )


def country_purchase_range(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per country: number of purchases and smallest and largest total."""
    return (
        _country_matched(accounts, purchases)
        .groupBy("country_code")
        .agg(
            F.sum("n").alias("n"),
            F.min("min_total").alias("min_total"),
            F.max("max_total").alias("max_total"),
        )
    )


def _country_matched(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    countries = (accounts.filter(F.col("country_code").isNotNull())
                 .select("cid", "country_code"))
    return per_customer(purchases).join(countries, "cid")


def top_customers_by_revenue(accounts: DataFrame, purchases: DataFrame,
                             k: int = 10) -> DataFrame:
    """The k account holders with the largest summed totals, ties by cid."""
    ranked = (
        per_customer(purchases).select("cid", F.col("total").alias("revenue"))
        .join(accounts.select("cid", "name", "country_code"), "cid")
        .orderBy(F.col("revenue").desc(), F.col("cid").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("revenue").desc(), F.col("cid").asc())
    return ranked.select(F.row_number().over(order).alias("rank"),
                         "cid", "name", "country_code", "revenue")


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Per UTC sale day: purchases, distinct buyers and exact revenue.

    Two grouped aggregates instead of a distinct count: per (day, buyer)
    first, which partial aggregation shrinks inside each task, then per day,
    where every non-null buyer group counts as one buyer.
    """
    per_buyer = (
        distinct_purchases(purchases)
        .groupBy(utc_date("ts").alias("sale_date"), "cid")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("revenue"))
    )
    return per_buyer.groupBy("sale_date").agg(
        F.sum("n").alias("n"),
        F.count("cid").alias("buyers"),
        F.coalesce(F.sum("revenue"), zero_money()).cast(MONEY_SUM).alias("revenue"),
    )


def least_active_counts(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """(cid, name, n) for accounts with at least one purchase."""
    return (per_customer(purchases).select("cid", "n")
            .join(accounts.select("cid", "name"), "cid")
            .select("cid", "name", "n"))


def least_active_customers(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every buying account tied for the fewest purchases.

    The minimum is one row, so joining the counts to it is a broadcast of a
    single row; no window has to bring all customers into one partition.
    """
    counts = least_active_counts(accounts, purchases)
    lowest = counts.agg(F.min("n").alias("n"))
    return counts.join(F.broadcast(lowest), "n").select("cid", "name", "n")


def customer_retention(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers, active ones, their share.

    Purchases are first reduced to one row per customer and month, which a busy
    customer shares with everybody else.
    """
    month = F.trunc(utc_date("ts"), "month")
    months = known_buyer_purchases(purchases).select("cid", month.alias("month")).distinct()
    first = months.groupBy("cid").agg(F.min("month").alias("cohort"))
    later = F.months_between("month", "cohort").cast("int")
    active = (months.join(first, "cid").groupBy("cohort", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active")))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers"))
    return active.join(sizes, "cohort").select(
        "cohort", "months_later", "customers", "active",
        (F.col("active") / F.col("customers")).alias("share"))


def buying_habits(purchases: DataFrame) -> DataFrame:
    """(cid, n, mean_total, last_ts) of every buyer with at least one known total."""
    return (known_buyer_purchases(purchases).groupBy("cid")
            .agg(F.count("*").alias("n"), F.avg("total").cast("double").alias("mean_total"), F.max("ts").alias("last_ts"))
            .where("mean_total IS NOT NULL"))


def least_active_one(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """The single least-active buying account, ties broken by smallest cid."""
    return (least_active_counts(accounts, purchases)
            .orderBy(F.col("n").asc(), F.col("cid").asc()).limit(1))


def purchases_with_customer(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each distinct purchase with its buyer's account columns (inner match)."""
    return (known_buyer_purchases(purchases)
            .join(accounts.select("cid", "name", "age", "country_code", "salary"), "cid")
            .select("tid", "cid", "total", "num_items", "description", "ts",
                    "name", "age", "country_code", "salary"))


def purchases_with_country(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each distinct purchase whose buyer has an account, with its country code."""
    return (known_buyer_purchases(purchases).select("tid", "cid", "total")
            .join(accounts.select("cid", "country_code"), "cid")
            .select("tid", "cid", "total", "country_code"))


def purchases_with_name_default(accounts: DataFrame, purchases: DataFrame,
                                default: str = NOT_FOUND) -> DataFrame:
    """Each distinct purchase with its buyer's trimmed name, or a default.

    The default stands for a null cid, a cid without an account and a name
    that is null or blank after trimming.
    """
    names = accounts.select("cid", blank_to_null(trim_blanks("name")).alias("clean"))
    return (
        distinct_purchases(purchases).select("tid", "cid").join(names, "cid", "left")
        .select("tid", "cid", F.coalesce("clean", F.lit(default)).alias("name"))
    )


def _names_with_fewest(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """(n, name) of every looked-up buyer name tied for the fewest purchases."""
    per_name = (purchases_with_name_default(accounts, purchases)
                .groupBy("name").agg(F.count(F.lit(1)).alias("n")))
    return per_name.join(F.broadcast(per_name.agg(F.min("n").alias("n"))), "n")


def least_active_name_chunks(accounts: DataFrame, purchases: DataFrame, size: int = 1000) -> DataFrame:
    """(purchases, chunk, n, names): the names tied for the fewest purchases, at most ``size`` in a list."""
    fewest = _names_with_fewest(accounts, purchases).withColumnRenamed("n", "purchases")
    return chunked_lists(fewest, "purchases", "name", size).withColumnRenamed("items", "names")


def least_active_names(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Fewest purchases per looked-up buyer name, and the names holding it.

    One row: n, the smallest per-name count, and names, every name with that
    count in code-point order joined by commas.
    """
    return (
        _names_with_fewest(accounts, purchases)
        .groupBy("n")
        .agg(F.array_join(F.sort_array(F.collect_list("name")), ",").alias("names"))
    )


def customer_purchase_bags(purchases: DataFrame) -> DataFrame:
    """Nest each cid's distinct purchases into one tid-ordered list."""
    item = F.struct("tid", "total", "num_items", "ts")
    return (
        known_buyer_purchases(purchases)
        .groupBy("cid")
        .agg(F.sort_array(F.collect_list(item)).alias("purchases"))
        .select("cid", F.size("purchases").cast("bigint").alias("n"), "purchases")
    )


def customer_purchase_chunks(purchases: DataFrame, size: int = 1000) -> DataFrame:
    """Each cid's distinct purchases in tid-ordered lists of at most ``size``."""
    item = F.struct("tid", "total", "num_items", "ts").alias("purchase")
    return chunked_lists(known_buyer_purchases(purchases).select("cid", item), "cid", "purchase",
                         size).withColumnRenamed("items", "purchases")


def unnest_purchase_bags(bags: DataFrame) -> DataFrame:
    """Flatten purchase lists back to one row per purchase."""
    return bags.select("cid", F.inline("purchases")).select(
        "tid", "cid", "total", "num_items", "ts")


def union_tagged_records(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Accounts and distinct purchases stacked into one tagged relation."""
    customers = accounts.select(F.lit("customer").alias("tag"), "cid", "name", "age",
                                "country_code", "salary")
    sales = distinct_purchases(purchases).select(
        F.lit("purchase").alias("tag"), "cid", "tid", "total", "num_items",
        "description", "ts")
    return customers.unionByName(sales, allowMissingColumns=True).select(
        "tag", "cid", "name", "age", "country_code", "salary", "tid", "total",
        "num_items", "description", "ts")
