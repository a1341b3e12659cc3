"""Sales reports that order customers or their purchases, or total them many ways.

Purchases are added up per customer and period before anything is sorted or
joined, so a customer with a large share of all purchases is as little work as
any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marmot.functions.text import utc_date
from marmot.operators.reports import MONEY_SUM, known_buyer_purchases, zero_money
from marmot.session import fresh_path
from marmot.sources.materialize import materialize

HOUR = 3_600_000_000


def _revenue(column: str) -> Column:
    return F.coalesce(F.sum(column), zero_money()).cast(MONEY_SUM).alias("revenue")


def visits(purchases: DataFrame, hours: int = 24) -> DataFrame:
    """Runs of each customer's purchases that are at most ``hours`` apart.

    Purchases within one period of that length always belong together.  They
    become one row first, so ordering a customer's rows takes as many rows as
    there are periods, however many purchases that customer makes.
    """
    gap = hours * HOUR
    periods = known_buyer_purchases(purchases).groupBy(
        "cid", F.floor(F.unix_micros("ts") / gap).alias("period")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n"), _revenue("total"))
    by_time = Window.partitionBy("cid").orderBy("period")
    pause = F.unix_micros("start_ts") - F.unix_micros(F.lag("end_ts").over(by_time))
    begins = periods.withColumn("begins", F.when(pause <= gap, 0).otherwise(1))
    return (begins.withColumn("visit", F.sum("begins").over(by_time))
            .groupBy("cid", "visit")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("n").alias("n"), _revenue("revenue")))


def abc_classes(purchases: DataFrame, first: int = 80, second: int = 95) -> DataFrame:
    """Customers by descending revenue, with their position and class.

    A customer is in class A while those before bring less than ``first`` percent
    of all positive revenue, in B up to ``second`` percent, and else in C, as are
    all without positive revenue.  The order is cut into ranges; each is summed up
    on its own and starts from the totals of the ranges before it.
    """
    revenue = known_buyer_purchases(purchases).groupBy("cid").agg(_revenue("total"))
    order = [F.desc("revenue"), F.asc("cid")]
    ranged = materialize(revenue.repartitionByRange(*order).withColumn("range", F.spark_partition_id()),
                         fresh_path(purchases.sparkSession, "customers-by-revenue"))
    earned = F.greatest("revenue", zero_money())
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row for each range of the sort.
    ranges = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum(earned).alias("earned")).select(
        "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("earned").over(earlier), zero_money()).alias("earned_before"),
        F.sum("earned").over(everything).alias("all_earned"))
    within = Window.partitionBy("range").orderBy(*order)
    before = F.col("earned_before") + F.sum(earned).over(within) - earned
    placed = ranged.join(F.broadcast(ranges), "range").select(
        "cid", (F.col("rows_before") + F.row_number().over(within)).alias("pos"), "revenue",
        (before * 100).alias("before"), "all_earned")
    return placed.select("cid", "pos", "revenue", F.when(F.col("revenue") <= 0, "C")
                         .when(F.col("before") < F.col("all_earned") * first, "A")
                         .when(F.col("before") < F.col("all_earned") * second, "B").otherwise("C").alias("class"))


def _subtotals(sales: DataFrame, always: Sequence[str], free: Sequence[str]) -> DataFrame:
    """Totals by ``always`` and every subset of two ``free`` columns; a buyer has one row in each."""
    names = [*always, *free]
    sets = [[*always, *some] for some in (free, free[:1], free[1:], [])]
    dims = F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in names])
    return sales.groupingSets(sets, *names).agg(
        dims.alias("dims"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("buyers"), _revenue("revenue"))


def monthly_sales_cube(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue by month, country and age group, with all subtotals.

    ``dims`` names the columns that a row is grouped by; the others are null.  Sales
    are added up per customer and month, and per customer, so that buyers are
    counted without comparing purchases.
    """
    groups = accounts.select("cid", "country_code", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_group"))
    monthly = known_buyer_purchases(purchases).groupBy(
        "cid", F.trunc(utc_date("ts"), "month").alias("month")).agg(F.count(F.lit(1)).alias("n"), _revenue("total"))
    yearly = monthly.groupBy("cid").agg(F.sum("n").alias("n"), _revenue("revenue"))
    free = ["country_code", "age_group"]
    by_month = _subtotals(monthly.join(groups, "cid"), ["month"], free)
    over_all = _subtotals(yearly.join(groups, "cid"), [], free).withColumn("month", F.lit(None).cast("date"))
    return by_month.unionByName(over_all).select("dims", "month", *free, "n", "buyers", "revenue")
