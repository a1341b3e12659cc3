"""Per-country buyer counts and purchase-total quantiles.

Quantiles use the Greenwald-Khanna summary of ``percentile_approx``: each
task builds a small summary and only summaries cross the shuffle.

Buyer counts are exact.  A HyperLogLog sketch misses by one on groups of a
dozen buyers, which breaks a 5% bound, while the exact count is cheap here:
buyers are account holders, so the de-duplicated (cid) set that crosses the
shuffle is bounded by the account table, and partial aggregation collapses a
customer's many purchases inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marmot.operators.reports import distinct_purchases

QUANTILE_ACCURACY = 10_000


def buyers_by_country(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """(country_code, buyers): distinct buying cids per account country."""
    return (purchases.select("cid").distinct()
            .join(accounts.select("cid", "country_code"), "cid")
            .groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("buyers")))


def approx_total_quantiles(accounts: DataFrame, purchases: DataFrame,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(country_code, n, p50, p90) of non-null purchase totals per account country.

    The rank error of each quantile is at most n / accuracy.
    """
    totals = (distinct_purchases(purchases.filter(F.col("total").isNotNull()
                                                  & F.col("cid").isNotNull()))
              .select("cid", "total")
              .join(accounts.select("cid", "country_code"), "cid"))
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (totals.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("country_code", "n",
                    F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(12,2)").alias("p90")))
