"""Connected components of a table of links, in a few shuffled rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marmot.session import fresh_path
from marmot.sources.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    `links` has columns `a` and `b` (bigint, one row per undirected link, in
    any order, repeats allowed); the result has `node` and `component`.  Each
    round gives a node the smallest label among its neighbours and then the
    label of that label, so chains shorten by more than half.  Labels are
    written to the shared folder every round; a lost executor costs one round
    at most.  Rows with a null end are ignored; no links give no nodes.
    """
    spark = links.sparkSession
    links = links.select("a", "b").where("a != b")
    both = materialize(
        links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        fresh_path(spark, "links"))
    labels = materialize(
        both.groupBy(F.col("a").alias("node"))
        .agg(F.least(F.min("b"), F.first("a")).alias("component")),
        fresh_path(spark, "components"))
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        closer = labels.join(near, "node").select(
            "node", F.col("component").alias("was"),
            F.least("component", "near").alias("component"))
        far = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
        seen = Observation()
        after = (closer.join(far, "component")
                 .select("node", "was", F.least("component", "far").alias("component"))
                 .observe(seen, F.count_if(F.col("component") != F.col("was")).alias("changed"))
                 .select("node", "component"))
        labels = materialize(after, fresh_path(spark, "components"))
        if not seen.get["changed"]:
            return labels
