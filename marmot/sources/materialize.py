"""Store a result as a Parquet table and read it back for further queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = (), mode: str = "errorifexists") -> DataFrame:
    """Write df to path and return the stored table.

    The path is normally a fresh folder; an existing one is an error unless
    ``mode`` says otherwise.

    ``cluster_by`` range-partitions and sorts rows on those columns before the
    write, so Parquet min/max statistics let later point lookups skip most row
    groups.  Reading back cuts the lineage: later queries start from files.
    """
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)
    return stored.select(*df.columns)
