"""Groups of like rows by several numeric features, with starting centres of their own.

Features are scaled to unit spread.  The first centres are chosen one after
another, each the row furthest from those before, so they are different rows
whenever there are enough.  Then rows move to their nearest centre and centres to
the mean of their rows, until hardly any row would move again.  A round is one
pass with partial sums per task; only the k centres reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of rows that may still lie nearer to another centre, and most rounds.
RESTLESS, ROUNDS = 0.001, 200


def _nearest(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centre, the first at a tie, and its squared distance."""
    apart = np.stack([((rows - centre) ** 2).sum(axis=1) for centre in centres])
    return apart.argmin(axis=0), apart.min(axis=0)


def _survey(batches: Iterator[pd.DataFrame], before: np.ndarray | None,
            centres: np.ndarray) -> Iterator[pd.DataFrame]:
    """Per task and centre: rows, their sum and the furthest one; and how many came from another centre."""
    k, width = centres.shape
    count, sums, moved = np.zeros(k, np.int64), np.zeros((k, width)), 0
    far, furthest = np.full(k, -1.0), np.zeros((k, width))
    for batch in batches:
        rows = batch.to_numpy(np.float64)
        mine, apart = _nearest(rows, centres)
        count += np.bincount(mine, minlength=k)
        np.add.at(sums, mine, rows)
        moved += 0 if before is None else int((_nearest(rows, before)[0] != mine).sum())
        for group in np.unique(mine):
            members = np.flatnonzero(mine == group)
            top = members[apart[members].argmax()]
            if apart[top] > far[group]:
                far[group], furthest[group] = apart[top], rows[top]
    yield pd.DataFrame({"centre": np.arange(k), "n": count, "sums": list(sums), "far": far,
                        "furthest": list(furthest), "moved": [moved] + [0] * (k - 1)})


class Round:
    """What all tasks found in one pass, added up."""

    def __init__(self, rows: DataFrame, before: np.ndarray | None, centres: np.ndarray) -> None:
        found = rows.mapInPandas(partial(_survey, before=before, centres=centres),
                                 "centre int, n long, sums array<double>, far double, furthest array<double>, moved long")
        width = centres.shape[1]
        total = found.groupBy("centre").agg(
            F.sum("n").alias("n"), F.sum("moved").alias("moved"), F.max(F.struct("far", "furthest")).alias("top"),
            *[F.sum(F.col("sums")[at]).alias(f"s{at}") for at in range(width)]).orderBy("centre").collect()
        self.n = np.array([row["n"] for row in total])
        self.moved = sum(row["moved"] for row in total)
        self.means = np.array([[row[f"s{at}"] / max(row["n"], 1) for at in range(width)] for row in total])
        self.far, self.furthest = max((row["top"]["far"], tuple(row["top"]["furthest"])) for row in total)


def fit_segments(rows: DataFrame, k: int) -> np.ndarray:
    """Centres of at most k groups; fewer only if there are fewer different rows."""
    centres = np.zeros((1, len(rows.columns)))
    start = Round(rows, None, centres)
    centres = np.array([start.furthest])
    while len(centres) < k:
        seen = Round(rows, None, centres)
        if seen.far <= 0:
            return centres
        centres = np.vstack([centres, seen.furthest])
    before = None
    for _ in range(ROUNDS):
        seen = Round(rows, before, centres)
        if (seen.n == 0).any():  # a centre that lost all its rows starts again at the furthest one
            centres[int(seen.n.argmin())], before = seen.furthest, None
            continue
        if before is not None and seen.moved <= RESTLESS * seen.n.sum():
            return before
        before, centres = centres, seen.means
    return before if before is not None else centres


def _label(batches: Iterator[pd.DataFrame], centres: np.ndarray, features: Sequence[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        segment = _nearest(batch[list(features)].to_numpy(np.float64), centres)[0].astype(np.int32)
        yield batch.drop(columns=list(features)).assign(segment=segment)


def segments(rows: DataFrame, features: dict[str, str], k: int) -> DataFrame:
    """`rows` with a `segment` from 0 on, by the given features (name and SQL expression).

    A feature that is the same everywhere is left out.  Rows with equal features
    share a segment.  `rows` should be stored, as every round reads it again.
    """
    scales = rows.agg(*[f(F.expr(how).cast("double")).alias(f"{name}_{f.__name__}") for name, how in features.items()
                        for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    used = [name for name in features if scales[f"{name}_min"] != scales[f"{name}_max"]]
    if not used:
        return rows.withColumn("segment", F.lit(0))
    scaled = {f"_{name}": (F.expr(features[name]).cast("double") - scales[f"{name}_avg"]) / scales[f"{name}_stddev_pop"]
              for name in used}
    table = rows.select("*", *[column.alias(name) for name, column in scaled.items()])
    centres = fit_segments(table.select(*scaled), k)
    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields)
    return table.mapInPandas(partial(_label, centres=centres, features=list(scaled)), f"{kept}, segment int")
