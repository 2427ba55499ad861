"""Multivariate outliers by robust distances within groups.

Each group's centre and covariance come from the minimum covariance
determinant: the part of the group whose covariance is smallest, found by
repeatedly keeping the rows closest to the last estimate. Rows far from the
centre by Mahalanobis distance are outliers. Every step is one aggregation
over all rows; only a group's few estimates are ever in one place.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.workspace import new_workspace

KEPT_SHARE = 0.75
STEPS = 5
HALF = 20  # rows with which a group relies on its language and on itself alike


def chi_square_quantile(share: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(share) * spread**0.5)**3


def _with_groups(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Add ``_group``, and ``_language`` for the first of its columns; nulls are values like others."""
    def name(columns: list[str]) -> Column:
        return F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]))

    return rows.withColumns({"_group": name(groups), "_language": name(groups[:1])})


def _leaning(groups: DataFrame, values: list[str]) -> DataFrame:
    """``values``, averages over the ``n`` rows of each ``_group``, drawn towards those of its language.

    A group of ``n`` rows relies on itself with the weight ``n² / (n² + HALF²)``, which
    rises smoothly: a few odd rows can't vouch for each other, and a large group stands
    for itself. Languages lean on all rows in the same way.
    """
    def means(suffix: str) -> list[Column]:
        return [(F.sum(F.col(v) * F.col("n")) / F.sum("n")).alias(v + suffix) for v in values]

    def drawn(size: str, suffix: str) -> list[Column]:
        own = F.pow(size, F.lit(2)) / (F.pow(size, F.lit(2)) + HALF**2)
        return [(F.col(v) * own + F.col(v + "_above") * (1 - own)).alias(v + suffix) for v in values]

    everything = groups.groupBy(F.lit(0).alias("_all")).agg(*means("_above"))
    languages = groups.groupBy("_language").agg(F.sum("n").alias("size"), *means("")).withColumn("_all", F.lit(0))
    languages = languages.join(everything, "_all").select("_language", *drawn("size", "_above"))
    return groups.join(languages, "_language").select("_group", *drawn("n", ""))


def _inverter(floors: list[float]):
    """Inverts covariance matrices given as flat arrays, no variance below its floor."""
    size = len(floors)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def inverse(matrices: pd.Series) -> pd.Series:
        least = np.diag(np.square(floors))
        out = []
        for flat in matrices:
            m = np.nan_to_num(np.asarray(flat, float).reshape(size, size))
            out.append(np.linalg.pinv(m + least).ravel())
        return pd.Series(out)

    return inverse


def robust_distances(rows: DataFrame, features: dict[str, float], groups: list[str]) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the group's robust centre.

    Every combination of ``groups`` has its own estimate, which leans on that of its
    first column the more the fewer rows it has. ``features`` maps number columns to
    their least standard deviation, which keeps a statistic that is constant in a
    group from condemning every other value. Distances are scaled so that their
    median in each group is that of a normal sample. Null features count as 0, null
    group values as a group.
    """
    names, size = list(features), len(features)
    spark, home = rows.sparkSession, new_workspace(rows.sparkSession, "robust-distances")
    clean = rows.withColumns({c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in names})
    invert = _inverter(list(features.values()))

    def stored(table: DataFrame, name: str) -> DataFrame:
        """Tables of one row a group are read back, so that Spark knows their size and joins them without a shuffle."""
        table.write.parquet(f"{home}/{name}")
        return spark.read.parquet(f"{home}/{name}")

    data = stored(_with_groups(clean, groups), "rows")
    products = {f"p{i}_{j}": (a, b) for i, a in enumerate(names) for j, b in enumerate(names)}

    def scored(estimate: DataFrame) -> DataFrame:
        apart = [F.col(c) - F.col("_centre")[i] for i, c in enumerate(names)]
        terms = [apart[i] * apart[j] * F.col("_inverse")[i * size + j] for i in range(size) for j in range(size)]
        return data.join(estimate, "_group").withColumn("_d", sum(terms[1:], terms[0])).drop("_centre", "_inverse")

    quartiles = data.groupBy("_group", "_language").agg(
        F.count("*").alias("n"), *[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in names])
    middles = quartiles.select("_group", "_language", "n", *[F.col(c)[1].alias(c) for c in names],
                               *[F.pow((F.col(c)[2] - F.col(c)[0]) / 1.349, 2).alias(f"{c}_spread") for c in names])
    start = _leaning(middles, names + [f"{c}_spread" for c in names])
    estimate = stored(start.select("_group", F.array(*names).alias("_centre"), invert(F.array(*[
        F.col(f"{a}_spread") if a == b else F.lit(0.0) for a, b in products.values()])).alias("_inverse")), "start")
    for step in range(STEPS):
        near = scored(estimate)
        cuts = stored(near.groupBy("_group").agg(F.percentile_approx("_d", KEPT_SHARE, 1000).alias("_cut")), f"cuts-{step}")
        moments = near.join(cuts, "_group").filter("_d <= _cut").groupBy("_group", "_language").agg(
            F.count("*").alias("n"), *[F.avg(c).alias(c) for c in names],
            *[F.avg(F.col(a) * F.col(b)).alias(p) for p, (a, b) in products.items()])
        estimate = stored(_leaning(moments, names + list(products)).select("_group", F.array(*names).alias("_centre"), invert(F.array(*[
            F.col(p) - F.col(a) * F.col(b) for p, (a, b) in products.items()])).alias("_inverse")), f"estimate-{step}")
    found, usual = scored(estimate), chi_square_quantile(0.5, size)
    medians = found.groupBy("_group", "_language").agg(
        F.count("*").alias("n"), (F.greatest(F.percentile_approx("_d", 0.5, 1000), F.lit(usual)) / usual).alias("_scale"))
    scales = stored(_leaning(medians, ["_scale"]), "scales")
    return found.join(scales, "_group").withColumn("distance", F.col("_d") / F.col("_scale")).drop("_group", "_language", "_d", "_scale")
