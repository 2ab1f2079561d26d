"""Distribution statistics, correlations, a linear model and robust price
statistics over Silver rows.

Everything is a distributed aggregate: moments and co-moments merge across
partitions (Spark's streaming formulas, numerically stable), quantiles use
the mergeable Greenwald-Khanna sketch of ``percentile_approx`` and distinct
counts use HyperLogLog++.  The only driver-side work is a loop that decides
whether another clipping pass is needed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.functions.expressions import pearson, round_half_up
from salesforge.schema import CATEGORY, DISCOUNT, PRICE, SEGMENT, SPEND, UNITS
from salesforge.session import ensure_checkpoint_dir

NUMERIC_ORDER = [PRICE, DISCOUNT, SPEND, UNITS]


def category_price_stats(df: DataFrame) -> DataFrame:
    """Per category: min, max, mean, sample standard deviation of price, rows."""
    return df.groupBy(CATEGORY).agg(
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
        F.avg(PRICE).alias("avg_price"),
        F.stddev_samp(PRICE).alias("stddev_price"),
        F.count(F.lit(1)).alias("rows"),
    )


def marketing_correlation_by_category(df: DataFrame, x: str = SPEND, y: str = UNITS) -> DataFrame:
    """Per category: rows and Pearson's r of ``x`` and ``y`` to 4 places."""
    return df.groupBy(CATEGORY).agg(
        F.count(F.lit(1)).alias("rows"), round_half_up(pearson(x, y), 4).alias("correlation")
    )


def discount_units_by_category(df: DataFrame) -> DataFrame:
    """Per (category, exact discount): rows and unrounded average units."""
    return df.groupBy(CATEGORY, DISCOUNT).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(UNITS).alias("unidades_promedio")
    )


def numeric_correlation_matrix(df: DataFrame, cols=NUMERIC_ORDER) -> DataFrame:
    """(x, y, r) for every pair of ``cols`` with x before y; one aggregate."""
    pairs = list(combinations(cols, 2))
    agg = df.agg(*[pearson(x, y).alias(f"__r{i}") for i, (x, y) in enumerate(pairs)])
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"__r{i}").alias("r"))
                    for i, (x, y) in enumerate(pairs)
                ]
            )
        )
    )


def _det3(m) -> Column:
    return (
        m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
        - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
        + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0])
    )


def units_regression(
    df: DataFrame, y: str = UNITS, xs=(PRICE, DISCOUNT, SPEND), tolerance: float = 1e-10
) -> DataFrame:
    """Ordinary least squares of ``y`` on three predictors, plus R².

    One pass collects means and the covariance matrix (merged exactly across
    partitions); the centred normal equations are then solved by Cramer's rule
    as column expressions.  When the covariance matrix is singular (relative
    determinant below ``tolerance``) the minimiser is not unique and every
    value is NULL.  Rows: (term, value) for intercept, each predictor and r2.
    """
    xs = list(xs)
    aggs = [F.avg(c).alias(f"__m{i}") for i, c in enumerate(xs)] + [F.avg(y).alias("__my")]
    for i in range(3):
        for j in range(i, 3):
            aggs.append(F.covar_pop(xs[i], xs[j]).alias(f"__c{i}{j}"))
        aggs.append(F.covar_pop(xs[i], y).alias(f"__cy{i}"))
    aggs.append(F.var_pop(y).alias("__vy"))
    stats = df.agg(*aggs)

    def c(i, j):
        i, j = min(i, j), max(i, j)
        return F.col(f"__c{i}{j}")

    a = [[c(i, j) for j in range(3)] for i in range(3)]
    rhs = [F.col(f"__cy{i}") for i in range(3)]
    det = _det3(a)
    scale = F.abs(a[0][0] * a[1][1] * a[2][2])
    unique = (F.abs(det) > F.lit(tolerance) * scale) & (scale > 0)
    betas = []
    for k in range(3):
        mk = [[rhs[i] if j == k else a[i][j] for j in range(3)] for i in range(3)]
        betas.append(F.when(unique, _det3(mk) / det))
    intercept = F.col("__my") - sum((betas[k] * F.col(f"__m{k}") for k in range(3)), F.lit(0.0))
    explained = sum((betas[k] * rhs[k] for k in range(3)), F.lit(0.0))
    r2 = F.when(unique, F.try_divide(explained, F.col("__vy")))
    terms = [("intercept", intercept)] + [(xs[k], betas[k]) for k in range(3)] + [("r2", r2)]
    return stats.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(t).alias("term"), v.cast("double").alias("value")) for t, v in terms]
            )
        )
    )


def approx_distinct_categories_by_segment(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per segment: estimated distinct categories (HyperLogLog++, ``rsd`` error)."""
    return df.groupBy(SEGMENT).agg(
        F.approx_count_distinct(CATEGORY, rsd).cast("bigint").alias("distinct_categories")
    )


def approx_price_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact rows, approximate median and 90th percentile price.

    ``percentile_approx`` returns actual values whose rank is within
    rows / ``accuracy`` of the exact rank.
    """
    q = F.percentile_approx(PRICE, [0.5, 0.9], accuracy)
    return (
        df.groupBy(CATEGORY)
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
        .select(CATEGORY, "rows", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))
    )


def approx_heavy_categories(df: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Categories holding at least ``min_share`` of the rows, with their counts.

    The per-category counts come from a hash aggregate whose map-side partial
    step already shrinks each partition to one row per category, so counting
    exactly costs no more than a sketch would; the reported counts therefore
    carry no estimation error.
    """
    per_cat = df.groupBy(CATEGORY).agg(F.count(F.lit(1)).alias("est_rows"))
    total = per_cat.agg(F.sum("est_rows").alias("__n"))
    return (
        per_cat.crossJoin(F.broadcast(total))
        .filter(F.col("est_rows") >= F.col("__n") * min_share)
        .select(CATEGORY, F.col("est_rows").cast("bigint").alias("est_rows"))
    )


def price_sigma_clipping(
    df: DataFrame, sigmas: float = 3.0, rel_tolerance: float = 1e-12
) -> DataFrame:
    """Iterative sigma clipping of price per category.

    Each pass takes the mean m and population standard deviation s of the kept
    prices and drops those with |price - m| > ``sigmas`` * s, until a pass drops
    nothing.  Kept values always form an interval of the sorted prices, so the
    state of a category is its interval bounds.  A pass is one aggregate over
    (category, price, count) rows joined with the per-category state; moments
    are summed around the previous mean, which keeps them accurate.  The state
    (one row per category) is checkpointed each pass, so lineage stays short.
    A pass learns how many values the previous pass dropped from its own count.
    ``rel_tolerance`` widens the bounds by a relative 1e-12 so that rounding
    in the mean cannot drop values equal to it.

    Columns: Product_Category, kept_rows, dropped_rows, mean_price, std_price,
    iterations (passes that dropped at least one value).
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = (
        df.groupBy(F.col(CATEGORY).alias("__cat"), F.col(PRICE).alias("__p"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .checkpoint()
    )
    state = (
        values.groupBy(F.col("__cat").alias("__scat"))
        .agg(
            F.sum("__n").alias("__total"),
            F.min("__p").alias("__lo"),
            F.max("__p").alias("__hi"),
            (F.sum(F.col("__p") * F.col("__n")) / F.sum("__n")).alias("__shift"),
        )
        .select(
            "*",
            F.lit(None).cast("bigint").alias("__k"),
            F.lit(None).cast("double").alias("__m"),
            F.lit(None).cast("double").alias("__s"),
            F.lit(0).alias("__iter"),
            F.lit(False).alias("__done"),
        )
        .checkpoint()
    )
    cols = ["__scat", "__total", "__lo", "__hi", "__shift", "__k", "__m", "__s", "__iter", "__done"]
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:  # a pass that drops nothing ends a category, so this ends
        active = state.filter(~F.col("__done"))
        kept = values.join(active, F.col("__cat").eqNullSafe(F.col("__scat")), "inner").filter(
            (F.col("__p") >= F.col("__lo")) & (F.col("__p") <= F.col("__hi"))
        )
        dev = F.col("__p") - F.col("__shift")
        moments = kept.groupBy("__scat").agg(
            F.sum("__n").alias("__nk"),
            F.sum(F.col("__n") * dev).alias("__d"),
            F.sum(F.col("__n") * dev * dev).alias("__q"),
        )
        mean_dev = F.col("__d") / F.col("__nk")
        new_m = F.col("__shift") + mean_dev
        new_s = F.sqrt(F.greatest(F.col("__q") / F.col("__nk") - mean_dev * mean_dev, F.lit(0.0)))
        stepped = active.join(moments, "__scat", "inner").select(
            *[c for c in cols if c not in ("__k", "__m", "__s")],
            F.col("__k").alias("__prev_k"),
            F.col("__nk").alias("__k"),
            new_m.alias("__m"),
            new_s.alias("__s"),
        )
        stable = F.col("__prev_k").isNotNull() & (F.col("__k") == F.col("__prev_k"))
        shrank = F.col("__prev_k").isNotNull() & (F.col("__k") < F.col("__prev_k"))
        slack = F.col("__s") * sigmas + F.abs(F.col("__m")) * rel_tolerance
        advanced = stepped.select(
            "__scat",
            "__total",
            F.when(stable, F.col("__lo")).otherwise(F.greatest("__lo", F.col("__m") - slack)).alias("__lo"),
            F.when(stable, F.col("__hi")).otherwise(F.least("__hi", F.col("__m") + slack)).alias("__hi"),
            F.col("__m").alias("__shift"),
            "__k",
            "__m",
            "__s",
            (F.col("__iter") + F.when(shrank, 1).otherwise(0)).alias("__iter"),
            stable.alias("__done"),
        )
        # The union would add partitions every pass; a narrow coalesce keeps the
        # one-row-per-category state at the session's shuffle width.
        state = (
            state.filter(F.col("__done")).select(*cols).unionByName(advanced).coalesce(width).checkpoint()
        )
        if state.filter(~F.col("__done")).isEmpty():
            break
    return state.select(
        F.col("__scat").alias(CATEGORY),
        F.col("__k").cast("bigint").alias("kept_rows"),
        (F.col("__total") - F.col("__k")).cast("bigint").alias("dropped_rows"),
        F.col("__m").alias("mean_price"),
        F.col("__s").alias("std_price"),
        F.col("__iter").cast("int").alias("iterations"),
    )
