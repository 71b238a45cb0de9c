"""Table profiling: column summaries, describe statistics and equal-width histograms.

Statistics are computed by one aggregate over the table (partial aggregation on
each partition, one small merge), and the per-column results are turned into rows
with ``stack``; no row of data reaches the driver. Exact quantiles are looked up by
their place among the sorted values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators.ordering import sorted_ranges

QUARTILES = [0.25, 0.5, 0.75]
DESCRIBE_COLUMNS = ["count", "mean", "std", "min", "q1", "median", "q3", "max"]


def exact_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float] = QUARTILES,
                    partitions: int | None = None) -> DataFrame:
    """The quantiles of each column's non-null values: column_name and quantiles, in the order of ``shares``.

    They interpolate linearly at position (n - 1) p. Equal values are counted
    together and sorted into ranges; the ranges' counts tell which of them hold a
    wanted position, and only these are searched. A column without values has no row.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    counts = (df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)").where("value is not null")
              .groupBy("column_name", "value").agg(F.count("*").alias("n")))
    ranged = sorted_ranges(counts, ["column_name", "value"], partitions)
    column = Window.partitionBy("column_name")
    sizes = ranged.groupBy("column_name", "_range").agg(F.sum("n").alias("size")).select(
        "column_name", "_range", "size", (F.sum("size").over(column.orderBy("_range")) - F.col("size")).alias("before"),
        F.sum("size").over(column).alias("total"))
    wanted = (sizes.select("*", F.posexplode(F.array(*map(F.lit, shares))).alias("share", "p"))
              .withColumn("position", (F.col("total") - 1) * F.col("p"))
              .select("*", F.explode(F.array_distinct(F.array(F.floor("position"), F.ceil("position")))).alias("place"))
              .where("place >= before and place < before + size"))
    searched = (ranged.join(F.broadcast(wanted.select("column_name", "_range", "before").distinct()), ["column_name", "_range"])
                .withColumn("last", F.col("before") - 1 + F.sum("n").over(
                    Window.partitionBy("column_name", "_range").orderBy("value"))))
    found = (searched.join(F.broadcast(wanted.drop("before")), ["column_name", "_range"])
             .where("place <= last and place > last - n"))
    near = 1 - F.abs(F.col("place") - F.col("position"))
    return (found.groupBy("column_name", "share").agg(F.sum(near * F.col("value")).alias("quantile"))
            .groupBy("column_name").agg(F.sort_array(F.collect_list(F.struct("share", "quantile"))).alias("found"))
            .select("column_name", F.col("found.quantile").alias("quantiles")))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column's non-null values.

    Quartiles interpolate linearly at position (n - 1) p. ``exact=False`` uses
    ``percentile_approx`` instead, which needs no sort. One row per column, in table
    order, named in ``column_name``.
    """
    names = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(names):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_mean{i}"), F.stddev_samp(v).alias(f"_std{i}"),
                 F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
        if not exact:
            aggs.append(F.percentile_approx(v, QUARTILES, accuracy).cast("array<double>").alias(f"_q{i}"))
    fields = ", ".join(f"'{c}', _n{i}, _mean{i}, _std{i}, _min{i}, _max{i}" + ("" if exact else f", _q{i}")
                       for i, c in enumerate(names))
    found = df.agg(*aggs).selectExpr(
        f"stack({len(names)}, {fields}) AS (column_name, count, mean, std, min, max{'' if exact else ', quantiles'})")
    if exact:
        found = found.join(F.broadcast(exact_quantiles(df, names)), "column_name", "left")
    quartiles = [F.col("quantiles")[i].alias(name) for i, name in enumerate(["q1", "median", "q3"])]
    return found.select("column_name", "count", "mean", "std", "min", *quartiles, "max")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column in table order: position, name, Spark type, non-null count, and the table's totals."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    rows = ", ".join(f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', _nn{i}" for i, f in enumerate(fields))
    return counts.selectExpr(
        f"stack({len(fields)}, {rows}) AS (position, column_name, data_type, non_null)", "_rows AS total_rows",
    ).select(F.col("position").cast("int"), "column_name", "data_type", "non_null", "total_rows",
             F.lit(len(fields)).alias("total_columns"))


def histogram(df: DataFrame, column: str, bins: int = 6) -> DataFrame:
    """Equal-width bins from min to max: bounds, count and density = count / (n * width).

    The last bin includes the maximum; a constant column is widened by 0.5 each
    way. Empty bins are listed; there are no rows when the column has no value.
    The bounds are scalar subqueries over one aggregate, so the plan stays lazy.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    bounds = stats.select(
        "n",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    n, lo, hi = (bounds.select(c).scalar() for c in ("n", "lo", "hi"))
    width = (hi - lo) / F.lit(bins)
    binned = values.select(F.least(F.lit(bins), F.floor((F.col("v") - lo) / width).cast("int") + 1).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    skeleton = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    full = skeleton.join(counts, "bin", "left").where(n > 0)
    return full.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("low"),
        F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("high"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / (n * width)).alias("density"),
    )


def cumulative_histogram(df: DataFrame, column: str, bins: int = 6) -> DataFrame:
    """Running share of values up to each bin of ``histogram``; the last bin gives 1."""
    hist = histogram(df, column, bins)
    running = F.sum("count").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("count").over(Window.partitionBy())
    return hist.select("bin", "high", (running / total).alias("cumulative_share"))


def unpivot_series(df: DataFrame, ids: Sequence[str], series: Sequence[str], name: str = "series",
                   value: str = "value") -> DataFrame:
    """Wide columns to long ``(ids..., series, value)`` rows."""
    return df.unpivot(list(ids), list(series), name, value)
