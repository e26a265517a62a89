"""Summaries of a log of timed benchmark runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.time import utc_day


def latency_summary(runs: DataFrame) -> DataFrame:
    """Per (query_name, variant): run count, mean, min, max, sample spread, last result count.

    Statistics use non-null times only; the spread of a single run is 0, and all four are
    null when no run has a time.  result_count comes from the group's latest run_id, whatever
    its time.
    """
    n = F.count("seconds")
    return (
        runs.groupBy("query_name", "variant")
        .agg(
            n.alias("runs"),
            F.avg("seconds").alias("avg_time"),
            F.min("seconds").alias("min_time"),
            F.max("seconds").alias("max_time"),
            F.when(n == 1, F.lit(0.0)).otherwise(F.stddev_samp("seconds")).alias("std_dev"),
            F.max_by("result_count", "run_id").alias("result_count"),
        )
    )


def latency_improvement(runs: DataFrame) -> DataFrame:
    """Per query: mean time of each variant and (baseline - tuned) / baseline x 100."""
    timed = runs.where(F.col("seconds").isNotNull())
    out = timed.groupBy("query_name").agg(
        F.avg(F.when(F.col("variant") == "baseline", F.col("seconds"))).alias("baseline_avg"),
        F.avg(F.when(F.col("variant") == "tuned", F.col("seconds"))).alias("tuned_avg"),
    )
    b, t = F.col("baseline_avg"), F.col("tuned_avg")
    return out.withColumn(
        "improvement_pct", F.when(b != 0, F.try_divide(b - t, b) * F.lit(100.0))
    )


# Size of a sketch: its quantiles are off by about 0.2 percent of the runs.
_SKETCH = 2000


def daily_sketches(runs: DataFrame) -> DataFrame:
    """One quantile sketch of bounded size per UTC day, query and variant; null and NaN are left out."""
    timed = runs.where(F.col("seconds").isNotNull() & ~F.isnan("seconds"))
    return timed.groupBy(utc_day("started_at").alias("day"), "query_name", "variant").agg(
        F.count("*").alias("runs"), F.kll_sketch_agg_double("seconds", F.lit(_SKETCH)).alias("sketch")
    )


def latency_percentiles(days: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile per month, and over all months (``month`` null), from sketches."""
    merged = lambda rows, *keys: rows.groupBy("query_name", "variant", *keys).agg(
        F.sum("runs").alias("runs"), F.kll_merge_agg_double("sketch", F.lit(_SKETCH)).alias("sketch")
    )
    months = merged(days.withColumn("month", F.trunc("day", "month")), "month")
    total = merged(days).withColumn("month", F.lit(None).cast("date"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return months.unionByName(total).select(
        "query_name", "variant", "month", "runs", quantile(0.5).alias("p50"), quantile(0.95).alias("p95"), quantile(0.99).alias("p99")
    )
