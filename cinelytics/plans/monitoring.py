"""Jobs over the benchmark run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelytics.operators import timing
from cinelytics.session import scratch_path
from cinelytics.sources.tables import TIMINGS, read_table


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per query and variant: runs, mean, min, max, spread and last result count."""
    return timing.latency_summary(read_table(spark, root, TIMINGS))


LATENCY_SUMMARY_SQL = """
SELECT query_name, variant, count(seconds) AS runs, avg(seconds) AS avg_time,
       min(seconds) AS min_time, max(seconds) AS max_time,
       CASE WHEN count(seconds) = 1 THEN 0.0 ELSE stddev_samp(seconds) END AS std_dev,
       arg_max(result_count, run_id) AS result_count
FROM timing_runs GROUP BY query_name, variant"""


def latency_improvement(spark: SparkSession, root: str) -> DataFrame:
    """Per query: mean time of each variant and the tuned variant's gain in percent."""
    return timing.latency_improvement(read_table(spark, root, TIMINGS))


LATENCY_IMPROVEMENT_SQL = """
SELECT query_name, baseline_avg, tuned_avg,
       CASE WHEN baseline_avg <> 0 THEN (baseline_avg - tuned_avg) / baseline_avg * 100.0 END
         AS improvement_pct
FROM (SELECT query_name,
             avg(seconds) FILTER (WHERE variant = 'baseline') AS baseline_avg,
             avg(seconds) FILTER (WHERE variant = 'tuned') AS tuned_avg
      FROM timing_runs WHERE seconds IS NOT NULL GROUP BY query_name)"""


def latency_percentiles(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Median, 95th and 99th percentile times per query, variant and month, and over all months.

    The new folder ``output`` takes one small summary per day, query and variant; everything else is
    merged from these.
    """
    output = output or scratch_path(spark, "latency-days")
    timing.daily_sketches(read_table(spark, root, TIMINGS)).write.parquet(output)
    return timing.latency_percentiles(spark.read.parquet(output))
