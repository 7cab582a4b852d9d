"""Run analytics jobs over training-run logs and stage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointlake.operators import runs as RN
from pointlake.session import scratch_path
from pointlake.sources.tables import read_table
from pointlake.sources.text import scan_csv_tagged, scan_logs, write_csv


def log_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application messages of all run logs with their timestamp and source line."""
    return RN.log_messages(read_table(spark, data_dir, "run_logs"))


LOG_MESSAGES_SQL = """
WITH a AS (
  SELECT log_file, line_no, line,
         regexp_extract(line, '__main__:<module>:([0-9]+)(.*)$', 2) AS rest
  FROM run_logs WHERE regexp_matches(line, '__main__:<module>:[0-9]+'))
SELECT log_file, line_no,
  try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S.%g') AS logged_at,
  TRY_CAST(regexp_extract(line, '__main__:<module>:([0-9]+)', 1) AS INTEGER) AS source_line,
  CASE WHEN strpos(rest, ' - ') > 0
       THEN regexp_replace(substr(rest, strpos(rest, ' - ') + 3), '^\\s+|\\s+$', '', 'g') END AS message
FROM a
"""


def run_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run with a log and stage metrics: metrics, parameters and phase times."""
    return RN.run_results(read_table(spark, data_dir, "run_logs"), read_table(spark, data_dir, "stage_metrics"))


def run_table_of_folder(spark: SparkSession, root: str) -> DataFrame:
    """The run table of all logs and stage-metrics files below ``root``, this library's own runs included."""
    metrics = scan_csv_tagged(spark, root).withColumnRenamed("csv_file", "metrics_file")
    metrics = metrics.where(F.col("metrics_file").endswith("-stagemetrics.csv"))
    values = [F.col(c).try_cast("long").alias(c) if c in metrics.columns else F.lit(None).cast("long").alias(c)
              for c in RN.STAGE_METRICS]
    return RN.run_results(scan_logs(spark, root), metrics.select("metrics_file", *values))


def saved_run_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The run table saved as CSV with a header, for spreadsheets and charts, and read from there.

    ``out_dir`` must not exist yet (default: a fresh folder below the checkpoint root).
    """
    table = run_results_table(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "run-table")
    write_csv(table, out_dir)
    return spark.read.schema(table.schema).option("header", True).csv(out_dir)


def efficiency_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster efficiency per run."""
    return RN.efficiency_metrics(run_results_table(spark, data_dir))


def normalized_times(spark: SparkSession, data_dir: str, divisor: float = 8) -> DataFrame:
    """Elapsed and fit time per executor, per core and per a fixed divisor."""
    return RN.normalized_times(run_results_table(spark, data_dir), divisor)


def elapsed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's share of the total elapsed time."""
    return RN.elapsed_share(run_results_table(spark, data_dir))


def best_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest elapsed time per sampling fraction."""
    return RN.best_time(run_results_table(spark, data_dir))


def run_speedup(spark: SparkSession, data_dir: str, baseline_executors: int = 8) -> DataFrame:
    """Speed-up of each run over the baseline cluster shape of its sampling fraction."""
    return RN.speedup(run_results_table(spark, data_dir), baseline_executors)


def run_timings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase times of every run as (Time, value) rows."""
    return RN.melt_timings(run_results_table(spark, data_dir))


def fit_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fit seconds per (sampling fraction, executors): the data of a scaling chart."""
    return RN.scaling_series(run_results_table(spark, data_dir), "Num Executors", "TIME_Pipeline Fit", "Percentage")


# Reference SQL for the run table and the metrics derived from it.
RUN_RESULTS_TABLE_SQL = """
WITH msg AS (""" + LOG_MESSAGES_SQL + """),
m AS (SELECT regexp_replace(log_file, '\\.log$', '') AS run, logged_at, line_no, message,
             regexp_replace(regexp_extract(message, '[^:]*$'), '^\\s+|\\s+$', '', 'g') AS v
      FROM msg),
p AS (SELECT run,
  arg_max(TRY_CAST(v AS INTEGER), (logged_at, line_no)) FILTER (WHERE regexp_matches(message, '^Num Executors\\s*:') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS "Num Executors",
  arg_max(TRY_CAST(v AS INTEGER), (logged_at, line_no)) FILTER (WHERE regexp_matches(message, '^Num Cores\\s*:') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS "Num Cores",
  arg_max(v, (logged_at, line_no)) FILTER (WHERE regexp_matches(message, '^Executor memory\\s*:')) AS "Executor Memory",
  arg_max(v, (logged_at, line_no)) FILTER (WHERE regexp_matches(message, '^Driver memory\\s*:')) AS "Driver Memory",
  arg_max(TRY_CAST(v AS DOUBLE), (logged_at, line_no)) FILTER (WHERE regexp_matches(message, '^Percentage\\s*:') AND TRY_CAST(v AS DOUBLE) IS NOT NULL) AS "Percentage",
  arg_max(TRY_CAST(v AS DOUBLE), (logged_at, line_no)) FILTER (WHERE regexp_matches(message, '^Val Accuracy\\s*:') AND TRY_CAST(v AS DOUBLE) IS NOT NULL) AS "Val Accuracy",
  arg_max(TRY_CAST(v AS DOUBLE), (logged_at, line_no)) FILTER (WHERE regexp_matches(message, '^Test Accuracy\\s*:') AND TRY_CAST(v AS DOUBLE) IS NOT NULL) AS "Test Accuracy"
  FROM m GROUP BY run),
t AS (SELECT run, regexp_extract(message, '^TIME:\\s*(.*?)\\s*:[^:]*$', 1) AS phase, TRY_CAST(v AS DOUBLE) AS s,
             logged_at, line_no FROM m WHERE starts_with(message, 'TIME:')),
tp AS (SELECT run, """ + ",\n".join(
    f"arg_max(s, (logged_at, line_no)) FILTER (WHERE phase = '{ph}' AND s IS NOT NULL) AS \"TIME_{ph}\""
    for ph in RN.PHASES) + """ FROM t GROUP BY run),
sm AS (SELECT DISTINCT regexp_replace(metrics_file, '-stagemetrics\\.csv$', '') AS run, metrics_file, """ + ", ".join(
    RN.STAGE_METRICS) + """ FROM stage_metrics)
SELECT sm.*, """ + ", ".join(f'p."{n}"' for n, _, _ in RN.PARAMETERS) + ", " + ", ".join(
    f'tp."TIME_{ph}"' for ph in RN.PHASES) + """
FROM sm JOIN p ON sm.run = p.run LEFT JOIN tp ON sm.run = tp.run
"""

EFFICIENCY_METRICS_SQL = "WITH r AS (" + RUN_RESULTS_TABLE_SQL + """)
SELECT run, ("Num Executors" * "Num Cores")::INTEGER AS total_cores,
  CASE WHEN executorRunTime = 0 THEN NULL ELSE executorCpuTime::DOUBLE / executorRunTime END AS cpu_utilization,
  CASE WHEN numTasks::DOUBLE * elapsedTime = 0 THEN NULL
       ELSE executorRunTime::DOUBLE / (numTasks::DOUBLE * elapsedTime) END AS parallelism_efficiency,
  CAST(round(Percentage * 100)::BIGINT AS VARCHAR) || '%' AS sampling,
  executorRunTime::DOUBLE / 1000 AS executor_run_seconds,
  numTasks::DOUBLE * elapsedTime / 1000 AS task_elapsed_seconds
FROM r
"""

NORMALIZED_TIMES_SQL = "WITH r AS (" + RUN_RESULTS_TABLE_SQL + """),
b AS (SELECT run, elapsedTime::DOUBLE / 1000 AS e, "TIME_Pipeline Fit" AS f, "Num Executors" AS n,
             "Num Executors" * "Num Cores" AS c FROM r)
SELECT run, e AS elapsed_seconds, f AS fit_seconds,
  CASE WHEN n = 0 THEN NULL ELSE e / n END AS elapsed_per_executor,
  CASE WHEN n = 0 THEN NULL ELSE f / n END AS fit_per_executor,
  CASE WHEN c = 0 THEN NULL ELSE e / c END AS elapsed_per_core,
  CASE WHEN c = 0 THEN NULL ELSE f / c END AS fit_per_core,
  e / 8 AS elapsed_per_divisor, f / 8 AS fit_per_divisor
FROM b
"""

ELAPSED_SHARE_SQL = "WITH r AS (" + RUN_RESULTS_TABLE_SQL + """)
SELECT run, elapsedTime,
  CASE WHEN sum(elapsedTime) OVER () = 0 THEN NULL ELSE elapsedTime::DOUBLE / sum(elapsedTime) OVER () END AS share
FROM r
"""

BEST_TIME_SQL = "WITH r AS (" + RUN_RESULTS_TABLE_SQL + """)
SELECT Percentage, count(*) AS runs, min(elapsedTime)::DOUBLE / 1000 AS best_elapsed_seconds FROM r GROUP BY Percentage
"""
