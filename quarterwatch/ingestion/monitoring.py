"""Ingestion health metrics derived from the audit table. Duplicate log rows are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, expr

from quarterwatch.functions.instants import utc_hour, utc_month
from quarterwatch.operators.groups import with_group_aggregates


def summarize_runs(log_df: DataFrame) -> DataFrame:
    """Return the attempt counts, outcomes and time range of each ingestion run."""
    return (
        log_df.distinct()
        .groupBy("ingestion_run_id")
        .agg(
            count("*").alias("attempts"),
            count_distinct("source_url").alias("file_count"),
            expr("count_if(status = 'SUCCESS') AS succeeded"),
            expr("count_if(status = 'FAILED') AS failed"),
            F.min("downloaded_at_utc").alias("first_attempt_at"),
            F.max("downloaded_at_utc").alias("last_attempt_at"),
        )
    )


def find_failing_files(
    log_df: DataFrame, quarantine_threshold: int = 5, initial_backoff_hours: int = 1
) -> DataFrame:
    """Return the files that have failed since their last successful download.

    Retries use exponential backoff: the delay doubles with each failure until the file is quarantined.
    """
    last_success_agg = {
        "last_success_at": (
            F.max,
            expr("IF(status = 'SUCCESS', downloaded_at_utc, NULL)"),
        )
    }
    attempts_df = log_df.filter("status IN ('SUCCESS', 'FAILED')").distinct()
    failures_df = (
        with_group_aggregates(
            attempts_df,
            ["source_url"],
            ["downloaded_at_utc", "ingestion_run_id"],
            last_success_agg,
        )
        .filter(
            "status = 'FAILED' AND (last_success_at IS NULL OR downloaded_at_utc > last_success_at)"
        )
        .groupBy("source_url")
        .agg(
            count("*").alias("failure_count"),
            F.min("downloaded_at_utc").alias("first_failed_at"),
            F.max("downloaded_at_utc").alias("last_failed_at"),
            expr(
                "max(struct(downloaded_at_utc, http_status)).http_status AS last_http_status"
            ),
        )
    )
    backoff_micros_sql = (
        f"shiftleft({initial_backoff_hours * 3600 * 10**6}L, int(failure_count) - 1)"
    )
    return failures_df.withColumn(
        "quarantined", col("failure_count") >= quarantine_threshold
    ).withColumn(
        "next_retry_at",
        expr(
            f"IF(quarantined, NULL, timestamp_micros(unix_micros(last_failed_at) + {backoff_micros_sql}))"
        ),
    )


def compute_freshness(log_df: DataFrame, target_hours: float = 24) -> DataFrame:
    """Compute the ingestion latency of published versions by file name and release month."""
    versions_df = (
        log_df.filter("source_modified_at IS NOT NULL")
        .groupBy("source_url", "file_name", "source_modified_at")
        .agg(expr("min(IF(status = 'SUCCESS', downloaded_at_utc, NULL)) AS landed_at"))
        .withColumn(
            "delay",
            expr("(unix_micros(landed_at) - unix_micros(source_modified_at)) / 1e6"),
        )
    )
    return versions_df.groupBy(
        "file_name", utc_month("source_modified_at").alias("release_month")
    ).agg(
        count("*").alias("version_count"),
        count_if(col("delay").isNull()).alias("never_landed"),
        count_if(col("delay") > target_hours * 3600).alias("landed_late"),
        avg("delay").alias("mean_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )


def compute_hourly_health(
    distinct_attempts_df: DataFrame,
    min_failures: int = 3,
    min_failure_rate: float = 0.2,
) -> DataFrame:
    """Count attempts and failures per UTC hour, alerting when both failure count and rate reach their thresholds."""
    return (
        distinct_attempts_df.groupBy(utc_hour("downloaded_at_utc").alias("hour_start"))
        .agg(
            count("*").alias("attempts"),
            expr("count_if(status = 'FAILED') AS failures"),
        )
        .withColumn("failure_rate", expr("failures / attempts"))
        .withColumn(
            "alert",
            (col("failures") >= min_failures)
            & (col("failure_rate") >= min_failure_rate),
        )
    )
