"""Ingestion reports and jobs that read from a directory of input tables.

Jobs write to ``output_dir``, or to a new scratch directory by default. Landed files go under
``raw``, the audit table under ``ingestion_log``, and reports in sibling directories.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatch.ingestion import fetches, monitoring
from quarterwatch.session import new_scratch_path
from quarterwatch.sources.raw_tables import RawTables, read_table
from quarterwatch.sources.tables import publish


def ingestion_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcome of each past ingestion run."""
    return monitoring.summarize_runs(read_table(spark, data_dir, "ingestion_log"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion latency of published file versions against a 24-hour target."""
    return monitoring.compute_freshness(read_table(spark, data_dir, "ingestion_log"))


def retry_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the failing files with their next retry time, plus a separate table of quarantined files."""
    output_dir = output_dir or new_scratch_path(spark, "ingestion")
    queue_df = publish(
        monitoring.find_failing_files(read_table(spark, data_dir, "ingestion_log")),
        f"{output_dir}/retry_queue",
    )
    publish(queue_df.filter("quarantined"), f"{output_dir}/quarantined_files")
    return queue_df


def ingest_failure_causes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fetch audit and return each failure with its cause, previous successful fetch and recovery time."""
    audit_df = fetches.build_fetch_audit(read_table(spark, data_dir, "file_fetches"))
    return fetches.get_failures_with_recovery(
        publish(
            audit_df,
            f"{output_dir or new_scratch_path(spark, 'ingestion')}/fetch_audit",
        )
    )


def file_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the observations inserted, revised or deleted in each new snapshot of a data file."""
    changes_df = fetches.build_change_feed(read_table(spark, data_dir, "file_fetches"))
    return publish(
        changes_df,
        f"{output_dir or new_scratch_path(spark, 'ingestion')}/file_change_feed",
    )


def schema_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each file's schema history, including added and removed columns."""
    versions_df = fetches.detect_schema_versions(
        read_table(spark, data_dir, "file_fetches")
    )
    return publish(
        versions_df,
        f"{output_dir or new_scratch_path(spark, 'ingestion')}/schema_versions",
    )
