"""Backfills that run the streaming jobs over a directory of historical input tables.

Rows are written unchanged to the job's input directory in several batches. The stream stops after each
batch and resumes from its checkpoint. Each job stores its tables under ``output_dir``, or in a new scratch
directory if none is given, and can then continue as a live stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from quarterwatch.plans.bronze import DATA_FILE
from quarterwatch.session import batched_listing, new_scratch_path, task_count
from quarterwatch.sources.raw_tables import read_table
from quarterwatch.streaming import jobs

DELIVERIES = 3


def stream_file_replacements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = DELIVERIES,
) -> DataFrame:
    """Maintain bronze observations as data files arrive or are replaced at the same URL."""
    fetches = read_table(spark, data_dir, "file_fetches").filter(
        col("file_name") == DATA_FILE
    )
    job = jobs.ReplacedFileStream(
        spark, output_dir or new_scratch_path(spark, "stream"), task_count(fetches)
    )
    for batch_df in _split_into_deliveries(fetches, num_batches, "fetch_id"):
        job.catch_up(job.land_copies(batch_df))
    return job.result()


def stream_silver_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = DELIVERIES,
) -> DataFrame:
    """Upsert cleaned observations from a stream of raw records."""
    return _backfill(jobs.ObservationStream, spark, data_dir, output_dir, num_batches)


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = DELIVERIES,
) -> DataFrame:
    """Raise, update and withdraw alerts for high and critical anomalies as observations stream in."""
    return _backfill(jobs.AlertStream, spark, data_dir, output_dir, num_batches)


def stream_best_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = DELIVERIES,
) -> DataFrame:
    """Maintain each series' best year as quarterly observations arrive or are revised."""
    return _backfill(jobs.BestYearStream, spark, data_dir, output_dir, num_batches)


def stream_listing_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = DELIVERIES,
) -> DataFrame:
    """Record each file version in a stream of listing pages, with first-seen and last-seen timestamps."""
    return _backfill(jobs.ListingStream, spark, data_dir, output_dir, num_batches)


def stream_ingestion_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = DELIVERIES,
) -> DataFrame:
    """Monitor the audit stream and alert on hours with many failed downloads."""
    return _backfill(
        jobs.IngestionHealthStream, spark, data_dir, output_dir, num_batches
    )


def _backfill(
    job_type: type[jobs.TableStream],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    num_batches: int,
) -> DataFrame:
    df = read_table(spark, data_dir, job_type.source)
    job = job_type(
        spark, output_dir or new_scratch_path(spark, "stream"), task_count(df)
    )
    for batch_df in _split_into_deliveries(df, num_batches, *df.columns):
        job.catch_up(batch_df)
    return job.result()


def _split_into_deliveries(
    df: DataFrame, num_batches: int, *columns: str
) -> list[DataFrame]:
    """Assign each row to exactly one batch by hashing ``columns``."""
    return [
        df.filter(pmod(xxhash64(*columns), lit(num_batches)) == index)
        for index in range(num_batches)
    ]
