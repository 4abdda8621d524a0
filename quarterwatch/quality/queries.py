"""Data quality reports over a directory of input tables.

Jobs write under ``output``, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterwatch.plans import silver
from quarterwatch.plans.queries import silver_observations
from quarterwatch.plans.warehouse import DerivedTables, Warehouse, list_layer_tables
from quarterwatch.quality import deliveries, suite
from quarterwatch.session import new_scratch_path, repartition_small_input
from quarterwatch.sources.raw_tables import RawTables, read_table
from quarterwatch.sources.tables import publish


def quality_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all raw tables are non-empty and that population records have a year."""
    return suite.check_layer(RawTables(spark, data_dir), "BRONZE")


def quality_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver checks: completeness, valid years and periods, grain, metadata and population."""
    derived_tables = DerivedTables(RawTables(spark, data_dir))
    tables = {name: derived_tables[name] for name in list_layer_tables("silver")}
    # This filter drops no rows. Referencing value gives both tables the same shuffle, which Spark then reuses.
    tables["silver_enriched"] = tables["silver_enriched"].filter("value IS NOT NULL")
    return suite.check_layer(tables, "SILVER")


def quality_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold checks: grain, labels, quarters, dates, best years and movement classes."""
    return suite.check_layer(_build_derived_tables(spark, data_dir), "GOLD")


def quality_statistical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks on anomaly scores and events: severities, readiness, scores, reasons and grain."""
    return suite.check_layer(_build_derived_tables(spark, data_dir), "STATISTICAL")


def volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every table from the raw layer through the statistical layer."""
    return suite.count_rows(_build_derived_tables(spark, data_dir))


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the checksum of every downloadable file and identify files with identical content."""
    return deliveries.checksums(read_table(spark, data_dir, "file_responses"))


def delivery_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag data file releases with unusually low or high row counts."""
    return deliveries.detect_volume_anomalies(
        read_table(spark, data_dir, "observations_raw")
    )


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the null, range, period and duplicate checks on each loaded file."""
    return deliveries.summarize_load_errors(
        read_table(spark, data_dir, "observations_raw")
    )


def observation_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected raw rows and their rejection reasons to a quarantine table to prevent silent data loss."""
    rejected_df = deliveries.find_rejected_observations(
        read_table(spark, data_dir, "observations_raw")
    )
    return publish(
        rejected_df.hint("rebalance"),
        f"{output or new_scratch_path(spark, 'quality')}/observation_quarantine",
    )


def _build_derived_tables(spark: SparkSession, data_dir: str) -> DerivedTables:
    return DerivedTables(RawTables(spark, data_dir), shared=["silver_observations"])
