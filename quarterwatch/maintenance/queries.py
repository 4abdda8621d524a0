"""Incremental update jobs over a directory of input tables.

Each job stores its target tables under ``output``, or in a new scratch directory if none is given.
The first run bootstraps them from the raw tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from quarterwatch.maintenance.upsert import create_bucketed_table, upsert, with_actions
from quarterwatch.plans import bronze, silver
from quarterwatch.plans.queries import silver_observations, silver_series
from quarterwatch.session import new_scratch_path, repartition_small_input, task_count
from quarterwatch.sources.delimited import select_cells, to_sheets
from quarterwatch.sources.raw_tables import (
    COLUMNS,
    OBSERVATION_CELLS,
    RawTables,
    conform_to_schema,
    is_successful_response,
)
from quarterwatch.sources.tables import SnapshotTable
from quarterwatch.streaming.jobs import ScoreStream


def observations_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming data files into the silver observations table, and return each row with its merge action."""
    table = SnapshotTable(
        spark, f"{output or new_scratch_path(spark, 'stored')}/silver_observations"
    )
    create_bucketed_table(
        table, silver_observations(spark, data_dir), silver.OBSERVATION_KEY
    )
    parsed = select_cells(
        _read_incoming_sheets(spark, data_dir, bronze.DATA_FILE), OBSERVATION_CELLS
    )
    changes = upsert(
        table,
        silver.clean_observations(conform_to_schema(parsed, "observations_raw")),
        silver.OBSERVATION_KEY,
    )
    merged = with_actions(table.read(), changes, silver.OBSERVATION_KEY)
    return merged.withColumn("old_value", col("previous.value")).drop("previous")


def series_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming series files into the silver series table, and return each row with its merge action."""
    table = SnapshotTable(
        spark, f"{output or new_scratch_path(spark, 'stored')}/silver_series"
    )
    create_bucketed_table(table, silver_series(spark, data_dir), ["series_id"])
    raw = RawTables(spark, data_dir)
    parsed = select_cells(
        _read_incoming_sheets(spark, data_dir, bronze.SERIES_FILE),
        list(COLUMNS["series_raw"]),
    )
    incoming = silver.enrich_series(
        parsed, raw["sector_raw"], raw["class_raw"], raw["measure_raw"]
    )
    changes = upsert(table, incoming, ["series_id"])
    return with_actions(table.read(), changes, ["series_id"]).drop("previous")


def _read_incoming_sheets(
    spark: SparkSession, data_dir: str, file_name: str
) -> DataFrame:
    responses = RawTables(spark, data_dir)["file_responses"]
    return to_sheets(
        repartition_small_input(
            responses.filter(is_successful_response() & (col("file_name") == file_name))
        )
    )
