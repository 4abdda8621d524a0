"""Bronze archive of all raw observations ever loaded, partitioned by load year."""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from quarterwatch.functions.instants import utc_date
from quarterwatch.maintenance.compaction import TARGET_FILE_BYTES, compact
from quarterwatch.session import submit
from quarterwatch.sources.filesystem import Location
from quarterwatch.sources.raw_tables import conform_to_schema, get_schema_ddl
from quarterwatch.sources.tables import SnapshotTable, discover_tables

_SCHEMA_NAME = "observations_raw"
_YEAR_PREFIX = "load_year="


class ObservationArchive:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def years(self) -> dict[int, SnapshotTable]:
        return {
            int(table.path.rpartition("=")[2]): table
            for table in discover_tables(self.spark, self.path, depth=1)
        }

    def read(self) -> DataFrame:
        paths = [table.contents().path for table in self.years().values()]
        return _with_load_year(
            self.spark.read.schema(get_schema_ddl(_SCHEMA_NAME)).parquet(
                *paths, recursiveFileLookup=True
            )
        )

    def append(self, raw_df: DataFrame) -> None:
        """Write the rows to a staging directory, then move each year's partition into place with a single rename."""
        df = conform_to_schema(raw_df, _SCHEMA_NAME)
        append_name = f"append-{uuid.uuid4().hex}"
        staging = Location(self.spark, f"{self.path}/_{append_name}")
        _with_load_year(df).write.parquet(staging.qualified, partitionBy="load_year")
        for partition in staging.child_names():
            if partition.startswith(_YEAR_PREFIX):
                table = SnapshotTable(self.spark, f"{self.path}/{partition}")
                table.create(df.schema)
                target = Location(self.spark, f"{table.contents().path}/{append_name}")
                Location(self.spark, f"{staging.qualified}/{partition}").move_to_unused(
                    target
                )
        staging.remove()

    def compact(
        self, target_file_bytes: int = TARGET_FILE_BYTES, expire: bool = False
    ) -> DataFrame:
        """Compact the archive and return per-year statistics, including file counts before and after.

        With ``expire``, superseded snapshots written by this process are deleted immediately.
        """
        tables_by_year = self.years()
        with ThreadPoolExecutor() as pool:
            futures = {
                year: submit(pool, self.spark, compact, table, target_file_bytes)
                for year, table in tables_by_year.items()
            }
        file_counts = [(year, *future.result()) for year, future in futures.items()]
        if expire:
            for table in tables_by_year.values():
                table.expire()
        row_stats = (
            self.read()
            .groupBy("load_year")
            .agg(
                count("*").alias("row_count"),
                count_distinct("source_url").alias("source_count"),
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )
        file_stats = self.spark.createDataFrame(
            file_counts, "load_year int, files_before long, files_after long"
        )
        return row_stats.join(file_stats, "load_year")


def _with_load_year(df: DataFrame) -> DataFrame:
    return df.withColumn("load_year", F.year(utc_date("loaded_at")))
