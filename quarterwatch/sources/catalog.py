"""Access to Parquet folders through the Spark catalog, which is required for bucketed reads and writes."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterwatch.functions.cells import quote_identifier
from quarterwatch.sources.filesystem import Location


@dataclass(frozen=True)
class Bucketing:
    column: str
    count: int
    sort_by: Sequence[str]


@dataclass(frozen=True)
class ParquetFolder:
    path: str
    schema: StructType
    bucketing: Bucketing | None = None


def sql_string_literal(text: str) -> str:
    """Escape and quote a SQL string literal, for statements that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_bucketed(
    df: DataFrame,
    path: str,
    bucketing: Bucketing,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write one sorted file per bucket. Spark skips the shuffle if the input is already bucketed."""
    spark = df.sparkSession
    # Computed measures rarely repeat, so dictionary encoding them is wasted work.
    encoding_options = {
        f"parquet.enable.dictionary#{column}": "false"
        for column, dtype in df.dtypes
        if dtype == "double"
    }
    options = {"compression": "zstd", **encoding_options, **(options or {})}
    with _temporary_table_name(spark) as table_name:
        (
            df.repartition(bucketing.count, bucketing.column)
            .write.bucketBy(bucketing.count, bucketing.column)
            .sortBy(*bucketing.sort_by)
            .saveAsTable(
                table_name,
                format="parquet",
                path=Location(spark, path).qualified,
                **options,
            )
        )


def read_folder(spark: SparkSession, folder: ParquetFolder) -> DataFrame:
    """Read a Parquet folder with its bucketing metadata, even if it was written by another session or in several parts."""
    if not folder.bucketing:
        return spark.read.schema(folder.schema).parquet(folder.path)
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({folder.schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true)
                CLUSTERED BY ({quote_identifier(folder.bucketing.column)}) INTO {folder.bucketing.count} BUCKETS
                LOCATION {sql_string_literal(Location(spark, folder.path).qualified)}"""
        )
        return spark.read.table(table_name)


def create_view(
    spark: SparkSession, name: str, folder: ParquetFolder, comment: str
) -> None:
    """Create or replace the persistent view ``<database>.<table>`` over the folder, creating the database if needed."""
    database, _, table = map(quote_identifier, name.rpartition("."))
    location = Location(spark, folder.path)
    if any(child.endswith(".parquet") for child in location.child_names()):
        query = f"SELECT * FROM parquet.{quote_identifier(location.qualified)}"
    else:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
            for field in folder.schema
        )
        query = f"SELECT {', '.join(null_columns)} WHERE false"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{table} COMMENT {sql_string_literal(comment)} AS {query}"
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit. Its data files are kept."""
    table_name = f"quarterwatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
