"""Bronze layer: landed files loaded as tables of raw strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, substring_index

from quarterwatch.session import materialize
from quarterwatch.sources.delimited import chunk_sheets, read_sheets, select_cells
from quarterwatch.sources.landing import scan_folder
from quarterwatch.sources.population_json import DOCUMENT_NAME, flatten_documents
from quarterwatch.sources.raw_tables import CODE_LISTS, COLUMNS, OBSERVATION_CELLS

# Source file names and their target bronze tables.
FILE_PREFIX = "pr."
DATA_FILE = "pr.data.0.Current"
SERIES_FILE = "pr.series"
LOOKUP_FILES = tuple(
    FILE_PREFIX + name for name in ("sector", "class", "measure", *CODE_LISTS)
)
FILE_TABLES = {
    DATA_FILE: "pr_data_current",
    SERIES_FILE: "pr_series",
    **{name: name.replace(".", "_") for name in LOOKUP_FILES},
}
POPULATION_TABLE = "population"
TABLES = (*FILE_TABLES.values(), POPULATION_TABLE)

# Lineage column that records each bronze row's source file. Not part of the source schema.
SOURCE_URL_COLUMN = "_source_url"


def read_observations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read all records from the data file in each directory."""
    return select_cells(read_sheets(spark, raw_dir, [DATA_FILE]), OBSERVATION_CELLS)


def read_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read all records from the series file in each directory."""
    return select_cells(
        read_sheets(spark, raw_dir, [SERIES_FILE]), list(COLUMNS["series_raw"])
    )


def read_lookups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read all code lookups into a common schema with ``list_name``, ``code`` and ``code_text``."""
    files = read_sheets(spark, raw_dir, LOOKUP_FILES)
    lookups = files.withColumn("list_name", substring_index("file_name", ".", -1))
    column_mapping = {
        "code": expr("list_name || '_code'"),
        "code_text": expr(
            "IF(list_name = 'sector', 'sector_name', list_name || '_text')"
        ),
    }
    return select_cells(lookups, column_mapping, keep=["source_url", "list_name"])


def read_population(spark: SparkSession, population_dir: str) -> DataFrame:
    """Read the records from the saved population document. The result is empty if there is no document."""
    return flatten_documents(scan_folder(spark, population_dir, DOCUMENT_NAME))


class LandedFiles:
    """Reads the delimited files in a raw directory once and exposes one table per file name."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        chunks = chunk_sheets(read_sheets(spark, raw_dir, list(FILE_TABLES)))
        self._sheets = materialize(chunks, partition_by="file_name")
        self._names: dict[str, list[str]] = {}

    def header_names(self, file_name: str) -> list[str]:
        """Return the distinct header names for ``file_name``, sorted by code point. Other files are not scanned."""
        if file_name not in self._names:
            names = (
                self._sheets.filter(col("file_name") == file_name)
                .select(explode("header"))
                .distinct()
            )
            self._names[file_name] = sorted(name for (name,) in names.collect() if name)
        return self._names[file_name]

    def table(self, file_name: str) -> DataFrame:
        """Return the records of all matching files with a merged schema. Missing columns are null."""
        column_mapping = {
            column: lit(name)
            for column, name in _resolve_case_collisions(
                self.header_names(file_name)
            ).items()
        }
        chunks = self._sheets.filter(col("file_name") == file_name).withColumnRenamed(
            "source_url", SOURCE_URL_COLUMN
        )
        return select_cells(chunks, column_mapping, keep=[SOURCE_URL_COLUMN])


def _resolve_case_collisions(names: Sequence[str]) -> dict[str, str]:
    """Map unique output column names to their source header names.

    Spark cannot store column names that differ only in case. The lowercase variant keeps its name,
    and the others are suffixed with underscores.
    """
    source_names = {name.lower() for name in names}
    used_names = {SOURCE_URL_COLUMN}
    column_mapping = {}
    for name in sorted(names, reverse=True):
        column = name
        while column.lower() in used_names or (
            column != name and column.lower() in source_names
        ):
            column += "_"
        used_names.add(column.lower())
        column_mapping[column] = name
    return dict(sorted(column_mapping.items()))
