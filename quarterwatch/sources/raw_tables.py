"""Schemas and readers for the input tables, each stored at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


OBSERVATION_CELLS = ("series_id", "year", "period", "value", "footnote_codes")

COLUMNS = {
    "observations_raw": {
        **_string_columns(*OBSERVATION_CELLS, "source_url"),
        "released_at": "timestamp",
        "loaded_at": "timestamp",
    },
    "series_raw": {
        **_string_columns(
            "series_id",
            "sector_code",
            "class_code",
            "measure_code",
            "duration_code",
            "seasonal",
        ),
        **_string_columns(
            "base_year", "begin_year", "begin_period", "end_year", "end_period"
        ),
    },
    "sector_raw": _string_columns("sector_code", "sector_name"),
    "class_raw": _string_columns("class_code", "class_text"),
    "measure_raw": _string_columns("measure_code", "measure_text"),
    "code_lists_raw": _string_columns("list_name", "code", "code_text"),
    "population_raw": {
        **_string_columns("nation_id", "nation", "year"),
        "population": "double",
    },
    "population_responses": {
        "response_id": "bigint",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "listing_pages": {
        "page_id": "bigint",
        "base_url": "string",
        "fetched_at": "timestamp",
        "html": "string",
    },
    "file_responses": {
        "source_url": "string",
        "file_name": "string",
        "http_status": "int",
        "body": "string",
    },
    "file_fetches": {
        "fetch_id": "bigint",
        **_string_columns("source_url", "file_name"),
        "fetched_at": "timestamp",
        "released_at": "timestamp",
        "http_status": "int",
        **_string_columns("fault", "body"),
    },
    "ingestion_log": {
        **_string_columns("file_name", "source_url"),
        "source_modified_at": "timestamp",
        "downloaded_at_utc": "timestamp",
        "http_status": "int",
        **_string_columns("status", "change_type", "error_message", "ingestion_run_id"),
    },
    "incident_reviews": {
        "review_id": "bigint",
        "series_id": "string",
        "year": "int",
        "period": "string",
        "is_incident": "boolean",
        "reviewed_at": "timestamp",
    },
}

# Lookup tables stored together in code_lists_raw and identified by list_name.
CODE_LISTS = ("period", "footnote", "duration", "seasonal")


class RawTables:
    """Access a directory's tables by name. A code list name returns the matching rows of ``code_lists_raw``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        if name in CODE_LISTS:
            return self["code_lists_raw"].filter(col("list_name") == name)
        return self._read(name)

    def _read(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema when available to avoid a schema inference job."""
    reader = spark.read.schema(get_schema_ddl(name)) if name in COLUMNS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def get_schema_ddl(name: str, columns: Iterable[str] | None = None) -> str:
    """Return the DDL schema string for a table or a subset of its columns."""
    return ", ".join(
        f"{column} {COLUMNS[name][column]}" for column in columns or COLUMNS[name]
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast columns by name to a table's schema, filling missing columns with nulls and dropping extra ones."""
    source_exprs = {
        column: column if column in df.columns else "NULL" for column in COLUMNS[name]
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[column]} AS {dtype}) {column}"
            for column, dtype in COLUMNS[name].items()
        )
    )


def has_success_status() -> Column:
    """Return whether the HTTP status is 2xx; false if the status is null."""
    return expr("http_status IS NOT NULL AND http_status BETWEEN 200 AND 299")


def is_successful_response() -> Column:
    """Return whether a response has a 2xx status and a non-null body, which may be empty."""
    return has_success_status() & col("body").isNotNull()
