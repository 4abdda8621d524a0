"""Checks on delivered files and raw rows, run before cleaning masks their quality issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, create_map, expr, lit, when

from quarterwatch.functions import periods, stats
from quarterwatch.functions.cells import is_finite, to_double, to_int
from quarterwatch.operators import history
from quarterwatch.operators.groups import with_group_aggregates
from quarterwatch.operators.projection import with_columns_no_pushdown
from quarterwatch.plans import bronze, silver
from quarterwatch.session import materialize
from quarterwatch.sources.delimited import to_sheets
from quarterwatch.sources.raw_tables import (
    COLUMNS,
    OBSERVATION_CELLS,
    is_successful_response,
)

# Columns that the silver layer requires from each file type, in their expected order.
EXPECTED_HEADERS = {
    bronze.DATA_FILE: OBSERVATION_CELLS,
    **{
        bronze.FILE_PREFIX + file_type: tuple(COLUMNS[f"{file_type}_raw"])
        for file_type in ("series", "sector", "class", "measure")
    },
}


def detect_header_drift(responses_df: DataFrame) -> DataFrame:
    """Report each delivered file's schema drift: missing, extra or reordered columns, and ragged lines."""
    header_map = create_map(
        *(
            lit(item)
            for name, header in EXPECTED_HEADERS.items()
            for item in (name, list(header))
        )
    )
    files_df = responses_df.filter(
        is_successful_response() & col("file_name").isin(*EXPECTED_HEADERS)
    )
    drift_df = (
        to_sheets(files_df)
        .withColumn("expected", header_map[col("file_name")])
        .selectExpr(
            "source_url",
            "file_name",
            "array_join(sort_array(array_except(expected, header)), ',') AS missing_columns",
            "array_join(sort_array(array_except(array_remove(header, ''), expected)), ',') AS extra_columns",
            "array_intersect(header, expected) != array_intersect(expected, header) AS reordered",
            r"bigint(size(filter(lines, line -> size(split(line, '\t')) != size(header)))) AS ragged_lines",
        )
    )
    verdict = """CASE WHEN missing_columns != '' THEN 'QUARANTINE'
                      WHEN extra_columns != '' OR reordered OR ragged_lines > 0 THEN 'DRIFT'
                      ELSE 'OK' END"""
    return drift_df.withColumn("verdict", expr(verdict))


def checksums(responses_df: DataFrame) -> DataFrame:
    """Return each delivered file's size and MD5, with the file count and first URL for that checksum."""
    # Materialize so that the bodies are read and hashed only once.
    hashed_df = materialize(
        responses_df.filter(is_successful_response()).selectExpr(
            "source_url",
            "file_name",
            "bigint(octet_length(body)) AS byte_count",
            "md5(body) AS checksum",
        )
    )
    aggregates = {
        "copy_count": (F.sum, lit(1)),
        "first_url": (F.min, col("source_url")),
    }
    return with_group_aggregates(
        hashed_df, ["checksum"], ["source_url"], aggregates
    ).select(*hashed_df.columns, *aggregates)


def detect_volume_anomalies(
    raw_df: DataFrame, lookback: int = 4, min_releases: int = 3, factor: float = 2.0
) -> DataFrame:
    """Flag releases whose row count is over ``factor`` times larger or smaller than the median of prior releases."""
    volumes_df = materialize(
        raw_df.filter("released_at IS NOT NULL")
        .groupBy("source_url", "released_at", "loaded_at")
        .count()
        .groupBy("source_url", "released_at")
        .agg(count("*").alias("load_count"), F.max("count").alias("row_count"))
    )
    prior_count = history.trailing_count_sql(lookback)
    median = when(
        expr(f"{prior_count} >= {min_releases}"),
        stats.nearest_rank_quantile("ascending", prior_count, 0.5),
    )
    alert = f"""CASE WHEN usual_rows IS NULL THEN 'NO_HISTORY'
                     WHEN row_count * {factor!r}D < usual_rows THEN 'LOW'
                     WHEN row_count > usual_rows * {factor!r}D THEN 'HIGH'
                     ELSE 'OK' END"""
    return (
        history.with_long_history(
            volumes_df, ["source_url"], ["released_at"], "row_count", lookback
        )
        .withColumn(
            "ascending", stats.to_sorted_array(history.lag_column_names(lookback))
        )
        .select(*volumes_df.columns, median.cast("long").alias("usual_rows"))
        .withColumn("alert", expr(alert))
    )


def summarize_load_errors(raw_df: DataFrame) -> DataFrame:
    """Count unparseable rows, implausible years, non-quarter periods and duplicate keys per file load."""
    parsed_df = silver.parse_observations(raw_df).withColumn(
        "readable", silver.is_parseable()
    )
    key_counts_df = parsed_df.groupBy(
        "source_url", "loaded_at", "readable", *silver.OBSERVATION_KEY
    ).agg(count("*").alias("copies"), expr("min(value) < max(value) AS conflicting"))
    is_parseable = col("readable")
    error_conditions = {
        "rejected_rows": ~is_parseable,
        "implausible_years": is_parseable & ~periods.is_plausible_year(),
        "non_quarter_rows": is_parseable & ~periods.is_quarter(),
    }
    return key_counts_df.groupBy("source_url", "loaded_at").agg(
        F.sum("copies").alias("row_count"),
        *(
            F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
            for name, condition in error_conditions.items()
        ),
        expr("count_if(readable AND copies > 1) AS repeated_keys"),
        expr("count_if(readable AND conflicting) AS conflicting_keys"),
    )


def find_rejected_observations(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning rejects, unmodified, with all applicable ``reasons``."""
    typed_df = with_columns_no_pushdown(
        raw_df, {"_year": to_int("year"), "_value": to_double("value")}
    )
    rejection_rules = {
        "NULL_SERIES": col("series_id").isNull(),
        "BAD_YEAR": col("_year").isNull(),
        "NULL_PERIOD": col("period").isNull(),
        "BAD_VALUE": ~is_finite("_value"),
    }
    reasons = concat_ws(
        ",", *(when(condition, reason) for reason, condition in rejection_rules.items())
    )
    return typed_df.select(*raw_df.columns, reasons.alias("reasons")).filter(
        "reasons != ''"
    )
