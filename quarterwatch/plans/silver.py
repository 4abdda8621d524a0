"""Silver layer: typed tables with one row per key. Deduplication never depends on input row order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id, trim

from quarterwatch.functions.cells import is_finite, to_double, to_int, truncate_to_long
from quarterwatch.functions.periods import period_type
from quarterwatch.operators.groups import join_lookup, keep_top_row_per_key
from quarterwatch.operators.projection import with_columns_no_pushdown
from quarterwatch.session import (
    BYTES_PER_SPLIT,
    estimate_bucket_count,
    fits_one_task,
    tune_partition_sizes,
    task_count,
    compute_task_count,
)
from quarterwatch.sources.raw_tables import COLUMNS

OBSERVATION_KEY = ("series_id", "year", "period")
# Deduplication keeps the latest release for each key; the other columns are tie-breakers.
OBSERVATION_RANKING = ("released_at", "value", "footnote_codes")

SERIES_DESCRIPTION = (
    "sector_code",
    "sector_name",
    "class_code",
    "class_text",
    "measure_code",
    "measure_text",
    "duration_code",
    "seasonal",
    "base_year",
)
SERIES_SPAN = ("begin_year", "begin_period", "end_year", "end_period")

# Maximum number of raw rows sorted by one task. A typical bucket holds a quarter of this.
MAX_BUCKET_ROWS = 2_000_000


@dataclass(frozen=True)
class _PartitionSkew:
    """Predicate and count for the rows that a shuffle by series would send to oversized partitions.

    ``most_per_scan`` is an upper bound on how many of these rows a single scan task reads.
    """

    is_member: Column
    size: int
    most_per_scan: int


def parse_observations(raw: DataFrame) -> DataFrame:
    """Trim and cast the raw observation columns. Ingestion metadata columns pass through unchanged."""
    trimmed = raw.withColumns(
        {
            "series_id": trim("series_id"),
            "period": expr("upper(trim(period))"),
            "footnote_codes": trim("footnote_codes"),
        }
    )
    return with_columns_no_pushdown(
        trimmed, {"year": to_int("year"), "value": to_double("value")}
    )


def is_parseable() -> Column:
    """Return whether a parsed row has non-null keys and a finite value. Blank ids and implausible years are allowed."""
    return expr(
        "series_id IS NOT NULL AND period IS NOT NULL AND year IS NOT NULL"
    ) & is_finite("value")


def parse_valid_observations(raw: DataFrame) -> DataFrame:
    """Return valid parsed rows, including duplicates and revisions. Increases parallelism for large inputs."""
    tune_partition_sizes(raw)
    return parse_observations(raw).filter(is_parseable())


def parse_valid_observations_by_series(raw: DataFrame) -> DataFrame:
    """Apply ``parse_valid_observations`` and split large inputs into small partitions by series for aggregation.

    Skewed rows stay in their scan partitions so that map-side aggregation can reduce them.
    If a row group holds too many of them, they are repartitioned by a salt instead.
    """
    valid_df = parse_valid_observations(raw)
    num_partitions = task_count(raw, BYTES_PER_SPLIT)
    if fits_one_task(raw):
        return valid_df
    if (skew := _detect_partition_skew(raw, num_partitions)) is None:
        return valid_df.repartition(num_partitions, "series_id")
    skewed_df = valid_df.filter(skew.is_member)
    if skew.most_per_scan > MAX_BUCKET_ROWS:
        skewed_df = _repartition_with_salt(skewed_df, skew.size).drop("_share")
    return (
        valid_df.filter(~skew.is_member)
        .repartition(num_partitions, "series_id")
        .unionByName(skewed_df)
    )


def deduplicate_observations(valid_df: DataFrame) -> DataFrame:
    """Return the latest record for each key, including its ``released_at``.

    To merge new rows incrementally, union them with the result and apply this function again.
    """
    return keep_top_row_per_key(valid_df, OBSERVATION_KEY, OBSERVATION_RANKING)


def classify_periods(observations: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``period_type`` and select the output columns for clean observations."""
    return observations.select(
        *OBSERVATION_KEY,
        "value",
        "footnote_codes",
        period_type().alias("period_type"),
        *extra_cols,
    )


def clean_observations(raw: DataFrame) -> DataFrame:
    """Return the latest valid value for each series, year and period."""
    return classify_periods(deduplicate_observations(parse_valid_observations(raw)))


def clean_observations_by_series(raw: DataFrame) -> DataFrame:
    """Clean like ``clean_observations``, but split large inputs into small partitions by series before sorting.

    Spark cannot split a Parquet row group, so a map-side aggregation would sort an entire row group,
    which can be tens of millions of rows. Downstream per-series operations need no further shuffle.
    """
    if fits_one_task(raw):
        return clean_observations(raw)
    num_partitions = task_count(raw, BYTES_PER_SPLIT)
    return _clean_with_skew_handling(
        raw, num_partitions, _detect_partition_skew(raw, num_partitions)
    )


def clean_observations_bucketed(raw: DataFrame) -> DataFrame:
    """Clean like ``clean_observations``, using one shuffle to both deduplicate and bucket by series.

    An initial pass over the ids computes the bucket sizes. If duplicates would skew a bucket, they are
    removed first in a separate shuffle.
    """
    num_buckets = estimate_bucket_count(raw)
    skew = _detect_partition_skew(raw, num_buckets)
    if skew is not None and fits_one_task(raw):
        return clean_observations(raw)
    return _clean_with_skew_handling(raw, num_buckets, skew)


def clean_series(raw: DataFrame) -> DataFrame:
    """Trim and deduplicate series metadata, keeping the row with the latest end year and period per series.

    If a row group exceeds the per-task sort limit, the rows are first split into smaller partitions.
    """
    columns = COLUMNS["series_raw"]
    typed = raw.selectExpr(
        *(f"trim({name}) AS {name}" for name in columns)
    ).withColumns({"begin_year": to_int("begin_year"), "end_year": to_int("end_year")})
    if not fits_one_task(raw):
        row_count, max_scan_rows = _count_scan_rows(raw)
        if max_scan_rows > MAX_BUCKET_ROWS:
            typed = _prune_and_repartition(typed, row_count, "end_year")
    end_cols = ("end_year", "end_period")
    tie_break_cols = [name for name in columns if name not in ("series_id", *end_cols)]
    return keep_top_row_per_key(typed, ["series_id"], [*end_cols, *tie_break_cols])


def enrich_series(
    raw: DataFrame, sectors: DataFrame, classes: DataFrame, measures: DataFrame
) -> DataFrame:
    """Clean the series and join their code descriptions. Unmatched codes get a null description."""
    series = clean_series(raw)
    for lookup, table in (
        (sectors, "sector_raw"),
        (classes, "class_raw"),
        (measures, "measure_raw"),
    ):
        code_col, text_col = COLUMNS[table]
        descriptions = lookup.groupBy(trim(code_col).alias(code_col)).agg(
            F.max(trim(text_col)).alias(text_col)
        )
        series = join_lookup(series, descriptions, code_col)
    return series.select("series_id", *SERIES_DESCRIPTION, *SERIES_SPAN)


def clean_population(raw: DataFrame) -> DataFrame:
    """Return the integer population for each nation and year, keeping the maximum when records conflict."""
    typed = raw.select(
        trim("nation_id").alias("nation_id"),
        trim("nation").alias("nation"),
        to_int("year").alias("year"),
        truncate_to_long("population").alias("population"),
    ).filter("year IS NOT NULL AND population IS NOT NULL")
    return keep_top_row_per_key(
        typed, ["nation_id", "year"], ["population", "nation"]
    ).select(*typed.columns)


def with_population(df: DataFrame, population: DataFrame) -> DataFrame:
    """Join population on year, using the lowest nation id for each year to avoid join fan-out."""
    population_by_year = population.groupBy("year").agg(
        expr("min_by(population, struct(nation_id IS NULL, nation_id)) AS population")
    )
    return join_lookup(df, population_by_year, "year")


def enrich_observations(
    observations: DataFrame, series: DataFrame, population: DataFrame
) -> DataFrame:
    """Left join clean observations with series metadata and annual population."""
    enriched = observations.join(
        series.select("series_id", *SERIES_DESCRIPTION), "series_id", "left"
    )
    return with_population(enriched, population).select(
        *OBSERVATION_KEY, "value", "footnote_codes", *SERIES_DESCRIPTION, "population"
    )


def _detect_partition_skew(
    raw: DataFrame, num_partitions: int
) -> _PartitionSkew | None:
    """Return the skew that a shuffle by series into ``num_partitions`` would cause, or None if there is none."""
    # Count the ids using the same input splits that will be used to read the rows.
    tune_partition_sizes(raw)
    target_partition = pmod(F.hash(trim("series_id")), lit(num_partitions))
    # In a plain projection over a local relation, Spark would constant-fold the partition id to zero.
    assignments = with_columns_no_pushdown(
        raw.filter("series_id IS NOT NULL"),
        {"task": target_partition, "scan": spark_partition_id()},
    )
    partition_stats = (
        assignments.groupBy("task", "scan")
        .count()
        .groupBy("task")
        .agg(F.sum("count").alias("size"), F.max("count"))
    )
    if not (
        skewed_partitions := partition_stats.filter(
            col("size") > MAX_BUCKET_ROWS
        ).collect()
    ):
        return None
    partition_ids, row_counts, max_scan_rows = zip(*skewed_partitions)
    return _PartitionSkew(
        target_partition.isin(*partition_ids), sum(row_counts), sum(max_scan_rows)
    )


def _count_scan_rows(raw: DataFrame) -> tuple[int, int]:
    """Return the total row count and the maximum rows per scan task. Increases parallelism for large inputs."""
    tune_partition_sizes(raw)
    scan_counts = (
        with_columns_no_pushdown(raw, {"scan": spark_partition_id()})
        .groupBy("scan")
        .count()
    )
    row_count, max_scan_rows = scan_counts.agg(F.sum("count"), F.max("count")).first()
    return row_count or 0, max_scan_rows or 0


def _repartition_with_salt(df: DataFrame, size: int) -> DataFrame:
    """Split ``size`` rows into small partitions regardless of key, using an added ``_share`` salt column.

    Only exact duplicates from the same input partition are always colocated. Round-robin partitioning would
    sort in the scan stage, and a random or position-based salt could change when a task is retried.
    """
    num_partitions = compute_task_count(df.sparkSession, size, MAX_BUCKET_ROWS // 4)
    return df.withColumn("_share", expr("hash(*, spark_partition_id())")).repartition(
        num_partitions, "_share"
    )


def _prune_and_repartition(df: DataFrame, size: int, numeric_col: str) -> DataFrame:
    """Apply ``_repartition_with_salt`` and collapse exact duplicates before ``keep_top_row_per_key``.

    ``numeric_col`` must be one of the ranking columns. A numeric max needs no sort, so any number of
    exact duplicates uses the memory of a single row.
    """
    grouped = _repartition_with_salt(df, size).groupBy(
        "_share", *df.drop(numeric_col).columns
    )
    return grouped.agg(F.max(numeric_col).alias(numeric_col))


def _clean_with_skew_handling(
    raw: DataFrame, num_partitions: int, skew: _PartitionSkew | None
) -> DataFrame:
    """Clean observations in one shuffle by series, deduplicating only the skewed rows beforehand.

    That deduplication starts map-side, unless the skewed rows in a row group exceed the per-task sort limit.
    """
    valid_df = parse_valid_observations(raw).select(
        *OBSERVATION_KEY, *OBSERVATION_RANKING
    )
    if skew is not None:
        skewed_df = valid_df.filter(skew.is_member)
        if skew.most_per_scan > MAX_BUCKET_ROWS:
            skewed_df = _prune_and_repartition(skewed_df, skew.size, "value")
        valid_df = valid_df.filter(~skew.is_member).unionByName(
            deduplicate_observations(skewed_df)
        )
    return classify_periods(
        deduplicate_observations(valid_df.repartition(num_partitions, "series_id"))
    )
