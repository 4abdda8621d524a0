"""The 54 warehouse checks, their report, and the quality gate that fails a job if any check fails."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quarterwatch.functions.periods import PLAUSIBLE_YEARS, QUARTERS, period_type_sql
from quarterwatch.operators.scoring import DEFAULT_RULES, EVENT_SEVERITIES, SEVERITIES
from quarterwatch.plans.gold import DIRECTIONS, MAGNITUDES
from quarterwatch.plans.refresh import row_counts
from quarterwatch.plans.silver import OBSERVATION_KEY
from quarterwatch.plans.warehouse import BRONZE_SOURCES, TableProvider
from quarterwatch.quality.checks import TableChecks, is_blank_sql, not_null_checks
from quarterwatch.quality.integrity import missing_keys
from quarterwatch.session import submit
from quarterwatch.sources.tables import publish

log = logging.getLogger(__name__)

CHECKS = (
    *(
        TableChecks("BRONZE", table)
        for table in BRONZE_SOURCES
        if table != "population_raw"
    ),
    TableChecks(
        "BRONZE",
        "population_raw",
        populated=("populated", "has_records"),
        offending_rows=not_null_checks("year"),
    ),
    TableChecks(
        "SILVER",
        "silver_observations",
        grain=OBSERVATION_KEY,
        offending_rows={
            **not_null_checks(*OBSERVATION_KEY, "value"),
            "year_valid": "year NOT BETWEEN {} AND {}".format(*PLAUSIBLE_YEARS),
            "period_valid": f"period_type IS DISTINCT FROM {period_type_sql()}",
        },
    ),
    TableChecks(
        "SILVER",
        "silver_series",
        grain=["series_id"],
        offending_rows=not_null_checks("sector_name", "measure_text"),
    ),
    # Year is the only join key between observations and population, so a second nation in a year is reported.
    TableChecks(
        "SILVER",
        "silver_population",
        grain=["year"],
        offending_rows={"population_positive": "population <= 0"},
    ),
    TableChecks("SILVER", "silver_enriched", grain=OBSERVATION_KEY),
    TableChecks(
        "GOLD",
        "dim_series",
        grain=["series_id"],
        offending_rows={"label_present": is_blank_sql("series_label")},
    ),
    TableChecks(
        "GOLD",
        "fact_observations",
        grain=OBSERVATION_KEY,
        offending_rows={
            "quarter_valid": "period_type = 'QUARTERLY' AND coalesce(quarter, 0) NOT BETWEEN 1 AND 4",
            "date_present": "period_type IN ('QUARTERLY', 'ANNUAL') AND observation_date IS NULL",
        },
    ),
    TableChecks(
        "GOLD",
        "annual_metrics",
        grain=["series_id", "year"],
        once_per_series={"one_best_year": "is_best_year"},
    ),
    TableChecks("GOLD", "quarterly_metrics", grain=OBSERVATION_KEY),
    TableChecks("GOLD", "population_context", grain=["year"]),
    TableChecks(
        "GOLD",
        "series_movement",
        offending_rows={
            "direction_valid": f"movement_direction NOT IN {DIRECTIONS}",
            "magnitude_valid": f"movement_magnitude NOT IN {MAGNITUDES}",
        },
    ),
    TableChecks(
        "STATISTICAL",
        "anomaly_scores",
        offending_rows={
            "severity_valid": f"severity NOT IN {SEVERITIES}",
            "readiness_consistent": f"baseline_ready AND baseline_observation_count < {DEFAULT_RULES.min_history}",
            "score_not_negative": "anomaly_score < 0",
        },
    ),
    # An empty table is valid, since a period may have no anomalies.
    TableChecks(
        "STATISTICAL",
        "anomaly_events",
        populated=(),
        grain=OBSERVATION_KEY,
        offending_rows={
            "severity_valid": f"severity NOT IN {EVENT_SEVERITIES}",
            "reason_present": is_blank_sql("anomaly_reason"),
        },
    ),
)

# Evaluated on the silver keys missing from the fact table, so every input row is a violation.
_CROSS_LAYER = TableChecks(
    "CROSS-LAYER",
    "fact_observations",
    populated=(),
    offending_rows={"silver_keys_present": "missing_in_gold"},
)

# Maps each table in the row count report to its layer.
COUNTED_TABLES = {checks.table: checks.layer for checks in CHECKS} | {
    "series_baselines": "STATISTICAL"
}

_CONCURRENT_TABLES = 8
_REPORT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["layer", "table_name", "check_name"], pa.string()),
        "observed": pa.int64(),
        "passed": pa.bool_(),
        "details": pa.string(),
    }
)
_VOLUME_SCHEMA = pa.schema(
    {"layer": pa.string(), "table_name": pa.string(), "row_count": pa.int64()}
)


class QualityError(RuntimeError):
    """Raised when at least one quality check fails."""


def restrict_checks_to_quarters(
    checks: Sequence[TableChecks] = CHECKS,
) -> list[TableChecks]:
    """Return the checks with non-quarter periods treated as violations, for sources that should have no annual rows."""
    overrides = {"period_valid": f"period NOT IN {QUARTERS}"}
    return [
        replace(
            spec,
            offending_rows={
                name: overrides.get(name, rule)
                for name, rule in spec.offending_rows.items()
            },
        )
        for spec in checks
    ]


def check_layer(tables: TableProvider, layer: str) -> DataFrame:
    """Return one result row for each check in a layer, whether it passed or failed."""
    return reduce(
        DataFrame.union,
        (spec.measure(tables[spec.table]) for spec in CHECKS if spec.layer == layer),
    )


def count_rows(tables: TableProvider) -> DataFrame:
    """Return the row count of each table from bronze through statistical, ordered by layer and name."""
    return _sort_report(row_counts(tables, COUNTED_TABLES), "layer", "table_name")


def run_suite(
    spark: SparkSession,
    tables: TableProvider,
    output: str,
    checks: Sequence[TableChecks] = CHECKS,
) -> DataFrame:
    """Run all checks, publish ``quality_report`` and ``table_volumes`` under ``output``, and return the report.

    An unreadable table fails its own checks without blocking the others.
    """
    results, volumes = _measure_tables(spark, tables, checks)
    failures = [result for result in results if not result["passed"]]
    passed_count = len(results) - len(failures)
    log.info(
        "Quality: %d checks, %d passed, %d failed",
        len(results),
        passed_count,
        len(failures),
    )
    for result in failures:
        log.warning(
            "Failed %(layer)s check %(table_name)s.%(check_name)s: %(details)s", result
        )

    volumes_df = spark.createDataFrame(pa.Table.from_pylist(volumes, _VOLUME_SCHEMA))
    publish(_sort_report(volumes_df, "layer", "table_name"), f"{output}/table_volumes")
    results_df = spark.createDataFrame(pa.Table.from_pylist(results, _REPORT_SCHEMA))
    report_df = results_df.withColumn(
        "pass_rate_pct", lit(100 * passed_count / len(results))
    )
    return publish(
        _sort_report(report_df, "layer", "check_name", "table_name"),
        f"{output}/quality_report",
    )


def assert_quality(report_df: DataFrame) -> None:
    """Raise ``QualityError`` listing the failed checks in a report, if there are any."""
    failures = [
        f"{row.table_name}.{row.check_name}"
        for row in report_df.filter("NOT passed").collect()
    ]
    if failures:
        raise QualityError(
            f"{len(failures)} quality checks failed: {', '.join(failures)}"
        )


def _measure_tables(
    spark: SparkSession, tables: TableProvider, checks: Sequence[TableChecks]
) -> tuple[list, list]:
    """Return all check results and table row counts, running one job per table."""

    def find_missing_keys(fact_table: str) -> DataFrame:
        return missing_keys(
            tables["silver_observations"], tables[fact_table]
        ).withColumn("missing_in_gold", lit(True))

    # The "populated" check already returns a row count, so only tables without it need a separate count.
    already_counted = {spec.table for spec in checks if "populated" in spec.populated}
    count_checks = [
        TableChecks(layer, name)
        for name, layer in COUNTED_TABLES.items()
        if name not in already_counted
    ]
    with ThreadPoolExecutor(_CONCURRENT_TABLES) as pool:
        check_futures = [
            submit(pool, spark, _run_table_checks, spec, tables.__getitem__)
            for spec in checks
        ]
        check_futures.append(
            submit(pool, spark, _run_table_checks, _CROSS_LAYER, find_missing_keys)
        )
        count_futures = [
            submit(pool, spark, _run_table_checks, spec, tables.__getitem__)
            for spec in count_checks
        ]
    results = [result for future in check_futures for result in future.result()]
    all_results = results + [
        result for future in count_futures for result in future.result()
    ]
    return results, [
        {**result, "row_count": result["observed"]}
        for result in all_results
        if result["check_name"] == "populated"
    ]


def _run_table_checks(
    checks: TableChecks, read_table: Callable[[str], DataFrame]
) -> list[dict]:
    """Collect the few report rows for one table. On error, mark all its checks as failed with the error as details."""
    descriptions = checks.descriptions()
    try:
        rows = checks.measure(read_table(checks.table)).collect()
    except Exception as error:
        error_summary = " ".join(str(error).splitlines()[:2])
        failed_result = {
            "layer": checks.layer,
            "table_name": checks.table,
            "observed": None,
            "passed": False,
        }
        return [
            {
                **failed_result,
                "check_name": name,
                "details": f"Cannot be read: {error_summary}",
            }
            for name in descriptions
        ]
    return [
        {**row.asDict(), "details": f"{row.observed} {descriptions[row.check_name]}"}
        for row in rows
    ]


def _sort_report(report_df: DataFrame, *columns: str) -> DataFrame:
    """Sort a report of a few dozen rows in one partition, avoiding the sampling pass of a distributed sort."""
    return report_df.repartition(1).sortWithinPartitions(*columns)
