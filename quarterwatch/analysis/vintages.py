"""Point-in-time analysis: revision history, as-of snapshots and first-release severity backtests."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    expr,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from quarterwatch.functions.instants import is_before
from quarterwatch.functions.periods import is_quarter
from quarterwatch.operators import scoring
from quarterwatch.operators.blocks import split_skewed_groups
from quarterwatch.operators.history import (
    lag_column_name,
    with_history,
    with_long_history,
)
from quarterwatch.operators.ranking import with_rank
from quarterwatch.plans import statistical
from quarterwatch.plans.silver import OBSERVATION_KEY, OBSERVATION_RANKING
from quarterwatch.session import materialize
from quarterwatch.sources.tables import publish

# No signal used for severity looks back further than the eight-quarter baseline.
_LOOKBACK_QUARTERS = 8


def build_version_history(
    parsed_observations: DataFrame, block_rows: int | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each observation's value, with version numbers and validity intervals.

    If files in the same release conflict, the maximum value is used.
    """
    return _build_versions_from_releases(
        _materialize_releases(parsed_observations.filter("released_at IS NOT NULL")),
        block_rows,
    )


def summarize_revisions(history: DataFrame) -> DataFrame:
    """Summarize revision count, size and direction per series from the output of ``build_version_history``."""
    revision_stats = history.groupBy(*OBSERVATION_KEY).agg(
        expr("max(version) - 1 AS revisions"),
        expr(
            "IF(max(version) > 1, max_by(value, version) - min_by(value, version), NULL) AS net"
        ),
    )
    return revision_stats.groupBy("series_id").agg(
        count("*").alias("figure_count"),
        count("net").alias("revised_count"),
        F.max("revisions").alias("most_revisions"),
        avg("net").alias("mean_revision"),
        expr("avg(abs(net)) AS mean_abs_revision"),
        expr("avg(int(net > 0)) AS upward_share"),
    )


def get_observations_as_of(
    parsed_observations: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the deduplicated observations loaded before each ``as_of`` date, using one shuffle for all dates."""
    days = sorted(set(days))
    ranking_key = struct(*OBSERVATION_RANKING)
    latest_per_day = (
        struct(
            lit(day).alias("as_of"),
            F.max(when(is_before("loaded_at", day), ranking_key)).alias("winner"),
        )
        for day in days
    )
    return (
        parsed_observations.filter(is_before("loaded_at", days[-1]))
        .groupBy(*OBSERVATION_KEY)
        .agg(array(*latest_per_day).alias("winners"))
        .select(*OBSERVATION_KEY, inline("winners"))
        .filter("winner IS NOT NULL")
        .select(
            "as_of",
            *OBSERVATION_KEY,
            "winner.value",
            "winner.footnote_codes",
            "winner.released_at",
        )
    )


def backfill_snapshots(
    parsed_observations: DataFrame, days: Sequence[date], path: str
) -> DataFrame:
    """Write each date's snapshot to its own directory and return their union. Other dates are left untouched."""
    as_of_observations = get_observations_as_of(parsed_observations, days)
    snapshots = materialize(as_of_observations, partition_by="as_of").select(
        *as_of_observations.columns
    )
    published = [
        publish(snapshots.filter(col("as_of") == day), f"{path}/{day}")
        for day in sorted(set(days))
    ]
    return reduce(DataFrame.union, published)


def backtest_first_release_severity(parsed_observations: DataFrame) -> DataFrame:
    """Compare each quarter's severity, scored on the data available at first release, with its current severity.

    A *vintage* is a snapshot of a series at one release time. Only the lookback window of each
    vintage's new quarters is rebuilt, so the cost is linear rather than quadratic in the row count.
    """
    releases = _materialize_releases(parsed_observations.filter(is_quarter()))
    latest_observations = releases.groupBy(*OBSERVATION_KEY).agg(
        F.min("released_at").alias("first_released_at"),
        expr("max(struct(released_at, value)).value AS value"),
    )
    current_scores = statistical.score_quarters(latest_observations).selectExpr(
        *OBSERVATION_KEY,
        "first_released_at",
        "value AS final_value",
        "severity AS final_severity",
    )
    vintage_rows = _explode_vintages(
        current_scores.filter("first_released_at IS NOT NULL")
    )
    as_published = (
        vintage_rows.join(
            _build_versions_from_releases(releases.filter("released_at IS NOT NULL")),
            list(OBSERVATION_KEY),
        )
        .filter("valid_from <= vintage AND (valid_to IS NULL OR vintage < valid_to)")
        .select(*vintage_rows.columns, "value")
    )
    history = with_history(
        as_published,
        ["series_id", "vintage"],
        ["year", "period"],
        "value",
        scoring.HISTORY_DEPTH,
    )
    return scoring.score_history(history.filter("vintage = first_released_at")).select(
        *OBSERVATION_KEY,
        "first_released_at",
        col("value").alias("first_value"),
        col("severity").alias("first_severity"),
        "final_value",
        "final_severity",
        (scoring.is_event() & ~scoring.is_event("final_severity")).alias("false_alarm"),
    )


def _materialize_releases(parsed_observations: DataFrame) -> DataFrame:
    """Deduplicate to the maximum value per observation and release, and materialize the result for reuse."""
    return materialize(
        parsed_observations.groupBy(*OBSERVATION_KEY, "released_at").agg(
            F.max("value").alias("value")
        )
    )


def _build_versions_from_releases(
    releases: DataFrame, block_rows: int | None = None
) -> DataFrame:
    non_skewed, skewed = split_skewed_groups(
        releases, OBSERVATION_KEY, ["released_at"], block_rows
    )
    versions = _assign_versions(non_skewed)
    if skewed is not None:
        versions = versions.unionByName(_assign_versions_by_block(skewed, block_rows))
    return versions.selectExpr(
        *OBSERVATION_KEY,
        "version",
        "value",
        "released_at AS valid_from",
        "valid_to",
        "value - earlier AS revision",
    )


def _assign_versions(releases: DataFrame) -> DataFrame:
    """Keep releases that changed the value, adding the previous value (``earlier``), ``version`` and ``valid_to``."""
    window = Window.partitionBy(*OBSERVATION_KEY).orderBy("released_at")
    return (
        releases.withColumn("earlier", lag("value").over(window))
        .filter("value IS DISTINCT FROM earlier")
        .withColumns(
            {
                "version": row_number().over(window),
                "valid_to": lead("released_at").over(window),
            }
        )
    )


def _assign_versions_by_block(releases: DataFrame, block_rows: int | None) -> DataFrame:
    """Assign versions as ``_assign_versions`` does, for skewed keys with too many releases to sort in one task."""
    lagged = with_long_history(
        releases, OBSERVATION_KEY, ["released_at"], "value", 1, block_rows
    )
    changes = lagged.selectExpr(
        *releases.columns, f"{lag_column_name(1)} AS earlier"
    ).filter("value IS DISTINCT FROM earlier")
    ranked = with_rank(
        materialize(changes), OBSERVATION_KEY, ["released_at"], block_rows
    )
    versions = materialize(ranked.selectExpr(*changes.columns, "int(rank) AS version"))
    next_versions = versions.selectExpr(
        *OBSERVATION_KEY, "version - 1 AS version", "released_at AS valid_to"
    )
    return versions.join(next_versions, [*OBSERVATION_KEY, "version"], "left")


def _explode_vintages(observations: DataFrame) -> DataFrame:
    """Explode each observation into one row per ``vintage`` where it may be in a new quarter's lookback window.

    An observation is needed from its first release until the next eight quarters have all been
    released. After that, it falls outside the lookback window of any newer quarter.
    """
    series_window = Window.partitionBy("series_id").orderBy("year", "period")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    vintage_ranges = observations.withColumns(
        {
            "all_vintages": collect_set("first_released_at").over(unbounded_window),
            "last_vintage": F.max("first_released_at").over(
                series_window.rowsBetween(0, _LOOKBACK_QUARTERS)
            ),
        }
    )
    vintages_sql = """IF(last_vintage = first_released_at, array(first_released_at),
                   filter(all_vintages, vintage -> vintage BETWEEN first_released_at AND last_vintage))"""
    return vintage_ranges.selectExpr(
        *observations.columns, f"explode({vintages_sql}) AS vintage"
    )
