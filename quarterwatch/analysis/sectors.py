"""Comparisons across series within a sector. Sectors can be skewed: one may hold a large share of all series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, row_number, when

from quarterwatch.functions import stats
from quarterwatch.operators.groups import join_lookup
from quarterwatch.operators.ranking import compute_exact_quantiles
from quarterwatch.operators.scoring import is_event
from quarterwatch.plans.silver import OBSERVATION_KEY
from quarterwatch.session import materialize

# Peers are series that report the same type of value in the same sector and quarter.
PEER_GROUP_KEYS = ("sector_code", "duration_code", "year", "period")


def roll_up_anomalies(scores: DataFrame, series: DataFrame) -> DataFrame:
    """Aggregate event counts and rates by sector and year, with sector subtotals and a grand total."""
    series_years = (
        scores.filter("baseline_ready")
        .groupBy("series_id", "year")
        .agg(
            count("*").alias("scored"),
            count_if(is_event()).alias("events"),
            expr("count_if(severity = 'CRITICAL') AS critical"),
        )
    )
    # Counting a series only in its first year with events turns the distinct count into a plain sum.
    first_event_year = F.min(when(col("events") > 0, col("year"))).over(
        Window.partitionBy("series_id")
    )
    totals = (
        series_years.withColumn("first_event_year", first_event_year)
        .join(series.select("series_id", "sector_code"), "series_id", "left")
        .withColumn("is_first", expr("year = first_event_year"))
        .rollup("sector_code", "year")
        .agg(
            expr(
                "element_at(array('SECTOR_YEAR', 'SECTOR', 'ALL'), 1 + bit_count(grouping_id())) AS level"
            ),
            F.sum("scored").alias("scored_count"),
            F.sum("events").alias("event_count"),
            F.sum("critical").alias("critical_count"),
            expr(
                "IF(grouping(year) = 0, count_if(events > 0), count_if(is_first)) AS series_with_events"
            ),
        )
    )
    return totals.filter("scored_count > 0").select(
        "level",
        "sector_code",
        "year",
        *totals.columns[3:],
        expr("event_count / scored_count AS event_rate"),
    )


def rank_top_movers(metrics: DataFrame, series: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` series by absolute QoQ percentage change per sector and quarter.

    Spark applies the window group limit within each task before the shuffle.
    """
    changes = metrics.filter("qoq_change_pct IS NOT NULL").join(
        series.select("series_id", "sector_code"), "series_id", "left"
    )
    window = Window.partitionBy("sector_code", "year", "period").orderBy(
        F.abs("qoq_change_pct").desc(), "series_id"
    )
    return (
        changes.withColumn("mover_rank", row_number().over(window))
        .filter(col("mover_rank") <= top_n)
        .select(
            "sector_code",
            "year",
            "period",
            "mover_rank",
            "series_id",
            "value",
            "qoq_change_pct",
        )
    )


def find_peer_outliers(
    metrics: DataFrame, series: DataFrame, iqr_factor: float = 1.5, min_peers: int = 4
) -> DataFrame:
    """Return QoQ percentage changes at least ``iqr_factor`` IQRs outside their peer group's exact quartiles."""
    series_codes = series.select("series_id", "sector_code", "duration_code").dropna()
    changes = metrics.select(*OBSERVATION_KEY, "qoq_change_pct").filter(
        "qoq_change_pct IS NOT NULL"
    )
    peer_changes = materialize(changes.join(series_codes, "series_id"))
    quartiles = compute_exact_quantiles(
        peer_changes,
        PEER_GROUP_KEYS,
        "qoq_change_pct",
        {"peer_q25": 0.25, "peer_q75": 0.75},
        tie_break=["series_id"],
    ).filter(
        (col("group_size") >= min_peers)
        & (expr("peer_q75 - peer_q25") > stats.SPREAD_EPSILON)
    )
    return (
        join_lookup(peer_changes, quartiles, list(PEER_GROUP_KEYS), "inner")
        .select(
            *OBSERVATION_KEY,
            "sector_code",
            "duration_code",
            "qoq_change_pct",
            col("group_size").alias("peer_count"),
            "peer_q25",
            "peer_q75",
            stats.relative_distance_outside_range(
                "qoq_change_pct", "peer_q25", "peer_q75"
            ).alias("peer_score"),
        )
        .filter(stats.meets_threshold("peer_score", iqr_factor, decimals=6))
    )
