"""Fetch history per source URL: failure auditing, change data capture and schema evolution.

Fetches can be heavily skewed toward one frequently polled URL. They are therefore ranked in blocks,
using narrow projections, so that a URL's response bodies are never shuffled to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    collect_list,
    explode,
    expr,
    sha2,
)

from quarterwatch.ingestion.audit import with_outcome
from quarterwatch.operators.ranking import with_adjacent_rows, with_rank
from quarterwatch.plans import silver
from quarterwatch.plans.bronze import DATA_FILE
from quarterwatch.session import materialize, repartition_small_input
from quarterwatch.sources.delimited import body_header, select_cells, to_sheets
from quarterwatch.sources.raw_tables import OBSERVATION_CELLS, is_successful_response

_URL_KEY = ["source_url"]
_FETCH_ORDER = ["fetched_at", "fetch_id"]


def build_fetch_audit(fetches_df: DataFrame) -> DataFrame:
    """Return one audit row per fetch with its timestamp, status and error message."""
    return with_outcome(fetches_df, is_successful_response()).selectExpr(
        "fetch_id",
        "file_name",
        "source_url",
        "released_at AS source_modified_at",
        "fetched_at AS downloaded_at_utc",
        "http_status",
        "status",
        "error_message",
    )


def get_failures_with_recovery(audit_df: DataFrame) -> DataFrame:
    """Return each failure in a persisted audit table with the previous success and the time of the next one."""
    order_cols = ["downloaded_at_utc", "fetch_id"]
    attempts_df = audit_df.select("source_url", "status", *order_cols)
    url_ranked_df = materialize(
        with_rank(attempts_df, _URL_KEY, order_cols).selectExpr(
            *attempts_df.columns, "rank AS place"
        )
    )
    status_ranked_df = materialize(
        with_rank(url_ranked_df, [*_URL_KEY, "status"], order_cols)
    )
    # A failure's overall rank minus its rank among failures is the number of preceding successes.
    failures_df = status_ranked_df.filter("status = 'FAILED'").selectExpr(
        "fetch_id", "source_url", "place - rank AS successes"
    )
    successes_df = status_ranked_df.filter("status = 'SUCCESS'")
    last_success_df = successes_df.selectExpr(
        "source_url", "rank AS successes", "fetch_id AS kept_fetch_id"
    )
    recoveries_df = successes_df.selectExpr(
        "source_url", "rank - 1 AS successes", "downloaded_at_utc AS recovered_at"
    )
    enriched_df = failures_df.join(
        last_success_df, [*_URL_KEY, "successes"], "left"
    ).join(recoveries_df, [*_URL_KEY, "successes"], "left")
    errors_df = audit_df.filter("status = 'FAILED'").select(
        "fetch_id", "source_url", "downloaded_at_utc", "http_status", "error_message"
    )
    return errors_df.join(
        enriched_df.select("fetch_id", "kept_fetch_id", "recovered_at"), "fetch_id"
    )


def build_change_feed(fetches_df: DataFrame) -> DataFrame:
    """Return the valid observations that changed between consecutive successful fetches of a data file.

    Snapshots identical to the previous one are skipped, and each snapshot is parsed at most once.
    """
    snapshots_df = fetches_df.filter(
        is_successful_response() & (col("file_name") == DATA_FILE)
    )
    digests_df = materialize(
        snapshots_df.select(
            *_URL_KEY, *_FETCH_ORDER, "released_at", sha2("body", 256).alias("digest")
        )
    )
    comparisons_df = (
        with_adjacent_rows(digests_df, _URL_KEY, _FETCH_ORDER, {"before": -1})
        .filter("digest IS DISTINCT FROM before.digest")
        .withColumn(
            "unannounced", expr("coalesce(released_at = before.released_at, false)")
        )
    )
    # Each snapshot is the new version in its own comparison and the old version in the next.
    compared_fetch_ids = explode(array_compact(array("fetch_id", "before.fetch_id")))
    fetch_comparisons_df = (
        comparisons_df.select(
            col("fetch_id").alias("comparison"), compared_fetch_ids.alias("copy")
        )
        .groupBy(col("copy").alias("fetch_id"))
        .agg(collect_list("comparison").alias("comparisons"))
    )
    sheets_df = to_sheets(
        repartition_small_input(
            snapshots_df.select("fetch_id", "body").join(
                fetch_comparisons_df, "fetch_id"
            )
        )
    )
    observations_df = silver.parse_valid_observations(
        select_cells(sheets_df, OBSERVATION_CELLS, keep=["fetch_id", "comparisons"])
    )
    changes_df = (
        observations_df.withColumn("comparison", explode("comparisons"))
        .groupBy("comparison", *silver.OBSERVATION_KEY)
        .agg(
            expr("max(IF(fetch_id != comparison, value, NULL)) AS old_value"),
            expr("max(IF(fetch_id = comparison, value, NULL)) AS new_value"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
    return changes_df.join(
        comparisons_df, col("comparison") == col("fetch_id")
    ).selectExpr(
        "fetch_id",
        "source_url",
        "fetched_at",
        *silver.OBSERVATION_KEY,
        "CASE WHEN old_value IS NULL THEN 'INSERTED' WHEN new_value IS NULL THEN 'DELETED' ELSE 'REVISED' END change",
        "old_value",
        "new_value",
        "unannounced",
    )


def detect_schema_versions(fetches_df: DataFrame) -> DataFrame:
    """Return each URL's header versions across successful fetches. Removing a column is a breaking change."""
    header_col = array_distinct(array_remove(body_header(), "")).alias("layout")
    headers_df = materialize(
        fetches_df.filter(is_successful_response()).select(
            *_URL_KEY, *_FETCH_ORDER, header_col
        )
    )
    with_previous_df = with_adjacent_rows(
        headers_df.filter("layout IS NOT NULL"), _URL_KEY, _FETCH_ORDER, {"before": -1}
    )
    version_starts_df = with_previous_df.filter(
        "layout IS DISTINCT FROM before.layout"
    ).selectExpr(*headers_df.columns, "coalesce(before.layout, layout) AS earlier")
    return with_adjacent_rows(
        materialize(version_starts_df), _URL_KEY, _FETCH_ORDER, {"after": 1}
    ).selectExpr(
        "source_url",
        "int(rank) AS version",
        "array_join(layout, ',') AS column_names",
        "fetched_at AS valid_from",
        "after.fetched_at AS valid_to",
        "array_join(sort_array(array_except(layout, earlier)), ',') AS added_columns",
        "array_join(sort_array(array_except(earlier, layout)), ',') AS removed_columns",
        "size(array_except(earlier, layout)) > 0 AS breaking",
    )
