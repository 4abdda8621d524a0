"""Structured Streaming job definitions.

Revisions can arrive years late and must still be applied, so no watermark evicts state. Spark's
RocksDB state store keeps it on disk. Each micro-batch looks up only the keys or series shards in its
input and appends changed rows to a plain Parquet table. It never reads earlier output.
"""

import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, raise_error, struct, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quarterwatch.functions.instants import is_before
from quarterwatch.ingestion.listing import listed_files
from quarterwatch.ingestion.monitoring import compute_hourly_health
from quarterwatch.operators import scoring
from quarterwatch.operators.groups import keep_top_row_per_key, with_group_aggregates
from quarterwatch.plans import bronze, gold, silver, statistical
from quarterwatch.plans.silver import OBSERVATION_KEY
from quarterwatch.session import (
    estimate_bucket_count,
    override_setting,
    temporary_folder,
    materialize,
    new_run_id,
)
from quarterwatch.sources.delimited import read_file_splits, select_cells
from quarterwatch.sources.filesystem import Location
from quarterwatch.sources.landing import land, watch_folder
from quarterwatch.sources.raw_tables import (
    OBSERVATION_CELLS,
    is_successful_response,
    get_schema_ddl,
)
from quarterwatch.sources.tables import append_atomically
from quarterwatch.streaming.observation_state import track_observation_changes
from quarterwatch.streaming.series_state import track_series_changes, explode_quarters

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint each micro-batch's changes instead of the RocksDB files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Allow data partitioned by series to join on (series, year, period) without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}
# Average number of series shards per state partition.
_SHARDS_PER_PARTITION = 128
# Prevent streams that start concurrently from restoring each other's session settings.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and file source settings. Without an ``interval``, the stream processes available files and stops."""

    interval: str | None = None
    max_files: int | None = None

    def source_options(self) -> dict[str, str]:
        # By default, Spark ignores files more than a week older than the latest file it has seen.
        options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
        return options | (
            {"maxFilesPerTrigger": str(self.max_files)} if self.max_files else {}
        )

    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


@dataclass(frozen=True)
class ChangeLog:
    """An append-only Parquet log with the new row for every key changed in each ``batch``.

    A batch replayed after a restart appends the same rows again, leaving the latest row per key unchanged.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch", lit(batch_id).cast("long")).write.parquet(
            self.path, mode="append"
        )

    def history(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def latest(self) -> DataFrame:
        df = self.history()
        return keep_top_row_per_key(
            df, self.keys, ["batch", *df.drop("batch", *self.keys).columns]
        ).drop("batch")


class StreamJob(ABC):
    """Base class for streaming an input directory into tables under ``root``. Restarts resume from the checkpoint.

    ``state_partitions`` is fixed on the first start and defaults to the session's shuffle partition count.
    """

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.root = root
        self.inbox = f"{root}/inbox"
        self._settings = dict(_STATE_SETTINGS)
        if state_partitions:
            self._settings["spark.sql.shuffle.partitions"] = state_partitions

    def start(
        self,
        input_dir: str | None = None,
        trigger_config: TriggerConfig = TriggerConfig(),
    ) -> StreamingQuery:
        """Start streaming from ``input_dir``, which defaults to the job's ``inbox``."""
        Location(self.spark, input_dir or self.inbox).make_folder()
        writer = self._writer(input_dir or self.inbox, trigger_config.source_options())
        # The query copies the session settings at startup.
        with _START_LOCK, ExitStack() as stack:
            for name, value in self._settings.items():
                stack.enter_context(override_setting(self.spark, name, value))
            return (
                writer.trigger(**trigger_config.trigger())
                .option("checkpointLocation", f"{self.root}/checkpoint")
                .start()
            )

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _writer(self, input_dir: str, options: dict[str, str]) -> DataStreamWriter: ...


class BronzeFileStream(StreamJob):
    """Appends the rows of each landed data file to a table, exactly once per path.

    Files overwritten at the same path are not reprocessed; use ``ReplacedFileStream`` for those.
    """

    def result(self) -> DataFrame:
        schema = get_schema_ddl("observations_raw", ["source_url", *OBSERVATION_CELLS])
        return self.spark.read.schema(schema).parquet(f"{self.root}/observations")

    def _writer(self, input_dir: str, options: dict[str, str]) -> DataStreamWriter:
        files = watch_folder(self.spark, input_dir, bronze.DATA_FILE, options)
        observations = select_cells(
            read_file_splits(files, input_dir), OBSERVATION_CELLS
        )
        return observations.writeStream.format("parquet").option(
            "path", f"{self.root}/observations"
        )


class TableStream(StreamJob):
    """Streams Parquet files with the schema of the raw table ``source`` into the change log ``name``."""

    source: str
    name: str
    keys: Sequence[str]

    @property
    def log(self) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.root}/{self.name}", self.keys)

    def catch_up(self, df: DataFrame) -> None:
        """Append rows to the job's ``inbox`` and run until all available input is processed."""
        append_atomically(df, self.inbox, new_run_id())
        self.start().awaitTermination()

    def result(self) -> DataFrame:
        return self.log.latest()

    @abstractmethod
    def _updates(self, df: DataFrame) -> DataFrame:
        """Build the stateful query, which emits one row per key updated in a micro-batch."""

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        self.log.append(updates, batch_id)

    def _schema(self) -> str:
        return get_schema_ddl(self.source)

    def _shards(self) -> int:
        """Return the series shard count, which is persisted on the first start because the state depends on it."""
        shard_count_file = Location(self.spark, f"{self.root}/checkpoint/shards")
        if not shard_count_file.exists():
            key = "spark.sql.shuffle.partitions"
            shard_count_file.replace_text(
                str(
                    _SHARDS_PER_PARTITION
                    * int(self._settings.get(key) or self.spark.conf.get(key))
                )
            )
        return int(shard_count_file.read_text())

    def _writer(self, input_dir: str, options: dict[str, str]) -> DataStreamWriter:
        df = (
            self.spark.readStream.schema(self._schema())
            .options(**options)
            .parquet(input_dir)
        )
        return (
            self._updates(df).writeStream.outputMode("update").foreachBatch(self._store)
        )


class ObservationStream(TableStream):
    """Upserts cleaned observations, handling revisions, replays and late-arriving files."""

    source, name, keys = "observations_raw", "observations", OBSERVATION_KEY

    def result(self) -> DataFrame:
        return silver.classify_periods(self.log.latest(), "released_at")

    def _updates(self, df: DataFrame) -> DataFrame:
        return track_observation_changes(df, self._shards())


class SeriesViewStream(TableStream):
    """Incrementally maintains a table that ``derive`` computes from each series' quarterly observations.

    Only series whose values changed are recomputed. The log stores ``before`` and ``after`` images of
    each changed row; ``before`` is null for inserts and ``after`` is null for deletes.
    """

    source = "observations_raw"

    @abstractmethod
    def derive(self, observations: DataFrame) -> DataFrame: ...

    def result(self) -> DataFrame:
        latest = keep_top_row_per_key(self.log.history(), self.keys, ["batch", "after"])
        return latest.filter("after IS NOT NULL").select(*self.keys, "after.*")

    def _updates(self, df: DataFrame) -> DataFrame:
        return track_series_changes(df, self._shards())

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        with temporary_folder(self.spark) as temp_dir:
            materialized = materialize(updates, under=temp_dir)
            # Repartition while each series is still one row to avoid shuffling the exploded quarters.
            changes = materialized.repartition(
                estimate_bucket_count(materialized), "series_id"
            )
            before = self._derived(changes, "old", "before")
            after = self._derived(changes, "new", "after")
            changed_rows = before.join(after, [*self.keys, "loaded_at"], "full").filter(
                "before IS DISTINCT FROM after"
            )
            self.log.append(
                changed_rows.select(*self.keys, "before", "after", "loaded_at"),
                batch_id,
            )

    def _derived(self, changes: DataFrame, prefix: str, struct_col: str) -> DataFrame:
        df = self.derive(explode_quarters(changes, prefix))
        row_images = df.select(
            *self.keys, struct(*df.drop(*self.keys).columns).alias(struct_col)
        )
        return row_images.join(
            changes.select("series_id", "loaded_at").hint("shuffle_hash"), "series_id"
        )


class ScoreStream(SeriesViewStream):
    """Maintains anomaly scores. Revising a quarter also rescores subsequent quarters."""

    name, keys = "anomaly_scores", OBSERVATION_KEY

    def derive(self, observations: DataFrame) -> DataFrame:
        return statistical.anomaly_scores(observations)

    def event_changes(self, since: date) -> DataFrame:
        """Return the net event changes (raised, withdrawn or regraded) from rows loaded on or after ``since``."""
        was_event = scoring.is_event("old_severity")
        is_event = scoring.is_event("new_severity")
        return (
            self.log.history()
            .filter(~is_before("loaded_at", since))
            .groupBy(*self.keys)
            .agg(
                expr("min_by(before.severity, batch) AS old_severity"),
                expr("max_by(after.severity, batch) AS new_severity"),
            )
            .filter(
                expr("old_severity IS DISTINCT FROM new_severity")
                & (was_event | is_event)
            )
            .withColumn(
                "change",
                when(~was_event, "RAISED")
                .when(~is_event, "WITHDRAWN")
                .otherwise("REGRADED"),
            )
        )


class AlertStream(SeriesViewStream):
    """Raises alerts for high and critical anomalies, and updates or withdraws them when the data changes."""

    name, keys = "alerts", OBSERVATION_KEY

    def derive(self, observations: DataFrame) -> DataFrame:
        events = scoring.extract_events_with_reasons(
            statistical.score_quarters(observations)
        )
        return events.filter(col("severity").isin(*scoring.ALERT_SEVERITIES)).select(
            *OBSERVATION_KEY, "value", "anomaly_score", "severity", "anomaly_reason"
        )


class BestYearStream(SeriesViewStream):
    """Maintains each series' best year. Revisions overwrite quarterly values, so a year can drop in rank."""

    name, keys = "best_years", ("series_id",)

    def derive(self, observations: DataFrame) -> DataFrame:
        return gold.select_best_years(observations).select(
            "series_id", "year", "annual_value", "quarter_count"
        )


class ListingStream(TableStream):
    """Records each distinct version of a listed file with its first-seen and last-seen timestamps."""

    source, name, keys = (
        "listing_pages",
        "file_versions",
        ("source_url", "source_modified_at"),
    )

    def result(self) -> DataFrame:
        versions = self.log.latest()
        aggregates = {"newest_at": (F.max, col("source_modified_at"))}
        return with_group_aggregates(
            versions, ["source_url"], ["source_modified_at"], aggregates
        ).selectExpr(*versions.columns, "source_modified_at = newest_at AS is_newest")

    def _updates(self, df: DataFrame) -> DataFrame:
        return (
            listed_files(df, keep=["fetched_at"])
            .filter("source_modified_at IS NOT NULL")
            .groupBy(*self.keys)
            .agg(
                F.min("fetched_at").alias("first_seen_at"),
                F.max("fetched_at").alias("last_seen_at"),
            )
        )


class IngestionHealthStream(TableStream):
    """Maintains hourly failure metrics from the deduplicated audit stream. A late row updates only its own hour."""

    source, name, keys = "ingestion_log", "hourly_health", ("hour_start",)

    def _updates(self, df: DataFrame) -> DataFrame:
        return compute_hourly_health(df.dropDuplicates())


class ReplacedFileStream(TableStream):
    """Maintains the rows of the latest file version per URL, handling late and duplicate arrivals.

    Files land under ``copies``, with a manifest record for each in ``inbox`` because Spark's file source
    skips empty files. Each micro-batch writes the rows of the latest versions before committing those
    versions and their load ID to the log, so rows from partial loads never appear in the result.
    """

    source, name, keys = "file_fetches", "current_copies", ("source_url",)
    _COPY = ("source_url", "fetch_id", "released_at")

    def land_copies(self, fetches: DataFrame) -> DataFrame:
        """Return manifest records for ``inbox``. Successful fetches are landed when the result is evaluated."""
        successful = fetches.filter(is_successful_response()).select(
            *self._COPY, "fetched_at", "body"
        )
        with_paths = successful.withColumn(
            "path", expr("fetch_id DIV 10000 || '/' || fetch_id")
        )
        size = coalesce("landed_bytes", raise_error("landing_error")).alias("bytes")
        return land(with_paths, f"{self.root}/copies", col("path")).select(
            *self._COPY, "fetched_at", "path", size
        )

    def result(self) -> DataFrame:
        observations = self.spark.read.parquet(f"{self.root}/lines")
        current = observations.join(
            self.log.latest(), ["fetch_id", "load_id"], "left_semi"
        )
        return current.select(*self._COPY, *OBSERVATION_CELLS)

    def _schema(self) -> str:
        return f"{get_schema_ddl(self.source, [*self._COPY, 'fetched_at'])}, path string, bytes bigint"

    def _updates(self, df: DataFrame) -> DataFrame:
        return keep_top_row_per_key(
            df, self.keys, ["fetched_at", "fetch_id", "released_at", "path", "bytes"]
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        with temporary_folder(self.spark) as temp_dir:
            manifest = materialize(
                updates.withColumn("load_id", lit(uuid.uuid4().hex)), under=temp_dir
            )
            splits = read_file_splits(manifest, f"{self.root}/copies")
            observations = select_cells(
                splits, OBSERVATION_CELLS, keep=[*self._COPY, "load_id"]
            )
            observations.write.parquet(f"{self.root}/lines", mode="append")
            self.log.append(manifest, batch_id)
