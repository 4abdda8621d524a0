"""Warehouse table definitions, dependencies and storage locations."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from quarterwatch.operators import scoring
from quarterwatch.plans import bronze, gold, serving, silver, statistical
from quarterwatch.session import estimate_bucket_count, materialize, new_run_id
from quarterwatch.sources.filesystem import Location
from quarterwatch.sources.raw_tables import CODE_LISTS, COLUMNS, conform_to_schema
from quarterwatch.sources.tables import SnapshotTable

LAYERS = ("bronze", "silver", "gold", "statistical", "serving")


class TableProvider(Protocol):
    """Any object that maps table names to DataFrames, such as a dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class TableDefinition:
    """Definition of a derived table. The ``inputs`` are passed to ``build`` in order."""

    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    comment: str


_SERIES_SOURCES = ("series_raw", "sector_raw", "class_raw", "measure_raw")
_CONTEXT = ("silver_series", "silver_population")

# Topologically ordered: each table must be listed after its dependencies.
DEFINITIONS = {
    "silver_observations": TableDefinition(
        "silver",
        silver.clean_observations_bucketed,
        ("observations_raw",),
        "The current value of each series and period",
    ),
    "silver_series": TableDefinition(
        "silver", silver.enrich_series, _SERIES_SOURCES, "Clean metadata of each series"
    ),
    "silver_population": TableDefinition(
        "silver",
        silver.clean_population,
        ("population_raw",),
        "Population by nation and year",
    ),
    "silver_enriched": TableDefinition(
        "silver",
        silver.enrich_observations,
        ("silver_observations", *_CONTEXT),
        "Observations with their context",
    ),
    "dim_series": TableDefinition(
        "gold",
        gold.build_series_dimension,
        ("silver_series",),
        "Series with labels and flags",
    ),
    "fact_observations": TableDefinition(
        "gold",
        gold.build_observation_facts,
        ("silver_observations", *_CONTEXT),
        "Dated and labelled observations",
    ),
    "annual_metrics": TableDefinition(
        "gold",
        gold.annual_metrics,
        ("fact_observations", *_CONTEXT),
        "Yearly totals, changes and ranks",
    ),
    "quarterly_metrics": TableDefinition(
        "gold",
        gold.quarterly_metrics,
        ("fact_observations",),
        "Quarterly changes and trailing statistics",
    ),
    "series_statistics": TableDefinition(
        "gold",
        gold.build_series_statistics,
        ("fact_observations", "silver_series"),
        "A profile of each series",
    ),
    "population_context": TableDefinition(
        "gold",
        gold.build_population_context,
        ("silver_population",),
        "Population changes and trailing means",
    ),
    "series_movement": TableDefinition(
        "gold",
        gold.with_movement,
        ("quarterly_metrics",),
        "Direction and size of moves",
    ),
    "series_baselines": TableDefinition(
        "statistical",
        statistical.build_series_baselines,
        ("quarterly_metrics",),
        "What was normal before each quarter",
    ),
    "anomaly_scores": TableDefinition(
        "statistical",
        scoring.with_scores,
        ("series_baselines",),
        "Score and severity of each quarter",
    ),
    "anomaly_events": TableDefinition(
        "statistical",
        statistical.anomaly_events,
        ("anomaly_scores",),
        "Anomalies with their reasons",
    ),
    "dashboard_overview": TableDefinition(
        "serving",
        serving.build_overview,
        ("fact_observations", "dim_series", "anomaly_events"),
        "Headline figures",
    ),
    "dashboard_series_trend": TableDefinition(
        "serving", serving.build_series_trend, ("quarterly_metrics",), "Trend charts"
    ),
    "dashboard_anomalies": TableDefinition(
        "serving", serving.build_anomalies, ("anomaly_scores",), "The anomaly view"
    ),
    "dashboard_best_years": TableDefinition(
        "serving",
        serving.select_best_years,
        ("annual_metrics",),
        "Best year per series",
    ),
}

# Maps each raw table to the bronze table that backs it when refreshing from landed files.
BRONZE_SOURCES = {
    "observations_raw": "pr_data_current",
    "series_raw": "pr_series",
    "sector_raw": "pr_sector",
    "class_raw": "pr_class",
    "measure_raw": "pr_measure",
    "population_raw": bronze.POPULATION_TABLE,
    **{name: f"pr_{name}" for name in CODE_LISTS},
}


def list_layer_tables(*layers: str) -> list[str]:
    """Return the names of the derived tables in the given layers, in build order."""
    return [
        name for name, definition in DEFINITIONS.items() if definition.layer in layers
    ]


def resolve_upstream_tables(names: Iterable[str]) -> list[str]:
    """Return the given derived tables and all derived tables upstream of them, in build order."""
    required = set(names)
    for name in reversed(DEFINITIONS):
        if name in required:
            required.update(DEFINITIONS[name].inputs)
    return [name for name in DEFINITIONS if name in required]


class Warehouse:
    """Tables persisted at ``<root>/<layer>/<name>``.

    Raw tables are read from ``raw`` if provided, otherwise from the warehouse's bronze layer.
    If ``database`` is set, each written table is registered in the catalog as
    ``<database>_<layer>.<name>``. That name then tracks every refresh, regardless of who runs it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw: TableProvider | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self._raw = raw
        self._database = database

    def table(self, name: str) -> SnapshotTable:
        if name in bronze.TABLES:
            layer = "bronze"
            comment = "Landed rows, as published"
        else:
            layer = DEFINITIONS[name].layer
            comment = DEFINITIONS[name].comment
        sql_name = self._database and f"{self._database}_{layer}.{name}"
        return SnapshotTable(
            self.spark, f"{self.root}/{layer}/{name}", sql_name, comment
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in BRONZE_SOURCES:
            return self.table(name).read()
        if self._raw is not None:
            return self._raw[name]
        bronze_df = self[BRONZE_SOURCES[name]]
        if name not in COLUMNS:
            return bronze_df
        # Release and load timestamps must not come from the file, even if its header has these columns.
        return conform_to_schema(bronze_df.drop("released_at", "loaded_at"), name)

    def begin_run(self, run_id: str | None = None) -> str:
        """Record the start of a new or resumed run, so that it can be found even if it publishes nothing."""
        run_id = run_id or new_run_id()
        Location(self.spark, f"{self.root}/_runs/{run_id}").make_folder()
        return run_id

    def latest_run_id(self) -> str | None:
        """Return the ID of the most recently started run, used to resume after an interruption."""
        return Location(self.spark, f"{self.root}/_runs/*").last_match()

    def written_tables(self) -> list[str]:
        return [
            name for name in (*bronze.TABLES, *DEFINITIONS) if self.table(name).exists()
        ]


class DerivedTables:
    """Provides all tables as lazy plans over the raw tables, for use without a persisted warehouse.

    The ``shared`` tables are materialized once and bucketed by series, because they feed several downstream tables.
    """

    def __init__(self, raw: TableProvider, shared: Iterable[str] = ()):
        self._raw = raw
        self._shared = set(shared)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in DEFINITIONS:
            return self._raw[name]
        if name not in self._built:
            definition = DEFINITIONS[name]
            inputs = [self[source] for source in definition.inputs]
            df = definition.build(*inputs)
            if name in self._shared:
                # Match the bucket count of the cleaning step to avoid another full shuffle.
                df = materialize(
                    df, bucket_by="series_id", buckets=estimate_bucket_count(inputs[0])
                )
            self._built[name] = df
        return self._built[name]
