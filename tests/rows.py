"""Helpers for building small input tables and inspecting results."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quarterwatch.plans.silver import classify_periods
from quarterwatch.sources.raw_tables import COLUMNS

_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
SCHEMAS = {
    **{
        name: ", ".join(map(" ".join, columns.items()))
        for name, columns in COLUMNS.items()
    },
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}

BASE_URL = "https://stats.example/pub/"


def parse_utc(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL string such as ``a int, b string``."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema((name, _TYPES[data_type]) for name, data_type in columns)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema: str, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(
    output_dir: Path, rows_by_table: dict[str, list], base: Path | None = None
) -> str:
    """Write every input table as Parquet, prepending the same table's rows from ``base`` if given."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = make_arrow_table(name, rows_by_table.get(name, []))
        if base:
            base_table = pq.read_table(
                base / f"{name}.parquet", columns=table.column_names
            ).cast(table.schema)
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_raw_observation(
    series,
    year,
    period,
    value,
    footnotes=None,
    released="2024-02-01",
    loaded="2024-02-02",
    directory="a",
):
    """Build one observations_raw row."""
    fields = [
        None if field is None else str(field)
        for field in (series, year, period, value, footnotes)
    ]
    return (
        *fields,
        f"{BASE_URL}{directory}/pr.data.0.Current",
        parse_utc(released),
        parse_utc(loaded),
    )


def lines(series, values, first_year=2000, **kwargs):
    """Build raw rows for consecutive quarters, skipping quarters whose value is None."""
    return [
        make_raw_observation(series, *quarter, **kwargs)
        for quarter in _assign_quarters(values, first_year)
    ]


def create_clean_observations(
    spark, values_by_series: dict[str, list], first_year=2000
):
    """Build cleaned observations for consecutive quarters, skipping quarters whose value is None."""
    rows = [
        (series, year, period, float(value), None)
        for series, values in values_by_series.items()
        for year, period, value in _assign_quarters(values, first_year)
    ]
    schema = (
        "series_id string, year int, period string, value double, footnote_codes string"
    )
    return classify_periods(make_df(spark, schema, rows))


def build_listing_page(*entries: tuple[str, str]) -> str:
    """Build an HTML directory listing from (timestamp, name) entries."""
    return (
        "<pre>"
        + "".join(
            f' {timestamp}   12 <A HREF="/pub/{name}">{name}</A><br>'
            for timestamp, name in entries
        )
        + "</pre>"
    )


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, with timestamps in UTC."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = zip(*(column.to_pylist() for column in selected_df.toArrow().columns))
    return sorted(rows, key=lambda row: [(field is not None, field) for field in row])


def get_physical_plan(df) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _assign_quarters(values, first_year):
    quarters = [
        (first_year + i // 4, f"Q0{i % 4 + 1}", value) for i, value in enumerate(values)
    ]
    return [quarter for quarter in quarters if quarter[-1] is not None]
