"""Track each series' latest quarterly values in Spark's state store and emit each micro-batch's changed series.

Passing a state group to Python costs milliseconds and several DataFrames' worth of memory regardless of its size,
so series are hashed into shards, with one state group per shard.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    inline,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarterwatch.functions import periods
from quarterwatch.plans import silver

# Deduplication keeps the latest release per quarter, breaking ties by the highest value.
_QUARTER_DTYPE = np.dtype([("index", "<i8"), ("released", "<i8"), ("value", "<f8")])
NULL_RELEASE_SENTINEL = -(2**63)
# Number of Arrow batches a task deduplicates together, to shrink frequently republished series before the shuffle.
BATCHES_PER_STEP = 20
_STATE_SCHEMA = "series_ids array<string>, quarters array<binary>"
_CHANGE_COLUMNS = {
    "series_id": "string",
    "loaded": "long",
    "old_indexes": "array<long>",
    "old_values": "array<double>",
    "new_indexes": "array<long>",
    "new_values": "array<double>",
}
_CHANGE_SCHEMA = ", ".join(map(" ".join, _CHANGE_COLUMNS.items()))


def series_shard_id(shards: int) -> Column:
    return pmod(xxhash64("series_id"), lit(shards))


def track_series_changes(raw_df: DataFrame, shards: int) -> DataFrame:
    """Emit one row with a series' old and new quarters whenever the raw stream changes its values.

    ``loaded_at`` is the latest load time among the series' rows in that micro-batch.
    """
    records = (
        silver.parse_valid_observations(raw_df)
        .where(periods.is_quarter())
        .select(
            "series_id",
            periods.quarter_index().alias("index"),
            coalesce(unix_micros("released_at"), lit(NULL_RELEASE_SENTINEL)).alias(
                "released"
            ),
            "value",
            unix_micros("loaded_at").alias("loaded"),
        )
    )
    return (
        records.mapInArrow(
            _serialize_latest_records, "series_id string, loaded long, quarters binary"
        )
        .withColumn("shard", series_shard_id(shards))
        .groupBy("shard")
        .applyInPandasWithState(
            _update_state,
            _CHANGE_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .where("size(new_values) > 0")
        .withColumn("loaded_at", timestamp_micros("loaded"))
    )


def explode_quarters(changes: DataFrame, prefix: str) -> DataFrame:
    """Explode the ``old`` or ``new`` quarters of changed series into cleaned observation rows."""
    exploded = changes.select(
        "series_id", inline(arrays_zip(f"{prefix}_indexes", f"{prefix}_values"))
    )
    return exploded.toDF("series_id", "index", "value").select(
        "series_id",
        periods.year_from_index("index").alias("year"),
        periods.period_from_index("index").alias("period"),
        "value",
    )


def _serialize_latest_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_STEP):
        batch = pa.concat_batches(chunk)
        encoded_ids = batch["series_id"].dictionary_encode()
        series_codes = encoded_ids.indices.to_numpy()
        records = np.rec.fromarrays(
            [batch[name].to_numpy() for name in _QUARTER_DTYPE.names], _QUARTER_DTYPE
        ).view(np.ndarray)
        latest_indices = _find_latest_indices(records, series_codes)
        series_groups = np.split(
            records[latest_indices],
            np.flatnonzero(np.diff(series_codes[latest_indices])) + 1,
        )
        load_times = np.zeros(len(series_groups), np.int64)
        np.maximum.at(load_times, series_codes, batch["loaded"].fill_null(0).to_numpy())
        serialized = [group.tobytes() for group in series_groups]
        yield pa.record_batch(
            {
                "series_id": encoded_ids.dictionary,
                "loaded": load_times,
                "quarters": serialized,
            }
        )


def _update_state(
    shard: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    old_state = dict(zip(*state.get)) if state.exists else {}
    merged, load_times = {}, {}
    for pdf in batches:
        for series_id, loaded_at, quarters in zip(
            pdf["series_id"], pdf["loaded"], pdf["quarters"]
        ):
            records = np.frombuffer(
                merged.get(series_id, old_state.get(series_id, b"")) + quarters,
                _QUARTER_DTYPE,
            )
            merged[series_id] = records[
                _find_latest_indices(records, np.zeros(len(records), np.int8))
            ].tobytes()
            load_times[series_id] = max(load_times.get(series_id, 0), loaded_at)
    if (new_state := old_state | merged) != old_state:
        state.update((list(new_state), list(new_state.values())))
    # Emit a row even for unchanged series: PySpark pads missing rows with NaN, which it cannot convert to arrays.
    changes = [
        (
            series_id,
            load_times[series_id],
            *_compute_old_and_new_quarters(
                old_state.get(series_id, b""), merged[series_id]
            ),
        )
        for series_id in merged
    ]
    yield pd.DataFrame(changes, columns=list(_CHANGE_COLUMNS), dtype=object)


def _compute_old_and_new_quarters(*serialized: bytes) -> list[np.ndarray]:
    """Return the old indices, old values, new indices and new values; all are empty if no value changed."""
    old, new = (np.frombuffer(quarters, _QUARTER_DTYPE) for quarters in serialized)
    slice_end = 0 if np.array_equal(new["value"], old["value"]) else None
    return [
        records[field][:slice_end].copy()
        for records in (old, new)
        for field in ("index", "value")
    ]


def _find_latest_indices(records: np.ndarray, series_codes: np.ndarray) -> np.ndarray:
    """Return the index of the latest record for each (series, quarter), sorted by that key."""
    order = np.lexsort(
        (records["value"], records["released"], records["index"], series_codes)
    )
    is_last = (np.diff(records["index"][order]) != 0) | (
        np.diff(series_codes[order]) != 0
    )
    return order[np.append(is_last, True)]
