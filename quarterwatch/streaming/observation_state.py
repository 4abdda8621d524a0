"""Track the latest observations in Spark's state store and emit each micro-batch's changes.

One state row per observation would require several state store lookups for every input row.
Instead, each state row holds a shard of series as one compressed Arrow batch.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarterwatch.plans import silver
from quarterwatch.plans.silver import OBSERVATION_KEY, OBSERVATION_RANKING
from quarterwatch.streaming.series_state import (
    BATCHES_PER_STEP,
    NULL_RELEASE_SENTINEL,
    series_shard_id,
)

# Strings are passed as binary, which sorts by code point and tolerates invalid UTF-8.
_ROW_SCHEMA = pa.schema(
    {
        "series_id": pa.binary(),
        "year": pa.int32(),
        "period": pa.binary(),
        "released_at": pa.int64(),
        "value": pa.float64(),
        "footnote_codes": pa.binary(),
    }
)
_TEXT_COLUMNS = [field.name for field in _ROW_SCHEMA if field.type == pa.binary()]


def track_observation_changes(raw_df: DataFrame, shards: int) -> DataFrame:
    """Deduplicate a raw stream as ``silver.deduplicate_observations`` does, emitting new and changed rows."""
    observations = (
        silver.parse_valid_observations(raw_df)
        .select(*_ROW_SCHEMA.names)
        .withColumns({name: col(name).cast("binary") for name in _TEXT_COLUMNS})
        .withColumn(
            "released_at",
            coalesce(unix_micros("released_at"), lit(NULL_RELEASE_SENTINEL)),
        )
    )
    output_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in observations.dtypes
    )
    return (
        observations.withColumn("shard", series_shard_id(shards))
        .mapInArrow(
            _deduplicate_batches,
            f"{observations.schema.toNullable().toDDL()}, shard long",
        )
        .groupBy("shard")
        .applyInPandasWithState(
            _update_state,
            output_schema,
            "rows binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(inline(arrays_zip(*_ROW_SCHEMA.names)))
        .withColumns({name: col(name).cast("string") for name in _TEXT_COLUMNS})
        .withColumn(
            "released_at",
            timestamp_micros(nullif("released_at", lit(NULL_RELEASE_SENTINEL))),
        )
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (_select_latest_rows(chunk) for chunk in batched(batches, BATCHES_PER_STEP))


def _update_state(
    shard: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    state_columns = (
        pa.ipc.open_stream(state.get[0]).read_next_batch().columns
        if state.exists
        else [[]] * len(_ROW_SCHEMA)
    )
    current = _with_is_new_flag(state_columns, is_new=False)
    for chunk in batched(batches, BATCHES_PER_STEP):
        incoming = (
            _with_is_new_flag(
                [pdf[name].to_numpy() for name in _ROW_SCHEMA.names], is_new=True
            )
            for pdf in chunk
        )
        current = _select_latest_rows([*incoming, current])
    changed = current.filter(current["is_new"])
    if changed.num_rows:
        state.update((_serialize_rows(current.select(_ROW_SCHEMA.names)),))
    column_arrays = [
        changed[name].to_numpy(zero_copy_only=False) for name in _ROW_SCHEMA.names
    ]
    yield pd.DataFrame([column_arrays], columns=_ROW_SCHEMA.names, dtype=object)


def _with_is_new_flag(columns: list, is_new: bool) -> pa.RecordBatch:
    batch = pa.record_batch(columns, schema=_ROW_SCHEMA)
    return batch.append_column("is_new", pa.repeat(is_new, batch.num_rows))


def _select_latest_rows(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Return the top-ranked row per key. Ties keep the last input row, so replays are not flagged as new."""
    sort_keys = [
        (name, "ascending") for name in (*OBSERVATION_KEY, *OBSERVATION_RANKING)
    ]
    batch = pa.concat_batches(batches).sort_by(sort_keys, null_placement="at_start")
    is_last = np.arange(batch.num_rows) == batch.num_rows - 1
    for name in OBSERVATION_KEY:
        is_last[:-1] |= pc.not_equal(batch[name][:-1], batch[name][1:]).to_numpy(
            zero_copy_only=False
        )
    return batch.filter(is_last)


def _serialize_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, _ROW_SCHEMA, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
