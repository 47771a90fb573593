"""Streaming cleaning: the batch rules, applied as rows arrive.

The six cleaning rules are row-local except the de-duplication, which must
remember across micro-batches which station-days already have a kept row.
That memory is Spark's checkpointed state store, keyed by station and
period of years: the first non-empty row of each ``(num_poste, date)`` is
emitted and its day marked; later copies, in the same batch or much later, are
dropped.  Rows arrive in id order, so the first row is the lowest id, the
row the batch rules keep.  Emptiness is judged before the state, so a row
dropped as empty never blocks a later non-empty copy.  Rows without a
station id or a date are never duplicates and bypass the state.

Output rows are appended once and never retracted; the other rules run as
projections after the state, inside the same code-generated stage.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from climark.config import DEFAULT_BOUNDS
from climark.operators.cleaning import (
    drop_empty_rows,
    flag_quality,
    nullify_incoherent,
    nullify_out_of_range,
    standardize_names,
)
from climark.schema import CLEAN_COLUMNS, TYPED, TYPED_COLUMNS

# Days that share one state, about eleven years; each is one bit of it.
PERIOD_DAYS = 4096
KEPT_STATE = "kept_days BINARY"
PERIOD = "_period"

# Days of one station and period travel together, up to PART_DAYS in one Arrow message.
PACKED = "rows"
PACK_ROWS = 1 << 17
PART_DAYS = 512
ROWS = to_arrow_schema(TYPED)
# Rows or messages handed to Python at once; a full message takes about 70 KB.
BATCH_CONF, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "2048"

# The functions below run in Python workers; ship them by value so executors
# need only pyarrow, pandas and pyspark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _days(rows: pa.Table) -> np.ndarray:
    return rows["date"].cast(pa.int32()).to_numpy().astype(np.int64)


def _first_per_day(rows: pa.Table) -> pa.Table:
    """The lowest-id row of each station and day, sorted by both."""
    codes = rows["num_poste"].combine_chunks().dictionary_encode().indices.to_numpy()
    days = _days(rows)
    order = np.lexsort((rows["id"].fill_null(np.iinfo(np.int64).max).to_numpy(), days, codes))
    codes, days = codes[order], days[order]
    first = np.ones(len(order), bool)
    first[1:] = (codes[1:] != codes[:-1]) | (days[1:] != days[:-1])
    return rows.take(pa.array(order[first]))


def _messages(rows: pa.RecordBatch) -> list[bytes]:
    return [rows.slice(i, PART_DAYS).serialize().to_pybytes() for i in range(0, len(rows), PART_DAYS)]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Messages of one station and period each, copies of a day among the rows at hand already dropped."""
    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = _first_per_day(pa.Table.from_batches(held).cast(ROWS)).combine_chunks()
        periods = _days(rows) // PERIOD_DAYS
        stations = rows["num_poste"]
        new = np.ones(len(periods), bool)
        new[1:] = (periods[1:] != periods[:-1]) | pc.not_equal(stations[1:], stations[:-1]).to_numpy()
        starts = np.flatnonzero(new)
        whole = rows.to_batches()[0]
        parts = [_messages(whole.slice(i, n)) for i, n in zip(starts.tolist(), np.diff(starts, append=len(periods)).tolist())]
        of = np.repeat(starts, [len(p) for p in parts])
        return pa.RecordBatch.from_arrays(
            [stations.take(pa.array(of)).combine_chunks(), pa.array(periods[of]), pa.array(chain.from_iterable(parts), pa.binary())],
            names=["num_poste", PERIOD, PACKED])

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= PACK_ROWS:
            yield packed(held)
            held, n = [], 0
    if n:
        yield packed(held)


def _unpacked(parts: Iterable[bytes]) -> pa.Table:
    return pa.Table.from_batches([pa.ipc.read_record_batch(pa.py_buffer(part), ROWS) for part in parts], ROWS)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _unpacked(batch.column(0).to_pylist()).combine_chunks().to_batches()


def _keep_first(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit, per day of one station and period, the lowest-id row if the day was not kept before.

    The group's rows arrive in batches; each is reduced to at most one
    row per day before it is merged, so memory stays within a period of days
    however often the station was re-sent.
    """
    kept = np.zeros(PERIOD_DAYS, bool)
    if state.exists:
        kept = np.unpackbits(np.frombuffer(state.get[0], np.uint8)).astype(bool)
    best = ROWS.empty_table()
    for pdf in batches:
        rows = _unpacked(pdf[PACKED])
        fresh = rows.filter(pa.array(~kept[_days(rows) % PERIOD_DAYS]))
        if len(fresh):
            best = _first_per_day(pa.concat_tables([best, fresh]))
    if len(best) == 0:
        return
    kept[_days(best) % PERIOD_DAYS] = True
    state.update((np.packbits(kept).tobytes(),))
    yield pd.DataFrame({PACKED: _messages(best.combine_chunks().to_batches()[0])})


def first_copies(rows: DataFrame) -> DataFrame:
    """Streaming step 2: the first arriving row of each non-NULL station-day.

    State is kept per station and period of ``PERIOD_DAYS`` days.  Rows are packed
    by station and period where they are read, without the copies among them, so
    the state functions handle whole periods rather than single rows; a station
    re-sent many times is reduced before it is shuffled.
    """
    typed = rows.select(*TYPED_COLUMNS)
    has_key = F.col("num_poste").isNotNull() & F.col("date").isNotNull()
    keyed = (
        typed.where(has_key)
        .mapInArrow(_pack, f"num_poste STRING, {PERIOD} BIGINT, {PACKED} BINARY")
        .groupBy("num_poste", PERIOD)
        .applyInPandasWithState(_keep_first, f"{PACKED} BINARY", KEPT_STATE, "append", GroupStateTimeout.NoTimeout)
        .mapInArrow(_unpack, TYPED)
    )
    return keyed.unionByName(typed.where(~has_key))


def clean_stream(
    rows: DataFrame, bounds: Mapping[str, tuple[float, float]] = DEFAULT_BOUNDS
) -> DataFrame:
    """The clean rows of a stream of typed rows, equal in the end to the batch rules."""
    return (
        rows.select(*TYPED_COLUMNS)
        .transform(drop_empty_rows)
        .transform(first_copies)
        .transform(lambda d: nullify_out_of_range(d, bounds))
        .transform(nullify_incoherent)
        .transform(standardize_names)
        .transform(flag_quality)
        .select(*CLEAN_COLUMNS)
    )
