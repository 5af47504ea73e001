"""Replay historical data through the streaming jobs in its original ingestion order.

Replays measure what a backfill can't: how many rows the watermark drops, and how long a message
takes to become queryable. Rows are bucketed by ingestion time into clock-aligned "deliveries", each
of which is released once the streams are idle.

Every micro-batch has a fixed overhead, and a day has 288 deliveries. A long history is therefore
split into independent ranges, or "lanes". Lanes run in parallel, each with its own streams, and
every delivery is still processed as a separate micro-batch.
"""

import math
import os
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import accumulate, batched, chain, takewhile

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.functions.measures import is_arrival_message, is_valid_prediction
from driftboard.functions.times import (
    ceil_to,
    floor_to,
    from_micros,
    to_micros,
    micros_between,
    utc_date,
)
from driftboard.operators import percentiles, warehouse
from driftboard.operators.calibration import receipt_skew
from driftboard.operators.joins import union_by_name
from driftboard.session import applied, filter_unset_settings
from driftboard.sources import parquet, schemas, storage
from driftboard.sources.message_log import FolderLog
from driftboard.sources.schemas import BIGINT, TIMESTAMP
from driftboard.sources.scratch import materialise
from driftboard.sources.staged import DAY_COLUMN
from driftboard.streaming.bronze import (
    LANDING_PACE,
    LOADING_PACE,
    BronzeLanding,
    RawLoad,
)
from driftboard.streaming.ordering import FED_ROW, send_tick
from driftboard.streaming.runner import EAGER_TRIGGER, RunningStream, stopping
from driftboard.streaming.settings import (
    SHUFFLE_PARTITIONS_KEY,
    estimate_state_partitions,
)
from driftboard.streaming.silver import ArrivalStream

_DROP_COUNTS_SCHEMA = schemas.build_struct(
    received_from=TIMESTAMP, watermark=TIMESTAMP, n_rows=BIGINT, n_dropped=BIGINT
)
_BATCH_DURATIONS_SCHEMA = schemas.build_struct(
    lane=BIGINT, load_batch=BIGINT, landing_micros=BIGINT, loading_micros=BIGINT
)

# With more than 32 directories in the inbox, Spark would launch a job for every file listing.
_DELIVERIES_PER_STRETCH = 32

_DELIVERIES_WORTH_A_LANE = 12

_CONCURRENT_STREAM_SETTINGS = {
    # Poll less often when idle to free up CPU for the busy streams.
    "spark.sql.streaming.pollingDelay": "40ms",
    # All lanes and chunks run the same plans, so let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Starting a stream temporarily changes the session config, so only one lane may do so at a time.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class _ReplayLane:
    """Consecutive deliveries, identified by bucket start time, and their working directory."""

    spark: SparkSession
    root: str
    number: int
    lots: Sequence[int]

    @property
    def folder(self) -> str:
        return f"{self.root}/lanes/{self.number}" if self.number else self.root

    @property
    def inbox(self) -> str:
        return f"{self.folder}/inbox"

    def stretches(self) -> Iterator[tuple[int, ...]]:
        """Yield the delivery IDs in order, in one or more chunks.

        The inbox is archived after each chunk so that file listing never scans the full history.
        Callers must stop their streams before advancing, because a running stream fails if a
        directory is removed while it is being listed.
        """
        spark, inbox = self.spark, self.inbox
        storage.make_dirs(spark, inbox)
        for chunk in list(batched(self.lots, _DELIVERIES_PER_STRETCH)) or [()]:
            yield chunk
            for name in storage.list_dir(spark, inbox):
                storage.move_into_place(
                    spark, f"{inbox}/{name}", f"{inbox}-done/{name}"
                )

    def deliver(self, delivery_id: int, *streams: RunningStream) -> None:
        source = f"{self.root}/outbox/lot={delivery_id}"
        target = f"{self.inbox}/delivery-{delivery_id}"
        storage.move_into_place(self.spark, source, target)
        for stream in streams:
            stream.catch_up()


def _write_deliveries(
    rows: DataFrame, received_at: Column, length: timedelta, root: str
) -> DataFrame:
    deliveries = rows.withColumn("lot", F.unix_micros(floor_to(received_at, length)))
    parquet.cluster_by(deliveries, ["lot"]).write.partitionBy("lot").parquet(
        f"{root}/outbox"
    )
    return deliveries


def _list_delivery_ids(spark: SparkSession, root: str) -> list[int]:
    return sorted(
        map(int, storage.list_partition_values(spark, f"{root}/outbox", "lot"))
    )


def _build_lanes(
    spark: SparkSession, root: str, groups: Iterable[Sequence[int]]
) -> list[_ReplayLane]:
    return [
        _ReplayLane(spark, root, index, delivery_ids)
        for index, delivery_ids in enumerate(list(groups) or [()])
    ]


def _lanes_at_once(spark: SparkSession) -> int:
    """Return the lane concurrency limit; each lane needs a driver core and an executor core."""
    return min(spark.sparkContext.defaultParallelism, os.cpu_count() or 1)


@contextmanager
def _stream_start_context(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[None]:
    with _STREAM_START_LOCK, applied(
        spark,
        {
            **filter_unset_settings(spark, _CONCURRENT_STREAM_SETTINGS),
            **(settings or {}),
        },
    ):
        yield


def _run_lanes(
    replay_lane: Callable[[_ReplayLane], Iterator[tuple]], lanes: list[_ReplayLane]
) -> list[tuple]:
    """Replay lanes concurrently and return results in lane order. A failure cancels the rest."""
    cancelled = threading.Event()

    def run_lane(lane: _ReplayLane) -> list[tuple]:
        try:
            with closing(replay_lane(lane)) as results:
                return list(takewhile(lambda _: not cancelled.is_set(), results))
        except BaseException:
            cancelled.set()
            raise

    with ThreadPoolExecutor(_lanes_at_once(lanes[0].spark)) as pool:
        try:
            return list(chain.from_iterable(pool.map(run_lane, lanes)))
        finally:
            cancelled.set()


def measure_late_row_drops(
    board_rows: DataFrame,
    root: str,
    delivery_interval: timedelta = LANDING_PACE.interval,
    delay: timedelta = rules.WATERMARK_DELAY,
) -> DataFrame:
    """Replay the arrivals stream in ingestion order and return its metrics for each delivery.

    A delivery holds the valid predictions ingested in one ``delivery_interval``, which defaults to
    the landing trigger interval. Rows without an ingestion time fall back to their event time. A
    longer interval needs fewer batches and drops fewer rows, because the watermark only advances
    between deliveries. ``watermark`` is the value in effect when the delivery was processed, and
    ``n_dropped`` counts duplicates of a prediction once. The arrivals are written to
    ``<root>/arrivals``.

    Lanes are split only where the whole feed is inactive for longer than the trip gap, so counts
    and arrivals match those of one continuous stream. A history with no such gap is a single lane.
    """
    spark = board_rows.sparkSession
    valid_df = board_rows.filter(is_valid_prediction()).select(*FED_ROW.names)
    deliveries = _write_deliveries(
        valid_df, F.coalesce("ingested_at", "event_ts"), delivery_interval, root
    )
    event_micros = F.unix_micros("event_ts")
    agg_exprs = (
        F.min(event_micros).alias("oldest"),
        F.max(event_micros).alias("newest"),
        F.count("*").alias("n_rows"),
    )
    delivery_stats = sorted(
        deliveries.groupBy("lot")
        .agg(*agg_exprs)
        .fillna(0, ["oldest", "newest"])
        .collect()
    )
    # Use several lanes per core to balance the load, since lanes vary in length.
    min_lane_size = max(
        _DELIVERIES_WORTH_A_LANE, len(delivery_stats) // (4 * _lanes_at_once(spark))
    )
    lanes = _build_lanes(
        spark, root, _split_at_session_gaps(delivery_stats, min_lane_size)
    )
    n_partitions = estimate_state_partitions(
        spark, max((stats.n_rows for stats in delivery_stats), default=0)
    )

    def build_arrival_stream(lane: _ReplayLane) -> ArrivalStream:
        paths = f"{lane.folder}/finalised", f"{lane.folder}/checkpoint"
        return ArrivalStream(spark, lane.inbox, *paths, delay)

    def replay_lane(lane: _ReplayLane) -> Iterator[tuple]:
        for chunk in lane.stretches():
            with _stream_start_context(
                spark, {SHUFFLE_PARTITIONS_KEY: str(n_partitions)}
            ):
                rows = parquet.read_stream(spark, lane.inbox, FED_ROW)
                stream = build_arrival_stream(lane).start(rows, EAGER_TRIGGER)
            with stopping(stream):
                for delivery_id in chunk:
                    previous_totals = stream.totals.copy()
                    lane.deliver(delivery_id, stream)
                    yield delivery_id, stream.totals - previous_totals, stream.last_batch.watermark
                if lane is not lanes[-1] and chunk[-1] == lane.lots[-1]:
                    # Advance the watermark as later lanes' events would, to flush pending arrivals.
                    max_event_ts = from_micros(
                        max(stats.newest for stats in delivery_stats)
                    )
                    send_tick(spark, max_event_ts, f"{lane.folder}/tick", lane.inbox)
                    stream.catch_up()

    report, watermark = [], None
    for delivery_id, counts, next_watermark in _run_lanes(replay_lane, lanes):
        report.append(
            (
                from_micros(delivery_id),
                watermark,
                counts["n_input"],
                counts["n_dropped"],
            )
        )
        watermark = next_watermark and datetime.fromisoformat(next_watermark)
    arrivals = union_by_name(*(build_arrival_stream(lane).read() for lane in lanes))
    dated_df = arrivals.withColumn(DAY_COLUMN, utc_date("last_event_seen"))
    parquet.append(
        parquet.cluster_by(dated_df, [DAY_COLUMN]), f"{root}/arrivals", [DAY_COLUMN]
    )
    return parquet.create_small_df(spark, report, _DROP_COUNTS_SCHEMA)


def _split_at_session_gaps(
    delivery_stats: Sequence[Row], min_lane_size: int
) -> list[list[int]]:
    """Group deliveries, splitting only at session gaps.

    At a split, all later events follow all earlier ones by more than ``rules.TRIP_GAP``. No trip
    spans it, and no row after it would be dropped by a watermark from before it.
    """
    suffix_minima = reversed(
        list(accumulate((stats.oldest for stats in reversed(delivery_stats)), min))
    )
    groups, max_seen_micros = [], -math.inf
    for stats, min_remaining_micros in zip(delivery_stats, suffix_minima):
        is_session_gap = min_remaining_micros > max_seen_micros + to_micros(
            rules.TRIP_GAP
        )
        if not groups or (is_session_gap and len(groups[-1]) >= min_lane_size):
            groups.append([])
        groups[-1].append(stats.lot)
        max_seen_micros = max(max_seen_micros, stats.newest)
    return groups


def measure_event_to_warehouse_latency(
    records: DataFrame,
    root: str,
    delivery_interval: timedelta = LANDING_PACE.interval,
    land_every: timedelta = LANDING_PACE.interval,
    load_every: timedelta = LOADING_PACE.interval,
) -> DataFrame:
    """Run the bronze landing and warehouse load concurrently and summarise end-to-end latency.

    Returns one row per latency component (``part``) and one for their ``total``. ``receipt_lag``
    comes from each message's timestamps. ``processing`` is the duration of the message's landing
    and loading batches, with one delivery per ``delivery_interval``. ``trigger_wait`` is computed
    rather than measured: triggers fire at whole multiples of their interval, so the ingestion time
    determines which ones pick up the message.

    Both streams are stateless, so a lane may end at any delivery. Lanes share the cluster, so
    ``processing`` reflects a cluster under load.
    """
    spark = records.sparkSession
    _write_deliveries(records, F.col("msg_ts"), delivery_interval, root)
    delivery_ids = _list_delivery_ids(spark, root)
    lane_size = max(
        _DELIVERIES_WORTH_A_LANE, math.ceil(len(delivery_ids) / _lanes_at_once(spark))
    )
    lanes = _build_lanes(spark, root, batched(delivery_ids, lane_size))
    batch_durations = _run_lanes(_measure_batch_durations, lanes)

    landed_at = _next_batch_end_time("ingested_at", land_every, "landing_micros")
    queryable_at = _next_batch_end_time(landed_at, load_every, "loading_micros")
    processing_micros = F.col("landing_micros") + F.col("loading_micros")
    components = {
        "receipt_lag": receipt_skew(),
        "trigger_wait": micros_between("ingested_at", queryable_at) - processing_micros,
        "processing": processing_micros,
        "total": micros_between("event_ts", queryable_at),
    }
    loaded_df = _with_batch_durations(
        union_by_name(*map(_read_loaded_rows, lanes)), batch_durations
    )
    latencies = loaded_df.filter(
        is_arrival_message() & F.isnotnull("ingested_at")
    ).withColumns(components)
    # Exact percentiles take several passes, so materialise to avoid rescanning every delivery file.
    materialised_df = materialise(latencies.select(*components), "latencies")
    durations = materialised_df.unpivot([], list(components), "part", "duration")
    quantiles = {"p50_s": 0.5, "p95_s": 0.95}
    summary = percentiles.describe(durations, ["part"], F.col("duration"), quantiles)
    return summary.select(
        "part", F.col("n").alias("n_rows"), "min_s", *quantiles, "max_s"
    )


def _build_ingestion_stages(lane: _ReplayLane) -> tuple[BronzeLanding, RawLoad]:
    spark, lane_dir = lane.spark, lane.folder
    bronze = BronzeLanding.under(
        lane_dir, spark, FolderLog(lane.inbox), schemas.ARRIVAL
    )
    return bronze, RawLoad(
        spark, bronze.table, f"{lane_dir}/raw", f"{lane_dir}/checkpoints/raw"
    )


def _measure_batch_durations(lane: _ReplayLane) -> Iterator[tuple]:
    bronze, raw_load = _build_ingestion_stages(lane)
    for chunk in lane.stretches():
        with ExitStack() as stack:
            with _stream_start_context(lane.spark):
                landing_stream, quarantine_stream = bronze.start(EAGER_TRIGGER)
                stack.enter_context(stopping(landing_stream, quarantine_stream))
                stack.enter_context(
                    stopping(load_stream := raw_load.start(EAGER_TRIGGER))
                )
            for delivery_id in chunk:
                lane.deliver(
                    delivery_id, landing_stream, quarantine_stream, load_stream
                )
                # Each delivery triggers one batch per stream, but no load batch if no rows landed.
                if landing_stream.last_batch.n_written:
                    durations = _get_last_batch_micros(
                        landing_stream
                    ), _get_last_batch_micros(load_stream)
                    yield lane.number, load_stream.last_batch.batch_id, *durations


def _read_loaded_rows(lane: _ReplayLane) -> DataFrame:
    _, raw_load = _build_ingestion_stages(lane)
    return warehouse.unpack_raw_rows(raw_load.read()).withColumn(
        "lane", F.lit(lane.number)
    )


def _get_last_batch_micros(stream: RunningStream) -> int:
    return to_micros(timedelta(seconds=stream.last_batch.batch_s))


def _next_batch_end_time(
    available_at: Column | str, every: timedelta, duration_column: str
) -> Column:
    return F.timestamp_micros(
        F.unix_micros(ceil_to(available_at, every)) + F.col(duration_column)
    )


def _with_batch_durations(
    loaded_df: DataFrame, batch_durations: list[tuple]
) -> DataFrame:
    """Join rows to their batch durations, identifying each load batch by its ``loaded_at``."""
    batch_id = F.row_number().over(Window.partitionBy("lane").orderBy("loaded_at")) - 1
    load_batches = (
        loaded_df.select("lane", "loaded_at")
        .distinct()
        .withColumn("load_batch", batch_id)
    )
    durations = parquet.create_small_df(
        loaded_df.sparkSession, batch_durations, _BATCH_DURATIONS_SCHEMA
    )
    duration_lookup = load_batches.join(durations, ["lane", "load_batch"])
    return loaded_df.join(F.broadcast(duration_lookup), ["lane", "loaded_at"])
