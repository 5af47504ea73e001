"""Network models derived from the feed: stations, headways, run times and degradation clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.functions.measures import all_incomplete, build_aggregates
from driftboard.functions.times import (
    SECOND,
    floor_to,
    seconds_between,
    shift_timestamp,
)
from driftboard.operators import graph
from driftboard.operators.joins import join_lookup
from driftboard.operators.sessions import Span, sessionise
from driftboard.operators.timeline import with_lag
from driftboard.sources.scratch import materialise

# Headways up to the threshold count as bunching; gaps above COLLECTION_GAP_S are collection pauses.
BUNCHING_THRESHOLD_S = 60
COLLECTION_GAP_S = 1800

# A vehicle that takes longer than this between two stations has started another trip.
MAX_LEG_DURATION_S = 900

# Minimum number of observed legs for a segment to be used in routing.
MIN_LEGS = 2

_JOURNEY_SPAN = Span(
    start="started_at",
    end="ended_at",
    first=("first_naptan_id",),
    last=("last_naptan_id",),
    greatest=("worst_delay_s",),
    summed=("n_calls",),
)


def build_station_directory(board_rows: DataFrame) -> DataFrame:
    """Return one row per station, using the most frequent spelling of its name."""
    facets = {
        "station_name": "n_spellings",
        "line_id": "n_lines",
        "platform_name": "n_platforms",
    }
    time_range_aggs = [
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
    ]
    combinations = (
        board_rows.filter(F.isnotnull("naptan_id"))
        .groupBy("naptan_id", *facets)
        .agg(
            F.count("*").alias("n"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    facet_values = (
        combinations.unpivot(
            ["naptan_id", "n", "first_event_ts", "last_event_ts"],
            list(facets),
            "facet",
            "value",
        )
        .groupBy("naptan_id", "facet", "value")
        .agg(F.sum("n").alias("n"), *time_range_aggs)
    )

    def has_facet_value(facet: str) -> Column:
        return (F.col("facet") == facet) & F.isnotnull("value")

    name_sort_key = F.struct((-F.col("n")).alias("rarity"), "value", "n")
    most_frequent_name = F.min(F.when(has_facet_value("station_name"), name_sort_key))
    return facet_values.groupBy("naptan_id").agg(
        most_frequent_name["value"].alias("station_name"),
        F.coalesce(most_frequent_name["n"], F.lit(0)).alias("n_name_rows"),
        F.sum(F.when(F.col("facet") == "station_name", F.col("n"))).alias("n_rows"),
        *(
            F.count_if(has_facet_value(facet)).alias(name)
            for facet, name in facets.items()
        ),
        *time_range_aggs,
    )


def _get_station_calls(arrivals: DataFrame) -> DataFrame:
    """Return completed arrivals at a known line and station, timed by their last prediction."""
    has_required_fields = (
        F.isnotnull("line_id") & F.isnotnull("naptan_id") & F.isnotnull("last_expected")
    )
    completed_df = arrivals.filter(F.col("completed") & has_required_fields)
    return completed_df.withColumn("called_at", floor_to("last_expected", SECOND))


def compute_headways(arrivals: DataFrame) -> DataFrame:
    """Compute headway statistics per station, from arrivals that include their last ``direction``.

    ``expected_wait_s`` is the mean wait for a passenger who arrives at a random time.
    """
    platform_key = ("line_id", "naptan_id", "direction")
    calls_by_time = (
        _get_station_calls(arrivals)
        .filter(F.isnotnull("direction"))
        .groupBy(*platform_key, "called_at")
        .agg((F.count("*") - 1).alias("n_simultaneous"))
    )
    gap = seconds_between("previous_called_at", "called_at")
    headway = F.when(gap <= COLLECTION_GAP_S, gap)
    headway_or_zero = F.coalesce(headway, F.lit(0))
    n_headways = F.count(headway) + F.sum("n_simultaneous")
    return (
        with_lag(calls_by_time, platform_key, ["called_at"], ["called_at"])
        .groupBy(*platform_key)
        .agg(
            n_headways.alias("n_headways"),
            F.try_divide(F.sum(headway_or_zero), n_headways).alias("avg_headway_s"),
            F.max(headway_or_zero).alias("max_headway_s"),
            (F.count_if(gap <= BUNCHING_THRESHOLD_S) + F.sum("n_simultaneous")).alias(
                "n_bunched"
            ),
            F.try_divide(
                F.sum(headway_or_zero * headway_or_zero), F.sum(headway_or_zero) * 2
            ).alias("expected_wait_s"),
        )
        .filter(F.col("n_headways") > 0)
    )


def build_segments(arrivals: DataFrame) -> DataFrame:
    """Aggregate the run times between each vehicle's consecutive station calls by segment."""
    vehicle_key = ("line_id", "vehicle_id")
    order_cols = ("called_at", "naptan_id")
    calls = _get_station_calls(arrivals).select(*vehicle_key, *order_cols).distinct()
    duration_s = seconds_between("previous_called_at", "called_at")
    station_changed = F.col("naptan_id") != F.col("previous_naptan_id")
    return (
        with_lag(calls, vehicle_key, order_cols, order_cols)
        .filter(station_changed & duration_s.between(1, MAX_LEG_DURATION_S))
        .groupBy(
            "line_id",
            F.col("previous_naptan_id").alias("from_naptan_id"),
            F.col("naptan_id").alias("to_naptan_id"),
        )
        .agg(
            F.count("*").alias("n_legs"),
            *build_aggregates(duration_s, "s", "min", "p50", "p90"),
        )
    )


def build_journeys(arrivals: DataFrame) -> DataFrame:
    """Sessionise arrivals into vehicle journeys. Arrivals must include their last ``direction``.

    A journey is a vehicle's calls in one direction, ending at a gap above ``MAX_LEG_DURATION_S``.
    """
    vehicle_key = ("line_id", "vehicle_id", "direction")
    calls_by_time = (
        _get_station_calls(arrivals)
        .filter(F.isnotnull("direction"))
        .groupBy(*vehicle_key, F.col("called_at").alias("started_at"))
        .agg(
            F.max("called_at").alias("ended_at"),
            F.min("naptan_id").alias("first_naptan_id"),
            F.max("naptan_id").alias("last_naptan_id"),
            F.count("*").alias("n_calls"),
            F.max("delay_s").alias("worst_delay_s"),
        )
    )
    return sessionise(
        calls_by_time, vehicle_key, _JOURNEY_SPAN, MAX_LEG_DURATION_S * SECOND
    ).select(
        *calls_by_time.columns,
        seconds_between("started_at", "ended_at").alias("duration_s"),
    )


def compute_travel_times(line_segments: DataFrame) -> DataFrame:
    """Compute all-pairs shortest travel times from median run times, with no transfer penalty."""
    column_mapping = {
        "origin": "from_naptan_id",
        "target": "to_naptan_id",
        "cost": "travel_s",
    }
    edges = (
        line_segments.filter(F.col("n_legs") >= MIN_LEGS)
        .groupBy("from_naptan_id", "to_naptan_id")
        .agg(F.min("p50_s"))
        .toDF(*column_mapping)
    )
    return graph.shortest_paths(edges).withColumnsRenamed(column_mapping)


def find_degradation_clusters(
    windows: DataFrame, line_segments: DataFrame
) -> DataFrame:
    """Cluster degraded station windows adjacent in time, along a line or via a shared station.

    All lines at one station in one window belong to the same cluster, so they share a single
    vertex. This avoids an edge for each pair of lines.
    """
    is_degraded = (
        F.col("avg_delay_s") >= rules.DEGRADED_THRESHOLD_S
    ) | all_incomplete()
    node_key = ("window_start", "line_id", "naptan_id")
    valid_windows = windows.filter(F.isnotnull("line_id") & F.isnotnull("naptan_id"))
    nodes = materialise(
        valid_windows.filter(is_degraded).select(*node_key), "bad-windows"
    )
    nodes = nodes.withColumn("vertex", F.struct("window_start", "naptan_id"))

    components = graph.connected_components(
        _find_adjacent_pairs(nodes, line_segments), "vertex", "other"
    )
    members = nodes.join(components, "vertex", "left").withColumn(
        "component", F.coalesce("component", "vertex")
    )
    clusters = members.groupBy("component").agg(
        F.min(
            F.struct(*(F.col(name).alias(f"origin_{name}") for name in node_key))
        ).alias("origin"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("naptan_id").alias("cluster_stations"),
        F.count_distinct("line_id").alias("cluster_lines"),
    )
    return join_lookup(members, clusters, ["component"]).select(
        *node_key, "origin.*", "cluster_size", "cluster_stations", "cluster_lines"
    )


def _find_adjacent_pairs(nodes: DataFrame, line_segments: DataFrame) -> DataFrame:
    """Return the (``vertex``, ``other``) pairs at most one window and one segment apart."""
    step = rules.WINDOW_LENGTH
    other_nodes = nodes.withColumnRenamed("vertex", "other")
    temporal_edges = (
        nodes.withColumn("window_start", shift_timestamp("window_start", step))
        .join(other_nodes, ["window_start", "naptan_id"], "left_semi")
        .select("vertex", F.struct("window_start", "naptan_id").alias("other"))
    )
    adjacent_windows = F.array(
        *(shift_timestamp("window_start", offset * step) for offset in (-1, 0, 1))
    )
    segments = line_segments.select(
        "line_id", F.col("from_naptan_id").alias("naptan_id"), "to_naptan_id"
    )
    spatial_edges = (
        nodes.join(segments, ["line_id", "naptan_id"])
        .select(
            "vertex",
            "line_id",
            F.col("to_naptan_id").alias("naptan_id"),
            F.explode(adjacent_windows).alias("window_start"),
        )
        .join(other_nodes, ["window_start", "line_id", "naptan_id"])
        .select("vertex", "other")
    )
    return temporal_edges.unionByName(spatial_edges)
