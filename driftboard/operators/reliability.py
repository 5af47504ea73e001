"""Reliability metrics for arrivals.

Every table is computed directly from the arrivals, because percentiles can't be re-aggregated.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.functions.measures import (
    all_incomplete,
    arrival_counts,
    delay_statistics,
    is_long_delay,
    has_measured_delay,
    reliability_metrics,
)
from driftboard.functions.times import (
    HOUR,
    floor_to,
    is_weekend,
    shift_timestamp,
    utc_date,
    utc_hour,
)
from driftboard.operators.joins import join_lookup
from driftboard.operators.ranking import with_global_rank

LINE_STATION_KEY = ("line_id", "naptan_id")

# Minimum number of measured arrivals for a station's statistics to be meaningful.
MIN_SAMPLE_SIZE = 5

# The factor that scales a median absolute deviation (MAD) to a normal standard deviation, and the
# conventional outlier threshold for the resulting modified z-scores.
MAD_TO_SIGMA = 1.4826
ANOMALY_THRESHOLD = 3.5


def with_window(
    arrivals: DataFrame, length: timedelta = rules.WINDOW_LENGTH
) -> DataFrame:
    """Assign each arrival to the tumbling window that contains its ``last_event_seen``."""
    start = floor_to("last_event_seen", length)
    return arrivals.withColumns(
        {"window_start": start, "window_end": shift_timestamp(start, length)}
    )


def filter_measured_at_stations(arrivals: DataFrame) -> DataFrame:
    """Return arrivals with a measured delay and a non-null line and station."""
    return arrivals.filter(
        has_measured_delay() & F.isnotnull("line_id") & F.isnotnull("naptan_id")
    )


def by_window(
    arrivals: DataFrame, length: timedelta = rules.WINDOW_LENGTH
) -> DataFrame:
    """Aggregate reliability metrics by tumbling window, line and station."""
    windowed = with_window(arrivals, length)
    return windowed.groupBy("window_start", "window_end", *LINE_STATION_KEY).agg(
        *reliability_metrics()
    )


def aggregate_by_hour(arrivals: DataFrame) -> DataFrame:
    """Aggregate reliability metrics by UTC hour, line and station."""
    hour = floor_to("last_event_seen", HOUR).alias("hour_start")
    return arrivals.groupBy(hour, *LINE_STATION_KEY).agg(*reliability_metrics())


def aggregate_by_day(arrivals: DataFrame) -> DataFrame:
    """Aggregate reliability metrics by UTC day and line."""
    day = utc_date("last_event_seen").alias("day")
    return arrivals.groupBy(day, "line_id").agg(*reliability_metrics())


def aggregate_by_day_with_names(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate daily reliability metrics with each line's name, station count and completion rate."""
    daily = arrivals.groupBy(utc_date("last_event_seen").alias("day"), "line_id").agg(
        F.count_distinct("naptan_id").alias("n_stations"),
        *arrival_counts("completed_share"),
        *reliability_metrics(),
    )
    enriched = daily.join(lines, "line_id", "left")
    return enriched.select("day", "line_id", "line_name", *daily.columns[2:])


def aggregate_by_time_of_day(arrivals: DataFrame) -> DataFrame:
    """Aggregate reliability metrics by line, day type (weekday or weekend) and UTC hour of day."""
    day_type = F.when(is_weekend("last_event_seen"), "weekend").otherwise("weekday")
    return arrivals.groupBy(
        "line_id",
        day_type.alias("day_type"),
        utc_hour("last_event_seen").alias("hour_of_day"),
    ).agg(
        F.count_distinct(utc_date("last_event_seen")).alias("n_days"),
        *arrival_counts("n_total", "n_completed", "completed_share"),
        *delay_statistics("avg", "p50", "p99"),
    )


def aggregate_by_status(arrivals_with_status: DataFrame) -> DataFrame:
    """Aggregate reliability metrics by line and declared status severity."""
    return arrivals_with_status.groupBy("line_id", "status_severity").agg(
        *arrival_counts("n_total", "n_completed", "completed_share"),
        *delay_statistics("avg", "p50", "p99"),
    )


def find_zero_completion_windows(windows: DataFrame) -> DataFrame:
    """Return the station windows in which every arrival is incomplete."""
    return windows.filter(all_incomplete()).select(
        "window_start", "window_end", *LINE_STATION_KEY, "n_total", "n_incomplete"
    )


def rank_lines(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank every line in ``lines`` by its share of arrivals that completed on time.

    A line without arrivals gets a null score and rank, since missing data doesn't imply good
    service. The global sort covers only the static lines table, which doesn't grow with the feed.
    """
    count_cols = ("n_total", "n_completed", "n_on_time")
    metrics = arrivals.groupBy("line_id").agg(
        *arrival_counts(*count_cols), *delay_statistics("p50")
    )
    scored = lines.join(metrics, "line_id", "left").select(
        "line_id",
        "line_name",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_cols),
        (F.col("n_on_time") / F.col("n_total")).alias("score"),
        "p50_delay_s",
    )
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("score")))
    return scored.withColumn("line_rank", F.when(F.isnotnull("score"), rank))


def find_worst_stations(
    arrivals: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each line's ``top_n`` stations by mean delay, along with the line's overall mean."""
    line_window = Window.partitionBy("line_id")
    rank_window = line_window.orderBy(F.desc("avg_delay_s"), "naptan_id")
    line_mean = F.sum("summed_s").over(line_window) / F.sum("n_measured").over(
        line_window
    )
    return (
        filter_measured_at_stations(arrivals)
        .groupBy(*LINE_STATION_KEY)
        .agg(F.count("*").alias("n_measured"), F.sum("delay_s").alias("summed_s"))
        .withColumns(
            {
                "avg_delay_s": F.col("summed_s") / F.col("n_measured"),
                "line_avg_delay_s": line_mean,
            }
        )
        .filter(F.col("n_measured") >= MIN_SAMPLE_SIZE)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(stations.select("naptan_id", "station_name"), "naptan_id", "left")
        .select(
            "line_id",
            "place",
            "naptan_id",
            "station_name",
            "n_measured",
            "avg_delay_s",
            "line_avg_delay_s",
        )
    )


def rank_long_delays(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank all long delays across the network, longest first, and add line details."""
    columns = (*rules.ARRIVAL_KEY, "delay_s")
    order_by = [
        F.desc("delay_s"),
        *map(F.asc_nulls_last, ("first_event_seen", *rules.STOP_KEY)),
    ]
    long_delays = arrivals.filter(is_long_delay()).select(*columns)
    enriched = with_global_rank(long_delays, order_by, "delay_rank").join(
        lines, "line_id", "left"
    )
    return enriched.select("delay_rank", *columns, "line_name", "mode_name")


def score_anomalies(arrivals: DataFrame) -> DataFrame:
    """Compute each measured delay's modified z-score from its line and station's median and MAD.

    ``arrivals`` is read more than once, so it should be materialised.
    """
    measured = filter_measured_at_stations(arrivals).select(
        *rules.ARRIVAL_KEY, "delay_s"
    )
    delay_counts = measured.groupBy(*LINE_STATION_KEY, "delay_s").agg(
        F.count("*").alias("n")
    )
    baselines = delay_counts.groupBy(*LINE_STATION_KEY).agg(
        F.percentile("delay_s", 0.5, F.col("n")).alias("baseline_s")
    )
    deviation = F.col("delay_s") - F.col("baseline_s")
    station_stats = (
        join_lookup(delay_counts, baselines, LINE_STATION_KEY)
        .groupBy(*LINE_STATION_KEY)
        .agg(
            F.sum("n").alias("n_peers"),
            F.max("baseline_s").alias("baseline_s"),
            F.percentile(F.abs(deviation), 0.5, F.col("n")).alias("mad_s"),
        )
    )
    score = F.when(
        F.col("n_peers") >= MIN_SAMPLE_SIZE,
        F.try_divide(deviation, F.col("mad_s") * MAD_TO_SIGMA),
    )
    return join_lookup(measured, station_stats, LINE_STATION_KEY).withColumns(
        {
            "score": score,
            "is_anomaly": F.coalesce(score > ANOMALY_THRESHOLD, F.lit(False)),
        }
    )
