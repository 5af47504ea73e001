"""Business rules shared by all jobs.

The feed has three grains, which must never be mixed:

* a **row** is one board entry from one poll;
* a **prediction** is one forecast for one train at one station, deduplicated across polls;
* an **arrival** is the continuous series of predictions made while a train approaches a station.
"""

from datetime import timedelta

STOP_KEY = ("line_id", "vehicle_id", "naptan_id")
PREDICTION_KEY = (*STOP_KEY, "event_ts")
ARRIVAL_KEY = (*STOP_KEY, "first_event_seen")

# Placeholder vehicle id that the operator assigns to every unidentified train.
UNIDENTIFIED_VEHICLE_ID = "000"

# Session gap: a longer interval between predictions means the vehicle is on a new trip.
TRIP_GAP = timedelta(minutes=10)

# How long streams wait for late-arriving data.
WATERMARK_DELAY = timedelta(minutes=2)

# Length of the tumbling windows used for reliability metrics.
WINDOW_LENGTH = timedelta(minutes=5)

# Polling misses the last seconds of a countdown, so reaching this threshold counts as arrived.
COMPLETION_THRESHOLD_S = 60

# Forecast drift thresholds for on-time arrivals, degraded windows and long-delay alerts.
ON_TIME_THRESHOLD_S = 60
DEGRADED_THRESHOLD_S = 120
LONG_DELAY_THRESHOLD_S = 300

# Declared severities below this are disruptions; lower values are more severe.
NORMAL_SEVERITY = 10

# Maximum time difference for matching a declared disruption to degradation in the feed.
DECLARATION_HORIZON = timedelta(minutes=30)
