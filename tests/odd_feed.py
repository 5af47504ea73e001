"""Generate a small edge-case dataset with many nulls, ties, duplicates and boundary values.

All data is synthetic, including the deliberately malformed payloads. Timestamps are generated at
coarse intervals around midnight, so many fall exactly on a window boundary or are exactly one
session gap apart.
"""

from pathlib import Path
from random import Random

from tests import feed
from tests.feed import DAY_S, HOUR_S, at, iso_timestamp

LINES = ["amber", "amber", "amber", "teal", "teal", "Teal ", None]
STATIONS = ["S1", "S1", "S2", "S3", "Ś4", None]
MALFORMED_PAYLOADS = [
    None,
    "",
    "plain text",
    '{"event_type": "arr',
    "[1, 2]",
    "{}",
    '{"a": 1} trailing',
]


def generate_event_time(random: Random) -> int:
    """Return a time in 30-second steps within an hour of one of three midnights (one on a weekend)."""
    return (
        random.choice([0, 1, 5]) * DAY_S + 12 * HOUR_S + 30 * random.randint(-120, 120)
    )


def board_rows(random: Random, n_trips: int = 400) -> list[dict]:
    """Generate short trips for a few vehicles; a third of the rows duplicate a single prediction."""
    rows = []
    for _ in range(n_trips):
        train_fields = {
            "line_id": random.choice(LINES),
            "naptan_id": random.choice(STATIONS),
            "vehicle_id": random.choice(
                ["1", "01", "2", "3", "4", "5", "6", "", "000", None]
            ),
            "id": random.choice(["-1", "10", "9", None]),
        }
        event_time_s = generate_event_time(random)
        for _ in range(random.randint(1, 4)):
            event_time_s += random.choice([0.000001, 30, 30, 60, 300, 600, 600.000001])
            rows += [
                _generate_prediction_copy(random, event_time_s, train_fields)
                for _ in range(random.randint(1, 2))
            ]
    rows += [
        _generate_prediction_copy(random, 12 * HOUR_S, {})
        for _ in range(len(rows) // 2)
    ]
    rows += random.sample(rows, len(rows) // 20)
    random.shuffle(rows)
    return rows


def write_edge_case_dataset(output_dir: Path) -> str:
    """Write all tables and return the dataset directory."""
    random = Random(11)
    rows = board_rows(random)
    statuses = [_generate_status(random) for _ in range(150)]
    disruptions = [_generate_disruption(random) for _ in range(60)]
    raw_rows = [
        raw_row
        for hours in (5, 13, 37, 38, 133)
        for raw_row in feed.make_raw_rows(
            [*random.choices(rows, k=200), *MALFORMED_PAYLOADS[1:]], hours * HOUR_S
        )
    ]
    return feed.write_dataset(
        output_dir,
        board_rows=rows,
        arrival_topic=feed.make_log_records([*rows[:900], *MALFORMED_PAYLOADS]),
        status_topic=feed.make_log_records(
            [*statuses, *statuses[:20], *MALFORMED_PAYLOADS]
        ),
        disruption_topic=feed.make_log_records([*disruptions, *MALFORMED_PAYLOADS]),
        warehouse_raw=raw_rows,
        arrival_polls=_generate_polls(random, _generate_prediction_element),
        status_polls=_generate_polls(random, _generate_line_element),
        disruption_polls=_generate_polls(random, _generate_disruption_element),
        transit_lines=[
            {
                "line_id": line,
                "line_name": f' {line.title()}, "A & B" ',
                "mode_name": "metro",
            }
            for line in ("amber", "teal", "unused")
        ],
    )


def _generate_prediction_copy(
    random: Random, event_time_s: float, train_fields: dict
) -> dict:
    row = feed.make_board_row(
        event_time_s,
        random.choice([None, -5, 0, 30, 60, 61, 240, 900]),
        event_type=random.choice(["arrival"] * 20 + ["smoke_test", "ARRIVAL"]),
        ingested_at=random.choice(
            [None, *(at(event_time_s + lag) for lag in (-1, 5, 5, 120, 400.5))]
        ),
        platform_name=random.choice(["1", "2", None]),
        station_name=random.choice(["Mill Lane", "MILL LANE", None]),
        direction=random.choice(["inbound", "outbound", None]),
        **train_fields,
    )
    if random.random() < 0.1:
        timestamp_with_offset = at(event_time_s + HOUR_S).isoformat() + "+01:00"
        row["expected_arrival"] = random.choice(
            [None, "", "unknown", timestamp_with_offset]
        )
    return row


def _generate_status(random: Random) -> dict:
    return feed.status(
        generate_event_time(random),
        random.choice([10, 10, 10, 11, 9, 6, None]),
        line_id=random.choice(LINES),
        reason=random.choice([None, "", 'a "quoted"\nreason ']),
    )


def _generate_stops(random: Random) -> list[dict] | None:
    stops = [
        {"naptanId": stop, "commonName": "Stop"}
        for stop in random.choices(STATIONS, k=3)
    ]
    return random.choice([None, [], stops, stops[:1]])


def _generate_disruption(random: Random) -> dict:
    return {
        **feed.status(
            generate_event_time(random),
            None,
            event_type="disruption",
            line_id=random.choice(LINES),
        ),
        "category": random.choice(["Live", "Live", "Planned", None]),
        "description": random.choice(["Signal fault", "Signal fault ", None]),
        "affected_stops": _generate_stops(random),
    }


def _generate_prediction_element(random: Random) -> dict:
    missing_field = random.choice([None] * 5 + ["timestamp", "modeName"])
    return feed.make_prediction_element(
        missing_field, timeToStation=random.choice([30, None, "due", 1.5])
    )


def _generate_line_element(random: Random) -> dict:
    periods = [
        [],
        [{}],
        [{"validFrom": iso_timestamp(0)}, {"validFrom": iso_timestamp(9)}],
    ]
    base_statuses = [
        {"statusSeverity": 10},
        {"statusSeverity": None},
        {"reason": "no severity"},
    ]
    statuses = [
        *base_statuses,
        {"statusSeverity": 6, "validityPeriods": random.choice(periods)},
    ]
    line = {"id": random.choice(LINES), "lineStatuses": random.choices(statuses, k=2)}
    return random.choice([line] * 6 + [{**line, "lineStatuses": None}, {"id": "amber"}])


def _generate_disruption_element(random: Random) -> dict:
    element = {
        "category": random.choice(["Live", None]),
        "affectedStops": _generate_stops(random),
        "lastUpdate": random.choice([iso_timestamp(-99), "", "unknown", None]),
    }
    return random.choice([element] * 5 + [{"description": "no category"}])


def _generate_polls(random: Random, generate_element) -> list[dict]:
    bodies = [
        [generate_element(random) for _ in range(random.randint(0, 3))]
        for _ in range(80)
    ]
    return feed.polls(*bodies, *MALFORMED_PAYLOADS)
