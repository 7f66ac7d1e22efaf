"""Generate a small synthetic dataset with a high rate of edge cases.

Values have low cardinality, so ties, duplicates and unchanged states are common. Time intervals
match the jobs' thresholds exactly and span midnights, DST transitions and multi-day gaps. The
malformed payloads are also synthetic.
"""

import json
import random
from pathlib import Path

from tests.builders import (
    at,
    document,
    download,
    encode,
    make_envelope,
    feed,
    make_poll,
    snapshot,
    stop,
    trip,
    vehicle,
    drop_unset_fields,
    write_table,
)

AGENCIES = {
    "north": ("007", "trips a+b%41", "alerts-1"),
    "süd": ("Véh's=1", "trips-2", "alerts-2"),
    None: ("", "stray trips", "stray alerts"),
}
KINDS = ("vehicle_positions", "trip_updates", "service_alerts")
# At the Unix epoch, then shortly before a UTC midnight, DST start, a local midnight and DST end.
PERIOD_START_EPOCHS = (0, 1_710_028_000, 1_710_060_500, 1_730_613_000, 1_730_620_300)
SNAPSHOT_INTERVALS_S = (1, 20, 30, 30, 30, 30, 60, 60, 90, 91, 120, 300, 301, 600, 601)
DELAYS = (-5_000, 0, 1, 1, 1, 2, 2.5, 3, 3, 31, 150, 599, 600, 600.5, 90_000)
IDS = ("1", "10", "15", "2", "", "é", "￮", "\U0001f68c", None)
# The far-future epoch is in summer because time zone databases disagree on future winter offsets.
BAD_EPOCHS = (
    None,
    "",
    "soon",
    "-5",
    "+5",
    " 5",
    "5\n",
    "٥",
    "1730620300000",
    "0",
    "9990000000",
)
COORDINATES = (
    *[(51.0, -114.0), (51.0001, -114.0), (51.0002, -114.0001), (51.0013, -114.0)] * 4,
    (51.0026, -114.0),
    (51.0, -114.002),
    (51.1, -114.1),
    (0.0, 0.0),
    (0.0, 10.0),
    (-114.0, 51.0),
    (None, 200.0),
    (89.9995, 0.0),
    (89.9995, 180.0),
    (-10.0, 179.9995),
    (-10.0, -179.9995),
)


def write_edge_case_feeds(
    output_dir: Path, seed: int, snapshots_per_period: int = 14
) -> str:
    """Write synthetic data for every source table to `output_dir` and return its path."""
    tables = _FeedGenerator(random.Random(seed), snapshots_per_period).tables()
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


class _FeedGenerator:
    def __init__(self, rng: random.Random, snapshots_per_period: int) -> None:
        self.chance = rng
        self.pick = rng.choice
        self.length = snapshots_per_period

    def tables(self) -> dict[str, list[dict]]:
        entity_factories = (self.vehicle, self.trip, self.alert)
        vehicles, trips, alerts = (
            [
                row
                for feeds in AGENCIES.values()
                for row in self.snapshots(feeds[kind], factory)
            ]
            for kind, factory in enumerate(entity_factories)
        )
        vehicles += self.reports_near_arrivals(trips)
        all_snapshots = vehicles + trips + alerts
        registry = [
            feed(data_id, kind, agency)
            for agency, feeds in AGENCIES.items()
            if agency
            for data_id, kind in zip(feeds, KINDS)
        ]
        cursors = {
            "007": PERIOD_START_EPOCHS[3] + 300,
            "Véh's=1": 0,
            "trips-2": None,
            "alerts-1": 2**40,
        }
        return {
            "feeds": [
                *registry,
                feed("silent"),
                feed("stray alerts", "weather", "west"),
            ],
            "feed_cursors": [
                {"data_id": key, "latest_version": version}
                for key, version in cursors.items()
            ],
            "vehicle_snapshots": self.repeated(vehicles),
            "trip_snapshots": self.repeated(trips),
            "alert_snapshots": self.repeated(alerts),
            "feed_polls": self.repeated(self.polls(all_snapshots)),
            "bronze_envelopes": self.repeated(self.envelopes(all_snapshots)),
            "snapshot_files": self.files(all_snapshots),
            "feed_downloads": self.downloads(),
            "vehicle_changes": self.repeated(self.changes(vehicles)),
            "position_lookups": self.lookups(vehicles),
        }

    def rarely(self, alternatives, default, probability=0.1):
        return (
            self.pick(alternatives) if self.chance.random() < probability else default
        )

    def some(self, factory, max_count):
        return self.rarely(
            [None], [factory() for _ in range(self.chance.randint(0, max_count))]
        )

    def repeated(self, rows):
        rows = rows + self.chance.choices(rows, k=len(rows) // 8)
        self.chance.shuffle(rows)
        return rows

    def snapshots(self, data_id, make_entity):
        entities = [make_entity(0) for _ in range(6)]
        for version in PERIOD_START_EPOCHS:
            for _ in range(self.length):
                change_rate = self.pick([0, 0.2, 0.7])
                entities = [
                    self.rarely([make_entity(version, entity)], entity, change_rate)
                    for entity in entities
                ]
                sampled = self.chance.sample(entities, self.rarely([4, 5], 6))
                sampled = self.rarely(
                    [None, [], sampled * 2, [*sampled, None, {"id": "1"}]], sampled
                )
                row = snapshot(version, sampled, data_id, self.pick(DELAYS))
                header = {
                    "timestamp": self.pick(BAD_EPOCHS),
                    "incrementality": "FULL_DATASET",
                }
                yield row | self.rarely([{"header": None}, {"header": header}], {})
                version += self.pick(SNAPSHOT_INTERVALS_S)

    def reports_near_arrivals(self, trips):
        """Yield an extra vehicle snapshot per agency, with report times near its trip arrivals."""
        for vehicle_feed, trip_feed, _ in AGENCIES.values():
            reports = [
                vehicle(
                    None, trip_id, *self.pick(COORDINATES), sent=row["version"] + lag
                )
                for row in trips[::3]
                if row["data_id"] == trip_feed
                for trip_id, lag in zip(
                    IDS, self.chance.choices([-1, 0, 20, 21], k=len(IDS))
                )
            ]
            yield snapshot(PERIOD_START_EPOCHS[1] - 10**6, reports, vehicle_feed)

    def vehicle(self, version, previous_entity=None):
        previous_report = (previous_entity or vehicle(self.pick(IDS)))["vehicle"]
        position = self.rarely(
            COORDINATES, tuple(previous_report["position"].values()), 0.4
        )
        return vehicle(
            self.rarely(IDS, previous_report["vehicle"]["id"]),
            self.rarely(IDS, previous_report["trip"]["tripId"], 0.25),
            *position,
            sent=self.rarely(
                BAD_EPOCHS, version - self.pick([0, 0, 0, 20, 90, 91, -60, -61])
            ),
            entity_id=self.rarely(IDS, "1"),
        )

    def trip(self, version, _=None):
        def make_stop_update():
            sequence = self.chance.randint(1, 6)
            arrival = version + self.pick(
                [-121, -120, -20, 0, 0, 30, 60, 61, 120, 400, 1_801]
            )
            return stop(
                self.rarely([None], sequence),
                self.rarely(IDS, f"s{sequence}", 0.15),
                self.rarely(BAD_EPOCHS, arrival),
                self.rarely(BAD_EPOCHS, arrival + self.pick([0, 30])),
                self.pick([None, "SCHEDULED", "SCHEDULED", "SKIPPED", "skipped"]),
            )

        stops = self.rarely(
            [[stop(9, f"alone {version % 3}")]], self.some(make_stop_update, 4), 0.05
        )
        relationship = self.pick(
            [None, "SCHEDULED", "SCHEDULED", "ADDED", "CANCELED", "canceled"]
        )
        return trip(
            self.pick(IDS), stops, self.pick(["r1", "r1", "r2", "", None]), relationship
        )

    def alert(self, version, _=None):
        def make_period_bound():
            epoch = version // 300 * 300 + self.pick([-600, 0, 300, 900, 100_000])
            return self.rarely(BAD_EPOCHS[:-2], self.rarely([None], str(epoch), 0.2))

        def make_informed_entity():
            route_id = self.pick(["r1", "r2", "r3", "", None])
            stop_id = self.pick(["s1", "", None, None])
            return {
                "agencyId": self.pick(["north", None]),
                "routeId": route_id,
                "stopId": stop_id,
            }

        def make_translation():
            language = self.pick(["en", "EN", "en-CA", "fr", "", None])
            return {
                "language": language,
                "text": self.pick(["Detour", "detour\n<b>é", "", None]),
            }

        content = {
            "activePeriod": self.some(
                lambda: {"start": make_period_bound(), "end": make_period_bound()}, 3
            ),
            "informedEntity": self.some(make_informed_entity, 3),
            "headerText": self.rarely(
                [None], {"translation": self.some(make_translation, 3)}
            ),
            "descriptionText": {"translation": self.some(make_translation, 2)},
        }
        return {
            "id": self.pick([*IDS, f"a{version}"]),
            "alert": self.rarely([None], content),
        }

    def text(self, row):
        content = drop_unset_fields({"header": row["header"], "entity": row["entity"]})
        extra_fields = {
            "Extra": [[1, True, None], {"a.b": {"": "x"}}, [], {}],
            "blob_id": "b",
        }
        text = json.dumps(
            content | self.rarely([extra_fields], {}), indent=self.rarely([1], None)
        )
        mistyped = [
            text.replace("51.0001", bad_value).replace(
                'Sequence": 2', f'Sequence": {bad_value}'
            )
            for bad_value in ('"n/a"', '"2"', "true", "[2]")
        ]
        concatenated = [text + text, f"{text},{text}"]
        malformed = [
            text[:-1],
            text + "}",
            *concatenated,
            f"[{text}]",
            "",
            "null",
            "{}",
        ]
        return self.rarely(
            [*malformed, *mistyped, f" \n{text}\n", "<p>é" * 200], text, 0.25
        )

    def polls(self, snapshots):
        lags = [0, 1, 60, 61]
        attempts = [
            (row, lag) for row in snapshots for lag in self.chance.sample(lags, 2)
        ]
        faults = [
            *(
                {status: code}
                for status in ("meta_status", "feed_status")
                for code in (None, 400)
            ),
            *(
                {"meta_body": body}
                for body in (None, "{}", '{"blobId":7}', '{"blobId":"b"} x')
            ),
            {"meta_body": '{"blobId":""}'},
            {"meta_body": '{"BlobId":"b"}'},
            {"feed_body": None},
            {"feed_status": 399},
        ]
        poll_ids = self.chance.sample(range(len(attempts)), len(attempts))
        return [
            make_poll(
                poll_id,
                self.blob(row),
                self.text(row),
                row["data_id"],
                row["version"] + lag,
            )
            | self.rarely(faults, {}, 0.2)
            for poll_id, (row, lag) in zip(poll_ids, attempts)
        ]

    def blob(self, row):
        return self.rarely(["a", "A", "b"], f"blob {row['version']}", 0.4)

    def envelopes(self, snapshots):
        def make_header_time(row):
            return row["version"] // 50 * 50 + self.pick([0, 0.75])

        snapshots_by_blob = {
            (row["data_id"], self.blob(row)): (make_header_time(row), row)
            for row in snapshots[::2]
        }
        return [
            make_envelope(blob_id, header_time, self.text(row), data_id)
            for (data_id, blob_id), (header_time, row) in snapshots_by_blob.items()
        ]

    def files(self, snapshots):
        name_templates = [
            "{}.json.tmp",
            "{}.JSON",
            "{}",
            "0{}.json",
            ".{}.json",
            "_{}",
            "{} (copy).json",
        ]
        files = {
            path: snapshots[0]
            for path in ("7.json", "007/8.json", "/007/9.json", "x/..")
        }
        for row in snapshots + snapshots[::5]:
            name = self.rarely(name_templates, "{}.json", 0.2).format(row["version"])
            root = self.rarely(
                ["/other", "s3://bucket/../a b"], "dbfs:/landing/transit"
            )
            files[f"{root}/{row['data_id']}/{name}"] = row
        return [
            {
                "file_path": path,
                "modified_at": row["landed_at"],
                "file_text": self.text(row),
            }
            for path, row in files.items()
        ]

    def downloads(self):
        valid_payload = encode(
            document(60, [vehicle("1", sent=50), trip("t", [stop(1, "s", 70)])])
        )
        payloads = [None, b"", valid_payload[:-2], valid_payload, valid_payload]
        return [
            download(download_id, payload, "b", "007")
            for download_id, payload in enumerate(payloads)
        ]

    def changes(self, snapshots):
        change_ids = self.chance.sample(range(3 * len(snapshots)), 3 * len(snapshots))
        return [
            {
                "change_id": change_id,
                "data_id": row["data_id"],
                "version": row["version"],
                "landed_at": at(row["version"] + self.pick(DELAYS)),
                "change_type": self.pick(
                    ["insert", "update", "update", "delete", "Delete", None]
                ),
                "trip_id": self.pick(["1", None]),
                "vehicle_id": self.pick(["1", "", None]),
                "entity_id": self.rarely(IDS, None),
                "vehicle_latitude": self.rarely([51.0, float("nan")], None, 0.3),
            }
            for change_id, row in zip(change_ids, snapshots * 3)
        ]

    def lookups(self, snapshots):
        offsets = [0, 0, -0.5, 0.5, 15, 10**5, 10**8]
        return [
            {
                "lookup_id": lookup_id,
                "data_id": row["data_id"],
                "vehicle_id": self.pick(IDS),
                "asked_at": self.rarely(
                    [None], at(row["version"] + self.pick(offsets))
                ),
            }
            for lookup_id, row in enumerate(snapshots * 3)
        ]
