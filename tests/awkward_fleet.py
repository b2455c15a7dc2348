"""Generate a small fleet dataset of edge cases. All data, including the corrupt files, is synthetic."""

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from fleetpulse.functions.time import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_instant,
    instant,
    micros,
)
from fleetpulse.plans.defaults import LAST_7_DAYS, LAST_30_DAYS, LAST_DAY, NOW, TODAY
from fleetpulse.schemas import POWERS, TRACES

REPORTING_DEVICE_IDS = (-4, 7, 9991, 9992, 9993, 9995, 10002, 2**40)

# Timestamps that the queries use as range boundaries or cutoffs.
TIME_BOUNDARIES = (
    LAST_30_DAYS.start,
    LAST_7_DAYS.start,
    LAST_DAY.start,
    NOW,
    TODAY,
    *map(
        instant,
        (
            "2023-12-31 23:45",
            "2025-03-03 22:47:30",
            "2025-03-10 12:00:30",
            "2025-03-27 22:32",
        ),
    ),
    *map(instant, ("2025-03-30 06:14", "2025-03-30 06:16")),
)

AXES = {
    4: [0.0, 125.0, 250.0],
    6: [0.05, 0.1, 125.0, 125.0, None, 7.5, 250.0],
    9: [],
    40: [12.5 * step for step in range(21)],
}

SAMPLE_JSON_PREFIX = '{"du_id":7,"ts":1743724800000000'
STABLE_NOTES_PATH = "/data/raw/settled notes"
BAD_LINES = (
    SAMPLE_JSON_PREFIX,
    SAMPLE_JSON_PREFIX + "} trailing",
    SAMPLE_JSON_PREFIX + "}" + SAMPLE_JSON_PREFIX + "}",
    SAMPLE_JSON_PREFIX + "}," + SAMPLE_JSON_PREFIX + "}",
    SAMPLE_JSON_PREFIX + "}]}",
    SAMPLE_JSON_PREFIX + '}],"x":[1',
    SAMPLE_JSON_PREFIX + '}],"closed":true} junk',
    SAMPLE_JSON_PREFIX + "}} junk",
    '],"closed":true} junk',
    "[" + SAMPLE_JSON_PREFIX + "}]",
    SAMPLE_JSON_PREFIX + ',"temperature":"12.5"}',
    SAMPLE_JSON_PREFIX + ',"temperature":"NaN"}',
    SAMPLE_JSON_PREFIX + ',"voltage":true}',
    SAMPLE_JSON_PREFIX + ',"trace_1":[1,"2"]}',
    SAMPLE_JSON_PREFIX + ',"trace_2":[[1]]}',
    SAMPLE_JSON_PREFIX + ',"trace_3":4}',
    "{'du_id':7,'ts':1}",
    '{"du_id":7.5,"ts":1}',
    '{"du_id":"7","ts":1}',
    '{"du_id":null,"ts":1}',
    '{"DU_ID":7,"ts":1}',
    '{"du_id":9223372036854775808,"ts":1}',
    "null",
    "17",
)


class EdgeCaseFleet:
    def __init__(self, seed: int):
        self.random = Random(seed)
        valid_names = [
            f"SITE1_20250404_000000_RUN{run}_MD_st{station}-10s-{sequence_no:04d}.bin"
            for run, station in ((9, "1"), (9, "01"), (9, "2"), (10, "1"))
            for sequence_no in self.random.sample(
                [*range(14), 65535, 65536, 65538, 200000], 11
            )
        ]
        edge_case_names = [
            "SITE_MD_-10s-",
            "SITE1_a\nb_MD_x-10s-é 副.tar.gz",
            "..SITE1_MD_x-10s-1",
            ".a.b",
            "notes",
            "a.",
            "",
        ]
        self.names = [
            *valid_names,
            *edge_case_names,
            valid_names[0].lower(),
            valid_names[1] + " ",
            " " + valid_names[2],
            valid_names[3] + "\n",
        ]
        other_folder_paths = [
            f"{folder}/{valid_names[5]}"
            for folder in ("/data/raw/old", "/data/raw2", "/data/raw/")
        ]
        self.paths = [
            *(f"/data/raw/{name}" for name in self.names),
            *other_folder_paths,
            valid_names[6],
        ]
        self.ticks = self._ticks()

    def tables(self) -> dict[str, list]:
        measurements = list(self._measurements())
        tables = {
            "devices": list(self._devices()),
            "frequency_axes": list(AXES.items()),
            "measurements": measurements,
            "spectra": list(self._spectra()),
            "ledger": [
                (name, self._recent()) for name in self.random.sample(self.names, 14)
            ],
            "raw_samples": self._with_repeats(self._raw_samples(measurements)),
            "raw_files": self._with_repeats(self._raw_files()),
            "file_events": self._with_repeats(self._file_events()),
            "listings": self._with_repeats(self._listings()),
            "watcher_logs": self._with_repeats(self._watcher_logs()),
            "registry_lines": list(self._registry_lines()),
        }
        tables["raw_files"].append((STABLE_NOTES_PATH, NOW, b"not a sample"))
        tables["listings"] += self._polls_of_deliveries()
        return tables

    def _maybe(self, value, probability: float = 0.8):
        return value if self.random.random() < probability else None

    def _pick(self, *options):
        return self.random.choice(options)

    def _with_repeats(self, rows) -> list:
        rows = list(rows)
        rows += self.random.sample(rows, len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def _recent(self):
        return NOW + self.random.randrange(40) * 200.5 * SECOND

    def _ticks(self) -> list:
        timestamps = {
            instant("1969-12-31 23:59"),
            *(TODAY - 90 * MINUTE + offset * MINUTE for offset in range(200)),
        }
        for boundary in TIME_BOUNDARIES:
            timestamps |= {
                floor_instant(boundary, MINUTE) + offset * MINUTE
                for offset in (-61, -3, -1, 0, 1, 4, 64)
            }
            timestamps |= {boundary + offset * MICROSECOND for offset in (-1, 0, 1)}
        return sorted(timestamps)

    def _readings(self) -> dict:
        temperature = self._pick(
            -127.0, 85.0, *(self.random.randrange(-4000, 4000) / 200 for _ in range(20))
        )
        return {
            "temperature": self._maybe(temperature),
            "voltage": self._maybe(self.random.randrange(88, 112) / 8),
        }

    def _series(self, length: int) -> list | None:
        values = [
            self.random.random() * self._pick(1, 1, 1, 60, 0, -1) for _ in range(length)
        ]
        return self._pick(
            None,
            [],
            values[:-1],
            values + [2.0],
            [self._maybe(v) for v in values],
            *[values] * 8,
        )

    def _devices(self):
        ids = iter([-4, 7, 9991, 9992, 9996, 2**40, *range(100, 200)])
        coordinates = (
            [(10.0, 45.0)] * 3
            + [
                (179.996, 0.0),
                (-179.997, 0.001),
                (10.012, 45.003),
                (0.0, 89.999),
                (180.0, 89.998),
            ]
            + [
                (10 + self.random.random() / 12, 45 + self.random.random() / 20)
                for _ in range(30)
            ]
        )
        return (
            (next(ids), longitude, latitude, self._maybe(1200.0))
            for longitude, latitude in coordinates
        )

    def _measurements(self):
        for du_id, report_probability in zip(
            REPORTING_DEVICE_IDS, (1, 0.995, 0.98, 0.9, 0.9, 0.6, 0.02, 0.5)
        ):
            for ts in self.ticks:
                if self.random.random() < report_probability:
                    offsets = self.random.sample(
                        [0, 10, 15, 30, 30, 45.000001, 60, -20, 86400],
                        self.random.randrange(6),
                    )
                    sample_times = [
                        self._maybe(micros(ts + offset * SECOND), 0.95)
                        for offset in offsets
                    ]
                    yield self._readings() | {
                        "datetime": ts,
                        "du_id": du_id,
                        "weight": self._pick(
                            None, 0, -2, 6, len(sample_times), len(sample_times)
                        ),
                        "uptime": self._pick(
                            None, Decimal(0), Decimal(60), Decimal("1234.000001")
                        ),
                        "ts_list": self._maybe(sample_times, 0.9),
                    }

    def _spectra(self):
        for du_id in REPORTING_DEVICE_IDS[1:]:
            for ts in self.random.sample(self.ticks, 2 if du_id == 10002 else 70):
                axis_key, num_bins = self._pick(
                    *[(4, 3), (6, 7), (40, 21)] * 3, (9, 2), (11, 5)
                )
                row = {
                    "datetime": ts,
                    "du_id": du_id,
                    "len": axis_key,
                    "weight": self._pick(None, 0, -1, 1, 1, 2, 5),
                }
                yield row | {
                    name: self._series(num_bins)
                    for name in POWERS[: 3 if du_id == 7 else 4]
                }

    def _traces(self) -> dict:
        length = self._pick(0, 0, 0, 1, 4, 4, 4, 4, 7)
        return (
            {name: self._series(length) for name in TRACES[: self._pick(1, 4)]}
            if length
            else {}
        )

    def _raw_samples(self, measurements: list):
        device_minutes = [
            (row["du_id"], row["datetime"])
            for row in self.random.sample(measurements, 90)
        ]
        for _ in range(30):
            device_minutes.append(
                (
                    self._pick(55, *REPORTING_DEVICE_IDS),
                    self._pick(*self.ticks) + self._pick(0, 9) * MINUTE,
                )
            )
        device_minutes.append((7, instant("1969-12-31 23:58")))
        for entry_no in range(500):
            du_id, minute = self._pick(*device_minutes)
            yield (self._readings() | self._traces()) | {
                "filename": self._pick(*self.names[::3]),
                "entry_no": entry_no,
                "du_id": self._maybe(du_id, 0.95),
                "ts": self._maybe(
                    minute + self._pick(0, 10, 30, 59.999999) * SECOND, 0.95
                ),
                "received_at": minute + self._pick(-1, 1, 1, 24, 500) * HOUR,
            }

    def _sample_line(self) -> str:
        sample = {
            "du_id": self._pick(7, 9993),
            "ts": micros(NOW) + self.random.randrange(60) * 10_000_000,
        }
        extra = self._pick(
            {}, {"remark": "réglage   ]}", "nested": {"ts": "x"}}, {"temperature": 3}
        )
        return self._pick("", " ") + json.dumps(
            sample | self._readings() | self._traces() | extra, ensure_ascii=False
        )

    def _content(self, *extra_lines: str) -> bytes:
        lines = [self._sample_line() for _ in range(self.random.randint(1, 6))] + [
            *extra_lines,
            self._pick("", " \t"),
        ]
        self.random.shuffle(lines)
        return self._pick("\n", "\r\n").join(lines).encode()

    def _raw_files(self):
        undecodable = (
            b"",
            b"\n \n",
            b"\x00\xff\xfe",
            SAMPLE_JSON_PREFIX.encode() + b',"remark":"\xe9"}',
        )
        contents = [
            *undecodable,
            *map(self._content, BAD_LINES),
            *(self._content() for _ in range(60)),
        ]
        return (
            (self._pick(*self.paths), NOW + self._pick(1, 2, 2, 3) * HOUR, content)
            for content in contents
        )

    def _file_events(self):
        for _ in range(300):
            event_type = self._pick(
                "created", "created", "moved", "moved", "modified", "deleted", "Created"
            )
            destination = self._maybe(self._pick(*self.paths))
            yield self._recent(), event_type, self._pick(
                *self.paths
            ), destination, self.random.random() < 0.1

    def _listings(self):
        for path in self.paths:
            start = self._recent()
            interval = self._pick(1, 1, 1, 50, 60, 75, 100, 100.000001)
            sizes = self._pick(
                [0], [5], [5, 5, 5, None], [5, 5, 5, 6], [None], [1, 2, 3]
            )
            for poll_index in [*range(self.random.randint(1, 9)), 1]:
                yield path, start + timedelta(
                    seconds=poll_index * interval
                ), self._pick(*sizes)

    def _polls_of_deliveries(self):
        yield from (
            (STABLE_NOTES_PATH, NOW + poll_index * SECOND, 12)
            for poll_index in range(4)
        )
        for path in self.paths[::3] + self.paths[1::3]:
            for hours in (1, 2, 3):
                interval = self._pick(1, 1, 100, 100.000001)
                sizes = self._pick([0], [5], [5, 5, 5, None], [5, 6])
                for poll_index in range(self.random.randint(2, 8)):
                    yield path, NOW + timedelta(
                        hours=hours, seconds=poll_index * interval
                    ), self._pick(*sizes)

    def _watcher_logs(self):
        valid_times = [f"2025-03-0{day}T00:17:49+00:00" for day in range(1, 8)] + [
            "2024-02-29T23:59:59+00:00"
        ]
        out_of_range_times = [
            "2025-02-29T00:00:00+00:00",
            "2025-03-01T24:00:00+00:00",
            "2025-03-01T00:00:60+00:00",
        ]
        malformed_times = [
            "2025-03-01T00:17:49+01:00",
            "2025-03-01 00:17:49+00:00",
            " " + valid_times[0],
            "2025-3-1T00:17:49+00:00",
        ]
        suffixes = [
            "",
            " | ",
            " | ERROR: ",
            " | ERROR: é | ERROR: b",
            " | error: x",
            *[" | Unstable/timeout"] * 2,
        ]
        for _ in range(400):
            line = f"{self._pick(*valid_times * 3, *out_of_range_times, *malformed_times)} | {self._pick('', '', 'a | b', *self.paths)}"
            line += self._pick(*suffixes) + self._pick("", "", " \t\r", "\rx")
            yield self._pick(
                "notprocessed", "error.log", "unstable.log", "Error.log"
            ), self._pick(" \r", *[line] * 12)
        for _ in range(40):
            yield "processed", self._pick("", " \t") + self._pick(
                *self.names
            ) + self._pick("", "\r", " ")

    def _registry_lines(self):
        malformed = (
            "1,2,{}",
            "1,2,{},3,",
            "1.,2,{},",
            "+1,2,{},",
            "1e2,2,{},",
            ",2,{},",
            "1,2,-{},",
            "1,2,{},n/a",
        )
        malformed += ("1,2,{},\r", "1,2,{},\n", "1,2,{:019d},", "1,2,{}٣,", "1,2\t,{},")
        well_formed = ("-1.5,2,{},", " 1 , -0.25 , {} , 3.5 ", "1,2,{:018d},  ")
        for batch_id in range(-2, 70):
            for _ in range(self.random.randint(1, 3)):
                yield batch_id, self._pick(*well_formed * 20, *malformed).format(
                    self.random.randrange(120, 260)
                )
