"""Generate a synthetic test snapshot of trips, with deliberately corrupted values and lines.

Values are sampled from small pools to produce key collisions, timestamp ties and amounts that sum
to zero. A third of the rows share one taxi, and a third of the raw rows are duplicates of one trip.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import make_arrow_table, parse_utc
from tripledger import schemas
from tripledger.schemas import CHARGE_FIELDS, DROPOFF, END, OUTLIER_FLAGS, PICKUP, START

DAYS = [
    parse_utc(f"2024-{day}")
    for day in "01-05 02-29 03-01 03-03 03-04 03-06 03-08 03-09 03-10".split()
]
TAXIS = (
    ["hot"] * 12
    + [f"cab{n}" for n in range(14)]
    + [None, "", "unknown", "HOT", " hot", "None"]
)
TAXIS += ["x" * 64 + "a", "x" * 64 + "b"]
AREAS = ["8"] * 5 + ["1", "2", "32", "76", "99", None, "", "unknown"]
PAYMENTS = [
    "Cash",
    "cash",
    "Crédit",
    "Cre\N{COMBINING ACUTE ACCENT}dit",
    "CREDIT",
    "Unknown",
    "",
    None,
]
PAYMENTS += ['a, "b" \\', "two\nlines", "dos\r\nline", " padded\t", "p" * 70, "null"]
COMPANIES = ["Acme", "Acme", "Zed", "Такси", "🚕" * 130, "unknown", "", " ", None]
AMOUNTS = [
    0.1,
    0.2,
    -0.3,
    0.0,
    7.25,
    7.25,
    12.0,
    33.333,
    0.004,
    25000.5,
    -25000.5,
    1e9,
    None,
]
NUMBERS = [
    "12",
    "12.00",
    "1.2e1",
    " +2.50",
    ".5",
    "5.",
    "-3",
    "0",
    "0.00001",
    "123456789012",
    None,
]
NUMBERS += ["12d", "NaN", "", "$8.50", "0x1p3", "1e999", "\xa07\n"]
BAD_TIMES = [
    None,
    "",
    " ",
    "2024-02-30T10:00:00",
    "2024-03-09T24:00:00",
    "2024-03-09T10:00",
    "2024",
]


class SnapshotGenerator:
    def __init__(self, rows: int, seed: int) -> None:
        self.rows = rows
        self.random = Random(seed)
        self.pick = self.random.choice
        self.rides = [self.ride() for _ in range(rows // 3 + 1)]

    def sometimes(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.12 else default

    def moment(self):
        quarter_hours = self.pick([0, 1, 2, 3, 4, 16, 17, 18, 20, 34, 50, 66, 94, 95])
        micros = self.sometimes(0, 1, 750250)
        return self.pick(DAYS) + timedelta(
            minutes=15 * quarter_hours, microseconds=micros
        )

    def time_text(self, timestamp):
        naive_ts = timestamp.replace(tzinfo=None)
        with_offset = (naive_ts - timedelta(hours=6)).isoformat() + "-06:00"
        format_variants = [
            naive_ts.isoformat(timespec="milliseconds"),
            f"{naive_ts}Z",
            with_offset,
            str(naive_ts.date()),
        ]
        return self.sometimes(self.pick(format_variants), *BAD_TIMES)

    def ride(self):
        start = self.moment()
        end = start + timedelta(minutes=self.pick([0, 15, 45]))
        fields = {
            START: self.time_text(start),
            END: self.time_text(end),
            "taxi_id": self.pick(TAXIS),
        }
        fields |= {
            name: self.pick([*AREAS, "8.0", " 8", "NaN"]) for name in (PICKUP, DROPOFF)
        }
        return start, fields | {
            name: self.pick(NUMBERS) for name in ("trip_miles", "fare")
        }

    def sent_trip(self):
        """Return a trip's start time and one version of its sixteen source fields."""
        start, fields = self.pick(
            [self.rides[0], self.pick(self.rides), self.pick(self.rides)]
        )
        trip_id = f"t{self.random.randrange(self.rows * 2)}"
        return start, fields | {
            "trip_id": self.sometimes(trip_id, None, "", "\t", f" {trip_id}"),
            "payment_type": self.sometimes("Cash", *PAYMENTS),
            "company": self.sometimes("Acme", *COMPANIES),
            "pickup_centroid_location": '{"type": "Point"}',
            **{
                name: self.sometimes("2", *NUMBERS)
                for name in ("tips", "trip_seconds", *CHARGE_FIELDS)
            },
        }

    def folder(self, start):
        return self.sometimes(
            str(start.date()),
            "2024-03-09",
            "junk",
            "2024-02-30",
            "20240309",
            "",
            "a/b=c",
        )

    def source_trips(self):
        for record_id in range(self.rows):
            start, fields = self.sent_trip()
            delay = timedelta(hours=self.pick([1, 1, 1, 6, 7, 30, 100, -20]))
            record = {"record_id": record_id, "published_at": start + delay} | fields
            yield from [record] * self.sometimes(1, 2, 3)

    def raw_trips(self):
        sequence_numbers = iter(self.random.sample(range(10**12), self.rows * 3))
        for _ in range(self.rows):
            start, fields = self.sent_trip()
            row = {"dt": self.folder(start), "file_no": self.pick(range(5))} | fields
            for _ in range(self.sometimes(1, 2, 3)):
                yield row | {
                    "ingest_seq": next(sequence_numbers),
                    "ingest_batch": self.pick(range(150)),
                }

    def raw_lines(self):
        key_formatters = [str, str.upper, lambda name: name.title().replace("_", "")]
        for line_id in self.random.sample(range(10**6), self.rows):
            start, fields = self.sent_trip()
            format_key = self.sometimes(key_formatters[start.day % 3], *key_formatters)
            payload = {
                format_key(name): value
                for name, value in fields.items()
                if (name, start.day) != ("fare", 8)
            }
            payload |= self.sometimes(
                {}, {"tripMiles": 2.5, "GPSFix": {"a": [1]}}, {"Tips": None, "%": True}
            )
            line = json.dumps(payload, ensure_ascii=False)
            yield {
                "line_id": line_id,
                "dt": self.folder(start),
                "file_name": self.sometimes(
                    "part-1.jsonl.gz", "part-2.jsonl.gz", "part-1.jsonl.gz.tmp"
                ),
                "json_text": self.sometimes(
                    line, line[:-9], "", "null", f"[{line}]", line * 2, " {} "
                ),
            }

    def api_responses(self):
        for response_id in self.random.sample(range(10**6), self.rows):
            records = [
                {START: str(self.moment()), "fare": "1", "extra": "x"} for _ in range(3)
            ]
            page = json.dumps(self.pick([records, records, []]))
            yield {
                "response_id": response_id,
                "pull_id": self.pick([0, self.pick(range(30)), self.pick(range(30))]),
                "page_no": self.pick([0, 0, 1, 1, 2, 3]),
                "http_status": self.pick([200, 200, 200, 429, 503, None]),
                "body": self.sometimes(
                    page,
                    None,
                    page[:-1],
                    "{}",
                    "<html>",
                    "[{}]",
                    "[1]",
                    "7",
                    page + "]",
                ),
            }

    def ingest_state(self):
        return [(0, None, None, 0), (2, "2024-03-03T22:45:00.5-06:00", None, None)][
            : self.rows
        ]

    def stored_trip(self, index):
        start = self.moment()
        end = start + timedelta(
            minutes=self.pick([-15, 0, 15, 15, 30, 75, 240, 1440, 1500])
        )
        return {
            "business_key": f"{index:064x}",
            START: self.sometimes(start, None),
            END: self.sometimes(end, None),
            "trip_date": self.sometimes(start.date(), None, date(2023, 12, 31)),
            "trip_hour": self.sometimes(start.hour, None),
            "weekday": self.sometimes(start.weekday(), None, 0),
            "is_weekend": self.sometimes(start.weekday() > 4, None),
            "trip_miles": self.pick([None, -1.0, 0.0, 0.5, 2.0, 2.0, 17.25]),
            "trip_seconds": self.pick(
                [None, -900.0, 0.0, 300.5, 900.0, 900.0, 90000.0]
            ),
            "taxi_id": self.pick(TAXIS),
            "payment_type": self.pick(PAYMENTS),
            "company": self.pick(COMPANIES),
            "trip_id": self.pick([None, "", "hot", f"t{index // 3}", f"t{index}"]),
            "loaded_at": self.pick([None, *DAYS[:2]]),
            **{name: self.pick(AREAS) for name in (PICKUP, DROPOFF)},
            **{name: self.pick(AMOUNTS) for name in ("fare", "tips", *CHARGE_FIELDS)},
            **{name: self.sometimes(False, True, None) for name in OUTLIER_FLAGS},
        }

    def stg_trips(self):
        return map(self.stored_trip, range(self.rows))

    def legacy_trips(self):
        return map(self.stored_trip, range(0, self.rows, 3))

    def staged_batch(self):
        for stage_seq in self.random.sample(range(10**6), self.rows // 2):
            trip = self.stored_trip(
                self.random.randrange(self.rows * 3 // 4, self.rows * 5 // 4)
            )
            key = trip["business_key"]
            yield trip | {
                "stage_seq": stage_seq,
                "dt": self.pick(DAYS[-3:]).date(),
                "business_key": self.sometimes(
                    key, None, " ", key.upper(), f"\t{key} "
                ),
                "is_weekend": self.pick([0.0, 1.0, 0.5, -1.0, 2.0, float("nan"), None]),
                "fare": self.sometimes(trip["fare"], float("nan"), float("inf")),
                **{name: self.pick(NUMBERS) for name in CHARGE_FIELDS},
                **{
                    name: self.pick(["true", " YES ", "0", "n", "on", "", None])
                    for name in OUTLIER_FLAGS
                },
            }


LATER_COLUMNS = (*schemas.TEXT_LIMITS, *CHARGE_FIELDS)
TABLES = {
    "source_trips": schemas.SOURCE_RECORD,
    "api_responses": schemas.API_RESPONSE,
    "ingest_state": schemas.INGEST_RUN,
    "raw_trips": {
        **dict.fromkeys(("ingest_seq", "ingest_batch", "file_no"), "bigint"),
        "dt": "string",
        **schemas.TRIP_STRING_COLUMNS,
    },
    "raw_lines": schemas.RAW_LINE,
    "stg_trips": schemas.STORED_TRIP,
    "legacy_trips": {
        name: dtype
        for name, dtype in schemas.STORED_TRIP.items()
        if name not in LATER_COLUMNS
    },
    "staged_batch": schemas.STAGED_BATCH_TRIP,
}


def write(output_dir: Path, rows: int, seed: int = 1) -> str:
    generator = SnapshotGenerator(rows, seed)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, getattr(generator, name)()),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
