"""Raw row builders for tests. All data is synthetic, including the deliberately dirty values."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fareloom import Relations
from fareloom.sources.schemas import RAW_TABLES, SOURCE_TABLES, EXTRACTED_AT

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "decimal(38,9)": pa.decimal128(38, 9),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


_TEXT_PARSERS = {"decimal(38,9)": Decimal, "date": date.fromisoformat, "timestamp": at}


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table with the source schema. Missing fields are null; strings are parsed."""

    def parse_value(value, data_type):
        return (
            _TEXT_PARSERS.get(data_type, str)(value)
            if isinstance(value, str)
            else value
        )

    return pa.table(
        {
            column: pa.array(
                [parse_value(row.get(column), data_type) for row in rows],
                _ARROW_TYPES[data_type],
            )
            for column, data_type in SOURCE_TABLES[table_name].columns.items()
        }
    )


def make_in_memory_relations(spark, **rows) -> Relations:
    """Build warehouse relations from the given raw rows. Omitted tables are empty."""
    source_dfs = {
        name: spark.createDataFrame(make_arrow_table(name, rows.get(name, [])))
        for name in SOURCE_TABLES
    }
    return Relations(spark, **source_dfs)


def add_file(data_dir, table_name: str, rows) -> None:
    """Append a Parquet part file to a table in ``data_dir``."""
    table_dir = Path(data_dir, table_name)
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{part_number:03d}.parquet",
    )


def write_tables(data_dir, **rows) -> str:
    """Write all source tables to ``data_dir``. Omitted tables are empty."""
    for name in SOURCE_TABLES:
        add_file(data_dir, name, rows.get(name, []))
    return str(data_dir)


def trip(trip_id, stamp="2024-06-01T12:00", **fields) -> dict:
    """Build a completed trip row, overriding the defaults with ``fields``."""
    return {
        "trip_id": trip_id,
        "rider_id": 1,
        "driver_id": 1,
        "city_id": 1,
        "vehicle_id": "V1",
        "status": "completed",
        "payment_method": "card",
        "actual_fare": "20",
        "estimated_fare": "20",
        "surge_multiplier": "1",
        "is_corporate": False,
        "requested_at": "2024-06-01T10:00",
        "pickup_at": "2024-06-01T10:05",
        "dropoff_at": "2024-06-01T10:25",
        "created_at": "2024-06-01T10:00",
        "updated_at": "2024-06-01T10:25",
        EXTRACTED_AT: stamp,
        **fields,
    }


def payment(payment_id, trip_id, stamp="2024-06-01T12:00", **fields) -> dict:
    """Build a successful payment row, overriding the defaults with ``fields``."""
    return {
        "payment_id": payment_id,
        "trip_id": trip_id,
        "amount": "20",
        "fee": "1",
        "currency": "GBP",
        "payment_status": "success",
        "payment_provider": "stripe",
        "created_at": "2024-06-01T10:26",
        EXTRACTED_AT: stamp,
        **fields,
    }


def driver(driver_id, stamp="2024-06-01T12:00", **fields) -> dict:
    """Build an active driver row, overriding the defaults with ``fields``."""
    return {
        "driver_id": driver_id,
        "city_id": 1,
        "vehicle_id": f"V{driver_id}",
        "driver_status": "active",
        "updated_at": "2024-01-01T00:00",
        EXTRACTED_AT: stamp,
        **fields,
    }


def rider(rider_id, stamp="2024-06-01T12:00", **fields) -> dict:
    """Build a rider row, overriding the defaults with ``fields``."""
    return {
        "rider_id": rider_id,
        "signup_date": "2024-01-01",
        EXTRACTED_AT: stamp,
        **fields,
    }


def city(city_id, stamp="2024-06-01T12:00", **fields) -> dict:
    """Build a city row, overriding the defaults with ``fields``."""
    return {
        "city_id": city_id,
        "country": "Norland",
        "city_name": "Ashby",
        EXTRACTED_AT: stamp,
        **fields,
    }


def make_message(
    message_id, table_name, payload, emitted_at="2025-04-02T00:00"
) -> dict:
    """Build a feed message, serializing the payload to JSON unless it is a string or None."""
    text = payload if payload is None or isinstance(payload, str) else _to_json(payload)
    return dict(
        message_id=message_id,
        source_table=table_name,
        emitted_at=emitted_at,
        payload=text,
    )


def _to_json(record: dict) -> str:
    def serialize_value(value):
        return value.isoformat() if isinstance(value, date) else str(value)

    return json.dumps(record, default=serialize_value)


# Midnight timestamps at epoch, calendar, daylight saving and reporting period boundaries.
_BOUNDARY_TIMESTAMPS = [
    at(day)
    for day in (
        "1970-01-01",
        "2021-01-01",
        "2024-03-01",
        "2024-04-07",
        "2024-10-01",
        "2024-10-06",
        "2025-01-01",
        "2025-03-01",
        "2025-03-25",
        "2025-04-01",
        "2031-01-01",
    )
]


class _ValueSampler(random.Random):
    """Sample from small sets of values so that ties and boundary values are common."""

    def sometimes_null(self, row: dict) -> dict:
        return {
            name: None if self.random() < 0.04 else value for name, value in row.items()
        }

    def account(self, count: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(-1, count + 2)

    def code(self, *common_values: str) -> str:
        text = (
            self.choice(common_values)
            if self.random() < 0.92
            else self.choice(["", "other", "Ünknown"])
        )
        padding = self.choice(
            ["", "", "", " ", "\t\r\n", "\N{NO-BREAK SPACE}\N{EM SPACE}"]
        )
        return padding + self.choice([text, text, text.upper()]) + padding

    def money(self) -> Decimal:
        common_values = ["10", "12", "12.000000001", "20", "0.333333333", "0", "-5"]
        return Decimal(
            self.choice(common_values)
            if self.random() < 0.99
            else "123456789012.123456789"
        )

    def pause(self, *minutes: int) -> timedelta:
        return timedelta(
            minutes=self.choice(minutes), microseconds=self.choice([0, 0, 0, 1, -1])
        )

    def moment(self) -> datetime:
        offset = self.pause(*range(-180, 181, 15), -1440, -720, 720, 1440)
        return self.choice(_BOUNDARY_TIMESTAMPS) + offset

    def day(self) -> date:
        return self.choice(_BOUNDARY_TIMESTAMPS[2:-1]).date() - timedelta(
            self.choice([0, 1, 30, 31, 400])
        )


def _versions(
    sampler: _ValueSampler, table_name: str, count: int, make_record
) -> list[dict]:
    """Generate one or more versions of each record, including duplicates and null keys."""
    key = RAW_TABLES[table_name].key
    rows = {}
    for record_id in range(count):
        record, event_time = make_record(record_id)
        for version in range(sampler.choice([1, 1, 2, 4])):
            extracted_at = event_time + sampler.pause(0, 30, 30, 60, 120, 1440, -15)
            if version:
                other_record, other_time = make_record(record_id)
                record = {
                    **record,
                    **dict(sampler.sample(sorted(other_record.items()), 2)),
                }
                extracted_at = sampler.choice(
                    [extracted_at, other_time, sampler.moment()]
                )
            row = {
                **sampler.sometimes_null({key: record_id, **record}),
                EXTRACTED_AT: extracted_at,
            }
            rows.setdefault((row[key], extracted_at), row)
    distinct = list(rows.values())
    shuffled = (
        distinct
        + sampler.choices(distinct, k=count // 10)
        + distinct[:1] * (count // 3)
    )
    sampler.shuffle(shuffled)
    return shuffled


def generate_adversarial_tables(seed: int, trips: int = 1200) -> dict[str, list[dict]]:
    """Generate adversarial data for all source tables.

    The only guarantee is that rows with the same ID and extraction timestamp are exact duplicates.
    """
    sampler = _ValueSampler(seed)
    num_riders = trips // 8
    num_drivers = trips // 25
    num_cities = 5
    dropoff_by_trip = {}

    def make_city(_):
        return {
            "country": sampler.code("Norland", "Süden"),
            "city_name": sampler.code("Ashby", "Brill"),
            "launch_date": sampler.day(),
        }, sampler.moment()

    def make_rider(_):
        event_time = sampler.moment()
        fields = {
            "country": sampler.code("Norland"),
            "referral_code": sampler.code('a,"b"\nc', "乗車"),
        }
        return {
            **fields,
            "signup_date": sampler.day(),
            "created_at": event_time,
        }, event_time

    def make_driver(_):
        event_time = sampler.moment()
        return {
            "city_id": sampler.account(num_cities),
            "vehicle_id": sampler.code(f"V{sampler.randrange(2 * num_drivers)}"),
            "driver_status": sampler.code(
                "active", "active", "active", "inactive", "suspended"
            ),
            "rating": Decimal(sampler.choice(["4.5", "5"])),
            "onboarding_date": sampler.day(),
            "created_at": event_time,
            "updated_at": event_time,
        }, event_time

    def make_event(_):
        event_time = sampler.moment()
        status = sampler.code("online", "online", "offline", "break")
        return {
            "driver_id": sampler.account(num_drivers),
            "status": status,
            "event_timestamp": event_time,
        }, event_time

    def make_trip(trip_id):
        requested_at = sampler.moment()
        pickup_at = requested_at + sampler.pause(0, 15, 15, -15)
        dropoff_at = pickup_at + sampler.pause(0, 15, 15, 15, 30, 60, -15, 3000)
        dropoff_by_trip.setdefault(trip_id, dropoff_at)
        rider_id = sampler.account(num_riders)
        return {
            "rider_id": rider_id,
            "driver_id": sampler.choice(
                [rider_id % num_drivers, sampler.account(num_drivers)]
            ),
            "city_id": sampler.account(num_cities),
            "vehicle_id": sampler.code("V1", "V2"),
            "status": sampler.code("completed", "completed", "completed", "cancelled"),
            "payment_method": sampler.code("card", "cash", "wallet"),
            "actual_fare": sampler.money(),
            "estimated_fare": sampler.money(),
            "surge_multiplier": Decimal(
                sampler.choice("0 1 1 1 1 1 1 1.5 2 10 10.000000001".split())
            ),
            "is_corporate": sampler.random() < 0.3,
            "requested_at": requested_at,
            "pickup_at": pickup_at,
            "dropoff_at": dropoff_at,
            "created_at": requested_at,
            "updated_at": dropoff_at,
        }, sampler.choice([requested_at, dropoff_at])

    def make_payment(_):
        trip_id = sampler.account(trips)
        event_time = dropoff_by_trip.get(trip_id, sampler.moment()) + sampler.pause(
            0, 0, 15, 60, -60, 120
        )
        return {
            "trip_id": trip_id,
            "amount": sampler.money(),
            "fee": sampler.money(),
            "currency": sampler.code("gbp", "eur"),
            "payment_status": sampler.code(
                "success", "success", "success", "failed", "pending"
            ),
            "payment_provider": sampler.code("stripe", "paypal"),
            "created_at": event_time,
        }, event_time

    tables = {
        "cities_raw": _versions(sampler, "cities_raw", num_cities, make_city),
        "riders_raw": _versions(sampler, "riders_raw", num_riders, make_rider),
        "drivers_raw": _versions(sampler, "drivers_raw", num_drivers, make_driver),
        "driver_status_events_raw": _versions(
            sampler, "driver_status_events_raw", trips, make_event
        ),
        "trips_raw": _versions(sampler, "trips_raw", trips, make_trip),
        "payments_raw": _versions(sampler, "payments_raw", trips, make_payment),
    }
    feed = _generate_adversarial_feed(sampler, tables)
    # Every generated rider has a recent trip, so add a long-inactive rider explicitly.
    inactive_rider = {"rider_id": -9, EXTRACTED_AT: _BOUNDARY_TIMESTAMPS[2]}
    tables["riders_raw"] += [inactive_rider] * 2
    tables["trips_raw"].append(
        {**inactive_rider, "trip_id": -9, "requested_at": at("2024-03-31T23:59")}
    )
    return {
        **tables,
        "extract_feed": feed,
        **_generate_adversarial_logs(sampler, trips, num_riders, num_cities),
    }


def _generate_adversarial_logs(
    sampler: _ValueSampler, trips: int, num_riders: int, num_cities: int
) -> dict[str, list[dict]]:
    quotes, reviews = [], []
    for record_id in range(trips // 2):
        quote_fields = {
            "rider_id": sampler.account(num_riders),
            "city_id": sampler.account(num_cities),
        }
        quote = sampler.sometimes_null({**quote_fields, "quoted_at": sampler.moment()})
        quotes.append({"quote_id": record_id, **quote})
        review_fields = {
            "trip_id": sampler.account(trips),
            "verdict": sampler.code("confirmed", "cleared"),
        }
        review = sampler.sometimes_null(
            {**review_fields, "reviewed_at": sampler.choice(_BOUNDARY_TIMESTAMPS[:3])}
        )
        reviews.append({"review_id": record_id, **review})
    return {
        "lost_quotes": quotes + quotes[:20],
        "fraud_reviews": reviews + reviews[:20],
    }


def _generate_adversarial_feed(
    sampler: _ValueSampler, tables: dict[str, list[dict]]
) -> list[dict]:
    feed = []
    for message_id in range(200):
        table_name = sampler.choice(sorted(tables))
        record = {
            k: v
            for k, v in sampler.choice(tables[table_name]).items()
            if sampler.random() < 0.9
        }
        corrupted = {
            **record,
            sampler.choice(list(RAW_TABLES[table_name].columns)): "n/a",
        }
        extended = {**record, "device": {"os": None, "trip_id": "x"}, "Tip": None}
        payload = sampler.choice(
            [record, record, record, corrupted, extended, _to_json(record)[:-1], None]
        )
        source_table = table_name if sampler.random() < 0.95 else table_name.upper()
        feed.append(
            make_message(
                message_id,
                source_table,
                payload,
                at("2025-04-02") + sampler.pause(0, 30, 60),
            )
        )
    return feed + feed[:10]
