"""Tests for raw layer reads and ingestion. The invalid payloads are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fareloom import Relations
from fareloom.sources import landing
from fareloom.sources.feed import decode_messages
from fareloom.sources.landing import land_raw
from fareloom.sources.raw import SourceError, enforce_schema
from fareloom.sources.schemas import CITIES, EXTRACTED_AT
from fareloom.storage import output_folder
from fareloom.streaming.current import stream_stg_trips
from tests.samples import (
    add_file,
    make_arrow_table,
    at,
    city,
    make_in_memory_relations,
    make_message,
    trip,
)
from tests.support import Interrupted, inject_failure, to_records, values


def make_raw_city_df(spark, **overrides):
    defaults = {
        "city_id": "1L",
        "country": "'x'",
        "city_name": "'y'",
        "launch_date": "DATE'2024-01-01'",
        EXTRACTED_AT: "TIMESTAMP'2024-01-01 00:00:00Z'",
    }
    columns = {**defaults, **overrides}
    return spark.range(1).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items() if sql)
    )


def test_enforce_schema_casts_in_utc_and_drops_undeclared_columns(awkward_spark):
    raw_df = make_raw_city_df(
        awkward_spark,
        city_id="'7'",
        launch_date="TIMESTAMP'2024-01-01 23:00:00Z'",
        mayor="'someone'",
        **{EXTRACTED_AT: "TIMESTAMP_NTZ'2024-10-06 02:15:00'"},
    )
    (row,) = to_records(enforce_schema(raw_df, CITIES))
    assert list(row.values()) == [7, "x", "y", date(2024, 1, 1), at("2024-10-06T02:15")]


@pytest.mark.parametrize("value", ["'seven'", "1.5"])
def test_invalid_cast_error_names_column(spark, value):
    with pytest.raises(
        Exception, match="cities_raw.city_id holds a value that is no bigint"
    ):
        enforce_schema(make_raw_city_df(spark, city_id=value), CITIES).collect()


def test_source_error_names_missing_column_or_table(spark, tmp_path):
    with pytest.raises(SourceError, match="cities_raw lacks the columns country"):
        enforce_schema(make_raw_city_df(spark, country=None), CITIES)
    with pytest.raises(SourceError, match="holds no table cities_raw"):
        Relations(spark, tmp_path)["stg_cities"]


def test_source_error_names_new_file_with_missing_column(spark, tmp_path, output):
    raw_dir = tmp_path / "raw lake"
    add_file(raw_dir, "trips_raw", [trip(1)])
    stream_stg_trips(spark, raw_dir, output)
    incomplete_table = make_arrow_table("trips_raw", [trip(2)]).drop_columns("status")
    pq.write_table(incomplete_table, raw_dir / "trips_raw" / "part-001.parquet")

    error_pattern = "trips_raw lacks the columns status in .*part-001"
    with pytest.raises(SourceError, match=error_pattern):
        Relations(spark, raw_dir)["trips_raw"]
    with pytest.raises(SourceError, match=error_pattern):
        stream_stg_trips(spark, raw_dir, output)


def test_landed_rows_take_precedence_over_extracted_rows_on_timestamp_tie(
    spark, output
):
    extracted_at = "2025-04-02T00:00"
    Path(output, "cities_raw").mkdir(parents=True)
    pq.write_table(
        make_arrow_table("cities_raw", [city(1, extracted_at)]),
        f"{output}/cities_raw/a.parquet",
    )
    feed = [
        make_message(
            n, "cities_raw", {"city_id": 1, "city_name": f"v{n}"}, extracted_at
        )
        for n in (2, 1)
    ]
    land_raw(spark, make_in_memory_relations(spark, extract_feed=feed), output)
    assert values(Relations(spark, output)["stg_cities"], "city_name") == [("v2",)]


def test_reads_raw_tables_from_catalog(spark):
    spark.sql("CREATE NAMESPACE extracts")
    make_in_memory_relations(spark, cities_raw=[city(4)])[
        "cities_raw"
    ].write.saveAsTable("extracts.cities_raw")
    assert values(Relations(spark, "catalog:extracts")["dim_city"], "city_id") == [(4,)]


def test_rejects_output_folder_containing_input(spark, tmp_path):
    for output_dir in (tmp_path, tmp_path / "raw"):
        with pytest.raises(ValueError, match="holds the input"):
            output_folder(spark, str(output_dir), [str(tmp_path / "raw")])
    assert output_folder(spark, str(tmp_path / "ra"), [str(tmp_path / "raw")])


# Valid trips_raw payloads as (payload, decoded field, expected value).
VALID_PAYLOAD_CASES = [
    ('{"trip_id": 9223372036854775807}', "record_id", 2**63 - 1),
    (' {"trip_id": "-5"}\n', "record_id", -5),
    ('{"trip_id": 1, "trip_id": 2}', "record_id", 2),
    ('{"Trip_Id": "x", "amount": "x", "extra": {"trip_id": "x"}}', "record_id", None),
    ('{"trip_id": null, "_airbyte_extracted_at": "x"}', "record_id", None),
    (
        '{"actual_fare" : 12345678901234567.123456789}',
        "actual_fare",
        Decimal("12345678901234567.123456789"),
    ),
    ('{"actual_fare": "0.0000000005"}', "actual_fare", Decimal("0.000000001")),
    (
        '{"extra": [1.5, {"a": 2.5}], "actual_fare": -1.5e2}',
        "actual_fare",
        Decimal(-150),
    ),
    (r'{"status": " a\": 1.50 \\", "actual_fare": 1.5}', "status", ' a": 1.50 \\'),
    (
        '{"note": "%s", "actual_fare": 0.1}' % ('\\": 1.5' * 20_000),
        "actual_fare",
        Decimal("0.1"),
    ),
    ('{"vehicle_id": 12}', "vehicle_id", "12"),
    ('{"is_corporate": "true"}', "is_corporate", True),
    (
        '{"pickup_at": "2025-04-01T02:00:00.5+02:00"}',
        "pickup_at",
        at("2025-04-01T00:00:00.5"),
    ),
    ('{"pickup_at": "2025-04-01T02:00Z"}', "pickup_at", at("2025-04-01T02:00")),
]
MALFORMED_PAYLOADS = [
    *(None, "", "null", "7", '"text"', "timeout", '[{"trip_id": 1}]', '{"trip_id": 1'),
    *('{"trip_id": 1} x', "{}{}", "{},{}", "{}]", "{'trip_id': 1}", '{"trip_id": 1,}'),
    *(
        '{"actual_fare": NaN}',
        '{"actual_fare": 01.5}',
        '{"actual_fare": 1.}',
        '{"extra": [1,}',
    ),
    '{},{"_end_of_payload": "1"}]',
]
INVALID_VALUE_PAYLOADS = [
    *('{"trip_id": 9223372036854775808}', '{"trip_id": 1.5}', '{"trip_id": ""}'),
    *(
        '{"trip_id": " 1"}',
        '{"trip_id": "1\\n"}',
        '{"trip_id": true}',
        '{"trip_id": [1]}',
    ),
    *('{"actual_fare": 1e29}', '{"actual_fare": "1,5"}', '{"actual_fare": "NaN"}'),
    *('{"is_corporate": "yes"}', '{"is_corporate": 1}', '{"pickup_at": 1743465600}'),
    *('{"pickup_at": "2025-04-01T00:00:00"}', '{"pickup_at": "2025-02-30T00:00:00Z"}'),
]


def decode(spark, payloads, table="trips_raw"):
    feed = [
        make_message(message_id, table, payload)
        for message_id, payload in enumerate(payloads)
    ]
    messages_df = make_in_memory_relations(spark, extract_feed=feed)["extract_feed"]
    return to_records(decode_messages(messages_df), "message_id")


def test_valid_payloads_decode_to_expected_values(awkward_spark):
    decoded_rows = decode(
        awkward_spark, [payload for payload, _, _ in VALID_PAYLOAD_CASES]
    )
    actual = [
        (row["outcome"], row[field])
        for row, (_, field, _) in zip(decoded_rows, VALID_PAYLOAD_CASES)
    ]
    assert actual == [("landed", value) for _, _, value in VALID_PAYLOAD_CASES]


@pytest.mark.parametrize(
    ("table", "payloads", "outcome"),
    [
        ("trips_raw", MALFORMED_PAYLOADS, "malformed"),
        ("trips_raw", INVALID_VALUE_PAYLOADS, "bad_value"),
        (
            "cities_raw",
            ['{"launch_date": "2025"}', '{"launch_date": "2023-02-29"}'],
            "bad_value",
        ),
        ("Trips_raw", ['{"trip_id": 1}', None], "unknown_table"),
    ],
)
def test_invalid_messages_are_rejected(spark, table, payloads, outcome):
    actual = [
        (r["payload"], r["outcome"], r["record_id"])
        for r in decode(spark, payloads, table)
    ]
    assert actual == [(payload, outcome, None) for payload in payloads]


def test_decoder_matches_strict_json_parser_on_fuzzed_payloads(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_strict_json(payload):
        try:
            record = json.loads(
                payload, parse_float=str, parse_constant=reject_constant
            )
        except ValueError:
            return None
        return record if isinstance(record, dict) else None

    valid_payload = r'{"a": [1, {"b": -2.5e3}], "vehicle_id": 10.50, "c": null, "status": "x\": 1.0 \\"}'
    rng, payloads = random.Random(4), []
    for _ in range(5000):
        text = valid_payload
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            inserted = rng.choice(["", "\t", *'{}[]",:\\ .e-01/'])
            text = text[:position] + inserted + text[position + rng.randint(0, 2) :]
        payloads.append(text)

    for row in decode(spark, payloads):
        record = parse_strict_json(row["payload"])
        assert (row["outcome"] == "malformed") == (record is None), row["payload"]
        for name, value in (record or {}).items():
            if name in ("vehicle_id", "status") and isinstance(value, str):
                assert row[name] == value, row["payload"]


def test_messages_land_exactly_once_across_failures_and_reruns(
    spark, output, monkeypatch
):
    first_feed = [
        make_message(1, "cities_raw", {"city_id": 1}),
        make_message(2, "cities_raw", "{"),
    ]
    second_feed = first_feed * 2 + [
        make_message(3, "cities_raw", {"city_name": " B "}, "2025-04-03T00:00")
    ]
    land_raw(spark, make_in_memory_relations(spark, extract_feed=first_feed), output)

    inject_failure(
        monkeypatch, landing, "store_table", lambda _, path: "/receipts/" in path
    )
    with pytest.raises(Interrupted):
        land_raw(
            spark, make_in_memory_relations(spark, extract_feed=second_feed), output
        )
    for _ in range(2):
        receipts_df = land_raw(
            spark, make_in_memory_relations(spark, extract_feed=second_feed), output
        )

    outcomes = values(receipts_df, "message_id", "outcome")
    assert outcomes == [(1, "landed"), (2, "malformed"), (3, "landed")]
    assert values(
        Relations(spark, output)["cities_raw"], "city_id", "city_name", EXTRACTED_AT
    ) == [
        (1, None, at("2025-04-02")),
        (None, " B ", at("2025-04-03")),
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine", recursiveFileLookup=True)
    assert values(quarantine_df, "message_id", "payload", "reason") == [
        (2, "{", "malformed")
    ]

    third_feed = [first_feed[0], make_message(4, "cities_raw", {"city_id": 4})]
    receipts_df = land_raw(
        spark, make_in_memory_relations(spark, extract_feed=third_feed), output
    )
    assert values(receipts_df, "message_id") == [(1,), (4,)]


CITY_IDS = [-(2**63), -3, 0, 1, *range(5_000_000_000, 5_000_000_090), 2**63 - 1, None]
