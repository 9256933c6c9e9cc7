"""Generate a small extract full of edge cases: ties, conflicting duplicates, skewed keys, nulls and malformed data.

All values, including the malformed messages, are synthetic test data.
"""

import json
import random
from datetime import timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from shoptrail import schemas
from tests.helpers import make_arrow_table, utc_timestamp

TABLE_SCHEMAS = {
    "queue_messages": schemas.DELIVERY,
    "bronze_events": schemas.INGESTED_EVENT,
    "silver_events": schemas.TIMESTAMPED_EVENT,
    "app_users": schemas.USERS,
    "app_products": schemas.PRODUCTS,
    "incoming_users": {"load_seq": "bigint", **schemas.USERS},
    "incoming_products": {"load_seq": "bigint", **schemas.PRODUCTS},
}

_USER_IDS = [
    "",
    "U_hot",
    "u_hot",
    "U_é",
    "U_😀",
    "U_\uffee",
    *(f"U_{n}" for n in range(40)),
]
_PRODUCT_IDS = [
    "",
    "P_hot",
    "P_hot ",
    "P_😀",
    "P_\uffee",
    *(f"P_{n}" for n in range(25)),
]
_AMOUNTS = [
    None,
    0.0,
    -0.0,
    1.005,
    -2.675,
    0.1 + 0.2,
    19.99,
    250.0,
    1234.565,
    1e10,
    float("nan"),
    float("inf"),
]
_EVENT_GAPS_SECONDS = [0, 0, 1, 59, 899, 900, 1799, 1800, 1801, 3599, 3600, 5400]
_INGEST_DELAYS_SECONDS = [
    0,
    0,
    3,
    3,
    3,
    70,
    3600,
    10_800,
    10_801,
    -5,
    -10_800,
    -10_801,
    15_000,
    90_000,
]
_MALFORMED_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30T10:00:00Z",
    "2025-04-12T25:00:00Z",
    "2025",
    "10:00:00",
    "2025-4-1",
]
_MALFORMED_BODIES = [
    "",
    " ",
    "null",
    "7",
    '"ping"',
    "[]",
    '[{"event_id":"x"}]',
    '{"event_id":"x"} {}',
    "{'event_id':'x'}",
]


def write_extract(output_dir: Path, **tables: list[dict]) -> str:
    """Write an extract as Parquet files. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_extract(output_dir: Path) -> str:
    return write_extract(output_dir)


def write_edge_case_extract(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    return write_extract(
        output_dir,
        queue_messages=_generate_deliveries(rng),
        bronze_events=_generate_bronze_records(
            rng,
            [
                "2025-04-10 23:00",
                "2025-04-12 08:30",
                "2025-04-13 11:00",
                "2025-04-13 23:00",
            ],
        ),
        silver_events=_generate_silver_records(rng),
        app_users=[_generate_user(rng, user_id) for user_id in _USER_IDS[:-8]],
        app_products=[
            _generate_product(rng, product_id) for product_id in _PRODUCT_IDS[:-6]
        ],
        incoming_users=_generate_incoming_records(
            rng, [_generate_user(rng, rng.choice(_USER_IDS[-12:-2])) for _ in range(30)]
        ),
        incoming_products=_generate_incoming_records(
            rng,
            [
                _generate_product(rng, rng.choice(_PRODUCT_IDS[-9:-2]))
                for _ in range(20)
            ],
        ),
    )


def _generate_user(rng: random.Random, user_id: str) -> dict:
    created_at = utc_timestamp(
        rng.choice(
            [
                "2024-12-29 23:59:59",
                "2024-12-30 00:00",
                "2025-03-09 20:00",
                "2025-04-08 10:00",
            ]
        )
    )
    return {
        "user_id": user_id,
        "created_at": created_at,
        "updated_at": created_at,
        "country": rng.choice(["XA", "xa", ""]),
        "city": rng.choice(["Alder", "Birch "]),
        "signup_channel": rng.choice(["ads", "Ads", "organic", ""]),
        "device_preference": rng.choice(["web", "ios"]),
        "is_active": rng.random() < 0.8,
    }


def _generate_product(rng: random.Random, product_id: str) -> dict:
    return {
        "product_id": product_id,
        "created_at": utc_timestamp("2024-05-01 00:00"),
        "updated_at": utc_timestamp("2024-06-01 00:00"),
        "category": rng.choice(["toys", "Toys", "tools", ""]),
        "brand": rng.choice(["Acme", "Zenith", " "]),
        "price": Decimal(rng.choice(["0.00", "12.50", "99999999.99"])),
        "is_active": rng.random() < 0.8,
        "currency": "XTS",
        "inventory_status": rng.choice(["in_stock", "limited"]),
    }


def _generate_incoming_records(rng: random.Random, records: list[dict]) -> list[dict]:
    for record, load_seq in zip(records, rng.sample(range(1000), len(records))):
        if rng.random() < 0.3:
            record[rng.choice(list(record))] = None
        record["load_seq"] = load_seq
    return records


def _choose_skewed_key(
    rng: random.Random, hot_key: str, other_keys: list[str]
) -> str | None:
    return rng.choices([hot_key, None, rng.choice(other_keys)], [3, 1, 6])[0]


def _generate_event(rng: random.Random, event_id: str, base_times: list[str]) -> dict:
    event_time = utc_timestamp(rng.choice(base_times)) + timedelta(
        seconds=rng.choice(_EVENT_GAPS_SECONDS)
    )
    ingest_time = event_time + timedelta(
        seconds=rng.choice(_INGEST_DELAYS_SECONDS),
        microseconds=rng.choice([0, 0, 999_999]),
    )
    return {
        "event_id": event_id,
        "event_type": rng.choices(schemas.EVENT_TYPES, [5, 3, 2, 2])[0],
        "event_time": f"{event_time:%Y-%m-%dT%H:%M:%SZ}",
        "user_id": _choose_skewed_key(rng, "U_hot", _USER_IDS),
        "session_id": _choose_skewed_key(
            rng, "S_hot", ["", *(f"S_{n}" for n in range(60))]
        ),
        "ingest_source": rng.choice([None, "site", "app"]),
        "device_type": rng.choice([None, "web", "Web", "ios", ""]),
        "ip": rng.choice([None, "", "S_1", *(f"192.0.2.{n}" for n in range(9))]),
        "user_agent": rng.choice([None, 'says "hi"\\\n\r\u2028', "agent 😀"]),
        "country": rng.choice([None, "", "XA", "xa"]),
        "city": rng.choice([None, "Alder", "Birch "]),
        "product_id": _choose_skewed_key(rng, "P_hot", _PRODUCT_IDS),
        "quantity": rng.choice([None, -1, 0, 1, 3, 2**31 - 1]),
        "cart_value": rng.choice(_AMOUNTS),
        "cart_item_count": rng.choice([None, 1, 2]),
        "order_id": rng.choice(
            [None, "", f"O_{rng.randrange(60)}", f"O_{rng.randrange(60)}"]
        ),
        "amount": rng.choice(_AMOUNTS),
        "currency": rng.choice([None, "XTS"]),
        "payment_method": rng.choice([None, "card", "cod"]),
        "items": rng.choice([None, '[{"quantity":1}]']),
        "search_term": rng.choice(
            [
                None,
                "",
                " \t",
                "Red  Kettle",
                "red\nkettle ",
                "CAFÉ",
                "café",
                "\u00a0café",
            ]
        ),
        "results_count": rng.choice([None, 0, 12]),
        "ingest_time": ingest_time,
        "event_time_ts": event_time,
        "ingest_time_ts": ingest_time,
    }


def _make_redelivery(rng: random.Random, record: dict) -> dict:
    ingest_time = record["ingest_time"] + timedelta(
        seconds=rng.choice([0, 2, 4000, 80_000])
    )
    return {**record, "ingest_time": ingest_time, "ingest_time_ts": ingest_time}


def _generate_silver_records(rng: random.Random) -> list[dict]:
    base_times = [
        "2025-01-09 23:00",
        "2025-03-10 23:00",
        "2025-03-27 08:30",
        "2025-03-28 08:30",
        "2025-03-28 09:30",
    ]
    base_times += ["2025-04-07 23:00", "2025-04-09 23:00", "2025-04-11 12:00"]
    records = [
        _generate_event(rng, f"e{rng.randrange(1500)}", base_times) for _ in range(900)
    ]
    records += [_make_redelivery(rng, record) for record in rng.sample(records, 150)]
    # Rows with the same (event_id, ingest_time) must be exact duplicates; other rows may differ in any column.
    first_by_key = {}
    return [
        first_by_key.setdefault((record["event_id"], record["ingest_time"]), record)
        for record in records
    ]


def _generate_bronze_records(rng: random.Random, base_times: list[str]) -> list[dict]:
    records = [
        _generate_event(
            rng, _choose_skewed_key(rng, "", [f"e{n}" for n in range(250)]), base_times
        )
        for _ in range(500)
    ]
    for record in records:
        event_time = record["event_time_ts"]
        record["event_time"] = rng.choice(
            [
                *[record["event_time"]] * 4,
                f" {record['event_time']} ",
                f"{event_time:%Y-%m-%d %H:%M:%S}.250",
                f"{event_time:%Y-%m-%dT%H:%M}Z",
                f"{event_time:%Y-%m-%d}",
                event_time.astimezone(
                    timezone(-timedelta(hours=3, minutes=30))
                ).isoformat(),
                rng.choice(
                    [
                        *_MALFORMED_TIMESTAMPS,
                        "1969-12-31T23:59:59.5Z",
                        "2037-06-01T12:00:00Z",
                    ]
                ),
            ]
        )
        if rng.random() < 0.1:
            record["event_type"] = rng.choice([None, "Purchase", "search ", "refund"])
    records += [_make_redelivery(rng, record) for record in rng.sample(records, 80)]
    return [*records, {"ingest_time": utc_timestamp(base_times[0])}]


def _generate_deliveries(rng: random.Random) -> list[dict]:
    deliveries = []
    for record in _generate_bronze_records(
        rng, ["2025-04-14 23:00", "2025-04-15 07:00"]
    ):
        message = {
            name: record.get(name) for name in schemas.MESSAGE if rng.random() < 0.95
        }
        message = {
            name: str(value) if str(value) in ("nan", "inf") else value
            for name, value in message.items()
        }
        if rng.random() < 0.4:
            field = rng.choice(
                ["amount", "quantity", "city", "items", "User_Id", "extra"]
            )
            message[field] = rng.choice(
                ["12", 1.5, 99_999_999_999, True, [3, {"b": "é"}], {"amount": 1}, 7]
            )
        body = json.dumps(
            message, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 2])
        )
        body = rng.choices(
            [body, body[: rng.randrange(len(body))], rng.choice(_MALFORMED_BODIES)],
            [16, 1, 1],
        )[0]
        deliveries.append({"delivered_at": record["ingest_time"], "body": body})
    delivery_ids = rng.sample(range(10_000), len(deliveries))
    return [
        {"delivery_id": delivery_id, **delivery}
        for delivery_id, delivery in zip(delivery_ids, deliveries)
    ]
