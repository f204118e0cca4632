"""A full set of small test tables with skewed keys and deliberately malformed text."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from fraudlens.schemas import TRANSACTION_SCHEMA, WATCHLIST_FIELDS
from fraudlens.sources.exports import EXPORT_SCHEMAS
from tests.samples import (
    START_TIME,
    make_arrow_table,
    at,
    generate_skewed_log,
    customer,
    make_watchlist_file,
    make_payload,
    raw_file,
    raw_message,
)

_TIME_OFFSETS_SECONDS = (-86_400, 0, 300, 3_600, 86_400, 39 * 86_400)


def _messages(rng: random.Random) -> list[dict]:
    log_messages = [
        raw_message(
            make_payload(**{name: row[name] for name in TRANSACTION_SCHEMA}),
            (row["received_at"] - START_TIME).total_seconds(),
        )
        for row in generate_skewed_log(300, seed=2)
    ]
    edge_case_payloads = [
        None,
        "",
        "[]",
        "17",
        make_payload()[:-5],
        f"[{make_payload()}]",
        make_payload(amount="12.5", is_international="yes"),
        make_payload(card_number=4000123412341234, extra={"nested": [1]}),
        make_payload(transaction_timestamp="10/01/2025"),
        make_payload(transaction_timestamp="2025-01-10T23:30:00.250-05:00", amount=500),
        f'{make_payload()}],"x":[1',
        make_payload(transaction_timestamp="31/01/2025 23:59").replace(
            "amount", "Amount"
        ),
        make_payload(transaction_timestamp="30/02/2025 10:00").replace(
            "customer_id", "CUSTOMER_ID"
        ),
        make_payload(transaction_timestamp="01/02/2025 24:00"),
        make_payload(Customer_Id="C2").replace("customer_id", "CUSTOMER_ID"),
        make_payload(Customer_Id="C2", customer_id=None),
        make_payload(
            app_build=2**63 - 1,
            terminal={"kind": 5, "tags": ["a", None, "a", 1.5, ['"']]},
        ),
        make_payload(app_build=2**63, terminal={"kind": '"quoted"', "tags": '["a"]'}),
        make_payload(app_build="7", terminal='{"kind": "text"}'),
        make_payload(app_build=7.0, terminal={"Kind": "pos", "tags": []}),
    ]
    all_messages = log_messages + [raw_message(text) for text in edge_case_payloads]
    return [row | {"msg_partition": rng.choice([0, 0, 1, 2])} for row in all_messages]


def _generate_customer_changes(rng: random.Random) -> list[dict]:
    changes = [
        customer(
            rng.choice([None, f" C{customer_num} ", *[f"C{customer_num}"] * 8]),
            card_number=rng.choice([None, f"{customer_num:04}"]),
            first_name=rng.choice([None, "", "Zoë <b>"]),
            last_name=rng.choice([None, "Example\t"]),
            email=rng.choice([None, "nowhere", "a@slow.example", "a@mail.example"]),
            age=rng.choice([None, 0, *[30] * 8]),
            account_open_date=rng.choice(
                [None, "2023-02-30", "2023-2-3", " 2023-02-03 "]
            ),
            transaction_limit=rng.choice([None, 0.0, 100.0, 120.0, 200_000.0]),
            risk_score=rng.choice([None, 49.9, 50.0, 80.0]),
            customer_segment=rng.choice([None, "Gold"]),
            preferred_spending_min=5.0,
            preferred_spending_max=rng.choice([None, 100.0]),
            preferred_city="london",
            preferred_country="INDIA",
            trusted_device_id=rng.choice(
                [None, f"D{customer_num}", f"D{customer_num}"]
            ),
            update_timestamp=rng.choice([None, *map(at, _TIME_OFFSETS_SECONDS)]),
        )
        for customer_num in [0] * 12 + list(range(35)) * 2
    ]
    return changes + changes[:5]


def _files(rng: random.Random) -> list[dict]:
    entries = [
        make_watchlist_file(
            rng.choice(_TIME_OFFSETS_SECONDS),
            watchlist_id=rng.choice(
                [None, " ", "wl3", "WL1", "WL1", "WL1", f"WL{rng.randrange(20):03}"]
            ),
            entity_id=rng.choice(
                [None, "0000", " 0007 ", "0013", "D4", "C9", 4000123412341234]
            ),
            watch_type=rng.choice([None, "CARD", "CARD", "DEVICE", "CUSTOMER"]),
            effective_from=rng.choice(
                [
                    "unknown",
                    "2025-01-10",
                    *[at(s).isoformat() for s in _TIME_OFFSETS_SECONDS],
                ]
            ),
            status=rng.choice(["ACTIVE", "ACTIVE", "INACTIVE"]),
            risk_level=rng.choice([None, "HIGH", "high", "LOW"]),
        )
        for _ in range(70)
    ]
    typed_fields = {
        "n": 1,
        "ratio": 0.5,
        "flag": True,
        "tags": ["a"],
        "a `b`.c": {"d": 1},
        "": "blank",
        "void": None,
    }
    mistyped_fields = {
        "n": 2**63,
        "ratio": "1",
        "flag": "true",
        "tags": {},
        "a `b`.c": "{}",
        "": [1],
        "void": False,
    }
    entries += [
        make_watchlist_file(-9 * 86_400, **typed_fields, FLAG=0, source_file_path="x"),
        make_watchlist_file(**mistyped_fields, later=None),
    ]
    return [
        *entries,
        make_watchlist_file(Status="x", score=1.5),
        raw_file(""),
        raw_file('{"watchlist_id": "WL99"'),
    ]


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> None:
    rng = random.Random(0)
    csv_lines = [
        ",".join(WATCHLIST_FIELDS),
        "WL020,007",
        " wl21 ,,CARD",
        'WL22,"1,""2"""',
        "X1,3",
        ",4",
    ]
    csv_lines += [f"WL{number},{number}" for number in range(20)]
    rows_by_table = {
        "card_transactions": generate_skewed_log(900, seed=1),
        "transaction_messages": _messages(rng),
        "customer_versions": _generate_customer_changes(rng),
        "merchants": [
            {"merchant_id": "M0", "merchant_risk": "LOW", "is_blacklisted": False},
            {"merchant_id": "M1", "merchant_risk": "HIGH"},
            {"merchant_id": "M2", "merchant_risk": "high", "is_blacklisted": True},
            {"merchant_id": "idle"},
        ],
        "watchlist_files": _files(rng),
        "watchlist_sheet": [
            {"line_id": line_id, "csv_line": line}
            for line_id, line in enumerate(csv_lines * 2)
        ],
        "fraud_labels": [
            {
                "record_id": rng.randrange(999),
                "is_fraud": is_fraud,
                "labelled_at": START_TIME,
            }
            for is_fraud in [None, False, True] * 100
        ],
    }
    for table, schema in EXPORT_SCHEMAS.items():
        (table_dir := output_dir / f"{table}.parquet").mkdir()
        for part in range(2):
            rows = [] if empty else rows_by_table[table][part::2]
            pq.write_table(
                make_arrow_table(schema, rows), table_dir / f"part-{part}.parquet"
            )
