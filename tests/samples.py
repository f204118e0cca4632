"""Builders for small test inputs. All people, cards and addresses are synthetic."""

import json
import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fraudlens import schemas
from fraudlens.sources.files import stream_parquet
from fraudlens.storage.warehouse import Warehouse

START_TIME = datetime(2025, 1, 10, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = count(1)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema: schemas.Columns, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_dataframe(
    spark: SparkSession, schema: schemas.Columns, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column."""
    rows = [
        tuple(row.values())
        for row in df.select(*columns).orderBy(*columns).toArrow().to_pylist()
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def make_auth_record(offset_seconds: float = 0, **changes) -> dict:
    """Build an authorisation log record with typical defaults and optional overrides."""
    record_id = next(_id_counter)
    return {
        "record_id": record_id,
        "transaction_id": f"TXN{record_id:08}",
        "customer_id": "C1",
        "card_number": "0001",
        "merchant_id": "M1",
        "merchant_name": "Corner Shop",
        "merchant_category": "Grocery",
        "amount": 50.0,
        "currency": "INR",
        "transaction_type": "PURCHASE",
        "payment_channel": "POS",
        "device_id": "D1",
        "city": "Pune",
        "country": "India",
        "transaction_timestamp": at(offset_seconds),
        "is_international": False,
        "status": "APPROVED",
        "received_at": at(offset_seconds),
    } | changes


def raw_message(text: str | None, arrival: float = 0) -> dict:
    return {
        "msg_key": b"key",
        "msg_value": None if text is None else text.encode(),
        "topic": "transactions",
        "msg_partition": 0,
        "msg_offset": next(_id_counter),
        "msg_timestamp": at(arrival),
    }


def make_payload(offset_seconds: float = 0, **changes) -> str:
    fields = {
        name: value
        for name, value in make_auth_record(offset_seconds).items()
        if name in schemas.TRANSACTION_SCHEMA
    }
    return json.dumps(fields | changes, default=datetime.isoformat)


def make_message(offset_seconds: float = 0, **changes) -> dict:
    """Build a broker message whose arrival time equals its transaction's event time."""
    return raw_message(make_payload(offset_seconds, **changes), offset_seconds)


def customer(customer_id: str | None = "C1", **changes) -> dict:
    return {
        "change_id": next(_id_counter),
        "customer_id": customer_id,
        "card_number": "0001",
        "first_name": "Ada",
        "last_name": "Example",
        "email": "ada@mail.example",
        "age": 40,
        "country": "India",
        "account_open_date": "2024-01-01",
        "transaction_limit": 100.0,
        "risk_score": 10.0,
        "trusted_device_id": "D1",
        "update_timestamp": at(-86_400),
    } | changes


def raw_file(text: str, arrival: float = 0) -> dict:
    return {
        "file_path": f"entry-{next(_id_counter):08}.json",
        "modified_at": at(arrival),
        "file_text": text,
    }


def make_watchlist_file(offset_seconds: float = 0, **changes) -> dict:
    """Build a watchlist file record whose arrival time equals its entry's effective time."""
    entry = {
        "watchlist_id": "WL1",
        "entity_id": "0001",
        "watch_type": "CARD",
        "effective_from": at(offset_seconds).isoformat(),
        "action": "BLOCK",
        "status": "ACTIVE",
        "risk_level": "HIGH",
    }
    return raw_file(json.dumps(entry | changes), offset_seconds)


def generate_skewed_log(num_rows: int, seed: int) -> list[dict]:
    """Generate a log where one customer has about half the rows, with many ties, nulls and duplicate IDs."""
    rng = random.Random(seed)

    def generate_record(record_id: int) -> dict:
        offset_seconds = rng.choice(
            [0, 3_300, 86_400, 40 * 86_400]
        ) + 10 * rng.randrange(num_rows // 6)
        customer_num = rng.choice([0, rng.randrange(1, 40)])
        return make_auth_record(
            offset_seconds,
            record_id=record_id,
            transaction_id=rng.choice(
                [None, "", *[f"TXN{rng.randrange(num_rows)}"] * 30]
            ),
            customer_id=rng.choice(
                [None, f" C{customer_num}", *[f"C{customer_num}"] * 30]
            ),
            card_number=rng.choice(
                [None, f"{customer_num + 100:04}", *[f"{customer_num:04}"] * 5]
            ),
            merchant_id=rng.choice([None, "unknown", "M0", "M0", "M1", "M2"]),
            merchant_category=rng.choice([None, "Grocery", "GROCERY", "Fuel"]),
            amount=rng.choice(
                [None, -5.0, 0.0, 5.0, 12.5, 20.0, 20.25, 100.0, 100_000.0, 150_000.0]
            ),
            currency=rng.choice([None, "INR", "INR", "USD"]),
            payment_channel=rng.choice([None, "POS", "pos", "ATM"]),
            status=rng.choice([None, "APPROVED", "DECLINED", "completed", "failed"]),
            device_id=rng.choice(
                [
                    None,
                    f"D{customer_num}",
                    f"D{customer_num}",
                    f"D{customer_num + (customer_num % 5 > 0)}",
                ]
            ),
            city=rng.choice([None, "Delhi", "London", "LONDON"]),
            country=rng.choice([None, "India", " india ", "UK"]),
            is_international=rng.choice([None, False, True]),
            received_at=at(
                offset_seconds + rng.choice([-60, 0, 0, 0, 20, 601, 90_000])
            ),
        )

    return [
        generate_record(record_id)
        for record_id in rng.sample(range(num_rows), num_rows)
    ]


class FileStreamSource:
    """A Parquet streaming source backed by a directory that tests add files to."""

    def __init__(
        self, spark: SparkSession, folder: Path, layout: schemas.Columns
    ) -> None:
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self.stream = stream_parquet(spark, str(folder), layout)

    def add(self, *rows: Mapping) -> DataFrame:
        pq.write_table(
            make_arrow_table(self.layout, rows),
            self.folder / f"{uuid.uuid4().hex}.parquet",
        )
        return self.stream

    def snapshot(self) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(self.layout)).parquet(
            str(self.folder)
        )


def drop_last_commit(warehouse: Warehouse, stream_name: str) -> None:
    """Simulate a crash after the stream's last micro-batch was written but before it was committed."""
    commits_dir = Path(
        warehouse.checkpoint_of(stream_name).removeprefix("file:"), "commits"
    )
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(monkeypatch) -> list[tuple[str, str]]:
    """Return a list that records the table name and physical plan of each subsequent write."""
    writes, original_write = [], Warehouse._write

    def record_write(warehouse, table, df, *args, **kwargs):
        writes.append((table.name, get_executed_plan(df)))
        original_write(warehouse, table, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "_write", record_write)
    return writes


def list_files(warehouse: Warehouse, pattern: str = "**/*.parquet") -> set[Path]:
    return set(Path(warehouse.root.path.removeprefix("file:")).glob(pattern))


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the same warehouse root, simulating a new process with an empty catalog."""
    return Warehouse(warehouse.spark, warehouse.root.path, f"again_{uuid.uuid4().hex}")
