"""Small test tables covering edge cases. All accounts, addresses and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ringtrace.learning.training import init_network
from ringtrace.settings import SCORER_SHAPE
from ringtrace.sources.models import iter_tensors
from ringtrace.sources.transactions import (
    LABELED_FIELDS,
    TRANSACTION_FIELDS,
    from_records,
)

_ARROW_TYPES = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64()}
_ARROW_FIELDS = [
    (name, _ARROW_TYPES[dtype]) for name, dtype in TRANSACTION_FIELDS.items()
]

SCHEMAS = {
    "txn_history": [
        ("row_seq", pa.int64()),
        *_ARROW_FIELDS,
        ("fraud_ring_id", pa.int64()),
    ],
    "txn_incoming": [
        ("row_seq", pa.int64()),
        ("batch_date", pa.date32()),
        *_ARROW_FIELDS,
    ],
    "csv_lines": [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
    ],
    "score_requests": [
        ("request_id", pa.int64()),
        ("received_at", pa.timestamp("us")),
        ("payload", pa.string()),
    ],
    "ring_overrides": [
        ("override_seq", pa.int64()),
        ("acc_num", pa.string()),
        ("fraud_ring_id", pa.int64()),
    ],
    "model_weights": [
        ("model_name", pa.string()),
        ("tensor", pa.string()),
        ("row_no", pa.int32()),
        ("weights", pa.list_(pa.float32())),
    ],
}

EDGE_CASE_ACCOUNTS = [
    "",
    " 7",
    "7 ",
    "007",
    "a,b",
    'q"q',
    "b\\",
    "x\ny",
    "r\r\nn",
    "#c",
    "[z]",
    "null",
]
UNICODE_AND_LONG_ACCOUNTS = ["é", "é", "ｗ", "𝐰", "L" * 300]
ACCOUNT_NUMBERS = [
    *EDGE_CASE_ACCOUNTS,
    *UNICODE_AND_LONG_ACCOUNTS,
    *map(str, range(73)),
]
RING_IDS = [-4, 12, 977, 5_000_000_123]
OVERRIDES = [
    ("3", 5),
    ("3", 900),
    ("3", None),
    ("4", 0),
    (None, 1),
    ("3 ", 2),
    ("", 8),
    ("#c", 8),
]
CSV_HEADER = ",".join(LABELED_FIELDS)


def transactions(spark: SparkSession, *partial_records: dict) -> DataFrame:
    """Build a cleaned transactions DataFrame from partial records, with a default transaction ID."""
    return from_records(
        spark, [{"trans_num": "t", **record} for record in partial_records]
    )


def payments(count: int, seed: int) -> list[dict]:
    """Generate rows with IP and zip skew, a multi-region account, a long chain, ties and nulls."""
    rng = random.Random(seed)

    def maybe_replace(default, *alternatives):
        return rng.choice(alternatives) if rng.random() < 0.08 else default

    records = []
    for _ in range(count):
        account_idx = 20 if rng.random() < 0.1 else rng.randrange(len(ACCOUNT_NUMBERS))
        region = rng.randrange(12) if account_idx == 20 else account_idx // 8
        uses_gateway = account_idx % 2 == 0 and rng.random() < 0.6
        ip = (
            "gateway"
            if uses_gateway
            else f"10.0.0.{(account_idx + rng.randrange(2)) // 4}"
        )
        zip_code = (
            "00500" if account_idx % 3 == 0 and rng.random() < 0.4 else f"{region:05d}"
        )
        ring_id = (
            RING_IDS[account_idx // 6] if account_idx < 6 * len(RING_IDS) else None
        )
        records.append(
            {
                "acc_num": maybe_replace(
                    ACCOUNT_NUMBERS[account_idx], None, ACCOUNT_NUMBERS[account_idx]
                ),
                "trans_num": maybe_replace(f"t{rng.randrange(count)}", None),
                "amt": maybe_replace(
                    rng.randrange(-500, 9000) / 100, None, np.nan, np.inf, 0.0, -0.0
                ),
                "state": maybe_replace(
                    rng.choice(["AA", "AB"]) + str(region % 3), None, "", "Unknown"
                ),
                "zip": maybe_replace(
                    zip_code, None, None, f"{zip_code}-1234", f"{zip_code}\n", ip
                ),
                "city_pop": maybe_replace(1000.0 * (region + 1), None, np.nan, -np.inf),
                "unix_time": maybe_replace(50 * rng.randrange(-200, 1000), None, 0),
                "ip_address": maybe_replace(ip, None, None, "", f" {ip}, 10.9.9.9"),
                "fraud_ring_id": maybe_replace(
                    ring_id, None, None, None, None, 0, ring_id and RING_IDS[1]
                ),
            }
        )
    for hop in range(count // 50):
        endpoints = [
            {"acc_num": f"chain{hop + offset}", "ip_address": f"hop{hop}"}
            for offset in (0, 1)
        ]
        records += [{"trans_num": "t", **endpoint} for endpoint in endpoints * 2]
    return [*records, {"acc_num": "bare"}]


def history() -> list[dict]:
    records = [
        {**row, "row_seq": 3 * seq - 50}
        for seq, row in enumerate(payments(900, seed=1))
    ]
    return random.Random(2).sample(records, len(records))


def incoming() -> list[dict]:
    """Generate nine daily batches in which duplicates of one row make up a third of all rows."""
    rng = random.Random(3)
    records = [
        {**row, "row_seq": seq, "batch_date": date(2024, 7, rng.randrange(1, 10))}
        for seq, row in enumerate(
            [*payments(700, seed=4), {"acc_num": "new", "zip": "unseen"}]
        )
    ]
    hot_row = next(
        row for row in records if all(row.get(name) for name in TRANSACTION_FIELDS)
    )
    with_duplicates = [*records, *rng.sample(records, 30), *[hot_row] * 400]
    return rng.sample(with_duplicates, len(with_duplicates))


def build_csv_files() -> dict[str, list[str]]:
    def format_line(row: dict, columns: list[str]) -> str:
        values = [
            "" if row.get(column) is None else str(row[column]) for column in columns
        ]
        return ",".join(
            '"{}"'.format(" ".join(v.replace('"', '""').splitlines())) for v in values
        )

    reordered_cols = ["memo", *reversed(LABELED_FIELDS), "amt"]
    return {
        "a.csv": [
            CSV_HEADER,
            *[format_line(row, list(LABELED_FIELDS)) for row in payments(250, seed=5)],
        ],
        "b +1.csv": [
            ",".join(reordered_cols),
            *[format_line(row, reordered_cols) for row in payments(100, seed=6)],
        ],
        "no_label.csv": [",".join(TRANSACTION_FIELDS), "1,t,1,AA,1,1,1,ip", ""],
        "dirty.csv": [
            CSV_HEADER,
            " 1 ,NA, -1.5e2 ,null,007,.5, 12.0 ,a\\,NaN",
            '"a,""b""",t,1.,"NA","",+3,-9223372036854775808,' + "x" * 30_000 + ",7.0",
            '1,"' + '""' * 20_000 + '",1,AA,1,1,1,ip,1',
            "",
            CSV_HEADER,
            "1,t,1",
            "1,t,1,AA,1,1,1,ip,1,extra",
            '1,"t,1,AA,1,1,1,ip,1',
            '1,"t"x,1,AA,1,1,1,ip,1',
            *[
                f"1,t,{amt},AA,1,1,1,ip,1"
                for amt in ("1e999", "inf", "1d", "0x1", " ", " NA")
            ],
            *[
                f"1,t,1,AA,1,1,{time},ip,1"
                for time in ("1.5", "1.00", "1e3", str(2**63), "١")
            ],
            "NA,t,1,AA,1,1,1,ip,1",
        ],
    }


def requests() -> list[dict]:
    def build_payload(count: int, seed: int, **json_options) -> str:
        finite_records = [
            {k: v for k, v in row.items() if not isinstance(v, float) or np.isfinite(v)}
            for row in payments(count, seed)
        ]
        return json.dumps(finite_records, **json_options)

    payloads = [
        build_payload(400, 7),
        build_payload(30, 8, indent=2, ensure_ascii=False),
        build_payload(1, 9),
        build_payload(20, 10)[:-40],
        '[{"acc_num": 17, "amt": 2, "zip": 500}, null, 4, {"acc_num": "17", "amt": "3"}, {}]',
        '[{"acc_num": 1.5}]',
        '{"acc_num": "1"}',
        "[]",
        "",
        None,
    ]
    rows = [
        (request_id, datetime(2024, 7, 1), payload)
        for request_id, payload in enumerate(payloads)
    ]
    return rows_to_dicts("score_requests", [*rows, rows[1], rows[3], rows[1]])


def model_weights() -> list[dict]:
    rows = []
    for seed, name in enumerate(["current", "previous"]):
        network = init_network(SCORER_SHAPE, seed)
        network.second[-1, 0] += 0.9
        for tensor, matrix in iter_tensors(network):
            rows += [
                (name, tensor, row_no, row)
                for row_no, row in enumerate(matrix.tolist())
            ]
    rows += [
        ("broken", "layer1_bias", 0, [np.nan, None]),
        ("broken", "layer1_bias", -1, [1.0]),
        ("broken", "layer3", 0, []),
    ]
    return rows_to_dicts("model_weights", rows)


def write_table(path: Path, table_name: str, records: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])), path)


def write_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all standard tables as Parquet. If ``empty`` is set, only ``model_weights`` has rows."""
    lines = [
        (f, n, line)
        for f, file_lines in build_csv_files().items()
        for n, line in enumerate(file_lines, 1)
    ]
    override_rows = [(seq, *row) for seq, row in enumerate(OVERRIDES)]
    tables = {
        "txn_history": history(),
        "txn_incoming": incoming(),
        "csv_lines": rows_to_dicts(
            "csv_lines", [*lines, ("headless.csv", 2, "1,t,1,AA,1,1,1,ip,1")]
        ),
        "score_requests": requests(),
        "ring_overrides": rows_to_dicts("ring_overrides", override_rows),
        "model_weights": model_weights(),
    }
    for table_name, records in tables.items():
        output_records = [] if empty and table_name != "model_weights" else records
        write_table(output_dir / f"{table_name}.parquet", table_name, output_records)
    return str(output_dir)


def rows_to_dicts(table_name: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(dict(SCHEMAS[table_name]), row)) for row in rows]
