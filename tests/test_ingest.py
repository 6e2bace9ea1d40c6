"""Tests for ingesting CSV files and JSON requests. All malformed input is synthetic."""

from __future__ import annotations

import json
import random

import pytest

from ringtrace.plans.ingest import ingest_extracts, ingest_requests
from ringtrace.sources.csv_extracts import read_lines
from tests import made_up
from tests.support import assert_same_rows, rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("extracts")
    for name, lines in made_up.build_csv_files().items():
        line_ending = "\r\n" if name == "a.csv" else "\n"
        (input_dir / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return input_dir


def test_line_numbers_are_preserved_across_file_splits(spark, extracts):
    spark.conf.set(MAX_PARTITION_BYTES_KEY, 5000)
    try:
        lines_df = read_lines(spark, extracts)
    finally:
        spark.conf.unset(MAX_PARTITION_BYTES_KEY)
    files = made_up.build_csv_files().items()
    assert_same_rows(
        lines_df,
        [(f, n, line) for f, lines in files for n, line in enumerate(lines, 1)],
    )


def test_ingests_directory_and_quarantines_invalid_lines(spark, extracts, tmp_path):
    store = ingest_extracts(spark, extracts, tmp_path)
    accepted, rejected = (
        rows(store.read(name).where("file_name = 'dirty.csv'").orderBy("line_no"))
        for name in ("transactions", "quarantine")
    )
    assert [row[1:] for row in accepted] == [
        (2, " 1 ", None, -150.0, None, "007", 0.5, 12, "a\\", None),
        (3, 'a,"b"', "t", 1.0, None, None, 3.0, -(2**63), "x" * 30_000, 7),
        (4, "1", '"' * 20_000, 1.0, "AA", "1", 1.0, 1, "ip", 1),
    ]
    reasons = ["bad_number", *["bad_shape"] * 4, *["bad_number"] * 11, "no_account"]
    assert [row[1:3] for row in rejected] == list(enumerate(reasons, 6))
    assert rows(
        store.read("quarantine").where("reason = 'bad_header'").select("file_name")
    ) == [("no_label.csv",)]


def ingest(spark, output_dir, *payloads):
    requests_df = spark.createDataFrame(
        enumerate(payloads), "request_id bigint, payload string"
    )
    store = ingest_requests(requests_df, output_dir)
    return store.read("transactions"), store.read("quarantine")


def test_payload_must_be_a_single_well_formed_json_array(spark, tmp_path):
    valid = '[{"acc_num": "1"}]'
    invalid = [
        *(None, "", "null", '"[]"', valid[1:-1], valid[:-1], valid[:-4]),
        *(valid + suffix for suffix in (" x", "]", ",[]", ',["end"]]', valid)),
        *(
            "[{'acc_num': '1'}]",
            '[{"acc_num": 01}]',
            '[{"acc_num": "1"},]',
            '[{acc_num: "1"}]',
        ),
        *(
            '[{"acc_num": "1", "amt": NaN}]',
            '[{"acc_num": "\\x"}]',
            '[{"acc_num": "\t"}]',
        ),
    ]
    accepted_df, rejected_df = ingest(spark, tmp_path, *invalid, " [ ]\n")
    assert rows(accepted_df) == []
    assert_same_rows(
        rejected_df, [(n, None, "invalid_payload") for n in range(len(invalid))]
    )


def test_fuzzed_payload_validation_matches_strict_json_parser(spark, tmp_path):
    rng = random.Random(0)
    valid_payload = r'[{"acc_num": "a\"é", "amt": -1.5e2, "x": [1, {"y": null}]}, 7, {"acc_num": 12}]'

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            char = rng.choice([*'[]{},:"\\ 1e.-x/', ""])
            text = text[:index] + char + text[index + rng.randrange(2) :]
        return text

    def parse_accounts(text: str) -> list[tuple] | None:
        try:
            items = json.loads(text)
        except ValueError:
            return None
        keys = [
            item.get("acc_num") if isinstance(item, dict) else None for item in items
        ]
        accounts = [
            (index, str(key))
            for index, key in enumerate(keys)
            if type(key) in (str, int)
        ]
        return accounts if isinstance(items, list) else None

    payloads = [mutate(valid_payload) for _ in range(20_000)]
    expected = dict(enumerate(map(parse_accounts, payloads)))
    accepted_df, rejected_df = ingest(spark, tmp_path, *payloads)
    invalid_ids = {
        row[0] for row in rows(rejected_df.where("reason = 'invalid_payload'"))
    }
    assert [
        payloads[n] for n in expected if (expected[n] is None) != (n in invalid_ids)
    ] == []
    actual_rows = set(rows(accepted_df.select("request_id", "record_no", "acc_num")))
    expected_rows = {
        (n, *record) for n, records in expected.items() for record in records or ()
    }
    assert [payloads[row[0]] for row in actual_rows ^ expected_rows] == []


def test_fields_accept_only_compatible_json_types(spark, tmp_path):
    elements = [
        r'{"acc_num": "é\"\\ ", "amt": 1e2, "unix_time": -5, "zip": 501, "memo": {"amt": 1}}',
        '{"acc_num": 123456789012345678901234567890, "amt": "1", "unix_time": "5", "zip": 5.0}',
        '{"acc_num": "", "amt": true, "unix_time": 5.0, "zip": ["1"], "AMT": 3}',
        f'{{"acc_num": "s", "acc_num": "s", "amt": 7, "unix_time": {2**63}, "zip": false}}',
        r'"{\"acc_num\": \"text\"}"',
        '[{"acc_num": "nested"}]',
        "null",
        '{"acc_num": 1e1}',
    ]
    accepted_df, rejected_df = ingest(spark, tmp_path, f"[{','.join(elements)}]")
    assert_same_rows(
        accepted_df.select("record_no", "acc_num", "amt", "unix_time", "zip"),
        [
            (0, 'é"\\ ', 100.0, -5, "501"),
            (1, "123456789012345678901234567890", None, None, None),
            (2, "", None, None, None),
            (3, "s", 7.0, None, None),
        ],
    )
    reasons = [*["not_an_object"] * 3, "no_account"]
    assert_same_rows(rejected_df.drop("request_id"), enumerate(reasons, 4))


def test_files_with_same_name_use_their_own_headers(spark, tmp_path):
    input_dir = tmp_path / "in é+%"
    fields = made_up.CSV_HEADER.split(",")
    values = ["A", "t1", "1", "AA", "2", "3", "4", "ip", "5"]
    for partition, step in (("day=1", 1), ("day=2", -1)):
        (input_dir / partition).mkdir(parents=True)
        lines = ",".join(fields[::step]), ",".join(values[::step])
        (input_dir / partition / "extract.csv").write_text("\n".join(lines))
    transactions_df = ingest_extracts(
        spark, str(input_dir), str(tmp_path / "out")
    ).read("transactions")
    expected_values = "A", "t1", 1.0, "AA", "2", 3.0, 4, "ip", 5
    assert_same_rows(
        transactions_df,
        [(f"day={day}/extract.csv", 2, *expected_values) for day in (1, 2)],
    )
