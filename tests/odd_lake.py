"""Small versions of the lake tables with many edge-case values, ties and duplicates.

All rows, including the malformed lines, are synthetic test data.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

Rows = list[dict]

_TEXTS = [
    None,
    "",
    "  ",
    "a",
    " a ",
    "A",
    "a\t",
    "\t",
    "a\N{NO-BREAK SPACE}",
    "é",
    "\N{GRINNING FACE}",
    "ｚ",
    "b",
]
_TIMES = [
    datetime(2025, *parts)
    for parts in ((1, 5, 9), (1, 5, 9, 30), (2, 1), (2, 28, 23, 59), (3, 1), (3, 9, 1))
]
_HOST = "abfss://raw@velmoru.dfs.example"
_FOLDERS = [
    *(
        f"{_HOST}{path}"
        for path in (
            "",
            "/payments",
            "/payments_old",
            "/payments/_tmp",
            "/payments/2025",
            "/a",
        )
    ),
    *(
        f"{_HOST}/a/{path}"
        for path in (
            "b",
            "b_old",
            "b/_delta_log",
            "b/_delta_log/x",
            "c%",
            "c_",
            "/d",
            "x.csv",
        )
    ),
    *(
        f"{_HOST}/{path}"
        for path in (
            "É é/[1]",
            ".h/in",
            "q/deep/_delta_log",
            "q/day=1",
            "r",
            "s",
            "t",
            "u",
            "v",
        )
    ),
    "abfss://no-account.dfs.example/a",
    "abfss://c@a./p",
    "s3://bucket/a",
    "/rooted",
    "",
]
_NAMES = [
    *(
        "f.csv",
        "F.CSV",
        "g.json",
        "g.json.gz",
        "h.ndjson.zst",
        "i.gz.gz",
        "p.parquet",
        "t.delta",
    ),
    *("_SUCCESS", ".x.json", "_y.parquet", "end.", "csv"),
]


def write(rows_by_table: Mapping[str, Rows], sample_lake: str, output_dir: Path) -> str:
    """Write each table as Parquet, using its schema from the sample lake."""
    for name, rows in rows_by_table.items():
        schema = pq.read_schema(f"{sample_lake}/{name}.parquet").remove_metadata()
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def tables(seed: int = 7) -> dict[str, Rows]:
    """Generate rows for every job input table, keyed by table name."""
    random = Random(seed)
    keys = [1, 2, 3, 4]
    return {
        "csv_files": _generate_csv_files(random),
        "json_lines": _generate_json_lines(random),
        "meter_readings": _generate_readings(random),
        "commit_log": _generate_commits(random),
        "plant_samples": _generate_rows_with_duplicates(
            random,
            60,
            sample_id=[None, 1, 2],
            m001=[None, math.nan, 1.5],
            t01=[None, " "],
            t02=_TEXTS,
        ),
        "bronze_payments": _generate_payments(random),
        "bronze_accounts": _generate_accounts(random),
        "lake_files": _generate_lake_files(random),
        "run_requests": _generate_requests(random),
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate([*_TEXTS, "line\r\n" * 9000])
        ],
        "orders": [{"o_orderkey": key} for key in keys],
        "lineitem": _generate_rows_with_duplicates(
            random, 30, l_orderkey=keys, l_linenumber=[None, 1, 2], l_returnflag=_TEXTS
        ),
        "events": _generate_rows_with_duplicates(
            random, 10, event_id=keys, props=_TEXTS
        ),
        "customer": [{"c_custkey": key, "c_name": " a "} for key in keys],
        "stock_scans": _generate_scans(random),
    }


def _generate_rows_with_duplicates(
    random: Random, count: int, **choices: Sequence
) -> Rows:
    """Generate random rows plus copies with one column resampled. A third of the output duplicates a single row."""
    rows = [
        {column: random.choice(values) for column, values in choices.items()}
        for _ in range(count)
    ]
    columns = list(choices)
    near_duplicates = [
        {**row, column: random.choice(choices[column])}
        for row in rows[::2]
        for column in random.sample(columns, 1)
    ]
    return rows + near_duplicates + [rows[0]] * (3 * count // 4)


def _generate_scans(random: Random) -> Rows:
    rows = _generate_rows_with_duplicates(
        random,
        60,
        scan_id=[None, 1, 2],
        depot=_TEXTS,
        item_int=[None, 7, -(2**31)],
        item_bigint=[None, 7, 2**53, 2**53 + 1, -(2**63)],
        item_string=[*_TEXTS, "007", "7.0", "7E2", "+7", "9" * 20],
        _item_type=["int", "bigint", "string", "INT"],
        _file_id=[1, 2],
    )
    # Each delivery introduces one additional item type.
    first_delivery = {"int": 1, "bigint": 2}
    return [
        {
            **row,
            "_delivery": random.randint(first_delivery.get(row["_item_type"], 3), 3),
        }
        for row in rows
    ]


def _get_lineage_choices() -> dict[str, Sequence]:
    files = [
        f"{_HOST}/payments/{name}"
        for name in ("f.csv", "F.CSV", "g.json", "gone.csv", "_SUCCESS")
    ]
    return {
        "_ingest_ts": _TIMES,
        "_ingest_run_id": ["20250101T000000Z", " padded", "Z", "a"],
        "_source_file": files,
    }


def _generate_payments(random: Random) -> Rows:
    return _generate_rows_with_duplicates(
        random,
        200,
        id=[None, None, -1, 2**40, *range(40)],
        name=_TEXTS,
        region=_TEXTS[:6],
        amount=[None, math.nan, *(quarters / 4 for quarters in range(-9, 30))],
        account_code=_TEXTS,
        quantity=[None, 0, 2**31 - 1],
        booked_at=[None, *_TIMES[:3]],
        memo=[None, "\nfirst\r\nlast\r", " " + "long " * 5000],
        **_get_lineage_choices(),
    )


def _generate_accounts(random: Random) -> Rows:
    return _generate_rows_with_duplicates(
        random,
        120,
        account_code=_TEXTS[:-2],
        tier=_TEXTS[:5],
        region=_TEXTS[-4:],
        opened_on=[None, date(1999, 12, 31)],
        is_active=[None, True, False],
        _export_no=[None, 1],
        _exporter=_TEXTS[:5],
        **_get_lineage_choices(),
    )


def _generate_readings(random: Random) -> Rows:
    rows = _generate_rows_with_duplicates(
        random,
        100,
        meter_id=[None, 1, 2**40],
        read_at=[None, *_TIMES[:3]],
        site=_TEXTS[:6],
        kwh=[None, 0.0, 2.5],
        temp_c=[None, math.nan, -1.5],
        pulses=[None, 2_000_000_000],
        phase=[None, -128, 127],
        signal_db=[None, 32767],
        tariff=[None, Decimal("-0.0001"), Decimal("99999999.9999")],
        tags=[None, [], [None], ["a", " b"], [" b", "a"]],
        place=[
            None,
            {"district": None, "storey": None},
            {"district": " a", "storey": 1},
        ],
        firmware=_TEXTS[:5],
        _file_id=range(8),
    )
    delivery_by_file = [0, 0, 2, 2, 2, 5, 5, 5]
    return [
        {
            **row,
            "_delivery": delivery_by_file[row["_file_id"]],
            "firmware": row["firmware"] if row["_file_id"] > 2 else None,
        }
        for row in rows
    ]


def _generate_commits(random: Random) -> Rows:
    actions = ["add", "add", "add", "remove", "ADD"]
    return [
        {
            "commit_no": commit_no,
            "file_id": file_id,
            "file_action": random.choice(actions),
            "committed_at": _TIMES[0],
        }
        for commit_no in (-3, 0, 9, 10, 700)
        for file_id in random.sample(range(1, 11), 5)
    ]


def _generate_csv_files(random: Random) -> Rows:
    texts = [text or "" for text in _TEXTS] + [
        '"a, b"',
        '" a "',
        '""',
        "#note",
        "back\\slash",
        "null",
    ]
    fields = {
        "id": ["", "1", "2", "3", "5000000000"],
        "name": texts,
        "region": texts[:7],
        "amount": ["", "1.50", "1.5", "-7.00"],
        "quantity": ["", "2", "-1"],
        "booked_on": ["", "2025-01-31"],
        "paid": ["", "true", "FALSE"],
        "terminal": ["", "417", "417.0", "417.5", "T-417", "3000000000"],
        "channel": texts[:5],
        "fee.net": ["", "0.25"],
        "_batch": ["", "4"],
    }
    bodies = [(1, ""), (1, "\n \t\r\n"), (4, "id,name"), (9, "")]
    for delivery, n_columns in [
        (2, 8),
        (2, 8),
        (4, 9),
        (4, 8),
        (7, 11),
        (7, 11),
        (7, 9),
    ]:
        columns, line_ending = random.sample(
            [*fields][:n_columns], n_columns
        ), random.choice(["\n", "\r\n"])
        records = [
            [row[column] for column in columns] + ["surplus"]
            for row in _generate_rows_with_duplicates(random, 12, **fields)
        ]
        lines = [
            ",".join(record[: random.choice([n_columns] * 6 + [2, n_columns + 1])])
            for record in records
        ]
        lines = [
            *random.choice([[], ["", " "]]),
            ",".join(columns),
            *lines[:5],
            "",
            "\t",
            *lines[5:],
        ]
        bodies.append(
            (delivery, line_ending.join(lines) + random.choice(["", line_ending]))
        )
    timestamps = [*_TIMES, datetime(2001, 1, 1)]
    return [
        {
            "file_id": 2**33 + i,
            "delivery": delivery,
            "modified_at": random.choice(timestamps),
            "body": body,
        }
        for i, (delivery, body) in enumerate(bodies)
    ]


def _generate_json_lines(random: Random) -> Rows:
    malformed_lines = [
        "",
        " \t",
        '{"id": 1',
        "not json",
        "[1]",
        '[{"id": 1}]',
        "7",
        "null",
        '{"id": 1} x',
        '{"id":1}{"id":2}',
    ]
    fields = {
        "id": [None, 1, 2, 2**40],
        "leg": [None, 1, 2],
        "carrier": _TEXTS,
        "weight": [None, 7],
        "ref": [None, 12],
        "shipped_at": [None, "2025-01-29T12:13:08Z"],
        "dest": [None, {"city": " a", "zone": None}, {"city": None, "zone": None}],
        "tags": [None, []],
        "remark": [None],
    }
    schema_changes = {
        2: {},
        3: {
            "weight": [None, 7, 7.0, 2.5],
            "insured": [None],
            "tags": [None, [], ["a", None], [None, "a"]],
        },
        8: {
            "ref": [12, "12", " R1"],
            "insured": [True],
            "co2": [1, 0.5],
            "dest": [{"dock": "D1", "zone": 3}, {}],
        },
    }
    lines = [(1, 0, "not json"), (1, 1, " ")]
    for delivery, changed_fields in schema_changes.items():
        fields |= changed_fields
        for record in _generate_rows_with_duplicates(random, 25, **fields):
            shuffled = dict(
                random.sample([*record.items()], len(record) - random.choice([0, 0, 1]))
            )
            lines.append(
                (
                    delivery,
                    random.randrange(2),
                    json.dumps(shuffled, ensure_ascii=random.random() < 0.5),
                )
            )
        lines += [(delivery, 1, line) for line in malformed_lines]
    return [
        {
            "line_id": line_id,
            "file_id": file_id,
            "delivery": delivery,
            "line_text": text,
        }
        for line_id, (delivery, file_id, text) in enumerate(lines)
    ]


def _generate_lake_files(random: Random) -> Rows:
    urls = {
        f"{folder}/{name}"
        for folder in _FOLDERS
        for name in random.sample(_NAMES, random.choice([1, 2, 4]))
    }
    urls |= {f"{_HOST}/payments/{name}" for name in _NAMES} | {
        "no-slash.csv",
        f"{_HOST}/r/_delta_log",
    }
    return [
        {
            "file_url": url,
            "size_bytes": random.choice([0, 9, 2**40]),
            "modified_at": random.choice(_TIMES),
        }
        for url in sorted(urls)
    ]


def _generate_requests(random: Random) -> Rows:
    folders = [path + suffix for path in _FOLDERS for suffix in ("", "/", "//")]
    rows = _generate_rows_with_duplicates(
        random,
        300,
        source_path=[None, f" {_HOST}", f"{_HOST}/unknown", *folders],
        requested_at=_TIMES,
        source_format=[None, None, "", "auto", "AUTO", "orc"],
        catalog_name=[None, "main", ""],
        schema_prefix=[None, "medallion"],
        table_name=[None, "dataset", "a.b"],
        checkpoint_root=[None, "", "/", "/state", "/state/"],
        discovery_engine=[None, None, "auto_loader", "plain_read", "Auto_Loader", ""],
        primary_keys=[
            None,
            "",
            " , ",
            "ID,id,,",
            "\ta b\N{NO-BREAK SPACE},\N{EM SPACE}c\n",
        ],
        write_mode=[None, "incremental", "full_refresh", "append"],
    )
    request_ids = random.sample(range(len(rows)), len(rows))
    return [
        {**row, "request_id": request_id}
        for request_id, row in zip(request_ids, rows, strict=True)
    ]
