"""Synthetic edge-case rows for tests. Many are intentionally malformed."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import LOADED_AT, make_raw_records

EDGE_CASE_NUMBERS = [
    *[
        "2.",
        ".5",
        "+3",
        "2.5",
        "0.4",
        "0.004",
        "0.005",
        "1e3",
        "1E-2",
        "1.2345e2",
        "00012.500",
        "\t7\r\n",
    ],
    *[
        "2147483647.4",
        "2147483647.5",
        "99999999.995",
        "9999999999.995",
        "1e30",
        "1e999",
        "1e-30",
        "1e-999",
    ],
    *["0", "-0", "-4.005", "", " ", ".", "+", "e5", "1e", "1 2"],
    *["NaN", "Infinity", "1d", "0x10", "٣", "7\u00a0", "$5$"],
]
EDGE_CASE_TIMESTAMPS = [
    *[
        "2025-3-9",
        "2025-03-09 02:30",
        "2025-03-09T02:30:00",
        "2025-03-09 03:10:00",
        "2025-11-02 01:30:00.5",
    ],
    *[
        "2025-03-01 23:59:59.9999999",
        "2025-03-01 10:00:00Z",
        "2025-03-01 10:00:00.25-23:59",
        "\n2025-03-01\t",
    ],
    *["0001-01-01", "1582-10-10 12:00", "2024-02-29", "9999-12-31 23:59:59.999999"],
    *[
        "0000-01-01",
        "2025-02-29",
        "2025-13-01",
        "2025-03-01 24:00",
        "2025-03-01 10:60",
        "2025-03-01 10:00:60",
    ],
    *[
        "2025-03-01 1:00",
        "2025-03-01 10",
        "2025-03-01 10:00Z",
        "2025-03-01T",
        "2025-03-01 10:00:00.",
    ],
    *["2025-03-01  10:00", "12025-03-01", "2025", "", "now"],
    *[
        "2025/03/01 10:00",
        "2025/02/30",
        "03/01/2025",
        "13/01/2025",
        "20250301",
        "20250301 10:00",
        "20250301\n",
    ],
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    ' a,"b" ',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "\ufeffmark",
    "Ünï 😀",
    "\uffff",
    "${x}",
]


def _offset_load_time(**offset: float) -> datetime:
    return LOADED_AT + timedelta(**offset)


def _build_customers() -> list[dict]:
    changes = [
        {},
        {"name": "Second Copy"},
        {"customer_id": "c1 "},
        {"customer_id": None},
        {"customer_id": None},
    ]
    changes += [
        {"customer_id": "second wins", "country": "sg"},
        {"customer_id": "second wins", "_loaded_at": _offset_load_time(days=40)},
    ]
    changes += [
        {"customer_id": "only invalid", "name": None, "email": " DEWI@shop.example"}
    ]
    changes += [
        {
            "customer_id": "in time",
            "_loaded_at": _offset_load_time(hours=72),
            "email": "@a.b",
        }
    ]
    changes += [
        {
            "customer_id": "too late",
            "_loaded_at": _offset_load_time(hours=72, microseconds=1),
            "email": "a.b@c",
        }
    ]
    changes += [
        {"customer_id": text, "name": text, "email": text}
        for text in EDGE_CASE_STRINGS
        if text
    ]
    changes += [
        {"customer_id": f"time {n}", "signup_date": text, "email": "a@."}
        for n, text in enumerate(EDGE_CASE_TIMESTAMPS)
    ]
    # A chain of accounts, each sharing an email address with one neighbour and a name with the other.
    changes += [
        {
            "customer_id": f"chain {n * 7 % 24}",
            "email": f"{n // 2}@chain.example",
            "name": f"Link {(n + 1) // 2}",
        }
        for n in range(24)
    ]
    return make_raw_records("customers", changes, first_seq=-1000)


def _build_products() -> list[dict]:
    changes = [
        {},
        {"price": "10.0"},
        {"product_id": "only invalid", "category": "Home"},
    ]
    prices = [*EDGE_CASE_NUMBERS, "$ 5", " $5", "$$", "5$5"]
    changes += [
        {"product_id": f"price {n}", "price": text, "category": None}
        for n, text in enumerate(prices)
    ]
    changes += [
        {"product_id": f"name {n}", "product_name": text}
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    return make_raw_records("products", changes, first_seq=2**40)


def _build_transactions() -> list[dict]:
    changes = [
        {column: text}
        for column in ("quantity", "unit_price", "total_amount")
        for text in EDGE_CASE_NUMBERS
    ]
    changes += [{"transaction_ts": text} for text in EDGE_CASE_TIMESTAMPS]
    changes += [
        {column: text}
        for column in ("customer_id", "payment_method", "status")
        for text in [*EDGE_CASE_STRINGS, None]
    ]
    changes += [
        {"customer_id": key}
        for key in ("second wins", "only invalid", "in time", "too late", " c1")
    ]
    changes += [{"product_id": key} for key in ("only invalid", "p1", None)]
    changes += [
        {
            "payment_method": " COD ",
            "status": "Pending\t",
            "unit_price": "$0",
            "total_amount": "$$3",
        }
    ]
    changes += [
        {"quantity": "2147483647", "unit_price": "99999999.99"},
        {"total_amount": "10.01"},
    ]
    burst_timestamps = [
        "2025-02-10 23:59:00",
        "2025-02-11 00:00:00",
        "2025-02-11 00:00:00",
        "2025-02-11 00:01:00.000001",
    ]
    changes += [{"transaction_ts": text, "quantity": None} for text in burst_timestamps]
    changes += [
        {"transaction_ts": text}
        for text in (
            "2020-01-01 03:00",
            "2020-01-01 07:00",
            "2020-01-01 11:00:00.000001",
        )
    ]
    changes = [
        {"transaction_id": f"odd {n}"} | change for n, change in enumerate(changes)
    ]
    changes += [
        {"transaction_id": "orphan first", "product_id": "none"},
        {"transaction_id": "orphan first"},
    ]
    changes += [
        {"transaction_id": "orphan first", "_loaded_at": _offset_load_time(days=45)}
    ]
    changes += [
        {"transaction_id": "invalid first", "quantity": "-1"},
        {"transaction_id": "invalid first"},
    ]
    changes += [
        {"transaction_id": "load beats seq", "_loaded_at": _offset_load_time(days=1)},
        {"transaction_id": "load beats seq"},
    ]
    changes += [{"transaction_id": None}, {"transaction_id": None}] + [
        {"transaction_id": "hot"}
    ] * 5000
    return make_raw_records("transactions", changes, first_seq=10**6)


def _build_source_files() -> list[dict]:
    header = "product_id,product_name,category,price"
    csv_texts = [
        "",
        "\ufeff",
        "\r\n\n",
        header,
        f"{header}\nname 1,Kettle,home,free\n",
        f'\ufeff\n\r\n{header}\r\n\r\nP1,Kettle,home,$10\n\nF2,"a\r\n\r\nb",,1\r\n \n,,,\nF3,c\\,"",2',
        'PRICE,"Product_Id",x,category,product_name,price,x\n3,F4,,home," ""q"", ",4,\n""\n1,2\n1,2,3,4,5,6,7,8\n',
        f" {header}\nF5,padded header,home,1\n",
        f'{header},"two\nlines",,İ\nF6,NULL,NULL,1,,,\nprice 1,"""",,7,,,\n',
    ]
    files = [{"table_name": "products", "csv_text": text} for text in csv_texts]
    files += [
        {"table_name": name, "csv_text": f"{header}\nF7,x,home,1\n"}
        for name in ("Products", "../products", "")
    ]
    return [
        file
        | {
            "file_id": -n,
            "file_name": "../same name.csv",
            "delivered_at": datetime(2025, 5, 2, 1, 0, 0, n % 2),
        }
        for n, file in enumerate(files, start=1)
    ]


def _build_history_tables() -> dict[str, list[dict]]:
    start = datetime(2025, 3, 9, 2, 30)
    offsets = [0, 0, 10, 45, 45, 600, 20_000, 20_001]
    counts = [0.0, 0.0, 8.0, 10.0, 12.6, -4.0, -5.0, 0.1]
    passed_flags = [False, False, True, False, False, False, True, False]
    runs = [
        {
            "run_id": f"run {n}",
            "started_at": start + timedelta(minutes=offset),
            "dataset": "Raw ",
            "status": "running",
        }
        for n, offset in enumerate(offsets)
    ]
    runs += [
        {
            "run_id": "a day old",
            "started_at": datetime(2025, 4, 27),
            "dataset": "",
            "status": "running",
        }
    ]
    check = {"table_name": "transactions", "dimension": "Validity"}
    results = [
        check
        | {
            "id": -10 * n - k - 1,
            "run_id": f"run {n}",
            "check_name": f"check {k}",
            "passed": passed or k == 1,
        }
        for n, passed in enumerate(passed_flags)
        for k in range(min(n + 1, 3))
    ]
    metrics = [
        {
            "run_id": run_id,
            "table_name": "transactions",
            "metric_name": name,
            "metric_value": value,
            "captured_at": start,
        }
        for run_id, count in [
            *[(f"run {n}", count) for n, count in enumerate(counts)],
            ("unlisted", 5.0),
        ]
        for name in ("row_count", "daily_transaction_count", "Row_Count")
        for value in (count, count, count - 1)
    ]
    anomaly = {
        "run_id": "run 0",
        "table_name": "t",
        "metric_name": "daily_transaction_count",
        "detected_at": start,
    }
    anomalies = [
        anomaly | {"id": -1, "observed_value": 0.1},
        anomaly | {"id": -2, "observed_at": start},
    ]
    return {
        "validation_runs": runs,
        "check_results": results,
        "metrics_timeseries": metrics,
        "anomalies": anomalies,
    }


def _build_rules() -> list[dict]:
    rules = [
        {"kind": "in_domain", "allowed_values": []},
        {"kind": "in_domain", "allowed_values": [None, "it's", *EDGE_CASE_STRINGS]},
        {"kind": "in_domain"},
        {"kind": "null_rate", "threshold": -0.5},
        {"kind": "freshness", "threshold": 1e9},
        {"kind": "Unique"},
        {"kind": "unique", "column_name": "_seq"},
        {
            "kind": "foreign_key",
            "parent_table": "transactions",
            "parent_column": "payment_method",
        },
        {"kind": "foreign_key", "parent_table": "customers"},
    ]
    defaults = {"table_name": "transactions", "column_name": "status", "enabled": True}
    return [
        defaults | rule | {"rule_id": (n - 4) * 2**40} for n, rule in enumerate(rules)
    ]


def _build_typed_tables() -> dict[str, list[dict]]:
    amounts = [None, float("nan"), float("inf"), -0.0, 1.0]
    return {
        "customer": [
            {"c_custkey": -n, "c_acctbal": amount}
            for n, amount in enumerate(amounts, start=1)
        ],
        "supplier": [{"s_suppkey": -1, "s_nationkey": 99}],
        "part": [],
        "nation": [],
        "orders": [
            {
                "o_orderkey": -n,
                "o_custkey": -n,
                "o_totalprice": 1.0,
                "o_orderstatus": "f",
            }
            for n in range(1, 8)
        ],
        "lineitem": [
            {"l_orderkey": -5, "l_partkey": 1, "l_quantity": amount, "l_tax": amount}
            for amount in amounts * 2
        ],
        "events": [
            {
                "event_id": 1,
                "event_type": None,
                "ts": datetime(2024, 1, 29, 23, 59, 59, 999999),
            },
            {"event_id": -1, "event_type": "timeless"},
            {"event_id": -2, "event_type": "", "ts": datetime(2024, 1, 30)},
        ],
    }


def write_tables(sample_folder: Path, output_folder: Path) -> str:
    """Write the sample tables with the edge-case rows added, and return the output folder."""
    edge_case_rows = {
        "raw_customers": _build_customers(),
        "raw_products": _build_products(),
        "raw_transactions": _build_transactions(),
        "source_files": _build_source_files(),
        "check_rules": _build_rules(),
        **_build_history_tables(),
        **_build_typed_tables(),
    }
    for name, rows in edge_case_rows.items():
        sample = pq.read_table(sample_folder / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([pa.Table.from_pylist(rows, sample.schema), sample]),
            output_folder / f"{name}.parquet",
        )
    return str(output_folder)
