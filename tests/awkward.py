"""Builds an extract with added edge cases: nulls, ties, boundary values and malformed text.

All data is synthetic. Rows are sampled from small value pools to produce every kind of collision
that the queries must distinguish.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledger_lake.extract import LAST_QUARTER_START, TABLES
from tests.bank import arrow_table

_BLANKS = [None, "", "  "]
_TICK = timedelta(microseconds=1)
_CUSTOMERS = [*map(str, range(90, 110)), " 90", "91 ", "92\t", *_BLANKS]
_ACCOUNTS = ["001", "002", "003", "004", "005", " 001", "002 ", "003\t", *_BLANKS]
_TRANSACTIONS = [
    *(f"X{number}" for number in range(700)),
    " X1",
    "X2 ",
    "x3",
    "😀",
    "ﬀ",
    *_BLANKS,
]
_NAMES = ["Ann", "ann", " Ann ", "Anne", "Nan", "Zoë", "Зоя", "A😀", " Ann", *_BLANKS]
_INVALID_DATES = [
    "2025-02-30",
    "2025-3-1",
    " 2025-03-01",
    "2025-03-01T00",
    "２０２５-03-01",
    *_BLANKS,
]
_DATES = [
    *(
        "2025-03-01",
        "2025-03-02",
        "2025-03-04",
        "2025-03-07",
        "2025-03-08",
        "2025-03-31",
    ),
    *(
        "2025-04-30",
        "2025-06-30",
        "2025-07-01",
        "2025-07-02",
        "2024-10-01",
        "2025-09-30",
    ),
]
_LINEAGE = {
    "ingestion_timestamp": [
        datetime(2024, 9, 30, 23, tzinfo=UTC),
        datetime(2025, 3, 1, tzinfo=UTC),
        datetime(2025, 3, 8, tzinfo=UTC),
        datetime(2025, 3, 8, tzinfo=UTC) + _TICK,
        LAST_QUARTER_START - _TICK,
        LAST_QUARTER_START,
        datetime(2025, 10, 1, tzinfo=UTC),
    ],
    "source_file": [
        "x_20250301_0001.csv",
        "x_20250301_0004.csv",
        "x_20250230_0001.csv",
        "é.csv",
    ],
}
_TRANSFERS = [
    f"Transfer {direction} 00{counterparty} ref {ref}"
    for direction in ("to", "from")
    for counterparty, ref in ((1, 1), (2, 2), (3, "03"), (9, 4))
]
_AMOUNTS = [None, 0, "1E-22", "-9.99", "-9.99", 8000, "9999.99", 10000, -9000, -25000]
_TYPES = ["Deposit", "DEPOSIT", "Fee", "fee ", "Intérêt", "interest", *_BLANKS]

_VALUE_POOLS = {
    "stg_customers": {
        "customer_id": _CUSTOMERS,
        "first_name": _NAMES,
        "last_name": _NAMES,
        "date_of_birth": [
            None,
            date(1900, 1, 1),
            date(2030, 1, 1),
            *[date(2000, 2, 29)] * 4,
        ],
        "address": ["1", "1234", "12345", ' 7 "Oak", Way ', "😀😀😀😀😀", *_BLANKS],
        "city": ["Eastby", " Eastby", "EASTBY", *_BLANKS],
        "state": ["VT", "vt", "VT ", *_BLANKS],
        "zip": ["02555", "02555-1234", "n/a", "０２５５５", "12", *_BLANKS],
        **_LINEAGE,
    },
    "stg_accounts": {
        "account_id": [*_ACCOUNTS, *_ACCOUNTS[:4], "006", "007"],
        "customer_id": [*_CUSTOMERS, "nobody"],
        "account_type": [
            "Savings",
            " CHECKING ",
            "checking",
            "loan",
            "Investment",
            "Credit",
            None,
        ],
        "opening_date": [*_DATES, *_DATES, "2099-12-31", *_INVALID_DATES],
        "balance": _AMOUNTS,
        **_LINEAGE,
    },
    "stg_transactions": {
        "transaction_id": _TRANSACTIONS,
        "account_id": [*_ACCOUNTS, *["001"] * 8],
        "transaction_date": [
            *_DATES,
            *_DATES,
            "1970-01-01",
            "2099-12-31",
            "2025-11-09",
            *_INVALID_DATES,
        ],
        "transaction_type": _TYPES,
        "amount": _AMOUNTS,
        "description": [
            *_TRANSFERS,
            "Transfer to 002 ref 5\n",
            "Rent",
            "rent",
            *_BLANKS,
        ],
        **_LINEAGE,
    },
    "fraud_reviews": {
        "transaction_id": _TRANSACTIONS[:30],
        "is_fraud": [True, False, None],
        "reviewed_at": [LAST_QUARTER_START, LAST_QUARTER_START + _TICK],
    },
    "erasure_requests": {
        "customer_id": _CUSTOMERS[-8:],
        "requested_at": [LAST_QUARTER_START, LAST_QUARTER_START + _TICK],
    },
}
_ROW_COUNTS = {"stg_transactions": 1200, "stg_accounts": 90, "stg_customers": 70}

_FILES = {
    "accounts 1+1 [é] 50%.csv": [
        *(
            "001,95,Loan,2020-01-01,1e3",
            "008,90,savings,2020-01-01,12345678901234567",
            ",,,,",
        ),
        *(
            '" 009",90,"Sav,ings",,N/A',
            "010",
            "#011,90,loan,2020-01-01,1,surplus",
            "",
            "   ",
        ),
    ],
    "customers.csv": [
        *(
            '90,"A \\"B\\"",C,2000-02-30,"1, Oak",E,VT,007',
            "91,Ann,,1984,,,,",
            "92,😀,b,,c,d,e,f",
        ),
        "nobody,New,Comer,1999-12-31,2 Oak,E,VT,02555",
    ],
    "transactions_0.csv": [
        *(
            "X1,001,2025-03-02,Fee,-1,a",
            "X1,001,2025-03-02,Fee,-1,a",
            "X2,002,junk,,$1,b,web",
        ),
        *(
            " X900 ,005,2025-03-02,FEE,0.0000000000000000000001",
            ",001,2025-03-02,Fee,1,",
        ),
    ],
}


def write_edge_case_extract(source_dir: Path, target_dir: Path) -> None:
    """Copy an extract and append a deterministic set of edge-case rows."""
    rows_by_table = _generate_staging_rows() | _generate_landing_rows()
    for name, ddl in TABLES.items():
        edge_cases = arrow_table(ddl, rows_by_table.get(name, []))
        source_table = pq.read_table(source_dir / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]), target_dir / f"{name}.parquet"
        )


def _generate_staging_rows() -> dict[str, list[dict]]:
    rng = random.Random(7)
    tables = {}
    for name, pools in _VALUE_POOLS.items():
        rows = [
            {"review_id": -number, "request_id": -number}
            | {column: rng.choice(pool) for column, pool in pools.items()}
            for number in range(1, _ROW_COUNTS.get(name, 40))
        ]
        tables[name] = rows + rows[::5] if name in _ROW_COUNTS else rows
    return tables


def _generate_landing_rows() -> dict[str, list[dict]]:
    arrived_at = datetime(2025, 10, 15, tzinfo=UTC)
    lines = [(name, line) for name, content in _FILES.items() for line in content]
    lines.append(("accounts_unlisted.csv", "012,90,loan,2020-01-01,1"))
    return {
        "landing_files": [
            {
                "file_name": name,
                "arrived_at": arrived_at,
                "header_line": ",".join("abcdefgh"[:num_fields]),
            }
            for name, num_fields in zip(_FILES, (5, 8, 6))
        ],
        "landing_lines": [
            {"line_id": -number, "file_name": name, "line": line}
            for number, (name, line) in enumerate(lines, start=1)
        ],
    }
