"""Small versions of both example databases, filled with edge cases.

All data is synthetic, including the names, emails, tax and phone numbers, and the deliberately
malformed CSV lines and JSON bodies. Values are sampled from small pools so that ties, duplicates,
orphans and boundary values occur in every combination.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tablewright import Table
from tablewright.plans import order_tables, wholesale_tables
from tests.support import make_arrow_table

TABLES = {
    table.name: table
    for module in (order_tables, wholesale_tables)
    for table in vars(module).values()
    if isinstance(table, Table)
}

TEXTS = [None, "", " ", "a", "A", "a ", "é", "é", "￮", "😀", " x \t\r\n y ", "a,b"]
EMAILS = [
    None,
    "",
    "  ",
    "a@x.example",
    " A@X.example ",
    "É@x.example",
    "é@x.example",
    "b@",
    "c",
]
STATUSES = [
    None,
    "",
    "open",
    "open",
    "open",
    "paid",
    "paid",
    "paid",
    "PAID",
    "draft",
    "void",
]
COUNTRIES = [None, "", "QM", "QM", "QM", "QN", "qm"]
DATES = [
    None,
    *map(
        date.fromisoformat,
        "1970-01-01 2023-03-05 2023-12-31 2024-01-01 2099-12-31".split(),
    ),
    *(
        date(2025, 1, 1) - timedelta(age_days)
        for age_days in [-1, 0, 1, 30, 31, 90, 91]
    ),
]
# Timestamps at and adjacent to each cutoff, a week apart, and in a daylight saving gap.
TIMES = [
    datetime.fromisoformat(timestamp) + timedelta(microseconds=offset)
    for timestamp in [
        "2024-03-10 02:30",
        "2024-03-17 02:30",
        "2024-07-01",
        "2024-10-01",
        "2025-02-01",
        "2025-03-01",
    ]
    for offset in [-1, 0, 1]
]
MONEY = [None, *map(Decimal, "0 0.01 0.05 -0.05 10 10 20 350.5 99999999.99".split())]
DISCOUNTS = [None, *map(Decimal, ["0", "0.5", "0.1", "1", "1.01", "-9.99"])]
BUYER_IDS = [-(2**63), -1, 0, *range(1, 60), 2**63 - 1]
INVOICE_IDS = [-5, 0, *range(100, 300), 2**63 - 1]
PRODUCT_IDS = [-1, *range(1, 12), 2**63 - 1]
SKUS = [None, "", "k1", "K1", "K2", "K3", "K,4"]


def build(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows per table. Keys are unique or non-null only where real exports guarantee it."""
    rng = random.Random(seed)

    def make_rows(ids: Iterable, *pools: Sequence | Callable) -> list[tuple]:
        return [
            (i, *(p() if callable(p) else rng.choice(p) for p in pools)) for i in ids
        ]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def make_fk_pool(ids: Sequence[int]) -> list:
        """Return foreign key values: valid keys, a hot key, orphans and null."""
        return [
            *ids,
            *[ids[3]] * (len(ids) // 2),
            *[None, 9999, 9998] * (len(ids) // 20 + 1),
        ]

    def with_edge_cases(make_value: Callable, edge_cases: Sequence) -> Callable:
        return lambda: rng.choice(edge_cases) if rng.random() < 0.3 else make_value()

    def make_address() -> dict:
        postcode = rng.choice([None, "", "01", "1"])
        return {
            "street": rng.choice(TEXTS),
            "city": rng.choice(TEXTS),
            "postcode": postcode,
        }

    def make_invoices(ids: Iterable) -> list[tuple]:
        invalid_numbers = [None, "", "F-", "-7"]
        make_number = with_edge_cases(
            lambda: f"{rng.choice('FG')}-{rng.randrange(150):04}", invalid_numbers
        )
        depots = [None, "", "D1", "D1", "D2", "D2", "d1"]
        pools = [
            make_number,
            make_fk_pool(BUYER_IDS),
            COUNTRIES,
            depots,
            STATUSES,
            DATES,
            DATES,
            MONEY,
        ]
        return make_rows(ids, *pools, TEXTS, TIMES)

    def make_csv_line() -> str:
        fields = [
            rng.choice(["K1", "K2", '"K3"', '"K,4"', "N1", "N2", "N3", "", '""', " "]),
            with_edge_cases(
                lambda: rng.choice(["a", '"3/4"" nut, long"', "", "a\\"]),
                ['a"b', '"a"b'],
            )(),
            rng.choice(["tools", "", '""']),
            with_edge_cases(
                lambda: rng.choice(["10", "-0.05", '"1.5"']),
                ["", "1.234", "+1", "1" * 9],
            )(),
            with_edge_cases(
                lambda: f"2025-01-0{rng.randint(1, 3)}", ["", "2025-02-29", "2025-1-1"]
            )(),
        ]
        return ",".join(fields)

    def make_json_body() -> str:
        make_sku = with_edge_cases(
            lambda: rng.choice(["K1", "K2"]), ["K1", "", "unknown", 5, None]
        )
        make_quantity = with_edge_cases(
            lambda: rng.choice([1, 1000000]), [2, 3, 0, 1000001, 1.0, "1", None]
        )
        lines = [
            {"sku": make_sku(), "quantity": make_quantity()}
            for _ in range(rng.choice([0, 1, 1, 2, 3]))
        ]
        number = with_edge_cases(lambda: f"É{rng.randrange(40)}", ["", 7, None])()
        return json.dumps(
            {"lines": lines, "invoice_no": number}, ensure_ascii=rng.random() < 0.5
        )

    invoices = make_invoices(INVOICE_IDS)
    header = "sku,product_name,category,list_price,changed_on"
    customer_ids = list(range(12))
    order_ids = list(range(200))
    return {
        "depots": [
            (*key, "depot", DATES[1])
            for key in [("QM", "D1"), ("QM", "D2"), ("QN", "D1")]
        ],
        "buyers": make_rows(
            BUYER_IDS,
            make_fk_pool(BUYER_IDS),
            TEXTS,
            with_edge_cases(lambda: f"{rng.randrange(99)}@a@ Y.example", EMAILS),
            with_edge_cases(lambda: f"T{rng.randrange(99)}", [None, "", " ", "c"]),
            COUNTRIES,
            TEXTS[:4],
            with_edge_cases(make_address, [None]),
            [None, [], [None], ["none", "+0 (12) ٣4"], ["5", "6"]],
            MONEY,
            TIMES,
        ),
        "buyer_edits": add_duplicates(
            make_rows(
                range(250),
                [*BUYER_IDS[:40], *[1] * 20, 9999, 7777],
                ["I", "U", "U", "D", "d"],
                *[[None, "a"]] * 3,
                MONEY[:5:2],
                TIMES,
                TIMES,
            )
        ),
        "buyer_pairs": make_rows(
            range(80),
            [*BUYER_IDS, 9999],
            BUYER_IDS,
            [None, True, False],
            [None, *TIMES],
        ),
        "products": add_duplicates(
            make_rows(
                [*PRODUCT_IDS, *rng.choices(PRODUCT_IDS[:3], k=30)],
                SKUS,
                TEXTS,
                TEXTS,
                TEXTS[:5],
                [None, Decimal("-0.05"), Decimal("10")],
                [None, [], ["a", None]],
                TEXTS[:3],
                [None, TIMES[0], TIMES[-1]],
            )
        ),
        "price_periods": make_rows(
            range(220), [*PRODUCT_IDS, *[3] * 14], DATES[1:], DATES, MONEY
        ),
        "product_feed": make_rows(
            range(200),
            ["a.csv", "b.csv"],
            with_edge_cases(make_csv_line, [header, "", ",,,", ",,,,", '"a,b,c,d']),
        ),
        "invoices": invoices,
        "invoice_batch": add_duplicates(
            make_invoices(rng.choices([None, 9999, *range(280, 380)], k=80))
            + invoices[:9]
            + invoices[:3]
        ),
        "invoice_lines": add_duplicates(
            make_rows(
                rng.choices(make_fk_pool(INVOICE_IDS), k=700),
                [None, *range(1, 9)],
                make_fk_pool(PRODUCT_IDS),
                [None, 0, -1, 1, 1, 3, 2**31 - 1],
                MONEY,
                DISCOUNTS,
                DATES,
                TEXTS,
            )
        ),
        "invoice_messages": make_rows(
            range(200),
            TIMES[:3],
            with_edge_cases(make_json_body, ["", "[]", "null", '{"lines": [', "{} {}"]),
        ),
        "payments": add_duplicates(
            make_rows(
                range(300),
                make_fk_pool(INVOICE_IDS),
                TEXTS,
                MONEY,
                TEXTS[:4],
                TIMES,
                TIMES,
            )
        ),
        "region": make_rows(range(3), TEXTS),
        "nation": make_rows(range(5), TEXTS, [0, 1]),
        "customer": make_rows(
            customer_ids,
            TEXTS,
            make_fk_pool(range(5)),
            [None, float("nan"), -0.0, -0.01, 5.0],
            TEXTS,
        ),
        "supplier": make_rows(range(4), TEXTS, make_fk_pool(range(5)), [1.0]),
        "part": make_rows(range(8), TEXTS, TEXTS, TEXTS, [1], [1.0]),
        "orders": make_rows(
            order_ids,
            make_fk_pool(customer_ids),
            [None, "", "O", "O", "P", "o", "O ", "01", "a/b=c%20"],
            [
                None,
                1.005,
                -2.675,
                0.004,
                99999.995,
                100000.0,
                200000.0,
                9999999999999998.0,
            ],
            [None, *TIMES],
            [None, "1-URGENT", "1-URGENT", "1-urgent", "5-LOW", *["3-MEDIUM"] * 6],
        ),
        "lineitem": add_duplicates(
            make_rows(
                rng.choices([*order_ids, *[3] * 90, 9999], k=400),
                make_fk_pool(range(8)),
                make_fk_pool(range(4)),
                [None, 1, 2, 3],
                *[[None, 1.5, float("nan")]] * 4,
                *[TEXTS[:4]] * 2,
                [None, *TIMES],
            )
        ),
    }


def write(folder: Path, rows_by_table: Mapping[str, list[tuple]]) -> Path:
    """Write each table to ``folder`` as Parquet. Tables not in ``rows_by_table`` are empty."""
    for name, table in TABLES.items():
        pq.write_table(
            make_arrow_table(table.schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return folder
