"""Generate a random extract from small pools of boundary values, so that ties and edge cases are common.

All data, including the card numbers and the deliberately corrupted CSV text, is synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse.model import operational as model
from tests import building

# Ids that differ only in case or a trailing space, and ids that sort differently by UTF-16 and by code point.
ID_SUFFIXES = ["x", "X", "x ", "\uffee", "🙂", "'", *map(str, range(8))]
CUSTOMER_IDS, ACCOUNT_IDS, CARD_IDS = (
    [prefix + suffix for suffix in ID_SUFFIXES] for prefix in "CAK"
)
TXN_IDS = ["T" + suffix for suffix in (*ID_SUFFIXES, *map(str, range(10, 240)))]

AMOUNTS = [
    Decimal(text)
    for text in ("0.01", "0.12", "0.13", "5", "5", "5", "700", "9999999999999999.99")
]
NAMES = [
    "",
    " ",
    "Ada",
    "\tAda\n",
    "\u00a0Bo\u3000",
    "\x1fCy\x85",
    "\u200bDi",
    "Mary Ann",
]
TEXTS = [
    None,
    "",
    "NULL",
    "a\r\nb",
    'say "hi"',
    "0000 0000-0001",
    "x000000000002 and 0000000000021",
    "0000  00000003",
]
BIRTHDAYS = [
    "2000-02-29",
    "2001-07-01",
    "2001-07-02",
    "1961-07-01",
    "1900-01-02",
    "2030-01-01",
]

# Month ends, query range boundaries, and daylight saving time transitions in New York.
TIMESTAMPS = [
    datetime(2025, 2, 28, 23, 58),
    datetime(2025, 11, 2, 1, 58),
    datetime(2026, 1, 1),
    datetime(2026, 3, 8, 1, 58),
    datetime(2026, 3, 15),
    datetime(2026, 5, 3),
    datetime(2026, 6, 15),
]
OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, -0.000001, 0.25, 0.75, 120, 120.000001, 600, 720, 1320.5)
]
NEAR_EPOCH_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1970, 1, 1),
    datetime(1970, 6, 1),
]

BAD_CELLS = [
    *(
        "",
        '""',
        " ",
        "NULL",
        "settled",
        "ACTIVE ",
        "A1",
        '"A1"',
        "C1",
        "K1",
        "R-T1",
        "Q",
        "🙂" * 3,
        "x" * 300,
    ),
    *(
        "0",
        "-0.005",
        "0.004",
        " +7.5 ",
        "1e3",
        ".5",
        "5.",
        "13",
        "32768",
        "9999999999999999.995",
        "\uff15",
        '"5\n"',
    ),
    *(
        "1900-01-01",
        "2025-02-29",
        "0000-01-01",
        "2025",
        "2020-01-01T00:00:00.5",
        "2025-01-10 24:00:00",
    ),
    *('a"b', '"open', '"a"b', "two,cells", "line\nbreak"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in an extract."""
    choice = random.Random(seed).choice

    def random_timestamp() -> datetime:
        return choice(TIMESTAMPS) + choice(OFFSETS)

    def random_updated_at(batch_no: int) -> datetime:
        base_time = TIMESTAMPS[2] + timedelta(
            days=batch_no * 2 + choice([0, 0, 0, -1, -2, -4, -9])
        )
        return choice([*NEAR_EPOCH_TIMESTAMPS, *[base_time + choice(OFFSETS[:5])] * 30])

    def make_customer(key: str, batch_no: int) -> dict:
        return building.customer(
            key,
            first_name=choice(NAMES),
            last_name=choice(NAMES),
            email=choice(
                [
                    None,
                    "",
                    "a@example.test",
                    "A@example.test",
                    "É@example.test",
                    "é@example.test",
                    key,
                ]
            ),
            phone_number=choice(
                ["", "123456", "+1 234 567", "1234567", "7654321", key]
            ),
            date_of_birth=date.fromisoformat(choice(BIRTHDAYS)),
            created_at=random_timestamp(),
            updated_at=random_updated_at(batch_no),
        )

    def make_account(key: str, batch_no: int) -> dict:
        return building.account(
            key,
            customer_id=choice([*CUSTOMER_IDS, "nobody"]),
            account_type=choice(model.ACCOUNT_TYPES),
            balance=choice(AMOUNTS),
            status=choice([*model.ACCOUNT_STATUSES, "ACTIVE", "active"]),
            opened_at=random_timestamp(),
            updated_at=random_updated_at(batch_no),
        )

    txn_dates = {key: random_timestamp() for key in TXN_IDS}

    def make_txn(key: str, batch_no: int) -> dict:
        return building.txn(
            key,
            account_id=choice([*ACCOUNT_IDS, *["A1"] * 8, "nowhere"]),
            card_id=choice([*CARD_IDS, None, None, ""]),
            transaction_type=choice(
                [*model.TRANSACTION_TYPES, *model.DETAIL_TYPES.values(), "PURCHASE"]
            ),
            amount=choice(AMOUNTS),
            currency_code=choice(["QRM", "QRM", "QRM", "qrm"]),
            transaction_date=choice([txn_dates[key]] * 5 + [random_timestamp()]),
            updated_at=random_updated_at(batch_no),
            status=choice([*model.TRANSACTION_STATUSES, *["SETTLED"] * 6]),
            description=choice(TEXTS),
        )

    def make_feed(
        make_row: Callable[[str, int], dict],
        keys: list[str],
        batches: list[int],
        size: int,
    ) -> list[dict]:
        rows = [
            building.change(batch * 1000 + i, batch, make_row(choice(keys), batch))
            for batch in batches
            for i in range(size)
        ]
        return rows + [choice(rows) for _ in range(size)]

    def sample_references() -> list[str]:
        return [
            f"R-{key}"
            for key in (*TXN_IDS, "none")
            if choice([True, True, True, False])
        ]

    duplicate_charges = [
        building.txn(
            f"again {i}",
            transaction_type="PURCHASE",
            transaction_date=random_timestamp(),
        )
        for i in range(40)
    ]
    return {
        "customers": [make_customer(key, 0) for key in CUSTOMER_IDS[:-3]],
        "accounts": [
            make_account(key, 0) | {"status": "SUSPENDED"} for key in ACCOUNT_IDS[:2]
        ]
        + [make_account(key, 0) for key in ACCOUNT_IDS[2:-3]],
        "cards": [
            building.card(
                key,
                account_id=choice(ACCOUNT_IDS),
                card_number=f"{number:012d}",
                expiry_year=choice([2025, 2026]),
                expiry_month=choice([2, 3, 6, 7, 12]),
                status=choice(model.CARD_STATUSES),
                issued_at=random_timestamp(),
            )
            for number, key in enumerate(CARD_IDS[:-2])
        ],
        "txns": [make_txn(key, 0) for key in TXN_IDS[:-20]] + duplicate_charges,
        "purchase": [
            building.purchase(charge["reference_number"])
            for charge in duplicate_charges
        ]
        + [
            building.purchase(
                key,
                card_id=choice(["Kx", "Kx", "KX"]),
                merchant_name=choice([*NAMES, *["Shop"] * 12]),
                merchant_category=choice(["", "Fuel", "Fuel", "Fuel", "Fuel "]),
                merchant_country=choice(TEXTS),
            )
            for key in sample_references()
        ],
        "cashout": [
            building.cashout(
                key,
                account_id=choice(ACCOUNT_IDS),
                cashout_channel=choice(model.CASHOUT_CHANNELS),
                fee_amount=choice([Decimal(0), *AMOUNTS[:-1]]),
                fee_currency=choice(["QRM", "QRM", "qrm"]),
                cashout_amount=choice(AMOUNTS[:-1]),
                cashout_date=random_timestamp(),
                location=choice(TEXTS),
            )
            for key in sample_references()
        ],
        "transfers": [
            building.transfer(
                key,
                source_account_id=choice(ACCOUNT_IDS),
                destination_account_id=choice([*ACCOUNT_IDS, "", "elsewhere"]),
                transfer_method=choice(["ACH", "IBFT"]),
                settled_at=random_timestamp(),
            )
            for key in sample_references()
        ],
        "customer_updates": make_feed(make_customer, CUSTOMER_IDS, [1, 4], 10),
        "account_updates": make_feed(make_account, ACCOUNT_IDS, [2, 3, 4], 8),
        "txn_updates": make_feed(make_txn, TXN_IDS[-70:], [1, 2, 4], 60),
        "csv_records": building.build_archive(_generate_deliveries(choice)),
        "export_keys": _generate_key_exports(choice),
    }


def _generate_key_exports(choice: Callable) -> list[dict]:
    def sample_ids(ids: list[str]) -> list[str]:
        return [key for key in ids * 2 if choice([True, True, False])]

    def make_export(
        export_no: int, offset_days: int, txn_table: str = "txns"
    ) -> list[dict]:
        ids = {
            "customers": sample_ids(CUSTOMER_IDS),
            "accounts": sample_ids(ACCOUNT_IDS),
            txn_table: sample_ids(TXN_IDS),
        }
        return building.key_export(
            export_no, TIMESTAMPS[2] + timedelta(days=offset_days), **ids
        )

    card_export = building.key_export(7, NEAR_EPOCH_TIMESTAMPS[0], cards=CARD_IDS)
    return [
        *make_export(7, 8),
        *card_export,
        *make_export(2, 0),
        *make_export(3, 30, txn_table="TXNS"),
    ]


def _generate_deliveries(choice: Callable) -> dict[int, dict[str, list]]:
    valid = building.valid_tables()
    pre_epoch_txn = building.txn(
        "T4",
        transaction_date=NEAR_EPOCH_TIMESTAMPS[0],
        updated_at=NEAR_EPOCH_TIMESTAMPS[1],
    )

    def fuzz_record(row: dict, suffix: int) -> str:
        overrides = {
            name: f"{value}-{suffix}"
            for name, value in row.items()
            if name.endswith(("_id", "_number", "email"))
        }
        cells = [building.csv_record([value]) for value in (row | overrides).values()]
        if choice([True, False, False]):
            cells[choice(range(len(cells)))] = choice(BAD_CELLS)
        return ",".join(cells)

    return {
        1: valid | {"cards": []},
        2: valid,
        4: valid
        | {"cashout": [], "txns": [*valid["txns"], pre_epoch_txn], "unknown": ["x"]},
        5: {
            name: [
                fuzz_record(row, suffix) for suffix in (*range(60), 0) for row in rows
            ]
            for name, rows in valid.items()
        },
        6: {
            "txns": [
                *valid["txns"],
                "",
                building.txn("early", updated_at=" 2025-01-10T11:59:59.999999"),
            ],
            "transfers": ['R-T3,A1,"A1",ACH,2025-01-10 12:00:00,'],
            "cards": [],
        },
        9: valid
        | {
            "transfers": [
                *valid["transfers"],
                'R-T1,A1,A2,ACH,2025-01-10 12:00:00,5" nail',
            ]
        },
    }
