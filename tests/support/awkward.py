"""Generate a small synthetic shop dataset covering data quality edge cases."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.tables import make_change_record, make_records
from tillstar.schema import FACT_COLUMNS, SCHEMAS

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
GUEST, BEST_SELLER = 1, 1

_DAYS, _CUSTOMERS, _PRODUCTS = 70, 120, 60
_STATUSES = ["Nov", "nov", "Vračajoč", "Vračajoč", "Vračajoč ", "", None]
_CATEGORIES = [
    "Books",
    "Books",
    "BOOKS ",
    "Toys",
    "Toys",
    "Décor",
    "～",
    "\U0001f381",
    None,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    facts = _generate_facts(rng)
    return {
        "fact_sales": facts,
        "fact_changes": _generate_fact_changes(rng, facts),
        "customer_changes": _generate_customer_changes(rng),
        "fact_export": _generate_fact_export(rng),
        **_generate_dimensions(rng),
        "campaign_sales": [
            {
                **fact,
                "sale_id": fact["fact_id"],
                "randomized": rng.choice([True, False, None]),
            }
            for fact in facts
        ],
    }


def nullify_optional_columns(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return the tables with only their required columns, so all others load as null."""
    projected_tables = {}
    for name, rows in tables.items():
        required_columns = SCHEMAS[name].names[: 4 if name.endswith("_changes") else 1]
        projected_tables[name] = [
            {column: row[column] for column in required_columns} for row in rows
        ]
    return projected_tables


def _generate_dimensions(rng: Random) -> dict[str, list[dict]]:
    days = [date(2022, 10, 20) + timedelta(days=11 * index) for index in range(_DAYS)]
    date_rows = [
        (index, day, day.isoweekday(), day.isocalendar().week, day.month, day.year)
        for index, day in enumerate(days, start=1)
    ]
    return {
        "dim_date": make_records(
            "date_id full_date day_of_week week month year",
            *date_rows[:-3],
            date_rows[4],
            (9, days[2], 1, 1, 13, 2022),
            (10, None, None, None, 2, None),
            (_DAYS - 2, days[-3], 3, None, None, 2024),
            (_DAYS - 1, None, None, None, None, None),
        ),
        "dim_location": make_records(
            "location_id country city",
            (1, "Šolia", "Brod"),
            (2, "Šolia", "brod "),
            (2, "Šolia", "Vas"),
            (3, "Velia", "Brod"),
            (4, None, "Brod"),
            (5, "ŠOLIA", None),
            (77, "Unused", "Vas\t"),
        ),
        "dim_customer": make_records(
            "customer_id customer_status customer_txn_count",
            *[
                (key, rng.choice(_STATUSES), rng.choice([None, 0, 3, 5, 9]))
                for key in [
                    *range(1, _CUSTOMERS - 5),
                    GUEST,
                    2,
                    2,
                    3,
                    3,
                    3,
                    900,
                    HIGHEST_ID,
                ]
            ],
        ),
        "dim_product": make_records(
            "product_id product_code product_name category product_price",
            *[
                (
                    key,
                    f"P{key % 50}",
                    rng.choice([f'"{key}",\nlong' * 40, f"name {key}", "", None]),
                    rng.choice(_CATEGORIES),
                    rng.choice([None, 0, *[_random_amount(rng)] * 8]),
                )
                for key in [*range(1, _PRODUCTS - 2), BEST_SELLER, 7, 7, 900]
            ],
        ),
        "dim_discount": make_records(
            "discount_id discount_used",
            *enumerate(["No", "No", "Yes", "Yes", "Yes ", "None", None], start=1),
            (4, "Yes"),
            (2, "yes"),
        ),
        "dim_socio": make_records(
            "socio_id education employment_status",
            (1, "primary", "student"),
            (2, "master", "employed"),
            (2, "Master", "employed"),
            (3, None, "retired"),
            (4, "", None),
            (5, "Nepojasnjena izobrazba", "Employed"),
        ),
        "dim_demo": make_records(
            "demo_id gender age_group",
            (1, "Moski", "18-24"),
            (2, "Zenski", "Unknown"),
            (3, "Skupno", None),
            (4, None, "35-44"),
            (4, "Moški", "35–44"),
        ),
    }


def _random_amount(rng: Random) -> Decimal:
    return Decimal(rng.randrange(100, 20_000)).scaleb(-2)


def _generate_purchase(rng: Random, fact_id: int) -> dict:
    def sample_foreign_key(cardinality: int, hot_key: int | None = None) -> int | None:
        if hot_key is not None and rng.random() < 1 / 3:
            return hot_key
        edge_case_key = rng.choice([None, None, -1, LOWEST_ID, HIGHEST_ID])
        return edge_case_key if rng.random() < 0.05 else rng.randint(1, cardinality)

    def sample_measure(typical_value: object, *edge_cases: object) -> object:
        return rng.choice([None, *edge_cases]) if rng.random() < 0.15 else typical_value

    customer_id = sample_foreign_key(_CUSTOMERS, GUEST)
    favourite_product_id = (customer_id or 0) % 14 * 4 + rng.randint(2, 5)
    buys_favourite = customer_id != GUEST and rng.random() < 0.5
    return {
        "fact_id": fact_id,
        "date_id": sample_foreign_key(_DAYS, 20),
        "location_id": sample_foreign_key(5),
        "customer_id": customer_id,
        "product_id": (
            favourite_product_id
            if buys_favourite
            else sample_foreign_key(_PRODUCTS, BEST_SELLER)
        ),
        "discount_id": sample_foreign_key(7),
        "socio_id": sample_foreign_key(5),
        "demo_id": sample_foreign_key(4),
        "quantity": sample_measure(rng.randint(1, 4), 0, -2),
        "revenue": sample_measure(_random_amount(rng), 0, -150, "9999999999.99"),
        "spend_per_txn": sample_measure(_random_amount(rng), 0, 50, "-0.01", 90_000),
        "views_before_purchase": sample_measure(rng.randint(0, 9)),
        "discount_amount": sample_measure(_random_amount(rng), 0),
        "visits": sample_measure(rng.randint(1, 30), 0, -1, 2**40),
        "txns_by_membership": sample_measure(7),
        "customers_by_demo": sample_measure(4000),
        "return_rate": sample_measure("0.0125", 0, 1, "1.0001", "-0.5"),
    }


def _generate_facts(rng: Random) -> list[dict]:
    ids = [2**40 + index * 2**15 for index in range(1500)]
    facts = [
        _generate_purchase(rng, key) for key in [*ids, *ids[:40], LOWEST_ID, HIGHEST_ID]
    ]
    duplicates_with_new_ids = [
        {**fact, "fact_id": fact["fact_id"] + 1} for fact in facts[50:70]
    ]
    facts += [*facts[100:130], *duplicates_with_new_ids, *[facts[200]] * 150]
    rng.shuffle(facts)
    return facts


def _generate_fact_changes(rng: Random, facts: list[dict]) -> list[dict]:
    ids = [fact["fact_id"] for fact in facts[:60]] + list(range(40)) + [7] * 40
    changes = []
    for change_id in range(400):
        # Half-hour steps put many changes exactly on a session, window or day boundary.
        minute = 30 * rng.choice([rng.randrange(100), rng.randrange(1200)])
        op = rng.choice("IIIIUUDd")
        changes.append(
            make_change_record(
                change_id, op, minute, **_generate_purchase(rng, rng.choice(ids))
            )
        )
    changes += [
        make_change_record(400 + index, "U", **fact)
        for index, fact in enumerate(facts[60:70])
    ]
    pre_epoch_timestamp = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    changes.append(
        {
            **make_change_record(500, "I", **_generate_purchase(rng, 99)),
            "changed_at": pre_epoch_timestamp,
        }
    )
    changes += changes[::7]
    rng.shuffle(changes)
    return changes


def _generate_customer_changes(rng: Random) -> list[dict]:
    changes = [
        make_change_record(
            change_id,
            rng.choice("IUUUUDd"),
            minute=-24 * 60 * (1 + 11 * rng.randrange(75))
            + rng.choice([-1, 0, 1439, 1440]),
            customer_id=rng.choice([GUEST, rng.randint(4, 60), rng.randint(110, 140)]),
            customer_status=rng.choice(["Nov", "Nov", *_STATUSES]),
            customer_txn_count=rng.choice([None, 1, 2]),
        )
        for change_id in range(400)
    ]
    changes += changes[::9]
    rng.shuffle(changes)
    return changes


def _generate_fact_export(rng: Random) -> list[dict]:
    # Synthetic test data with deliberately malformed fields and lines.
    fields = [
        "",
        " 1",
        "+1",
        "1e2",
        "1.",
        ".5",
        "1.5",
        "1.23456",
        "-0",
        "0" * 30 + "7",
        "٣",
    ]
    fields += [
        "\\N",
        "\\n",
        "--1",
        "1\n",
        "10",
        "10000000000",
        "9999999999.99",
        "1,5",
        "5€",
    ]
    fields += [
        str(value) for value in (LOWEST_ID - 1, LOWEST_ID, HIGHEST_ID, HIGHEST_ID + 1)
    ]

    def make_csv_line(**overrides: str) -> str:
        record = _generate_purchase(rng, rng.randrange(1000)) | overrides
        return ",".join(
            "\\N" if value is None else str(value) for value in record.values()
        )

    valid = make_csv_line()
    lines = [
        None,
        "",
        "\r",
        "\r\r",
        ",".join(FACT_COLUMNS),
        "fact_id",
        "fact_id ,1",
        "," * 16,
    ]
    lines += [
        valid,
        valid,
        valid + "\r",
        valid + "\r\r",
        valid + "\r\n",
        valid + ",",
        valid * 500,
    ]
    lines += [",".join(["0" * 40] * 16 + ["x"])]
    for column in ("fact_id", "revenue", "return_rate"):
        lines += [make_csv_line(**{column: raw_value}) for raw_value in fields]
    return make_records("line_id raw_line", *enumerate(lines))
