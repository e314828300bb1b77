"""Small source tables for tests. All names, addresses and cards are fictitious."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

# Sample shop dataset, small enough to compute expected results by hand.
SHOP_TABLES = {
    "code_list": [
        (1, "country_region", "United States", None, "US"),
        (2, "country_region", "Canada", None, "CA"),
        (3, "country_region", "France", None, "FR"),
        (11, "state_province", "Washington", None, "US"),
        (12, "state_province", "Ontario", None, "CA"),
        (21, "product_category", "Bikes"),
        (22, "product_category", "Accessories"),
        (23, "product_category", "Promo"),
        (31, "product_subcategory", "Road", 21),
        (32, "product_subcategory", "Helmets", 22),
        (33, "product_subcategory", "Samples", 23),
        (41, "product_model", "R-100"),
    ],
    "sales_territory": [
        (1, "Northwest", "US", "North America"),
        (2, "Southwest", "US", "North America"),
        (3, "Canada", "CA", "North America"),
        (4, "France", "FR", "Europe"),
    ],
    "address": [
        (1, "Seattle", 11, "98101"),
        (2, "Toronto", 12, "M5H 2N2"),
        (3, "Tacoma", 11, "98402"),
        (4, "Ottawa", 12, "K1A 0B1"),
    ],
    "business_entity": [
        (10, "person", None, "Ana", "M", "Lopez"),
        (11, "person", None, "Bo", None, "Chen"),
        (12, "person", None, "Cy", None, "Diaz"),
        (20, "store", "Cycle Hub"),
        (21, "store", "Gear Shop"),
        (22, "store", "Pop Up"),
    ],
    "business_entity_address": [(10, 1), (11, 1), (11, 2), (20, 3), (20, 4), (21, 3)],
    "sales_customer": [
        (1, 10),
        (2, 11, 20),
        (3, None, 21),
        (4, 12, 22),
        (123456789, 10),
    ],
    "credit_card": [(1, "Alpha"), (2, "Beta")],
    "product": [
        (99, "PT-1", "Bolt", "Black", 3, 2),
        (100, "BK-1", "Road Bike", "Red", 60, 100, 41, 31),
        (101, "HL-1", "Helmet", None, 12, 20, None, 32),
        (102, "SM-1", "Sticker", None, 1, 0, None, 33),
        (103, "BK-2", "Road Bike", "Red", 70, 150, 41, 31),
    ],
    "product_cost_history": [
        (100, "2021-01-01", "2021-12-31", 50),
        (100, "2022-01-01", None, 55),
    ],
    "product_list_price_history": [
        (100, "2021-01-01", 90),
        (100, "2022-02-01", 95),
        (101, "2021-01-01", 18),
    ],
    "sales_order_header": [
        (1, "2020-06-15", "2020-06-27", "2020-06-22", 1, 1, True, 1, "2020-06-22"),
        (2, "2021-01-01", "2021-01-13", "2021-01-08", 2, 2, False, None, "2021-01-08"),
        (3, "2021-12-31", "2022-01-12", "2022-01-07", 3, 3, False, 2, "2022-01-07"),
        (
            4,
            "2021-12-31 10:00",
            "2022-01-12",
            "2022-01-07",
            1,
            1,
            True,
            1,
            "2022-01-07",
        ),
        (5, "2022-03-10", "2022-03-22", "2022-03-17", 4, None, False, 99, "2022-03-17"),
        (6, "2022-04-01", "2022-04-13", None, 1, 1, True, 1, "2022-04-01"),
        (7, "2022-05-01", "2022-05-13", None, 1, 1, True, 1, "2022-05-01"),
    ],
    "sales_order_detail": [
        (1, 1, 100, 1, 100, 0, 100, "2020-06-15"),
        (2, 2, 100, 2, 90, "0.1", 162, "2021-01-01"),
        (3, 2, 101, 5, 20, 0, 100, "2021-01-01"),
        (4, 3, 100, 1, 90, 0, 90, "2021-12-31"),
        (5, 3, 102, 6, 0, 0, 0, "2021-12-31"),
        (6, 4, 100, 1, 90, 0, 90, "2021-12-31"),
        (7, 4, 99, 1, "2.005", 0, "2.005", "2021-12-31"),
        (8, 5, 100, 1, 100, 0, 100, "2022-03-10"),
        (9, 6, 101, 5, 20, 0, 100, "2022-04-01"),
    ],
}


def shop_with(**added_rows: list[tuple]) -> dict[str, list[tuple]]:
    """Return `SHOP_TABLES` with extra rows appended to the given tables."""
    return {name: rows + added_rows.get(name, []) for name, rows in SHOP_TABLES.items()}


def header(
    order_id: int, order_date: str, customer: int = 1, shipped: str | None = None
) -> tuple:
    """Build a header row for an online order in territory 1, due on its order date."""
    return (
        order_id,
        order_date,
        order_date,
        shipped,
        customer,
        1,
        True,
        1,
        shipped or order_date,
    )


def line(
    line_id: int, order_id: int, product: int = 100, total="10", entered="2024-01-01"
) -> tuple:
    """Build an order line with quantity 1 and no discount."""
    return (line_id, order_id, product, 1, round(Decimal(total), 4), 0, total, entered)


# The last two strings sort in opposite order by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "Moss",
    "moss",
    " MOSS ",
    "Moss\t",
    "Añil",
    "Añil",
    "AÑIL",
    'a"b\n',
    "ｚ",
    "😀",
]

# Month, year and default cutoff boundaries, plus nonexistent and ambiguous times at DST changes.
EDGE_CASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2022-12-31 23:59:59.999999",
        "2023-01-01",
        "2023-03-12 02:30",
        "2023-11-05 01:30",
        "2023-12-31",
        "2023-12-31 10:00",
        "2024-01-01",
        "2024-02-29",
        "2024-06-30 23:59:59",
        "2024-07-01",
    )
]


def make_edge_case_tables(seed: int = 1, orders: int = 150) -> dict[str, list[tuple]]:
    """Generate tables with ties, nulls, duplicate rows and names, orphan keys and boundary dates."""
    rng = random.Random(seed)
    choice, randint = rng.choice, rng.randint

    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    def random_timestamp() -> datetime:
        timestamp = datetime(2022, 6, 1) + timedelta(
            days=randint(0, 940), hours=choice([0, 0, 13])
        )
        return choice([choice(EDGE_CASE_TIMESTAMPS), timestamp, timestamp])

    def random_amount() -> Decimal:
        return Decimal(
            choice(["0", "-3.3333", "0.005", "1.0049", "10", "10", "25.125", "999.995"])
        )

    def make_history(make_values) -> list[tuple]:
        edge_start_dates = [None, datetime(1900, 1, 1), datetime(1899, 6, 1)]
        keys = [
            (
                randint(3, 27),
                choice(
                    [random_timestamp(), random_timestamp(), choice(edge_start_dates)]
                ),
            )
            for _ in range(70)
        ]
        return [(*key, *make_values()) for key in dict.fromkeys(keys)]

    def make_order(order_id: int) -> tuple:
        order_date = random_timestamp()
        due_date, ship_date = (
            order_date + timedelta(days=randint(-2, 9), hours=choice([0, 5]))
            for _ in "ds"
        )
        attributes = (
            choice([*customer_ids, 1, 1, 999]),
            maybe_null(randint(1, 6)),
            maybe_null(rng.random() < 0.7),
        )
        return (
            order_id,
            order_date,
            due_date,
            maybe_null(ship_date),
            *attributes,
            maybe_null(randint(1, 22)),
            random_timestamp(),
        )

    def make_order_line(line_id: int) -> tuple:
        quantity = choice([-2, 0, 1, 1, 1, 2, 7])
        price = random_amount()
        discount = Decimal(choice(["0", "0", "0", "0.1", "0.1001", "1", "-0.05", "15"]))
        error = Decimal(choice(["0", "0", "0", "0.01", "-0.010001"]))
        total = round(quantity * price * (1 - discount), 6) + error
        foreign_keys = (
            randint(5, orders + 5),
            choice([4, 5, randint(1, 26), randint(1, 26)]),
        )
        return (
            line_id,
            *foreign_keys,
            quantity,
            price,
            discount,
            total,
            random_timestamp(),
        )

    customer_ids = [*range(1, 30), -7, 100_000_001, 30_000_000_001]
    lines = [make_order_line(line_id) for line_id in range(orders * 5)]
    tables = {
        "code_list": [
            *[
                (n, "country_region", choice(EDGE_CASE_STRINGS), None, code)
                for n, code in enumerate("AABCa")
            ],
            (9, "country_region", "No code"),
            *[
                (
                    10 + n,
                    "state_province",
                    choice(EDGE_CASE_STRINGS),
                    None,
                    maybe_null(choice("ABCZ")),
                )
                for n in range(6)
            ],
            *[
                (20 + n, "product_category", name)
                for n, name in enumerate(["ｚ", "😀", "😀"])
            ],
            *[
                (
                    30 + n,
                    "product_subcategory",
                    choice(EDGE_CASE_STRINGS[:4]),
                    20 + n % 4,
                )
                for n in range(6)
            ],
            (36, "product_subcategory", "No parent"),
            (37, "Product_Subcategory", "Wrong kind", 20),
            (40, "product_model", choice(EDGE_CASE_STRINGS)),
        ],
        "sales_territory": [
            (
                n,
                choice(EDGE_CASE_STRINGS[:3]),
                "AABCZA"[n],
                choice(EDGE_CASE_STRINGS[:3]),
            )
            for n in range(6)
        ],
        "address": [
            (n, choice(EDGE_CASE_STRINGS), randint(10, 16), choice(["007", "K1A"]))
            for n in range(40)
        ],
        "business_entity": [
            (n, choice(["person", "person", "store", "store", "Store"]))
            + tuple(maybe_null(choice(EDGE_CASE_STRINGS)) for _ in range(4))
            for n in range(30)
        ],
        "business_entity_address": [
            (randint(0, 32), randint(0, 42)) for _ in range(50)
        ],
        "sales_customer": [
            (n, maybe_null(randint(0, 32)), maybe_null(randint(0, 32)))
            for n in customer_ids
        ],
        "credit_card": [
            (n, maybe_null(choice([*EDGE_CASE_STRINGS, "Sin tarjeta / Otro método"])))
            for n in range(20)
        ],
        "product": [
            (
                n,
                choice("XY"),
                choice(EDGE_CASE_STRINGS),
                maybe_null(choice([*EDGE_CASE_STRINGS, "Sin Color / N/A"])),
                random_amount(),
                random_amount(),
            )
            + (maybe_null(choice([40, 30])), maybe_null(randint(30, 38)))
            for n in [*range(25), 30, 31]
        ],
        "product_cost_history": make_history(
            lambda: (maybe_null(random_timestamp()), random_amount())
        ),
        "product_list_price_history": make_history(lambda: (random_amount(),)),
        "sales_order_header": [make_order(order_id) for order_id in range(orders)],
        "sales_order_detail": lines + rng.choices(lines[:20], k=40),
    }
    tables["business_entity_address"] += tables["business_entity_address"][:8]

    def make_change_log(make_values) -> list[tuple]:
        changes = [
            (change_id, *make_values(), random_timestamp(), random_timestamp())
            for change_id in range(150)
        ]
        return changes + changes[:10]

    def random_name() -> str | None:
        return maybe_null(choice(EDGE_CASE_STRINGS[:3]))

    entity_addresses = tables["business_entity_address"][10:] + [(1, 1), (2, 1)]
    tables |= {
        "business_entity_change": make_change_log(
            lambda: (randint(2, 32), None, random_name(), None, random_name())
        ),
        "business_entity_address_change": make_change_log(
            lambda: (*choice(entity_addresses), rng.random() < 0.7)
        ),
        "address_change": make_change_log(
            lambda: (
                randint(2, 42),
                choice(EDGE_CASE_STRINGS[2:4]),
                randint(10, 16),
                "007",
            )
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
