"""A small shop dataset with a high rate of boundary values, conflicts and invalid records.

All values are synthetic, and malformed ones are intentional. IDs are drawn from small pools to
produce frequent key collisions, orphaned foreign keys and stock shortages.
"""

from datetime import date, datetime
from math import inf, nan
from random import Random

from shelfledger.schema import ORDER_STATUSES
from tests import tables

TEXTS = [
    "",
    " ",
    "Toys",
    "toys",
    "Toys ",
    "Electronics",
    "Décor",
    "De\u0301cor",
    "😀" * 50,
    "ｚ",
]
FREE_TEXTS = [
    None,
    None,
    "",
    "  ",
    "N/A",
    " NA",
    "Not Available",
    'a "b", c\\',
    "x\ny\r\nz\r",
    '"',
]
STATES = ["Maharashtra", "maharashtra", "Maharashtra ", "", "a/b=c%20"]
DAYS = [
    date(1, 1, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
DAYS += [date(2024, 8, day) for day in (9, 10, 15, 25, 26)]
TIMESTAMPS = [
    None,
    datetime(2025, 7, 1),
    datetime(2025, 7, 1, 23, 59, 59),
    datetime(2025, 7, 2),
]
PRICES = [
    "0.01",
    "0.05",
    "999.99",
    "1000",
    "2000",
    "2000.01",
    "3000",
    "3000.01",
    "99999999.99",
]

EDGE_CASE_INTEGERS = [
    None,
    "",
    "DEFAULT",
    "default",
    " DEFAULT",
    " 2 ",
    "+3",
    "-0",
    "-1",
    "0",
    "1.0",
    "1e1",
    "2\n",
    "\t2",
    "two",
    "２",
    "2147483647",
    "2147483648",
    "-2147483649",
    "0" * 30 + "2",
    "9" * 45,
]
EDGE_CASE_DECIMALS = [
    None,
    "",
    "DEFAULT",
    ".",
    ".5",
    "5.",
    " +7.125 ",
    "0.004",
    "0.005",
    "-0.004",
    "-0.005",
    "-50",
    "100.004",
    "100.005",
    "999.995",
    "99999999.994",
    "99999999.995",
    "9999999999.995",
    "1e2",
    "1,5",
    "NaN",
    "5\n",
    "9" * 45,
    "0" * 45 + "1",
    "1." + "4" * 45,
]
EDGE_CASE_DATES = [
    None,
    "",
    "DEFAULT",
    "CURRENT_DATE",
    " CURRENT_DATE",
    " 2024-02-29 ",
    "2025-02-29",
    "2025",
    "2025-7-1",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2025-07-01 10:00",
]
EDGE_CASE_BOOLEANS = [
    None,
    "",
    "DEFAULT",
    "default",
    " YES ",
    "oN",
    "F",
    "off",
    "0",
    "2",
    "tru",
    "t\n",
]
EDGE_CASE_STATUSES = [
    None,
    "",
    "DEFAULT",
    "pending",
    "Pending ",
    "Shipped",
    "Cancelled",
    "x" * 21,
]
EDGE_CASE_NAMES = [None, "", " ", "DEFAULT", "😀" * 50, "x" * 50 + " ", "x" * 101]

CSV_IDS = ["1", "2", '"2"', " +2 ", "", "NA", "9223372036854775807"]
CSV_NUMBERS = [
    "50",
    "50.00",
    '"50"',
    " 4 ",
    "4.",
    ".5e2",
    "-0.0",
    "0",
    "51",
    "",
    "nan",
    '"N/A"',
]
CSV_TEXTS = [
    "a",
    '"a"',
    " a",
    "",
    '""',
    "none",
    "None",
    '12"',
    '"x,""y""\nz"',
    "\\",
    '"\\"',
    '""""',
    'a""b',
]
CSV_EDGE_CASES = [
    "",
    "   ",
    ",",
    ",,,,,,,,,",
    ",,,,,,,,,,",
    '""',
    "\t",
    "7",
    '7,"open',
    '7,"a"b',
    '7,"a" ,b',
    '7, "a,b"',
    "7.0,a",
    "9223372036854775808,a",
    "7,a,b,1_0",
    "7,a,b,inf",
    "7,a,b, ",
    "7,a,b,1d",
    "7,a,b, NA",
    '7,"' + 'long ""text"", ' * 4000 + '",b',
    '7,"a""',
    "7,a\nb,c",
]


def generate_edge_case_tables(
    seed: int, infinities: bool = False
) -> dict[str, list[tuple]]:
    """Generate rows for every table. Only the stored tables satisfy all constraints."""
    rng = Random(seed)
    return {
        **_generate_stored_tables(rng),
        **_generate_incoming_tables(rng),
        **_generate_listing_tables(rng, [inf, -inf] if infinities else []),
    }


def _generate_stored_tables(rng: Random) -> dict[str, list[tuple]]:
    choice, totals = rng.choice, ["0", *PRICES]
    return {
        "shop_customers": [
            tables.customer(
                i,
                choice(STATES),
                choice(TEXTS),
                choice(DAYS),
                choice([True, False, None]),
            )
            for i in range(1, 41)
        ],
        "shop_products": [
            tables.product(
                i, choice(PRICES), choice([0, 3, 9, 40, 40, 2**31 - 1]), choice(TEXTS)
            )
            for i in range(1, 41)
        ],
        "shop_orders": [
            tables.order(
                i,
                rng.randint(1, 30),
                choice(DAYS),
                choice(ORDER_STATUSES),
                choice(totals),
            )
            for i in range(1, 101)
        ],
        "shop_order_items": [
            tables.item(
                i,
                rng.randint(1, choice([35, 35, 90])),
                rng.randint(1, choice([5, 30])),
                choice([1, 1, 3, 2**31 - 1]),
                choice(PRICES),
                choice([None, "0", "10", "33.33", "100"]),
            )
            for i in range(1, 401)
        ],
    }


def _generate_incoming_tables(rng: Random) -> dict[str, list[tuple]]:
    def maybe_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.07 else default

    def random_id(pool_size: int):
        return maybe_edge_case(2**40 + rng.randrange(pool_size), [None, 1, 2])

    def random_foreign_key():
        return maybe_edge_case(rng.randint(1, 40), [None, 999, 2**40, 2**40 + 1])

    def random_name():
        return maybe_edge_case("Kit", EDGE_CASE_NAMES + ["Kim"] * 9)

    def random_email():
        return maybe_edge_case(
            f"n{rng.randrange(200)}@shop.example", ["c1@shop.example", *EDGE_CASE_NAMES]
        )

    def random_amount():
        return maybe_edge_case("5", EDGE_CASE_DECIMALS)

    def random_quantity():
        return maybe_edge_case(str(rng.randint(1, 4)), EDGE_CASE_INTEGERS)

    def make_customer(txn_id: int):
        join_date = maybe_edge_case("2025-07-01", EDGE_CASE_DATES)
        premium = maybe_edge_case("t", EDGE_CASE_BOOLEANS)
        return (
            txn_id,
            random_id(200),
            random_name(),
            random_name(),
            random_email(),
            random_name(),
            random_name(),
            join_date,
            premium,
        )

    def make_product(txn_id: int):
        return (
            txn_id,
            random_id(150),
            random_name(),
            random_name(),
            random_name(),
            random_amount(),
            random_quantity(),
        )

    def make_order(txn_id: int):
        order_date = maybe_edge_case("CURRENT_DATE", EDGE_CASE_DATES)
        status = maybe_edge_case("DEFAULT", EDGE_CASE_STATUSES)
        return tables.incoming_order(
            txn_id,
            random_id(600),
            random_foreign_key(),
            order_date,
            status,
            random_amount(),
        )

    def make_order_item(txn_id: int, order_id: int | None):
        ids = (
            maybe_edge_case(txn_id, [1000]),
            random_id(1500),
            maybe_edge_case(order_id, [None, 1, random_id(600)]),
        )
        return (
            *ids,
            random_foreign_key(),
            random_quantity(),
            random_amount(),
            maybe_edge_case("DEFAULT", EDGE_CASE_DECIMALS),
        )

    def make_stock_update(update_id: int):
        qty_change = maybe_edge_case(rng.randint(-4, 3), [None, 2**31 - 1, -(2**31)])
        return (update_id, random_foreign_key(), qty_change, rng.choice(TIMESTAMPS))

    customers = [make_customer(rng.randrange(200)) for _ in range(300)]
    products = [make_product(rng.randrange(200)) for _ in range(300)]
    orders = [make_order(txn_id) for txn_id in rng.sample(range(-20, 400), 300)]
    items = [
        make_order_item(txn_id, order_id)
        for txn_id, order_id, *_ in rng.choices(orders, k=450)
    ]
    customers += [
        tables.incoming_customer(
            500 + i, 500 + i, f"m{i}@shop.example", join_date, premium
        )
        for i, (join_date, premium) in enumerate(
            [(text, "t") for text in EDGE_CASE_DATES]
            + [("2025-07-01", text) for text in EDGE_CASE_BOOLEANS]
        )
    ]
    products += [
        tables.incoming_product(500 + i, 500 + i, price, stock)
        for i, (price, stock) in enumerate(
            [(text, "1") for text in EDGE_CASE_DECIMALS]
            + [("5", text) for text in EDGE_CASE_INTEGERS]
        )
    ]
    updates = [make_stock_update(update_id) for update_id in range(120)]
    return {
        "incoming_customers": customers + customers[:8],
        "incoming_products": products + products[:8],
        "incoming_orders": orders,
        "incoming_order_items": items + items[:8],
        "stock_updates": updates + updates[:40] + updates[:5],
    }


def _generate_listing_tables(
    rng: Random, extreme_prices: list[float]
) -> dict[str, list[tuple]]:
    choice = rng.choice
    listings = [
        (
            choice([None, 2**40, *range(1, 80)]),
            choice([None, "Kite", " KITE ", "Kïte", "KÏTE", *TEXTS]),
            choice([None, *TEXTS]),
            choice(
                [
                    None,
                    nan,
                    -0.0,
                    0.0,
                    -1.0,
                    0.1 + 0.2,
                    1e-7,
                    499.0,
                    1.5e22,
                    *extreme_prices,
                ]
            ),
            choice([None, nan, 0.0, 50.0, 50.01, 120.0]),
            choice([None, nan, 0.0, 3.99, 4.0, 7.0]),
            *(choice(FREE_TEXTS) for _ in range(4)),
        )
        for _ in range(200)
    ]
    near_duplicates = [
        tables.listing(discount=discount, seller=seller)
        for discount in (None, nan, 0.0, -0.0)
        for seller in (None, "Not Available")
    ]
    pools = [CSV_IDS, CSV_TEXTS, CSV_TEXTS, *[CSV_NUMBERS] * 3, *[CSV_TEXTS] * 4]
    records = [
        ",".join(map(choice, pools[: choice([2, 6, 10])])) for _ in range(200)
    ] + CSV_EDGE_CASES
    rng.shuffle(records)
    return {
        "listings": listings + listings[:20] + near_duplicates + [(None,) * 10] * 2,
        "listing_csv": list(zip(rng.sample(range(1000), len(records)), records)),
    }
