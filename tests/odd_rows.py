"""Generators for small raw tables in which nearly every row is an edge case.

All names, keys and corrupted lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime

INT_MAX = 2**31 - 1

CUSTOMER_IDS = [None, -5, 0, 2**40, *range(1, 25)]
CUSTOMER_NUMBERS = [
    None,
    "",
    "  ",
    "k1 ",
    " K2",
    "NASK3",
    *(f"K{n}" for n in range(1, 40)),
]
NAMES = [
    *(None, "", "  ", " Ann", "Ann ", "\tAnn", "Ann\xa0"),
    *("\xc9a", "E\u0301a", "\U0001f6b2", "\uff21", "n/a"),
]
CODES = [
    None,
    "",
    " ",
    "M",
    " m ",
    "F",
    "f",
    "S",
    "s\t",
    "Male",
    "FEMALE",
    "R",
    "T",
    "x",
]
CREATE_DATES = [None, date(2020, 1, 1), date(2020, 1, 1), date(2021, 6, 30)]

CATEGORY_CODES = ["AA-BB", "AA-BB", "aa-bb", "CC-DD", "EE-FF", "ZZ-ZZ"]
PRODUCT_NUMBERS = ["", "p1", "P1 ", " P2", *(f"P{n}" for n in range(1, 14))]
TIMESTAMPS = [
    None,
    datetime(2019, 1, 1),
    datetime(2021, 3, 1),
    datetime(2021, 3, 1, 12, 30),
    datetime(2021, 3, 2),
    datetime(2023, 6, 1),
]
COSTS = [None, -5, 0, 99, 100, 500, 501, 1000, 1001, INT_MAX]

BIRTH_DATES = [
    None,
    date(1500, 1, 1),
    date(1923, 12, 31),
    date(1924, 1, 1),
    date(1975, 1, 1),
    date(1994, 12, 31),
    date(2004, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 2),
]
COUNTRIES = [
    None,
    "",
    "  ",
    "DE",
    " de ",
    "US",
    "usa",
    "U.S.",
    "US\xa0",
    "n/a",
    "Japan",
    "japan ",
]

INVALID_INT_DATES = [
    None,
    0,
    -20210101,
    2021,
    9990101,
    202101011,
    20210229,
    19000229,
    20211301,
    20210100,
    INT_MAX,
]
VALID_INT_DATES = [
    20000229,
    20200131,
    20200229,
    20210101,
    20210301,
    20210302,
    20220615,
    20221231,
    20230101,
    20230630,
    20230701,
    20240301,
]
AMOUNTS = [None, -21, 0, 7, 20, 21, 30, 5000, 5001, INT_MAX, -INT_MAX - 1]
QUANTITIES = [None, -1, 0, 1, 1, 2, 3, 4, 20]
PRICES = [None, None, -10, 0, 10, 10, 2500, INT_MAX, -INT_MAX - 1]

EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        " 1",
        "1 ",
        "1\t",
        "+1",
        "-0",
        "007",
        "+",
        "-",
        "1.0",
        "1e3",
        "\u0661",
        "0x1",
    ),
    *("2147483647", "2147483648", "-2147483648", "9223372036854775808", "0" * 30 + "1"),
    *(
        "2021-02-29",
        "2020-02-29",
        "2021-1-1",
        "0000-01-01",
        "0001-01-01",
        "2021",
        "01/02/2021",
    ),
    *(
        "2021-01-01 23:59:59",
        "2021-01-01 24:00:00",
        "2021-01-01T10:00:00",
        "2021-01-01 10:00",
    ),
    *(
        '"',
        '""',
        '"a,b"',
        "\\",
        "#x",
        "\x00a",
        "a\rb",
        "\ufeffx",
        "\ufdd0",
        "\ufdd1x",
        "x" * 20_000,
    ),
]
EDGE_CASE_LINES = [
    "",
    "  ",
    "\r",
    "  \r",
    "\r\r",
    "\t",
    " \x00",
    ",",
    ",,",
    "# remark",
    "\ufdd1a,b",
]


def _generate_customers(choice, num_rows):
    return [
        (choice(CUSTOMER_IDS), choice(CUSTOMER_NUMBERS), choice(NAMES), choice(NAMES))
        + (choice(CODES), choice(CODES), choice(CREATE_DATES))
        for _ in range(num_rows)
    ]


def _generate_products(choice):
    product_keys = [
        None,
        "",
        "AA",
        *(f"{choice(CATEGORY_CODES)}-{choice(PRODUCT_NUMBERS)}" for _ in range(20)),
    ]
    return [
        (
            choice([None, *range(40)]),
            choice(product_keys),
            choice(NAMES),
            choice(COSTS),
            choice(CODES),
        )
        + (choice(TIMESTAMPS), choice(TIMESTAMPS))
        for _ in range(70)
    ]


def _generate_sales(choice):
    order_numbers = [None, "", "o1", "O1 ", *(f"O{n}" for n in range(30))]
    int_dates = INVALID_INT_DATES + VALID_INT_DATES * 3
    return [
        (
            choice(order_numbers),
            choice([None, "none", *PRODUCT_NUMBERS]),
            choice([99, *CUSTOMER_IDS]),
        )
        + (
            choice(int_dates),
            choice(int_dates),
            choice(int_dates),
            choice(AMOUNTS),
            choice(QUANTITIES),
            choice(PRICES),
        )
        for _ in range(250)
    ]


def _generate_stored_star(choice):
    keys = [None, 2**40, *range(25)]
    fixed_date = date(2021, 3, 1)
    customers = [
        (choice(keys), 1, "K", choice(["Ann", "Ann", "Ann ", "ann", None]), *[None] * 6)
        for _ in range(40)
    ]
    products = [
        (
            choice(keys),
            None,
            "P",
            *[None] * 5,
            choice([1, 1, 1, None]),
            None,
            fixed_date,
        )
        for _ in range(40)
    ]
    sales = [
        (
            choice([None, "O1"]),
            choice([-1, *keys]),
            choice([-1, *keys]),
            choice([None, fixed_date]),
        )
        + (fixed_date, fixed_date, choice(AMOUNTS), 1, 1)
        for _ in range(200)
    ]
    return {
        "stored_dim_customers": customers,
        "stored_dim_products": products,
        "stored_fact_sales": sales * 2,
    }


def as_csv_line(row) -> str:
    return ",".join(
        "" if value is None else str(value).removesuffix(" 00:00:00") for value in row
    )


def _generate_feed_lines(tables, rng):
    """Serialize the tables as CSV feed lines, adding corrupted lines and edge-case headers and file names."""
    lines = []
    for feed, rows in [*tables.items(), ("other_feed", [("a", "b")])]:
        csv_lines = [as_csv_line(row) for row in rows] + EDGE_CASE_LINES
        for field in EDGE_CASE_FIELDS:
            for column_index in range(len(rows[0])):
                csv_lines.append(
                    ",".join(
                        field if i == column_index else "" for i in range(len(rows[0]))
                    )
                )
        rng.shuffle(csv_lines)
        files = {
            "../same name \xe9.csv": ["", *csv_lines[::2]],
            f"in/{feed}.csv": [
                as_csv_line(rows[0]),
                *(f"{text}\r" for text in csv_lines[1::2]),
            ],
            "header only.csv": ["\ufeffA,B"],
        }
        for file_name, contents in files.items():
            lines += [
                (feed, file_name, 700_000 * (i // 100) + i - 3, text)
                for i, text in enumerate(contents)
            ]
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def generate_erp_number(prefixes):
        customer_number = choice(CUSTOMER_NUMBERS)
        return customer_number and choice(prefixes) + customer_number

    tables = {
        "crm_cust_info": _generate_customers(choice, 50),
        "crm_prd_info": _generate_products(choice),
        "crm_sales_details": _generate_sales(choice),
        "erp_cust_az12": [
            (
                generate_erp_number(["", "NAS", "nas", "NASNAS", " NAS"]),
                choice(BIRTH_DATES),
                choice(CODES),
            )
            for _ in range(70)
        ],
        "erp_loc_a101": [
            (generate_erp_number(["", "-", "--", "\u2013"]), choice(COUNTRIES))
            for _ in range(60)
        ],
        "erp_px_cat_g1v2": [
            ("AA_BB", "Cycles", "City", "Yes"),
            ("cc_dd ", " Parts", None, "No "),
            ("CC_DD", "Parts", "Belts", None),
            ("EE_FF", None, "  ", "No"),
            (None, "Unsorted", "Unsorted", "No"),
        ],
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
    return {
        **tables,
        "crm_cust_info_next": tables["crm_cust_info"][:15]
        + _generate_customers(choice, 20),
        "feed_lines": _generate_feed_lines(tables, rng),
        **_generate_stored_star(choice),
    }
