"""Test datasets. All names, addresses and corrupted lines are synthetic."""

from datetime import date, datetime, timedelta
from random import Random

from martwright.sources.export_files import HEADER
from tests.support import make_export_rows

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"

# Four customers whose tables and reports are small enough to verify by hand.
SMALL_EXPORT = make_export_rows(
    {
        "sales.tsv": [
            "Bo Lund|1 Elm St|Oslo|Norway|North|Tea;Jam;Tea|Drinks;Spreads;Drinks|Hot;Sweet;Hot"
            "|2.50;10.20;2.5|1;1;1|20200105;20200115;20200125",
            "Ana de Sa|2 Oak Rd|Porto|Portugal|South|Jam;Jam|Spreads;Spreads|Sweet;Sweet"
            "|10.20;10.20|2;2|20200401;20200401",
            "Kit|3 Ash Ln|Lund|Sweden|North|Oats|Grains|Dry|14.90|1|20200229",
            "Dee O'Hara|4 Fir Av|Rome|Italy|South|Tea;Jam;Wafer|Drinks;Spreads;Grains|Hot;Sweet;Dry"
            "|2.50;10.20;1.00|3;1|20201231;20210102;20210301",
        ]
    }
)

BIG_ID = 1 << 40
# The emoji sorts after the circle by code point, but before it by UTF-16 code unit.
SYMBOLS = ["\N{GRINNING FACE}", "\N{HALFWIDTH WHITE CIRCLE}"]
REGIONS = ["North Velmora", "South", "South", "", "É", *SYMBOLS]
COUNTRIES = ["Ard", "Ard", "ard", 'Bel, "Free" State', "Cor ", "", "NULL"]
CATEGORY_NAMES = ["Tools", "Tools", "tools", "Paint;Glue", "", "Café"]
FIRST_NAMES = [
    "Ana",
    "ANA",
    "Anna",
    "Bo",
    "Øyv",
    "李",
    "#1",
    "N\N{COMBINING TILDE}u",
    "\\N",
]
LAST_NAMES = [
    "",
    "Lund",
    "Lunde",
    "Ludn",
    "de  Sa",
    "de Sa",
    f"Berg{NO_BREAK_SPACE}",
    'Jr, "II"',
]
ADDRESSES = [
    "1 Elm St",
    "1 elm st",
    "",
    "NULL",
    "2\tOak\r\nRd",
    *(f"{n} Quay" for n in range(30)),
]
CITIES = ["Oslo", "Oslo", "OSLO", "", "Rome"]
BOLT_PRODUCTS = [f"Bolt {size}" for size in range(9)]
PRODUCTS = ["Saw", "saw", "Saw ", "", 'Pipe 1/4"', "Nut, M6", "Écrou", *BOLT_PRODUCTS]
PRICES = [
    "0",
    "0.005",
    "0.125",
    "2.5",
    "2.50",
    "-1.5",
    "10.4999",
    "3",
    "99999999999999.9999",
]
INVALID_PRICES = [
    "",
    "1.23456",
    "1e3",
    " 2",
    "2.",
    ".5",
    "+1",
    "٣",
    "1" * 15,
    f"2{LINE_SEPARATOR}",
]
QUANTITIES = [1, 1, 1, 1, 2, 2, 3, 5, 0, -1, -3, 41, 999_999_999]
INVALID_QUANTITIES = ["", "1.5", "1_000", "1234567890", "--1", "2 "]
EARLY_DATES = ["00010101", "15821010"]
EDGE_CASE_DATES = [
    "",
    "20230229",
    "20241301",
    "00000101",
    "2024-12-01",
    "2024121",
    *EARLY_DATES,
]
EVENT_TIMES = [
    datetime(2025, 3, 9, 1, 0) + timedelta(minutes=10 * step) for step in range(60)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with ties, duplicates, orphaned keys, unusual text, outliers and skew."""
    rng = Random(seed)
    mart = _generate_mart_tables(rng)
    return {
        **mart,
        "export_lines": _generate_export_lines(rng, mart),
        "order_feed": _generate_order_feed(rng),
        "order_corrections": _generate_corrections(rng),
    }


def _generate_line_values(rng: Random) -> tuple:
    """Generate skewed line values: one customer and one product each get about a third of lines."""
    if rng.random() < 0.1:
        return 2, 3, date(2024, 12, 24), 1
    customer_id = rng.choice([2, rng.randint(1, 12), rng.choice([*range(64), BIG_ID])])
    product_id = rng.choice([3, rng.randint(1, 5), rng.choice([*range(27), BIG_ID])])
    randint = rng.randint
    days_back = rng.choice([randint(0, 3), 7 * randint(0, 5), randint(-9, 800)])
    return (
        customer_id,
        product_id,
        date(2024, 12, 31) - timedelta(days_back),
        rng.choice(QUANTITIES),
    )


def _inject_nulls(rng: Random, values: tuple) -> tuple:
    return tuple(None if rng.random() < 0.04 else value for value in values)


def _generate_mart_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def make_customer(customer_id: int) -> tuple:
        name = (
            ("Zorvane", "O'Quillomar")
            if customer_id <= 2
            else (choice(FIRST_NAMES), choice(LAST_NAMES))
        )
        return (
            customer_id,
            *name,
            choice(ADDRESSES),
            choice(CITIES),
            choice([1, 1, rng.randint(1, 9)]),
        )

    return {
        "mart_region": list(enumerate(REGIONS, start=1)),
        "mart_country": [
            (country_id, name, 1 if country_id == 1 else rng.randint(1, 8))
            for country_id, name in enumerate(COUNTRIES, start=1)
        ],
        "mart_category": [
            (category_id, name, choice(["", "Good", "a;b"]))
            for category_id, name in enumerate(CATEGORY_NAMES, start=1)
        ],
        "mart_customer": [
            make_customer(customer_id)
            for customer_id in [*range(1, 60), 70, 71, BIG_ID]
        ],
        "mart_product": [
            (
                product_id,
                "Nail" if product_id == 3 else choice(PRODUCTS),
                choice(PRICES),
                rng.randint(1, 7),
            )
            for product_id in [*range(1, 25), 30, BIG_ID]
        ],
        "mart_order_detail": [
            (order_id, *_generate_line_values(rng))
            for order_id in [*rng.sample(range(-5, 3000), 1500), BIG_ID]
        ],
    }


def _generate_export_lines(rng: Random, mart: dict[str, list[tuple]]) -> list[tuple]:
    """Generate records that partly overlap the mart, plus blank, truncated and duplicate lines."""
    choice = rng.choice
    customer_names = {row[0]: f"{row[1]} {row[2]}" for row in mart["mart_customer"]}
    product_names = {row[0]: row[1] for row in mart["mart_product"]}

    def add_noise(value: object, edge_cases: list) -> str:
        return str(choice(edge_cases) if rng.random() < 0.12 else value)

    def make_item(line: tuple) -> list[str]:
        return [
            add_noise(product_names.get(line[2], "Ghost"), [*PRODUCTS, "New Drill"]),
            add_noise(choice(CATEGORY_NAMES[:3]), ["", "Café", "Unheard of"]),
            choice(["", "Good", "good"]),
            add_noise(choice(PRICES), INVALID_PRICES),
            add_noise(line[4], INVALID_QUANTITIES),
            add_noise(f"{line[3]:%Y%m%d}", EDGE_CASE_DATES),
        ]

    def make_record() -> str:
        customer_id = choice(mart["mart_order_detail"])[1]
        customer_lines = [
            line for line in mart["mart_order_detail"] if line[1] == customer_id
        ]
        items = [
            make_item(choice(customer_lines)) for _ in range(choice([1, 2, 3, 12]))
        ]
        list_fields = [
            ";".join(column[: choice([1, 2, *[99] * 12])]) for column in zip(*items)
        ]
        name = add_noise(
            customer_names.get(customer_id, "Nobody"),
            ["New Comer", "Newer Comer", "Solo"],
        )
        location = [
            choice(ADDRESSES[:3]),
            "Oslo",
            add_noise("Ard", [*COUNTRIES, "Far"]),
            choice(REGIONS),
        ]
        fields = [
            name.replace(
                " ", add_noise(" ", ["  ", NO_BREAK_SPACE, IDEOGRAPHIC_SPACE])
            ),
            *location,
            *list_fields,
        ]
        prefix = add_noise("", [" ", "|"])
        suffix = add_noise("", ["\r", "|more", "||", NO_BREAK_SPACE])
        return prefix + "|".join(fields) + suffix

    lines = [make_record() for _ in range(240)]
    lines += rng.sample(lines, 20) + [line[:25] for line in rng.sample(lines, 5)]
    lines += ["", " \r", "|" * 12, HEADER]
    lines.append("Lone|a|b|Ard|South|Solo;Rare|Tools;Odd|d|1;2|1;1|20241201;20241201")
    rng.shuffle(lines)
    files = {
        "b.tsv": lines[:120],
        "a b+c%20é.tsv": lines[120:200],
        "B.tsv": lines[200:],
    }
    return make_export_rows({**files, "none.tsv": []})


def _generate_order_feed(rng: Random) -> list[tuple]:
    """Generate feed lines sent around a DST transition, with one line redelivered many times."""
    lines = [
        (
            order_id,
            *_inject_nulls(rng, _generate_line_values(rng)),
            rng.choice(EVENT_TIMES),
        )
        for order_id in range(2900, 3300)
    ]
    lines += rng.sample(lines, 40) + lines[-1:] * 200
    rng.shuffle(lines)
    return lines


def _generate_corrections(rng: Random) -> list[tuple]:
    def make_correction(correction_id: int) -> tuple:
        change_kind = rng.choice(
            ["upsert"] * 6 + ["delete"] * 3 + ["DELETE", "hold", None]
        )
        values = (
            (None,) * 4
            if change_kind == "delete" and correction_id % 5
            else _generate_line_values(rng)
        )
        line = _inject_nulls(rng, (rng.randint(2950, 3010), *values))
        return correction_id, rng.choice(EVENT_TIMES[:4]), change_kind, *line

    corrections = [make_correction(correction_id) for correction_id in range(200)]
    corrections += rng.sample(corrections, 30)
    rng.shuffle(corrections)
    return corrections
