"""Generate a full set of small tables covering the edge cases that the inputs allow.

All data is synthetic, and much of it is deliberately corrupted: boundary values, hot keys, ties,
adversarial object keys, malformed notifications and invalid rules.
"""

import random
from math import inf, nan
from pathlib import Path
from urllib.parse import quote_plus

from tests.builders import (
    VALID_ORDER,
    HEADER,
    SCHEMAS,
    add_to_table,
    csv_line,
    entry,
    timestamp_at_hour,
    make_order,
    payload,
)

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
# The emoji sorts after the letter by code point, but before it in UTF-16 order.
LATE_LETTER = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
EMOJI = "\N{PACKAGE}"

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "nan",
    "#x",
    " west",
    "a|b",
    'say "x", y',
    "two\nlines",
    "back\\",
]
TEXTS += [
    '"',
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    LATE_LETTER,
    EMOJI,
    "12345\n",
    "w, " * 4000,
]
NUMBERS = [
    None,
    "",
    " ",
    ".",
    "-.5",
    "+7",
    "3.7",
    "3.0",
    " 4\t",
    "5.",
    "1e1",
    "2.5f",
    "0.9",
    "-0",
]
NUMBERS += [
    "0",
    "20",
    "21",
    "5000",
    "5000.01",
    "-2000",
    "2147483648",
    "NaN",
    "-nan",
    "-inf",
]
NUMBERS += [
    "Infinity",
    "1e999",
    "1,234.5",
    "$5",
    "(5)",
    "1.2.3",
    "+",
    "\N{FULLWIDTH DIGIT THREE}",
]
DATES = [
    None,
    "",
    "2/29/2024",
    "2/29/2023",
    "13/1/2021",
    "1/1/21",
    "1/1/2021 ",
    "1/1/2021\n",
]
DATES += ["0/0/0000", "1/1/0000", "10/10/1582", "1/1/0001", "12/31/9999", "2021-01-01"]

KEYS = [
    f"bronce/retail/{name}"
    for name in [
        "a.csv",
        "a.csv.csv",
        "a/b.csv",
        "a/b/c.csv",
        "a.csv/d.csv",
        "a/part-00000.parquet.csv",
        ".csv",
        "/twice//e.csv",
        "../../../up.csv",
        "_hidden/.dot.csv",
        "x y+z (2) [1] {q}*?.csv",
        "100%/10:30 %41.csv",
        "year=2022/back\\slash.csv",
        "bronce/again.csv",
        "line\nbreak.csv",
        "v1_2@stamped.csv",
        f"año {EMOJI}.csv",
        f"{'ñ' * 150}.csv",
        "upper.CSV",
        "draft.csv.tmp",
    ]
] + ["staging/bronce/retail/a.csv"]

HEADERS = [HEADER] * 9 + [
    BOM + HEADER,
    f"{BOM}\r\n\n" + HEADER.upper().replace("_", " "),
    BOM + ",".join(f'"{name},\n"' for name in VALID_ORDER),
    ",".join(reversed(VALID_ORDER)),
    "," * 20,
    HEADER + ",",
    HEADER.partition(",")[2],
    HEADER.replace(",", ";"),
]

RULES = [
    ("proposed", "sales", "range", None, None, 0.0, nan),
    ("proposed", "sales", "range", None, None, 0.0, None),
    ("proposed", "quantity", "range", None, None, None, 2.5),
    ("proposed", "postal_code", "pattern", "^[0-9]{5}$", None, None, None),
    ("proposed", "segment", "membership", None, ["Consumer", None], None, None),
    ("it's odd", "profit", "range", None, None, None, None),
    ("it's odd", "discount", "not_null", None, None, None, None),
    ("it's odd", "city", "pattern", "", None, None, None),
    ("nothing allowed", "state", "membership", None, [None], None, None),
    ("unusable", "city", "pattern", "(", None, None, None),
    ("unusable", "city", "pattern", None, None, None, None),
    ("unusable", "city", "membership", None, None, None, None),
    ("unusable", "city", "range", None, None, 0.0, 1.0),
    ("unusable", "order_date", "range", None, None, 0.0, 1.0),
    ("unusable", "sales", "pattern", "1", None, None, None),
    ("unusable", "City", "not_null", None, None, None, None),
    ("unusable", "city", "NOT_NULL", None, None, None, None),
]


def write_empty_tables(folder: Path) -> None:
    for name in SCHEMAS:
        add_to_table(folder, name, [])


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    uploads = _random_versions(rng, 45)
    files = _random_files(rng)
    tables = {
        "uploads": uploads,
        "raw_orders": _random_raw_orders(rng, [upload[0] for upload in uploads]),
        "order_files": files,
        "arrival_notices": _random_notices(rng, files),
        "suspect_files": _random_suspect_files(rng),
        "order_sheet": [
            _random_sheet_row(rng, row_no) for row_no in _random_ids(rng, 700)
        ],
        "rule_sets": [(rule_id, *rule) for rule_id, rule in enumerate(RULES)],
        "orders": [
            _random_order_header(rng, order_key) for order_key in _random_ids(rng, 100)
        ],
        "lineitem": [_random_line_item(rng) for _ in range(200)],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        add_to_table(folder, name, rows[::2])
        add_to_table(folder, name, rows[1::2])


def _random_ids(rng: random.Random, n: int) -> list[int]:
    return rng.sample(range(-(2**40), 2**60), n)


def _random_order(rng: random.Random) -> tuple:
    fields = {
        "row_id": str(rng.randint(1, 9)),
        "order_id": f"QA-2022-1002{rng.randint(10, 60)}"
        + rng.choice([""] * 30 + ["\n", " "]),
        "order_date": f"{rng.randint(1, 12)}/{rng.randint(8, 11)}/2022",
        "customer_id": rng.choice(
            ["WC-00001", "wc-00001", f"Tn-10{rng.randint(100, 199)}"]
        ),
        "category": rng.choice(
            ["Furniture"] * 99 + ["Office Supplies"] * 99 + ["Technology"]
        ),
        "sub_category": rng.choice(["Chairs", "Art", "art", LATE_LETTER, EMOJI]),
        "sales": f"{rng.lognormvariate(4, 1.5):.2f}",
        "quantity": str(rng.randint(1, 4)),
        "discount": rng.choice(["0", "-0.0", "0.018", "0.45", "0.9"]),
        "profit": f"{rng.gauss(10, 40) * rng.choice([1] * 40 + [15]):.3f}",
    }
    for name in rng.sample(list(VALID_ORDER), rng.choice([0, 0, 0, 1, 1, 2, 6])):
        is_numeric = name in ("row_id", "sales", "quantity", "discount", "profit")
        fields[name] = rng.choice(
            NUMBERS if is_numeric else DATES if "date" in name else TEXTS
        )
    return make_order(**fields)


def _random_versions(rng: random.Random, n: int) -> list[tuple]:
    # Hours 2.5 and 3.2 swap order if read in a time zone where DST starts that night.
    hours = [-9000, 0, 0, 2.5, 3.2, 9000, 30000]
    buckets = ["lake", "lake", "lake", "pond"]
    return [
        (
            version_id,
            rng.choice(buckets),
            rng.choice(KEYS + KEYS[:2] * 5),
            timestamp_at_hour(rng.choice(hours)),
        )
        for version_id in _random_ids(rng, n)
    ]


def _random_raw_orders(rng: random.Random, upload_ids: list[int]) -> list[tuple]:
    pool = [_random_order(rng) for _ in range(900)] + [
        (None,) * 21,
        tuple(VALID_ORDER),
    ] * 3
    skewed_ids = upload_ids[5:] + upload_ids[-1:] * 20 + [404]
    rows = [
        (line, rng.choice(skewed_ids), *rng.choice(pool))
        for line in _random_ids(rng, 1500)
    ]
    return rows + [
        (line, upload_ids[line % 3], *make_order()) for line in (0, 1, 2, 4, 5, 8)
    ]


def _random_files(rng: random.Random) -> list[tuple]:
    def random_body() -> str:
        lines = [rng.choice(HEADERS)]
        for _ in range(rng.choice([0, 1, 5, 12])):
            values = (*_random_order(rng), "", "extra")[
                : rng.choice([21] * 9 + [3, 20, 22, 23])
            ]
            lines.append(
                rng.choice([csv_line(values)] * 9 + ["", '""', '7,12" x,#', ",,"])
            )
        text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
        return rng.choice([text, text.rstrip("\r\n")])

    mixed_types_csv = (
        "a,b,c,d,e,\n1, 2 ,TRUE,9223372036854775808,true,NA\n+3,-inf,false,1,,\n"
    )
    bodies = [random_body() for _ in range(66)] + ["", BOM, "\n\r\n", mixed_types_csv]
    return [
        (*version, text)
        for version, text in zip(_random_versions(rng, len(bodies)), bodies)
    ]


def _random_notices(rng: random.Random, files: list[tuple]) -> list[tuple]:
    def random_entry() -> dict:
        _, bucket, key, uploaded_at, _ = rng.choice(files)
        return entry(
            rng.choice([key, quote_plus(key, "/")]),
            bucket,
            time=uploaded_at.isoformat(),
        )

    valid = entry(KEYS[0])
    payloads = [
        payload(*(random_entry() for _ in range(rng.randint(1, 2)))) for _ in range(90)
    ]
    payloads += [
        None,
        "",
        "{}",
        "null",
        '{"Records": 1}',
        payload(),
        payload(None, valid),
    ]
    payloads += [
        payload(valid)[:-1],
        payload(valid) + " x",
        payload(valid).replace('"', "'"),
    ]
    payloads += [f"[{payload(valid)}]", payload(valid).lower(), payload("text", valid)]
    payloads += [
        payload(entry(KEYS[0], **{field: None})) for field in ("bucket", "name", "time")
    ]
    payloads += [
        payload(entry(KEYS[0], name="ObjectRemoved:Delete")),
        payload(entry(None)),
    ]
    for name in ["%zz", "%+1", "%E9", "%EF%BF%BD", "%2541"]:
        payloads.append(payload(entry(f"bronce/retail/{name}.csv")))
    hours = [-9999, 0, 2.5, 3, 9000, 40000]
    with_ids = zip(_random_ids(rng, len(payloads)), payloads)
    rows = [
        (notice_id, timestamp_at_hour(rng.choice(hours)), text)
        for notice_id, text in with_ids
    ]
    return rows + rows[:8]


def _random_suspect_files(rng: random.Random) -> list[tuple]:
    corrupt = (HEADER.encode() + b"\n" + rng.randbytes(300) for _ in range(10))
    return [
        (file_id, KEYS[0], raw)
        for file_id, raw in enumerate([b"", b"\xff\xfeR", *corrupt])
    ]


def _random_sheet_row(rng: random.Random, row_no: int) -> tuple:
    def maybe_corrupt(value: float | int, *bad_values) -> float | int | None:
        return rng.choice([value] * 250 + [None, *bad_values])

    fields = dict(zip(VALID_ORDER, _random_order(rng))) | {
        "row_id": maybe_corrupt(rng.randint(1, 50)),
        "postal_code": rng.choice([nan, 1e4 + rng.randint(0, 30) / 10]),
        "sales": maybe_corrupt(round(rng.lognormvariate(4, 1.5), 2), nan, inf),
        "quantity": maybe_corrupt(rng.randint(1, 4)),
        "discount": maybe_corrupt(rng.choice([0.0, -0.0, 0.03, 0.27, 0.9])),
        "profit": maybe_corrupt(rng.gauss(10, 40), nan, -inf),
    }
    # The sheet represents a loaded CSV, which cannot distinguish empty strings from nulls.
    values = [None if value == "" else value for value in fields.values()]
    return row_no, *values, rng.choice([True, False, None]), maybe_corrupt(1.085), None


def _random_order_header(rng: random.Random, order_key: int) -> tuple:
    choices = [
        ["F", "O", "P", "f", None],
        [0.0, 450000.0, 450000.5, -1.0, nan, None],
        [timestamp_at_hour(0), timestamp_at_hour(1), None],
        ["1-URGENT", "5-LOW\n", "4-NOT SPECIFIED", None],
    ]
    return order_key, *map(rng.choice, choices)


def _random_line_item(rng: random.Random) -> tuple:
    choices = [
        range(1000),
        [None],
        [10**9 + 1, 10**9 + 2, 10**9 + 9],
        [7],
        [inf, nan],
        [rng.randint(1, 10**6) / 100],
        [0.125, 0.135, None],
        [-0.0, 0.0, -0.001],
        [LATE_LETTER, EMOJI],
        [None],
        [
            timestamp_at_hour(2.5),
            timestamp_at_hour(2.5001),
            timestamp_at_hour(2.5001),
            None,
        ],
    ]
    return tuple(map(rng.choice, choices))
