"""Synthetic edge-case rows: nulls, non-finite values, ties, window boundaries and adversarial strings."""

from __future__ import annotations

from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardsift.schema import COMPONENTS
from tests.rows import (
    DAY,
    HEADER,
    HOUR,
    csv_line,
    label_update,
    logged_score,
    payment,
    raw_row,
)

EDGE_CASE_TEXTS = (
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "two\nlines",
    "old\rmac",
    "dos\r\nbreak",
    "back\\slash\\",
    "#hash",
    "null",
    "NaN",
    "tab\t",
    "nul\x00byte",
    "\r",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "カード💳",
    "x" * 5000,
)

# Malformed CSV lines, mapped to the expected quarantine reason and column.
BAD_LINES = {
    "": ("field_count", None),
    "   ": ("field_count", None),
    "1,2,3": ("field_count", None),
    csv_line() + ",": ("field_count", None),
    csv_line() * 700: ("field_count", None),
    csv_line(v3='"1.5'): ("field_count", None),
    csv_line() + ',"': ("field_count", None),
    HEADER: ("bad_value", "time_seconds"),
    csv_line(time_seconds="12:30:00", amount="n/a"): ("bad_value", "time_seconds"),
    csv_line(amount='"1,234.50"'): ("bad_value", "amount"),
    csv_line(v1="1.5d"): ("bad_value", "v1"),
    csv_line(v2="0x1p3"): ("bad_value", "v2"),
    csv_line(v3="nan"): ("bad_value", "v3"),
    csv_line(v4="+Infinity"): ("bad_value", "v4"),
    csv_line(v5="\N{MINUS SIGN}1"): ("bad_value", "v5"),
    csv_line(v6="١٢"): ("bad_value", "v6"),
    csv_line(v7="1 2"): ("bad_value", "v7"),
    csv_line(v8="."): ("bad_value", "v8"),
    csv_line(v9="1e"): ("bad_value", "v9"),
    csv_line(v10='"1""2"'): ("bad_value", "v10"),
    csv_line(v11="1\r2"): ("bad_value", "v11"),
    csv_line("0.5"): ("bad_value", "class"),
    csv_line("NaN"): ("bad_value", "class"),
    csv_line("2147483648"): ("bad_value", "class"),
    csv_line("yes"): ("bad_value", "class"),
}

# Unusual but valid amount formats, mapped to their parsed values.
AMOUNT_FORMATS = {
    "1e+05": 100000.0,
    '"2.50"': 2.5,
    "  -3.  ": -3.0,
    ' " +.25 " ': 0.25,
    "0." + "3" * 50: 1 / 3,
    "": None,
    '""': None,
    " ": None,
    '"NaN"': None,
    "Infinity": None,
    "-Infinity": None,
    "1e999": None,
}

_WINDOW_BOUNDARY_OFFSETS = (
    0,
    0,
    0.5,
    1,
    1.000001,
    DAY,
    DAY + 0.000001,
    7 * DAY,
    7 * DAY + 0.000001,
    7 * DAY + 1,
)
_DUPLICATE_COMPONENTS = dict.fromkeys(COMPONENTS, 0.25)

_FEED = [
    *(
        payment(i, 9 * DAY + offset, "edges", 10.01 * 3**i)
        for i, offset in enumerate(_WINDOW_BOUNDARY_OFFSETS)
    ),
    *(
        payment(100 + i, i * HOUR, card_id, label=i % 2)
        for i, card_id in enumerate(EDGE_CASE_TEXTS)
    ),
    *(
        payment(200 + i, 3 * DAY, "one instant", 9.99, arrived=3 * DAY + i % 3)
        for i in range(150)
    ),
    *(
        payment(400 + i, 4 * DAY + i, "twins", label=1, **_DUPLICATE_COMPONENTS)
        for i in range(9)
    ),
    *[payment(500, 5 * DAY, "retried", label=1)] * 40,
    payment(501, None, None, None, None, **dict.fromkeys(COMPONENTS)),
    payment(502, None, "timeless", label=1),
    payment(503, DAY, None, label=1),
    payment(504, DAY, "not numbers", nan, 1, v1=nan, v2=inf),
    payment(505, DAY + 5, "not numbers", -inf, v3=-inf, v4=-0.0),
    payment(506, DAY + 9, "not numbers", None, 2),
    payment(507, DAY, "refunds", -1.0, -1),
    payment(508, DAY + 2, "refunds", 1.0),
    payment(509, DAY + 4, "refunds", 80.0),
    payment(510, DAY, "dust", 0.00123),
    payment(511, DAY + 2, "dust", 0.00615),
    payment(512, 2 * DAY, "late", arrived=9 * DAY),
    payment(513, 2 * DAY - 1, "late", arrived=9 * DAY),
    payment(514, 2 * DAY + 60, "late", arrived=2 * DAY),
    payment(-(2**63), -44 * 365 * DAY - 0.25, "before 1970", arrived=DAY),
    payment(2**63 - 1, 6 * HOUR - 0.000001, "before 1970"),
]

_RAW = [
    *(raw_row(10_000 + i, 5.0, load=9 - i % 4) for i in range(40)),
    *(raw_row(10_100 + i, 5.0, v1=float(i)) for i in range(1, 30)),
    raw_row(-5, 5.0, v1=-0.0, load=30),
    raw_row(10_200, 5.0, label=1),
    raw_row(10_201, 5.0, label=None),
    raw_row(10_202, 6.0, nan, v2=inf),
    raw_row(10_203, 6.0, None, v2=None),
    raw_row(10_204, nan, label=7),
    raw_row(10_205, None, None, None, **dict.fromkeys(COMPONENTS)),
    raw_row(10_206, -0.4, -0.0000001),
    raw_row(10_207, 1e15, -1.0),
    raw_row(10_208, -1.5e9, 1e7),
    raw_row(10_209, 21599.9999996, 0.1234567),
    raw_row(2**62, 21599.9999994, 1e-6),
]

_FILES = {
    "broken 100% + more.csv": [csv_line(), *BAD_LINES, csv_line(amount=77)],
    "Zürich=1.csv": [
        csv_line(time_seconds=i, amount=text) for i, text in enumerate(AMOUNT_FORMATS)
    ],
    "_odd[labels].csv": [
        csv_line(label) for label in ("", '"1"', " +1 ", "-2147483648", "0" * 20)
    ]
    + ["," * 30],
    "header only.csv": [],
}
_LINES = [
    {"file_name": name, "line_no": 5 + 3 * i, "line": line}
    for name, lines in _FILES.items()
    for i, line in enumerate(['an "unread header', *lines])
]

_SCORES = [
    *(
        logged_score(100 + i, name, i / 10)
        for i in range(6)
        for name in (" spaced ", 'a,"b"', "")
    ),
    *(
        logged_score(500 + i, "flaky", score)
        for i, score in enumerate((-0.0, 0.0, 0.5, nan, inf, None, 7.0))
    ),
    *[logged_score(500, "only fraud", 0.9)] * 30,
    logged_score(999, "nobody", 0.9),
]

_UPDATES = [
    label_update(9001, 500, 0, day=20),
    label_update(9002, 500, 1, day=10),
    *[label_update(9003, 100, 1, day=8)] * 3,
    label_update(9004, 101, 1, day=8),
    label_update(9005, 101, 0, day=8),
    label_update(9006, 101, None, day=40),
    label_update(9007, 102, 2, day=40),
    label_update(9008, 501, 1, day=3),
    label_update(9009, 999, 1, day=3),
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables, appending the edge-case rows to each."""
    rows_by_table = {
        "card_transactions": _FEED,
        "transactions_raw": _RAW,
        "csv_lines": _LINES,
        "model_scores": _SCORES,
        "label_updates": _UPDATES,
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, schema=table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
