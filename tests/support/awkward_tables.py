"""Small tables of edge-case rows. All data, including the malformed text, is synthetic."""

from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()


def make_log_line(
    host="a.example.com",
    time="15/Aug/1995:10:00:00 -0400",
    request="GET /index.html HTTP/1.0",
    status="200",
    size="100",
) -> str:
    """Build an access log line. The defaults produce a well-formed line."""
    return f'{host} - - [{time}] "{request}" {status} {size}'


TIMES = [
    "15/Aug/1995:22:00:00 -0400",
    "16/Aug/1995:02:00:00 +0000",
    "15/AUG/1995:10:30:00 -0400",
    "15/aug/1995:11:00:01 -0400",
    "15/Aug/1995:12:00:01 -0400",
    "15/Aug/1995:13:00:02 -0400",
    "15/Aug/1996:00:00:00 +1800",
    "15/Aug/1995:23:59:59 -1800",
    "15/Aug/1995:00:10:00 +0545",
    "15/Aug/1995:23:50:00 -0030",
    "15/Aug/1995:10:00:00 -0000",
    "29/Feb/1996:00:00:00 -0400",
    "31/Dec/1969:23:30:00 +0100",
    "10/Oct/1582:12:00:00 -0400",
    "15/Aug/0995:10:00:00 -0400",
    "29/Feb/1995:00:00:00 -0400",
    "31/Jun/1995:10:00:00 -0400",
    "00/Aug/1995:10:00:00 -0400",
    "15/Aug/0000:10:00:00 -0400",
    "15/Aug/1995:24:00:00 -0400",
    "15/Aug/1995:10:60:00 -0400",
    "15/Aug/1995:23:59:60 -0400",
    "15/Aug/1995:10:00:00 +1801",
    "15/Aug/1995:10:00:00 +0460",
    "15/Aug/1995:10:00:00 +9900",
    "15/Aug/1995:10:00:00 -04:00",
    "15/Aug/1995:10:00:00 -0400 ",
    "15/Aug/1995:10:00:00",
    "15/August/1995:10:00:00 -0400",
    "15/Aux/1995:10:00:00 -0400",
    "5/Aug/1995:10:00:00 -0400",
    "\u0661\u0665/Aug/1995:10:00:00 -0400",
    "",
]
HOSTS = [
    *["gateway.zhelvo.example.com"] * 3,
    *[
        "b.example.jp",
        "B.EXAMPLE.JP",
        "c.example.co.uk",
        "c.example.jp.net",
        "jp",
        "dot.",
        "",
    ],
    *["d.example.UK", "é.example.com", "\uffee.example", "\U0001f600.example", "x -"],
]
REQUESTS = [
    *[
        "GET /photo.jpg HTTP/1.0",
        "GET /a.uk",
        "GET",
        "GET  /two-spaces",
        "",
        'GET /?q="x" HTTP',
    ],
    *[
        "GET /x 404 y",
        "GET /15/Aug/1995",
        "GET /gateway.zhelvo.example.com",
        "GET /[1]",
    ],
    *["GET /a - - b", "GET /語\u2028\u0085", "GET /" + "long" * 5000],
]
STATUS_SIZE_PAIRS = [
    *[
        ("404", "-"),
        ("200", "404"),
        ("0404", "0"),
        ("999999999", "999999999999"),
        ("99", "+5"),
    ],
    *[
        ("1000000000", "1000000000000"),
        ("-", "-"),
        ("200", "12 "),
        ("", "7"),
        ("500", "1.5"),
    ],
    *[("101", "\u0665"), ("302", "5\u2028"), ("\t200", "5000000000")],
]
LOG_LINES = [
    *(make_log_line(time=time) for time in TIMES),
    *(
        make_log_line(host=host, status=status)
        for host in HOSTS
        for status in ("200", "404")
    ),
    *(make_log_line(request=request, status="404") for request in REQUESTS),
    *(make_log_line(status=status, size=size) for status, size in STATUS_SIZE_PAIRS),
    make_log_line(host="", time="01/Jul/1995:00:00:00 -0400", size="-"),
    make_log_line().replace(" - - ", " - user "),
    make_log_line()[:50]
    + make_log_line(host="glued.example.jp", time="21/Aug/1995:10:00:00 -0400"),
    *[
        "",
        " ",
        "7",
        "200 7",
        " - -",
        "]",
        '"',
        '""',
        '"a"',
        "a - - [",
        "] - - [",
        "a - - []",
    ],
]

# Valid numeric strings, followed by invalid ones that resemble numbers.
CELLS = [
    *[
        "07",
        "2.0",
        " 1 ",
        "+1",
        "-0",
        ".5",
        "1.",
        "-2.5e-01",
        "1E1",
        "25",
        "-1",
        "1e300",
    ],
    *[
        "",
        " ",
        "NA",
        "NaN",
        "Infinity",
        "?",
        "1e999",
        "1d",
        "0x1p3",
        "1e",
        ".",
        "\t1",
        "1 1",
    ],
    *["\u0661", "1_0", '"1"'],
]

MARKET_COLUMNS = ["tv", "radio", "newspaper", "units_sold"]
BIKE_COLUMNS = (
    "dteday season yr mnth hr holiday weekday workingday weathersit "
    "temp atemp hum windspeed casual registered cnt"
).split()

TEXTS = [
    *[
        None,
        "",
        " ",
        " \t\n",
        "One",
        " lead",
        "trail \t",
        "a  b",
        "a\tb\nc\vd\fe\rf",
        "b a b",
    ],
    *["non\u00a0breaking\u3000space", "ÉCOLE Straße 語 \U0001f600", "word " * 3000],
]

EMBEDDINGS = [None, [], [0.1, 0.0], [0.3, -0.0, 1.0, nan], [inf, None]]

POINTS = [
    (1.0, None, None, [1.0, 0.0, -0.0, 2.0]),
    (0.0, 99, None, [0.0]),
    (None, 4, [0, 3], [1.0, 2.0]),
    (-1.0, 6, [1, 2, 4], [0.0, -3.0, -0.0]),
    (1.0, 3, [], []),
    (1.0, 6, [5], [7.0]),
    *[(1.0, None, None, entries) for entries in (None, [], [nan], [1.0, None], [inf])],
    *[
        (1.0, 4, indices, [1.0, 2.0])
        for indices in ([2, 1], [1, 1], [-1, 0], [0, 4], [0, None], [0])
    ],
    *[
        (1.0, 4, [0, 1, 2], [1.0]),
        (1.0, None, [0], [1.0]),
        (1.0, 0, [], []),
        (1.0, 4, [0], None),
    ],
]


def write(folder: Path, empty: bool = False) -> str:
    """Write all tables to ``folder``. If ``empty`` is set, populate only the lookup tables."""
    for name, (columns, rows) in _make_tables().items():
        output_rows = (
            [] if empty and name not in ("host_suffixes", "mail_names") else rows
        )
        write_rows(folder / f"{name}.parquet", columns, output_rows)
    return str(folder)


def write_rows(path: Path, columns: dict[str, pa.DataType], rows: list[tuple]) -> None:
    """Write rows to a single Parquet file."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def _with_ids(rows: list[tuple]) -> list[tuple]:
    """Prepend unique, non-consecutive IDs and return the rows in descending ID order."""
    return [(3 * n + 1, *row) for n, row in enumerate(rows)][::-1]


def _make_bike_rows() -> list[tuple]:
    def make_row(n: int, **overrides: str | None) -> tuple:
        codes = [n % 4 + 1, 0, n % 12 + 1, n % 24, n % 2, n % 7, 1, n % 3 + 1]
        values = [
            "2011-01-01",
            *codes,
            n % 10 / 10,
            n % 7 / 10,
            0.5,
            n % 3 / 10,
            1,
            n,
            n + 1,
        ]
        return tuple((dict(zip(BIKE_COLUMNS, map(str, values))) | overrides).values())

    values = [value for value in CELLS if value != "1e300"] + [None, "0,5", "1\n"]
    edge_cases = [
        {name: value} for name in ("hr", "temp", "casual", "cnt") for value in values
    ]
    edge_cases += [{"registered": "1e300"}]
    return [
        make_row(n, **overrides) for n, overrides in enumerate([{}] * 20 + edge_cases)
    ]


def _make_mail_lines() -> list[str]:
    def make_line(first="0", label="1", num_fields=58) -> str:
        return ",".join([first, *(str(n % 4) for n in range(num_fields - 2)), label])

    values = [value for value in CELLS if value != "1e300"]
    return [
        *(make_line(first=value) for value in values),
        *(make_line(label=value) for value in ["0", "1.0", "2", *values]),
        *[
            "",
            "," * 57,
            make_line(num_fields=57),
            make_line(num_fields=59),
            make_line() + ",",
        ],
    ]


def _make_tables() -> dict[str, tuple[dict, list[tuple]]]:
    files = [f"access-1995-08-{14 + n % 4}.log" for n in range(len(LOG_LINES))]
    names = (
        [f"word_{n}" for n in range(50)]
        + [f"char_{char}" for char in ";([!$.`"]
        + ["junk"]
    )
    categories = [
        "school",
        "school",
        "SCHOOL",
        " school",
        "",
        None,
        "école",
        'a,"b"',
        "x\ny",
    ]
    categories += ["x\r\ny", "x\ry", "back\\", "#hash", "null"]
    spends = [0.0, -0.0, 1e10, 0.1, None, nan, inf, -inf, 2.5e-7]
    return {
        "access_log": (
            {"line_id": LONG, "log_file": TEXT, "raw_line": TEXT},
            _with_ids(list(zip(files, LOG_LINES))),
        ),
        "host_suffixes": (
            {"suffix": TEXT, "area_name": TEXT},
            [
                ("com", "Trade"),
                ("net", "Trade"),
                ("jp", "Japan"),
                ("uk", "UK"),
                ("zz", "Unused"),
            ],
        ),
        "ad_markets": (
            {"market_id": LONG, **dict.fromkeys(MARKET_COLUMNS, DOUBLE)},
            2 * _with_ids([(tv, 1.5, None, float(n)) for n, tv in enumerate(spends)]),
        ),
        "bike_hours": (
            {"instant": LONG, **dict.fromkeys(BIKE_COLUMNS, TEXT)},
            _with_ids(_make_bike_rows()),
        ),
        "card_accounts": (
            {
                "account_id": LONG,
                "education": TEXT,
                "marital_status": TEXT,
                "card_product": TEXT,
            },
            _with_ids(
                [(name, None, f"p{n // 2}") for n, name in enumerate(categories * 4)]
            ),
        ),
        "mail_rows": (
            {"mail_id": LONG, "raw_line": TEXT},
            _with_ids([(line,) for line in _make_mail_lines()]),
        ),
        "mail_names": (
            {"line_no": LONG, "raw_line": TEXT},
            _with_ids([(f"{name}:  continuous: yes.",) for name in names]),
        ),
        "new_posts": (
            {"post_id": LONG, "text": TEXT},
            _with_ids([(text,) for text in TEXTS]),
        ),
        "documents": (
            {"doc_id": LONG, "text": TEXT},
            _with_ids([(text,) for text in TEXTS * 2]),
        ),
        "labeled_points": (
            {
                "point_id": LONG,
                "label": DOUBLE,
                "dim": INT,
                "indices": pa.list_(INT),
                "entries": pa.list_(DOUBLE),
            },
            _with_ids(POINTS),
        ),
        "embeddings": (
            {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
            _with_ids([(row,) for row in EMBEDDINGS]),
        ),
    }
