"""Synthetic input rows for the tests, including deliberately malformed export text."""

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillworth.schemas import EXPORT_ARCHIVE, FEED, LOG, REQUESTS, SCENARIOS

TABLES = {
    table.name: table for table in (LOG, FEED, EXPORT_ARCHIVE, REQUESTS, SCENARIOS)
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

EXPORT_HEADERS = (
    "custKey",
    "dtKey",
    "SKU",
    "productDesc",
    "orderType",
    "tnsCount",
    "gross",
)
TAB_HEADER = "\t".join(EXPORT_HEADERS)
COMMA_HEADER = ",".join(EXPORT_HEADERS)
SKEWED_CUST_KEY = 7

BAD_DATE_KEYS = (
    None,
    0,
    -1,
    -20170101,
    2017115,
    20170230,
    20170229,
    19000229,
    20161301,
    20180100,
    201801150,
)
EDGE_CASE_DATE_KEYS = (10000101, 15821010, 19691231, 20000229, 20161231, 99991231)
TEXTS = (
    None,
    "",
    " ",
    "NA",
    "mug",
    "Mug",
    "mug ",
    "caf\u00e9",
    "cafe\u0301",
    "\uff21",
    "\U0001f375",
    'a "b", c',
)

SCENARIO_ROWS = (
    (1, "baseline", 0.05, 12, 8),
    (2, None, None, None, None),
    (3, "undiscounted", 0.0, 0, 0),
    (4, "steep", 1.0, 500, 100),
    (5, "percent", 5.0, 12, 8),
    (6, "not a number", math.nan, 12, 8),
    (7, "negative extension", 0.05, -1, 8),
    (8, "negative limit", 0.05, 12, -1),
    (9, "negative zero", -0.0, 3, 2),
)


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows of the named input table as one Parquet file."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in TABLES[table_name].types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Append rows to each table as a new Parquet file and return the data directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        write_rows(
            table_dir / f"{len(list(table_dir.glob('*.parquet')))}.parquet", name, rows
        )
    return str(data_dir)


def make_sale(
    line_id: int, cust_key: int | None, dt_key: int | None, gross: int | str | None
) -> tuple:
    """Build a sales line with placeholder values for the remaining columns."""
    return (
        line_id,
        cust_key,
        dt_key,
        "A",
        "Mug",
        "web",
        1,
        None if gross is None else Decimal(gross),
    )


def make_edge_case_tables() -> dict[str, Sequence[tuple]]:
    """Generate deterministic edge-case rows for every input table."""
    rng = random.Random(11)
    log = _make_edge_case_log(rng)
    return {
        LOG.name: log,
        FEED.name: _make_edge_case_feed(rng, log),
        EXPORT_ARCHIVE.name: _make_edge_case_exports(rng, log),
        REQUESTS.name: _make_edge_case_requests(rng),
        SCENARIOS.name: SCENARIO_ROWS,
    }


def _random_sale_fields(
    rng: random.Random, cust_key: int | None, dt_key: int | None
) -> tuple:
    gross = rng.choices(
        [Decimal(rng.randint(-1500, 9000)) / 100, Decimal(0), None], [18, 1, 2]
    )[0]
    order_type = rng.choice(("web", "web", "store", "store", "Web", "", None))
    return (
        cust_key,
        dt_key,
        rng.choice(TEXTS),
        rng.choice(TEXTS),
        order_type,
        rng.choice((None, -1, 1, 2)),
        gross,
    )


def _date_key_from_offset(offset: int) -> int:
    """Return the date key `offset` days after 2015-01-01. June 2016 dates shift to July so that June has no sales."""
    key = int((date(2015, 1, 1) + timedelta(offset)).strftime("%Y%m%d"))
    return key + 100 if key // 100 == 201606 else key


def _make_edge_case_log(rng: random.Random) -> list[tuple]:
    """Generate a skewed sales log in which one customer has a third of the lines.

    Line IDs are sparse, both positive and negative, and uncorrelated with the dates.
    """
    sales = []
    for cust_key in [-(2**63), -5, 0, 2**63 - 1, *range(100, 330)]:
        first_day = rng.choice((rng.randrange(60), rng.randrange(1400)))
        tenure_days = rng.choice((1, 60, 400, 1400))
        days = (
            first_day + rng.randrange(tenure_days) for _ in range(rng.randint(0, 14))
        )
        sales += [
            _random_sale_fields(rng, cust_key, _date_key_from_offset(day))
            for day in (first_day, *days)
            if day < 1400
        ]
    sales += [
        _random_sale_fields(
            rng,
            SKEWED_CUST_KEY,
            _date_key_from_offset(rng.choice((800, rng.randrange(1400)))),
        )
        for _ in range(800)
    ]
    sales += [
        _random_sale_fields(rng, None, _date_key_from_offset(rng.randrange(1400)))
        for _ in range(20)
    ]
    sales += [
        _random_sale_fields(rng, cust_key, key)
        for key in BAD_DATE_KEYS
        for cust_key in (None, 101, 900)
    ]
    sales += [
        _random_sale_fields(rng, cust_key, key)
        for key in EDGE_CASE_DATE_KEYS
        for cust_key in (102, 901)
    ]
    sales += [
        _random_sale_fields(rng, None, 20160615),
        (902, 20170505, "only", None, "phone", None, None),
    ]
    sales += [
        (903, 20170506, "big", "x" * 9000, "web", 10**15, Decimal("123456789.01"))
    ] * 12
    sales += [(904, 20170507, "refund", "Refund", "web", -3, Decimal("-98765.43"))]
    sales += [(None,) * 7] * 3 + rng.sample(sales, 30)
    line_ids = rng.sample(range(-(2**61), 2**61), len(sales))
    return [(line_id, *fields) for line_id, fields in zip(line_ids, sales, strict=True)]


def _make_edge_case_feed(rng: random.Random, log: list[tuple]) -> list[tuple]:
    """Generate an unordered feed of inserts, updates that reassign or orphan lines, a hot line ID, and duplicates."""
    cust_keys = [None, SKEWED_CUST_KEY, 950, 951, *range(100, 330)]
    date_keys = [
        20160610,
        20140101,
        *BAD_DATE_KEYS[:3],
        *(_date_key_from_offset(rng.randrange(1500)) for _ in range(30)),
    ]
    line_ids = [*range(1, 150), *(line[0] for line in rng.sample(log, 80)), *[1] * 100]
    upserts = [
        (
            line_id,
            *_random_sale_fields(rng, rng.choice(cust_keys), rng.choice(date_keys)),
        )
        for line_id in line_ids * 2
    ]
    upserts += [
        (line[0], None, *line[2:])
        for line in log
        if line[1] in (110, 902) or line[2] == 19691231
    ]
    upserts += rng.sample(log, 5)
    start = datetime(2018, 11, 28, 23, 59, 59, 999999)
    messages = [
        (n - 50, start + timedelta(hours=rng.randrange(200)), *upsert)
        for n, upsert in enumerate(upserts)
    ]
    messages += rng.sample(messages, 40) + messages[:1] * 60
    return rng.sample(messages, len(messages))


def _export_line(fields: Sequence, delimiter: str) -> str:
    texts = ("" if field is None else str(field) for field in fields)
    return delimiter.join(
        '"' + t.replace('"', '""') + '"' if delimiter in t or '"' in t else t
        for t in texts
    )


def edge_case_export_lines(delimiter: str) -> list[str]:
    """Return valid and malformed export lines that cover the parser's boundary cases."""
    lines = [
        "",
        "   ",
        "~".join(EXPORT_HEADERS),
        "~~~~~~",
        'NA~"NA"~""~NA~"NA"~""~NA',
        '"1"~"20170101"~"007"~"a~b ""c"""~web~"-2"~"-0.5"',
        '1~20170101~12" pan~say "hi"~"""NA"""~1~1.50',
        '1~20170101~A~"' + 'long "" text~' * 2000 + '"~web~1~2',
        "999999999999999999~999999999~A~B~web~-999999999999999999~9999999999999999.99",
        "007~020170101~A~B~web~-0~00.10",
        "1~20170101~A~B~web~1",
        "1~20170101~A~B~web~1~2~",
        '1~20170101~A~"open~web~1~2',
        '1~20170101~A~"closed" late~web~1~2',
        '1~20170101~A~"doubled""~web~1~2',
        '1~20170101~A~B~web~1~"',
        '"',
        "1~20170101~A~carriage\rreturn~web~1~2",
        "1~20170101~A~100% + \\ \u2028 \x85~web~1~2",
        "1~1234567890~A~B~web~1~2",
        "1234567890123456789~20170101~A~B~web~1~2",
    ]
    amounts = (
        "1.",
        ".5",
        "1.234",
        "+1",
        " 1",
        "1 ",
        "1e3",
        "$1",
        "-",
        "\u0661",
        "1\r",
        "1\n",
        "1" * 17,
        "na",
    )
    return [
        line.replace("~", delimiter)
        for line in lines + [f"1~20170101~A~B~web~1~{text}" for text in amounts]
    ]


def _make_edge_case_exports(rng: random.Random, log: list[tuple]) -> list[tuple]:
    def sample_records(delimiter: str, count: int) -> list[str]:
        return [_export_line(line[1:], delimiter) for line in rng.sample(log, count)]

    files = {
        "tabs.csv.gz": [TAB_HEADER, *sample_records("\t", 500), "", ""],
        "Tabs.csv.gz": [
            TAB_HEADER,
            *edge_case_export_lines("\t"),
            *sample_records("\t", 20),
        ],
        "_a b+c%2F/caf\u00e9 [1]*:=.csv.gz": [
            COMMA_HEADER,
            *sample_records(",", 300),
            *edge_case_export_lines(","),
        ],
        "": [COMMA_HEADER, *[""] * 15, *sample_records(",", 3)],
        "header only.csv.gz": [TAB_HEADER],
        "semicolons.csv.gz": [";".join(EXPORT_HEADERS), *sample_records(";", 3), ""],
        "headless.csv.gz": sample_records("\t", 12),
        "blank first.csv.gz": ["", TAB_HEADER, *sample_records("\t", 12)],
        "marked.csv.gz": ["\ufeff" + TAB_HEADER, *sample_records("\t", 2)],
        "blank.csv.gz": [""],
        "\N{CJK UNIFIED IDEOGRAPH-58F2}" * 82
        + "?.csv.gz": [TAB_HEADER, *sample_records("\t", 2)],
    }
    rows = [
        (name, line_number, text)
        for name, texts in files.items()
        for line_number, text in enumerate(texts, 1)
    ]
    line_numbers = (-2, -1, 0, 1, 7, 8, 999_999, 1_000_000, 1_000_001, 2**40)
    rows += [
        ("gaps.csv.gz", *line)
        for line in zip(
            line_numbers,
            [TAB_HEADER, *sample_records("\t", 8), TAB_HEADER],
            strict=True,
        )
    ]
    return rng.sample(rows, len(rows))


def _make_edge_case_requests(rng: random.Random) -> list[tuple]:
    invalid_values = (None, math.nan, math.inf, -math.inf)
    rates = (
        0.0,
        0.0,
        1e-300,
        1e-12,
        0.05,
        0.05,
        0.112,
        0.5,
        1.0,
        1.0,
        -0.01,
        5.0,
        *invalid_values[:3],
    )
    amounts = (100.0, 100.0, 19.99, -35.5, 0.0, 2.5e7, *invalid_values)
    periods = (0, 0, 1, 12, 12, 360, 10_000, -1, None)
    rows = [
        (
            request_id,
            rng.choice((-3, 0, 2, 10)),
            *map(rng.choice, (amounts, periods, rates, rates)),
        )
        for request_id in range(400)
    ]
    return [*rows, *rows[:25], (400, 99, None, 1, 0.1, 0.1)]
