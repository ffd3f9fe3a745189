"""Generators for input tables in which nearly every row contains an edge case.

All content, including the deliberately corrupted text, is synthetic test data.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
DOUBLE = pa.float64()
BIGINT = pa.int64()
DATE = pa.date32()
TIME = pa.timestamp("us")
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = "ISIN,Date,Time,StartPrice,MaxPrice,MinPrice,EndPrice,TradedVolume"
PRICES = ("start_price", "max_price", "min_price", "end_price")

SCHEMAS = {
    "price_bars": {
        **dict.fromkeys(
            ("isin", "mnemonic", "security_desc", "security_type", "currency"), TEXT
        ),
        "security_id": BIGINT,
        "trade_date": DATE,
        "trade_time": TEXT,
        **dict.fromkeys(PRICES, DOUBLE),
        "traded_volume": BIGINT,
        "number_of_trades": BIGINT,
        "received_at": TIME,
    },
    "source_files": {"object_key": TEXT, "last_modified": TIME, "csv_text": TEXT},
    "broker_files": {
        "object_key": TEXT,
        "text_encoding": TEXT,
        "field_separator": TEXT,
        "csv_bytes": pa.binary(),
    },
    "report_ledger": {"source_date": TEXT, "datetime_of_processing": TEXT},
    "job_configs": {
        "job_id": BIGINT,
        "meta_key": TEXT,
        "src_file_extract_date": TEXT,
        "src_columns": pa.list_(TEXT),
        **dict.fromkeys(("trg_key", "trg_key_date_format", "trg_format"), TEXT),
        "run_at": TIME,
    },
    "job_ledgers": {
        "meta_key": TEXT,
        "source_date": TEXT,
        "datetime_of_processing": TEXT,
    },
    "report_archive": {
        "snapshot_key": TEXT,
        "isin": TEXT,
        "trade_date": DATE,
        **{
            f"{kind}_price_eur": DOUBLE
            for kind in ("opening", "closing", "minimum", "maximum")
        },
        "daily_traded_volume": BIGINT,
        "change_prev_closing_pct": DOUBLE,
    },
}
SCHEMAS |= {
    "venture_bars": SCHEMAS["price_bars"],
    "edited_files": SCHEMAS["source_files"],
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
CODES = [
    "XX0000000001",
    "XX0000000002",
    "xx0000000001",
    "XX0000000001 ",
    "XX0000000003\n",
    "",
    "Ａ",
    "\U0001f600",
]
NAMES = [
    "Plain",
    " padded ",
    'say "hi", ok',
    "a\\b\\",
    "two\nlines",
    "cr\rlf\r\n",
    "NA",
    "null",
    "",
    "#1",
    '"',
    "é€",
]
TIMES = [
    "00:00",
    "00:20",
    "02:30",
    "09:00",
    "09:30",
    "09:59",
    "10:00",
    "10:01",
    "10:31",
    "13:00",
    "16:01",
    "23:50",
]
EDGE_CASE_TIMES = [None, "", "9:05", "24:00", "25:61", "09:00\n", "09:00:15", "٠٩:٠٠"]
EDGE_CASE_PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -3.5,
    1 / 3,
    1.015,
    1e-9,
    2.5e7,
    100.0,
    1.0,
]
EDGE_CASE_DATE_STRINGS = [
    None,
    "",
    " ",
    "2022-02-30",
    "2022-3-5",
    "0000-01-01",
    "22.03.2022",
    "2022-03-22\n",
    "\t2022-03-23",
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    None,
    "",
    "unknown",
    "2023-04-01 24:00:00",
    "2023-04-01T10:00:00",
    'a "b", c',
    "2023-04-01 10:00",
]
TIMESTAMP_STRINGS = [
    "2023-03-26 02:30:00",
    " 2023-04-01 10:00:00",
    "2023-04-02",
    "2021-01-01 00:00:00 ",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Generate all nine input tables and write them to ``output_dir``."""
    rng = random.Random(seed)
    tables = {
        "price_bars": _generate_bars(rng),
        "source_files": _generate_source_files(rng),
        "broker_files": _generate_broker_files(),
        "report_ledger": _generate_ledger_lines(rng, date(2022, 3, 18), 70),
        "job_configs": _generate_job_configs(rng),
        "job_ledgers": _generate_job_ledgers(rng),
        "report_archive": _generate_archive(rng),
        "venture_bars": _generate_bars(rng)[::3],
        "edited_files": _generate_edited_files(rng),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)


def write_table(output_dir: Path, name: str, rows: list[tuple]) -> None:
    """Write one input table as Parquet."""
    records = [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])),
        output_dir / f"{name}.parquet",
    )


def _maybe_edge_case(
    rng: random.Random, edge_cases: list, default, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_bars(rng: random.Random) -> list[tuple]:
    days = [
        date(2022, 3, 10) + timedelta(days=offset)
        for offset in range(92)
        if offset < 24 or offset % 3 == 0
    ]
    rows = []
    for _ in range(2500):
        isin = _maybe_edge_case(rng, CODES, CODES[0], 0.7)
        day, time = rng.choice(days), rng.choice(TIMES)
        delay = rng.choice([1, 1, 1, 30, 31, 60, 90, 91, 3000, 60_000])
        rows.append(
            (
                _maybe_edge_case(rng, [None], isin, 0.02),
                rng.choice(["M", None]),
                _maybe_edge_case(rng, [*NAMES, None], "Plain", 0.3),
                rng.choice(["ETF", "all", "unknown", None]),
                rng.choice(["EUR", "eur", "all", None]),
                _maybe_edge_case(rng, [None], CODES.index(isin) // 2),
                _maybe_edge_case(rng, [None], day, 0.02),
                _maybe_edge_case(rng, EDGE_CASE_TIMES, time),
                *[
                    _maybe_edge_case(rng, EDGE_CASE_PRICES, rng.randint(38, 42) / 4)
                    for _ in PRICES
                ],
                _maybe_edge_case(rng, [None, 0, -5, 2**33], rng.randint(1, 9)),
                rng.choice([1, None]),
                datetime.fromisoformat(f"{day} {time}") + timedelta(minutes=delay),
            )
        )
    chain_suffixes = rng.sample(range(40), 40)
    for i, suffix in enumerate(chain_suffixes):
        for security_id in (100 + i, 101 + i):
            day = rng.choice([None, *days[:3]])
            rows.append(
                (f"CHAIN{suffix:02}", *rows[i][1:5], security_id, day, *rows[i][7:])
            )
    return rows + rng.choices(rows, k=200) + [rows[0]] * 300


def _generate_bar_line(rng: random.Random, header: str, day: str) -> str:
    edge_case_numbers = [
        "",
        "NA",
        "NaN",
        "null",
        '"NA"',
        '"7"',
        "+3",
        "-0",
        "1.",
        ".5",
        "1e2",
    ]
    edge_case_numbers += [" 1", "1d", "inf", "0x1", '"1,5"']
    edge_case_isins = ["", "NA", '"A""B"', 'A"B"C', '"A,B"', " A", '"A', 'A"', '"A"B']
    values = {
        "ISIN": _maybe_edge_case(rng, edge_case_isins, rng.choice("ABC")),
        "Date": _maybe_edge_case(
            rng, ["", "null", "2022-01-01", f" {day}", f'"{day}"'], day, 0.05
        ),
        "Time": _maybe_edge_case(rng, ["", "9:05", "10:00\r "], rng.choice(TIMES)),
        "TradedVolume": _maybe_edge_case(
            rng, [*edge_case_numbers, str(2**63), str(2**33)], str(rng.randint(1, 9))
        ),
    }
    columns = header.replace('"', "").split(",")
    fields = [
        values.get(
            col,
            _maybe_edge_case(
                rng, edge_case_numbers, str(rng.randint(38, 42) / 4), 0.05
            ),
        )
        for col in columns
    ]
    line = ",".join(fields)
    malformed_lines = [
        "",
        " ",
        ",",
        header,
        f"{line},",
        f"{line},x",
        ",".join(fields[:-1]),
        ",".join(fields[:4]),
    ]
    return _maybe_edge_case(rng, malformed_lines, line)


def _generate_source_files(rng: random.Random) -> list[tuple]:
    headers = [
        HEADER,
        '"Time",Extra,Date,ISIN,TradedVolume,EndPrice,MinPrice,MaxPrice,StartPrice',
        "ISIN,Date,Time,StartPrice,NA,,startprice,StartPrice",
    ]
    key_templates = [
        "{}/a.csv",
        "{}_b.csv",
        "{}/deep er/x/c+d%20.csv",
        "{}x/[e]{{1}}é.txt",
    ]
    days = [
        str(date(2022, 3, 19) + timedelta(days=offset))
        for offset in (*range(10), *range(10, 80, 6))
    ]
    rows = []
    for day in [*days, "2022-04-31", "backup/2022-03-22"]:
        for key_template in rng.sample(key_templates, 3):
            header, line_end = rng.choice(headers), rng.choice(["\n", "\r\n"])
            lines = [
                header,
                *[
                    _generate_bar_line(rng, header, day)
                    for _ in range(rng.choice([0, 3, 12]))
                ],
            ]
            text = (
                rng.choice(["", BOM, "\n\r\n", f"{BOM}\n"])
                + line_end.join(lines)
                + rng.choice(["", line_end])
            )
            text = _maybe_edge_case(
                rng, ["", BOM, "\n", rows[-1][2] if rows else ""], text, 0.25
            )
            modified_times = [
                datetime(2022, 6, 1),
                datetime(2023, 4, 1, 10),
                datetime(2023, 7, 1, 0, 0, 0, 5),
            ]
            rows.append((key_template.format(day), rng.choice(modified_times), text))
    dup_csv = f"{HEADER}\nA,2022-03-22,09:00,1,1,1,1,1"
    duplicates = [
        (f"2022-03-22/copy {i}.csv", datetime(2022, 3, 22, 9 - i // 2), dup_csv)
        for i in range(4)
    ]
    unescaped_quotes_csv = (
        f'Name,Note,{HEADER}\n5" A,7" B,A""B,2022-03-22,09:00,1,2,3,4,5'
    )
    edge_case_keys = [
        "2022-03-22/_b.csv",
        "2022-03-22/_late/c.csv",
        "2022-03-22/.d.csv",
        "2022-03-22_09:00.csv",
    ]
    return (
        rows
        + duplicates
        + [(key, datetime(2022, 3, 23), unescaped_quotes_csv) for key in edge_case_keys]
    )


def _generate_edited_files(rng: random.Random) -> list[tuple]:
    headers = [
        f"SecurityDesc,{HEADER}",
        '"ISIN",ISIN,ISIN.1,isin,"a""\nb",Time',
        "ISIN",
        "isin,Date",
        '"ISIN',
    ]
    tokens = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "a",
        " ",
        "N/A",
        "Null",
        "-nan",
        "#N/A N/A",
        "2022-03-22",
        "1",
        "1.5",
    ]
    texts = ["", BOM, "\n"]
    for header in headers * 12:
        lines = [_generate_bar_line(rng, header, "2022-03-22") for _ in range(3)]
        lines += [
            header,
            *["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(8)],
        ]
        texts.append(
            rng.choice(["", BOM, "\r\n"])
            + rng.choice(["\n", "\r\n"]).join([header, *lines])
        )
    return [
        (f"2022-03-22/_{i}: [a].csv", datetime(2022, 3, 23), text)
        for i, text in enumerate(texts)
    ]


def _generate_broker_files() -> list[tuple]:
    def make_csv(separator: str, description: str) -> str:
        lines = [
            ["Date", "SecurityDesc", "ISIN", "StartPrice", "TradedVolume"],
            ["2022-03-22", f'"{description}{separator} ""A"" \\"', "X", "1.5", "7"],
            ["2022-02-30", f" {description} ", "NA", '"1,5"', "7.0"],
            ["2022-03-22", "short"],
            ["2022-03-22", '"open', "X", "1", "1"],
            ["2022-03-22", "long", "X", "1", "1", ""],
        ]
        return "\r\n\r\n".join(separator.join(line) for line in lines)

    files = [
        (None, None, (BOM + make_csv(",", "Grüße €😀")).encode()),
        ("UTF-8", "\t", make_csv("\t", "é").encode()),
        ("utf-8", "|", make_csv("|", "é").encode("latin-1")),
        ("Latin-1", ";", make_csv(";", "é\x85").encode("latin-1")),
        ("ISO-8859-1", "\\", make_csv("\\", "é").encode("latin-1")),
        ("cp1252", "]", make_csv("]", "€œ").encode("cp1252")),
        ("cp1252", ",", make_csv(",", "\x81").encode("latin-1")),
        ("utf-16", "😀", make_csv("😀", "é").encode("utf-16")),
        ("utf-16", " ", (BOM + make_csv(" ", "😀")).encode("utf-16-be")),
        ("utf-16", ",", make_csv(",", "é").encode("utf-16-le")),
        ("utf-16", ",", make_csv(",", "é").encode("utf-16")[:-1]),
        (
            "utf-16",
            ",",
            make_csv(",", "\ud800").encode("utf-16", errors="surrogatepass"),
        ),
        ("ebcdic", ",", make_csv(",", "a").encode()),
        ("utf-8", ";;", make_csv(";;", "a").encode()),
        ("utf-8", "", make_csv(",", "a").encode()),
        ("utf-8", "#", make_csv("#", "a").encode()),
        ("utf-8", ",", b""),
    ]
    return [(f"2022-03-22/{i}.csv", *file) for i, file in enumerate(files)]


def _generate_ledger_lines(
    rng: random.Random, start_date: date, num_days: int
) -> list[tuple]:
    lines = [(None, None), ("", ""), ("source_date", "datetime_of_processing")]
    for _ in range(num_days):
        day = str(start_date + timedelta(days=rng.randrange(num_days)))
        processed_at = _maybe_edge_case(
            rng, EDGE_CASE_TIMESTAMP_STRINGS, rng.choice(TIMESTAMP_STRINGS), 0.3
        )
        lines.append(
            (
                _maybe_edge_case(
                    rng, [*EDGE_CASE_DATE_STRINGS, f" {day}", f"{day}  "], day, 0.3
                ),
                processed_at,
            )
        )
    return lines


def _generate_job_ledgers(rng: random.Random) -> list[tuple]:
    days_by_key = {"a": 0, "A": 1, "a ": 9, "": 30, "shared": 500, "unused": 5}
    complete = [
        ("full", str(date(2022, 2, 1) + timedelta(days=offset)), None)
        for offset in range(450)
    ]
    partial = [
        (key, *line)
        for key, n in days_by_key.items()
        for line in _generate_ledger_lines(rng, date(2022, 3, 1), n)
    ]
    return complete + partial


def _generate_job_configs(rng: random.Random) -> list[tuple]:
    columns = HEADER.split(",")
    edge_case_columns = [
        None,
        [],
        [None],
        columns[1:],
        [*columns[::-1], None, "x"],
        [None, *columns[1:]],
    ]
    start_dates = ["2022-02-27", "2022-03-03", "2022-03-04", "2022-03-05", "2022-03-06"]
    run_times = [
        datetime(2024, 2, 29, 23, 59, 59, 999_999),
        datetime(2023, 3, 26, 2, 30),
        datetime(2023, 3, 4, 5, 6, 7),
    ]
    return [
        (
            job_id,
            rng.choice(
                [
                    None,
                    "",
                    "a",
                    "A",
                    "a ",
                    "shared",
                    "shared",
                    "full",
                    f"new{job_id}",
                    f"new{job_id}",
                ]
            ),
            _maybe_edge_case(rng, EDGE_CASE_DATE_STRINGS, rng.choice(start_dates), 0.2),
            _maybe_edge_case(rng, edge_case_columns, columns, 0.3),
            _maybe_edge_case(rng, [None, "", "%Y/"], "report_", 0.2),
            _maybe_edge_case(
                rng, [None, "", "yyyyMMdd", "%%Y-%m%m %d:%H%M%S%j$1\\"], "%Y%m%d", 0.3
            ),
            _maybe_edge_case(
                rng,
                [None, "", "CSV", ".csv", "..csv", "x.parquet", "json"],
                "parquet",
                0.4,
            ),
            rng.choice(run_times),
        )
        for job_id in range(120)
    ]


def _generate_archive(rng: random.Random) -> list[tuple]:
    timestamps = [
        "20230108_131303",
        "20230326_023000",
        "20230230_000000",
        "20230101_240000",
        "2023010_1000000",
    ]
    keys = [f"report_{timestamp}.parquet" for timestamp in timestamps]
    keys += ["20230108_131303.parquet", "x_20230108_131303.csv", "2023-01-01"]
    return [
        (
            key,
            isin,
            date(2022, 3, day),
            *[_maybe_edge_case(rng, EDGE_CASE_PRICES, 10.0 + day, 0.2) for _ in PRICES],
            rng.choice([5, 5, 0, 2**33]),
            rng.choice(EDGE_CASE_PRICES),
        )
        for key in keys
        for isin in CODES
        for day in range(3, 13)
        if rng.random() < 0.3
    ]
