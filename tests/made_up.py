"""Test input data. All of it is synthetic, including the deliberately corrupted text and archives."""

import io
import math
import random
import zipfile
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from marketbars.schema import NUMERIC_COLUMNS, PRICES

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
FIRST_DAY = date(2022, 11, 1)

# Shorter than the feature window, so that a window spans several blocks.
SMALL_BLOCK_ROWS = 23

# 45 minutes before daylight saving time starts in the test session's time zone.
BASE_TIMESTAMP = datetime(2024, 3, 10, 1, 15)

_BAR_FIELDS = dict.fromkeys(
    ["symbol", "asset_class", "source_file", "trade_date"], pa.string()
)
_BAR_FIELDS |= dict.fromkeys(NUMERIC_COLUMNS, pa.float64())
_TIMESTAMP_TYPE = pa.timestamp("us")
_NODE_FIELDS = {
    "feature": "int32",
    "threshold": "double",
    "left_child": "int32",
    "right_child": "int32",
}
TABLE_COLUMN_TYPES = {
    "daily_bars": {"bar_id": "int64"} | _BAR_FIELDS,
    "bar_updates": {"update_id": "int64", "received_at": _TIMESTAMP_TYPE} | _BAR_FIELDS,
    "symbol_meta": {"symbol": "string", "security_name": "string"},
    "price_files": {
        "file_path": "string",
        "modified_at": _TIMESTAMP_TYPE,
        "file_text": "string",
    },
    "price_archives": {
        "archive_id": "int64",
        "archive_name": "string",
        "zip_bytes": "binary",
    },
    "predict_requests": {"request_id": "int64", "received_at": _TIMESTAMP_TYPE}
    | dict.fromkeys(["caller", "vol_moving_avg", "adj_close_rolling_med"], "string"),
    "access_log": {
        "line_id": "int64",
        "logged_at": _TIMESTAMP_TYPE,
        "http_method": "string",
        "url": "string",
    },
    "probe_log": {"call_id": "int64", "run_id": "int64", "sent_at": _TIMESTAMP_TYPE}
    | {"vol_moving_avg": "int64", "adj_close_rolling_med": "int64"}
    | {"vol_prediction": "string", "duration_s": "double"},
    "forest_trees": {
        "tree_id": "int64",
        "model_name": "string",
        "nodes": pa.list_(pa.struct(_NODE_FIELDS | {"node_value": "double"})),
    },
}

INVALID_DATES = [
    None,
    "",
    "2023-02-29",
    "0000-01-01",
    "2023-1-05",
    "2023-01-05 ",
    "2023-01-05\n",
    "٢٠٢٣-01-05",
]
REQUEST_ARGUMENTS = [
    *[
        "25",
        "25.0",
        "2.5e1",
        "0",
        "-0.0",
        "-3",
        "+7.",
        ".5",
        " 900\t\n",
        "1e999",
        "1" * 3000,
    ],
    *[
        None,
        "",
        " ",
        "12d",
        "0x1p4",
        "1,250",
        "1_0",
        "NaN",
        "-nan",
        "inf",
        "-Infinity",
        "7\xa0",
        "\x007",
    ],
]
RESPONSES = [
    *[
        "1200.5\n",
        "-0.0\n",
        "0\n",
        " 7e2 ",
        "nan\n",
        "inf",
        None,
        "",
        " ",
        "\n",
        "\r",
        "#1",
        '"',
        '""',
        "\\",
    ],
    '<p class="x">a\\"b,\r\nc\rd\n</p> ',
    '\x00"\x00',
]


def table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(TABLE_COLUMN_TYPES[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    arrow_table = table(name, rows)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def bar(symbol: str = "AB", day: int = 0, **changes) -> dict:
    identifiers = {
        "symbol": symbol,
        "asset_class": "stocks",
        "source_file": f"stocks/{symbol}.csv",
    }
    numeric_values = dict.fromkeys(PRICES, 10.0) | {"volume": 100.0}
    return (
        identifiers
        | {"trade_date": str(FIRST_DAY + timedelta(day))}
        | numeric_values
        | changes
    )


def make_bars_df(spark: SparkSession, bars: Iterable[Mapping]) -> DataFrame:
    return make_df(
        spark,
        "daily_bars",
        ({"bar_id": bar_id, **row} for bar_id, row in enumerate(bars)),
    )


def update(
    update_id: int, offset_minutes: float, symbol: str = "AB", day: int = 0, **changes
) -> dict:
    return {
        "update_id": update_id,
        "received_at": make_timestamp(offset_minutes),
    } | bar(symbol, day, **changes)


def make_request(
    request_id: int,
    offset_minutes: float = 0,
    caller: str | None = "app",
    volume="1",
    price="1",
) -> dict:
    arguments = {"vol_moving_avg": volume, "adj_close_rolling_med": price}
    return {
        "request_id": request_id,
        "received_at": make_timestamp(offset_minutes),
        "caller": caller,
    } | arguments


def make_timestamp(offset_minutes: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=offset_minutes)


def make_price_csv(days: Iterable[int], volume: int = 100) -> str:
    lines = [
        f"{FIRST_DAY + timedelta(day)},1,2,0.5,1.5,{1 + day / 8},{volume + day * 7 % 31}"
        for day in days
    ]
    return "\n".join([HEADER, *lines]) + "\n"


def zipped(members: Mapping[str, str], damaged: Iterable[str] = ()) -> bytes:
    """Build a ZIP archive, corrupting each member in ``damaged`` by flipping its last stored byte."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for i, (path, text) in enumerate(members.items()):
            deflate = i % 3 and path not in damaged
            archive.writestr(
                path, text, zipfile.ZIP_DEFLATED if deflate else zipfile.ZIP_STORED
            )
    zip_bytes = bytearray(buffer.getvalue())
    for entry in map(archive.getinfo, damaged):
        zip_bytes[
            entry.header_offset + len(entry.FileHeader()) + entry.compress_size - 1
        ] ^= 0xFF
    return bytes(zip_bytes)


def write_folder(root: Path, files: Mapping[str, str | bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


DOWNLOAD_FILES = {
    "symbols_a.csv": (
        '﻿ETF,Security Name,Symbol\r\nN,"A ""B"",\r\nInc.",AB\r\nN,,EMPTY\r\n\r\nY,NA,NA\r\nN,Agent,007\r\nN'
    ),
    "symbols.csv": 'Symbol,Security Name\nTWICE,Second\n"TWICE",First\nTWICE,First\nab,Lower\n,Nobody\nA B+,Café\n',
    "stocks/AB.A.csv": make_price_csv(range(80)),
    "stocks/AB.B.csv": make_price_csv(reversed(range(20, 90)), 5000).replace(
        "\n", "\r\n"
    ),
    "etfs/AB.csv": "﻿\n\r\n" + make_price_csv(range(40), 70),
    "etfs/TWICE.csv": make_price_csv(range(45), 90_000).rstrip(),
    "etfs/NA.csv": 'Note,Volume,"Date",Open\n"a,b",1.2e+03,"2023-01-02",5\n,halted,2023-02-30,"1,5"\n""\n \nx,N/A\n',
    "stocks/007.csv": f"{HEADER}\n2023-01-02,null,nan,NA, 1,1d,1200.0,extra\n{HEADER}\n,1,1,1,1,1,1\n",
    "stocks/EMPTY.csv": "Volume,Adj Close,Close,Low,High,Open,Date\n7,6,5,4,3,2,2023-01-03\n",
    **{
        f"stocks/{name}.csv": make_price_csv([1])
        for name in ["A B+", "X#", "_U", "", "A:B", "%%41", "Ü[1]*", "K=1"]
    },
    "stocks/NOTHING.csv": "",
    "stocks/BLANK.csv": "\n\r\n",
    "stocks/HEAD.csv": HEADER,
    **dict.fromkeys(
        ["stocks/S.CSV", "stocks/S.csv.bak", "stocks/old/S.csv", "bonds/S.csv"],
        make_price_csv([1]),
    ),
    **dict.fromkeys(
        ["old/stocks/S.csv", "stocks/etfs/S.csv", "S.csv", "../S.csv"],
        make_price_csv([1]),
    ),
    "old/symbols.csv": "Symbol,Security Name\nAB,Stale\n",
}

ARCHIVES = {
    -3: zipped({"stocks/AB.A.csv": make_price_csv(range(30, 70), 9), "stocks/": ""}),
    9: zipped(DOWNLOAD_FILES, damaged=["stocks/AB.B.csv"]),
    10: zipped(
        {
            "symbols.csv": "Symbol,Security Name\nAB,Lost\n",
            "etfs/AB.csv": make_price_csv(range(50)),
        },
        damaged=["symbols.csv"],
    ),
    11: zipped(DOWNLOAD_FILES)[:-30],
    12: b"",
    13: zipped({}),
}


def generate_tree(rng: random.Random, max_depth: int) -> list[dict]:
    nodes = [{"node_value": rng.uniform(0, 5000)}]
    frontier = [0]
    for _ in range(max_depth):
        parents, frontier = [
            node_index for node_index in frontier if rng.random() < 0.85
        ], []
        for parent in parents:
            feature = rng.randrange(2)
            threshold = rng.choice([25.0, rng.uniform(0, 60 if feature else 3000)])
            children = {"right_child": len(nodes), "left_child": len(nodes) + 1}
            nodes[parent] |= {"feature": feature, "threshold": threshold} | children
            nodes += [{"node_value": rng.uniform(0, 5000)} for _ in children]
            frontier += children.values()
    return nodes


def _generate_bar(
    rng: random.Random, symbol: str, day: int, share_class: str = ""
) -> dict:
    price = 5 + 40 * rng.random()
    volume_limit = 300 * (1 + len(symbol))
    numeric_values = {name: round(price + rng.random(), 2) for name in PRICES} | {
        "volume": float(rng.randrange(volume_limit))
    }
    folder = "etfs" if len(symbol) == 2 else "stocks"
    row = bar(
        symbol,
        day,
        asset_class=folder,
        source_file=f"{folder}/{symbol}{share_class}.csv",
        **numeric_values,
    )
    if rng.random() < 0.03:
        row[rng.choice(NUMERIC_COLUMNS)] = rng.choice([None, math.nan, 0.0, -1.0])
    if rng.random() < 0.02:
        row["trade_date"] = rng.choice(INVALID_DATES)
    return row


def _generate_daily_bars(rng: random.Random) -> list[dict]:
    rows = [
        _generate_bar(rng, "HOT", rng.randrange(400), f".{rng.randrange(3)}")
        for _ in range(350)
    ]
    rows += [
        _generate_bar(rng, "HOT", 200, f".{rng.randrange(40)}") for _ in range(120)
    ]
    rows += [bar("COPY", 3)] * 70 + [bar("COPY", 4), bar("VOID", open_price=None)]
    rows += [bar("IDLE", day, volume=0.0) for day in range(70)]
    rows += [
        bar("OLD", trade_date=date_str)
        for date_str in ("0001-01-01", "1582-10-10", "9999-12-31")
    ]
    for symbol, num_bars in {
        "AB": 300,
        "ab": 45,
        "007": 31,
        "NA": 30,
        "A B+=#": 29,
        "": 33,
        "é😀": 1,
        "￿": 2,
    }.items():
        rows += [
            _generate_bar(rng, symbol, day)
            for day in sorted(rng.sample(range(num_bars * 3 // 2), num_bars))
        ]
    rng.shuffle(rows)
    return [{"bar_id": i - 50} | row for i, row in enumerate(rows)]


def _generate_bar_updates(rng: random.Random) -> list[dict]:
    rows = [
        _generate_bar(rng, "HOT", rng.randrange(380, 430), f".{rng.randrange(4)}")
        for _ in range(60)
    ]
    rows += [
        _generate_bar(rng, "AB", day) for day in [150] * 60 + [0, 151, 448, 460, 461]
    ]
    rows += [_generate_bar(rng, "NEW", day) for day in range(400, 436)] + [
        bar("IDLE", 75, open_price=None)
    ]
    rng.shuffle(rows)
    rows = [
        {"update_id": i, "received_at": make_timestamp(rng.randrange(20))} | row
        for i, row in enumerate(rows)
    ]
    return rows + rng.choices(rows, k=40)


def _generate_requests(rng: random.Random) -> list[dict]:
    pairs = [
        (volume, price) for volume in REQUEST_ARGUMENTS for price in REQUEST_ARGUMENTS
    ]
    pairs += [(str(rng.randrange(2000)), str(rng.uniform(0, 60))) for _ in range(200)]
    rows = [
        make_request(
            request_id,
            15 * rng.randrange(300),
            rng.choice(["hub", "hub", "Hub", "", None]),
            *pair,
        )
        for request_id, pair in enumerate(pairs)
    ]
    return rows + rng.choices(rows, k=80)


def _generate_access_log(rng: random.Random) -> list[dict]:
    param_names = ["vol_moving_avg", "adj_close_rolling_med"] * 4
    param_names += [
        "vol%5fmoving%5Favg",
        "%61dj_close_rolling_med",
        "VOL_MOVING_AVG",
        "xvol_moving_avg",
        "vol_moving_avg+",
    ]
    param_values = ["=12", "=700.5", "=%2B3", "=+4+", "=1e%2b2"] * 4
    param_values += [
        "",
        "=",
        "=1e+2",
        "=-1",
        "=5%",
        "=%zz",
        "=%C3%A9",
        "=%FF",
        "=1=2",
        "=inf",
        "%3D1",
        "=1%26x",
        "=1?",
    ]
    paths = ["/predict?"] * 12 + [
        "/predict",
        "/predict/?",
        "/Predict?",
        "/%70redict?",
        "/predict??",
    ]

    def generate_url() -> str:
        query_params = [
            rng.choice(param_names) + rng.choice(param_values)
            for _ in range(rng.randrange(6))
        ]
        return rng.choice(paths) + "&".join(query_params)

    methods = ["GET"] * 6 + ["HEAD", "POST", "get"]
    return [
        {
            "line_id": i,
            "logged_at": make_timestamp(i),
            "http_method": rng.choice(methods),
            "url": generate_url(),
        }
        for i in range(600)
    ]


def _generate_probe_log(rng: random.Random) -> list[dict]:
    def generate_call(
        call_id: int, offset_minutes: float, duration: float | None
    ) -> dict:
        volume = rng.choice([25, 2**62 + 1, rng.randrange(-9, 3000)])
        arguments = {"vol_moving_avg": volume, "adj_close_rolling_med": call_id % 60}
        response = {
            "vol_prediction": RESPONSES[call_id % len(RESPONSES)],
            "duration_s": duration,
        }
        return (
            {
                "call_id": call_id,
                "run_id": call_id // 7,
                "sent_at": make_timestamp(offset_minutes),
            }
            | arguments
            | response
        )

    durations = [
        rng.choice([None, math.nan, 0.5, rng.random(), rng.random() / 1e9])
        for _ in range(400)
    ]
    calls = [
        generate_call(call_id, 7.5 * rng.randrange(300), duration)
        for call_id, duration in enumerate(durations)
    ]
    return [*calls, generate_call(999, 9000, None)]


def write_data_folder(folder: Path) -> None:
    rng = random.Random(7)
    model_names = ["served"] * 7 + ["candidate"] * 4
    tables = {
        "daily_bars": _generate_daily_bars(rng),
        "bar_updates": _generate_bar_updates(rng),
        "symbol_meta": [
            {"symbol": symbol, "security_name": name}
            for symbol, names in {
                "HOT": ["Z", None, "Z"],
                "AB": [""],
                "ab ": ["b"],
                "NA": [None],
                None: ["c"],
            }.items()
            for name in names
        ],
        "price_files": [
            {"file_path": path, "modified_at": make_timestamp(0), "file_text": text}
            for path, text in DOWNLOAD_FILES.items()
        ],
        "price_archives": [
            {"archive_id": archive_id, "archive_name": "a.zip", "zip_bytes": zip_bytes}
            for archive_id, zip_bytes in ARCHIVES.items()
        ],
        "predict_requests": _generate_requests(rng),
        "access_log": _generate_access_log(rng),
        "probe_log": _generate_probe_log(rng),
        "forest_trees": [
            {"tree_id": 90 - i, "model_name": name, "nodes": generate_tree(rng, i % 6)}
            for i, name in enumerate(model_names)
        ],
    }
    write_tables(folder, **tables)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    for name, rows in tables.items():
        pq.write_table(table(name, rows), folder / f"{name}.parquet")
    return str(folder)
