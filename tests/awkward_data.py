"""Small test tables covering the edge cases that the schemas allow.

All values are synthetic, including the malformed lines. Events are skewed towards a few timestamps and
keys, fall exactly on every boundary, and include duplicates, nulls and each type's extreme values.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidewatch.sources import tables

_ARROW_TYPES = {
    "ARRAY<BIGINT>": pa.list_(pa.int64()),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
    "ARRAY<INT>": pa.list_(pa.int32()),
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us"),
}
_TABLES = (
    *tables.EVENT_TABLES,
    tables.BEHAVIOR_LINES,
    tables.ACCESS_LOG_LINES,
    tables.BEHAVIOR_TOPIC,
    tables.JSON_EVENTS,
)

# 2024-03-10 00:00:00 UTC. US daylight saving time starts later that day.
_MIDNIGHT_EPOCH_SECONDS = 1_710_028_800
_BOUNDARY_OFFSETS = (-900, 0, 0, 0, 60, 300, 900, 1800, 3600, 9000, 43_200, 86_400)
_INT64_LIMIT = 2**63

_IDS = (1, 1, 1, 1, 2, 3, 9, 10, 11, -5, 0, _INT64_LIMIT - 1, -_INT64_LIMIT, None)
# The last two values sort in opposite orders in UTF-8 and UTF-16.
_IPS = (
    "10.0.0.1",
    "10.0.0.1",
    "10.0.0.1",
    "10.0.0.10",
    "10.0.0.2",
    "2001:db8::1",
    "",
    None,
    "～",
    "😀",
)
_URLS = ("/", "/", "/a", "/A", "/a/", "/é", "/e\u0301", "/%s", "/～", "/😀", "", None)
_BEHAVIORS = ("pv",) * 6 + ("cart", "cart", "buy", "buy", "fav", "PV", "pv ", "", None)
_LOGIN_TYPES = ("fail",) * 7 + ("success",) * 3 + ("FAIL", None)
_ORDER_TYPES = ("create",) * 4 + ("pay",) * 3 + ("cancel", "PAY", None)

_EDGE_CASE_BEHAVIOR_LINES = (
    None,
    "",
    " ",
    ",,,,",
    "1,2,3,pv",
    "1,2,3,pv,",
    "user,item,category,behavior,time",
    "+1,007,-3,pv,+0001710028800,extra,,",
    f"1,{'0' * 40}9,3,pv,1710028800",
    "1, 2,3,pv,1710028800",
    "1,2.0,3,pv,1710028800",
    "1,2L,3,pv,1710028800",
    "1,-,3,pv,1710028800",
    "1,２,3,pv,1710028800",
    f"1,{_INT64_LIMIT},3,pv,1710028800",
    "1,2,2147483647,pv,1710028800",
    "1,2,2147483648,pv,1710028800",
    '1,2,3,"pv",1710028800',
    "1,2,3,pv,1710028800\n",
    "1,2,3,pv,1710028800\r",
    "1,2,3,p\nv,1710028800",
    "x,2,3,pv,0",
)
_EDGE_CASE_LOG_TIMES = (
    "29/02/2023:10:00:00",
    "29/02/2100:10:00:00",
    "29/2/2000:1:2:3",
    "31/04/2024:10:00:00",
    "00/03/2024:10:00:00",
    "10/13/2024:10:00:00",
    "10/03/2024:24:00:00",
    "10/03/2024:10:60:00",
    "10/03/2024:10:00:60",
    "10/03/2024:10:00",
    "10/03/2024:10:00:00:00",
    "10:03:2024:10:00:00",
    "10/03/24:10:00:00",
    "+1/03/2024:10:00:00",
    "10/03/2024:10:00:00\n",
    "[10/Mar/2024:10:00:00",
    "31/12/1970:23:59:59",
    "01/01/1971:00:00:00",
    "31/12/2285:23:59:59",
    "01/01/2286:00:00:00",
)
_EDGE_CASE_LOG_LINES = (
    None,
    "",
    "        ",
    "# log rotated",
    "a - - 10/03/2024:10:00:00 +0000 GET ",
    "a - - 10/03/2024:10:00:00 +0000 GET \t",
    "a - - 10/03/2024:10:00:00 +0000 GET  /late",
    "a  - - 10/03/2024:10:00:00 +0000 GET /",
    "a\t-\t-\t10/03/2024:10:00:00\t+0000\tGET\t/",
    *(f"a - - {time} +0000 GET /" for time in _EDGE_CASE_LOG_TIMES),
)
_ZONE_OFFSETS = ("+0000",) * 6 + (
    "+0800",
    "-0330",
    "-0030",
    "+1459",
    "+1500",
    "+0060",
    "0800",
    "UTC",
    "",
)
_EDGE_CASE_PROPS = (
    None,
    "",
    "{",
    "7",
    "{}",
    '[{"k": 4}]',
    '{"K": 4}',
    '{"k": "4"}',
    '{"k": 4.0}',
    '{"k": 4e0}',
    '{"k": 04}',
    '{"k": null}',
    '{"k": 4} trailing',
    '{"k": 4}}',
    '{"k": 4}, "j": 5',
    '{"k": 4}, {"k": 5}',
    '{"k": 4',
    "{'k': 4}",
    '{"inner": {"k": 4}}',
    ' { "a": [1, {"k": 4}], "k": -7 } ',
    f'{{"k": {_INT64_LIMIT - 1}}}',
    f'{{"k": {_INT64_LIMIT}}}',
)


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Convert rows to an Arrow table using a flat DDL schema such as `a BIGINT, b STRING`."""
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(fields)
        }
    )


def write_table(data_dir: Path, table: tables.Table, rows: list[tuple]) -> str:
    """Write one table to the data directory and return the directory path."""
    pq.write_table(to_arrow_table(rows, table.schema), table.path(str(data_dir)))
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for table in _TABLES:
        write_table(data_dir, table, [])
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7, size: int = 900) -> str:
    """Write each table as a directory of two Parquet part files, with rows in random order."""
    generator = _RowGenerator(seed, size)
    rows_by_table = {
        tables.BEHAVIOR_EVENTS: generator.behavior_events(),
        tables.BEHAVIOR_LINES: generator.behavior_lines(),
        tables.BEHAVIOR_TOPIC: generator.topic_records(),
        tables.ACCESS_LOG_LINES: generator.log_lines(),
        tables.WEB_REQUESTS: generator.numbered_events(
            _IPS, ("-",), ("GET", "POST", None), _URLS, per_second=1000
        ),
        tables.LOGIN_EVENTS: generator.numbered_events(_IDS, _IPS, _LOGIN_TYPES),
        tables.ORDER_EVENTS: generator.numbered_events(
            (*_IDS * 7, *range(99)), _ORDER_TYPES
        ),
        tables.JSON_EVENTS: generator.json_events(),
    }
    for table, rows in rows_by_table.items():
        random.Random(seed).shuffle(rows)
        table_dir = Path(table.path(str(data_dir)))
        table_dir.mkdir()
        for part in range(2):
            pq.write_table(
                to_arrow_table(rows[part::2], table.schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(data_dir)


class _RowGenerator:
    def __init__(self, seed: int, size: int):
        self._rng = random.Random(seed)
        self._pick = self._rng.choice
        self._size = size

    def behavior_events(self) -> list[tuple]:
        return self._events(_IDS, _IDS, (1, 1, 2, -3, None), _BEHAVIORS)

    def numbered_events(self, *choices: Sequence, per_second: int = 1) -> list[tuple]:
        return self._numbered(self._events(*choices, per_second=per_second))

    def behavior_lines(self) -> list[tuple]:
        lines = [
            *_EDGE_CASE_BEHAVIOR_LINES,
            *(",".join(map(str, event)) for event in self.behavior_events()),
        ]
        return self._numbered([(line,) for line in lines])

    def topic_records(self) -> list[tuple]:
        lines = self.behavior_lines()
        offsets = self._rng.sample(
            range(2**32 - len(lines), 2**32 + len(lines)), len(lines)
        )
        records = [
            (
                offset,
                self._pick((0, 0, 1, -1)),
                self._pick(("test", "test", "Test")),
                None,
                line,
                self._time(),
            )
            for offset, (_, line) in zip(offsets, lines)
        ]
        return self._with_copies(records)

    def log_lines(self) -> list[tuple]:
        def generate_line() -> str:
            ip, zone, url, suffix = map(
                self._pick, (_IPS, _ZONE_OFFSETS, _URLS, ("", "  ", " HTTP/1.1 200"))
            )
            return f"{ip} - x {self._time():%d/%m/%Y:%H:%M:%S} {zone} GET {url}{suffix}"

        return list(
            enumerate(
                [*_EDGE_CASE_LOG_LINES, *(generate_line() for _ in range(self._size))]
            )
        )

    def json_events(self) -> list[tuple]:
        props = [*_EDGE_CASE_PROPS, *(f'{{"k": {k % 6}}}' for k in range(20))]
        return [
            (
                i % 50,
                self._pick((None, self._time())),
                1,
                self._pick(("view", "view", "View")),
                0.0,
                self._pick(props),
            )
            for i in range(self._size)
        ]

    def _events(self, *choices: Sequence, per_second: int = 1) -> list[tuple]:
        """Generate rows with one value from each of `choices` and an epoch timestamp, only roughly in time order."""
        rows = self._with_copies(
            [
                (*map(self._pick, choices), self._epoch(per_second))
                for _ in range(self._size)
            ]
        )
        return sorted(
            rows,
            key=lambda row: (row[-1] or 0) / per_second + self._rng.expovariate(1 / 60),
        )

    def _numbered(self, rows: list[tuple]) -> list[tuple]:
        sequence_numbers = sorted(self._rng.sample(range(-(10**12), 10**12), len(rows)))
        return [
            (sequence_number, *row)
            for sequence_number, row in zip(sequence_numbers, rows)
        ]

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self._rng.sample(rows, len(rows) // 10)

    def _second(self) -> int:
        return (
            _MIDNIGHT_EPOCH_SECONDS
            + self._pick(_BOUNDARY_OFFSETS)
            + self._rng.randint(-6, 6)
        )

    def _time(self) -> datetime:
        return datetime(1970, 1, 1) + timedelta(seconds=self._second())

    def _epoch(self, per_second: int) -> int | None:
        if self._rng.random() < 0.06:
            limit = 10**10 * per_second
            return self._pick(
                (None, 0, -1, 1, 1, limit - 1, limit, _INT64_LIMIT - 1, -_INT64_LIMIT)
            )
        return (
            self._second() * per_second + self._pick((0, 0, 1, 500, 999)) % per_second
        )
