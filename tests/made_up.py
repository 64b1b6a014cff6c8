"""Helpers for building test input tables. All names, counts and data errors are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from canvass.operators.dispatch import REPORTS
from canvass.sources.schemas import FACT_COLUMNS, SCHEMAS

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

NAMES = [
    *[
        f"{place} {suffix}"
        for place in ("Alder", "Birch", "Cedar")
        for suffix in ("Township", "TWP")
    ],
    *[f"Elm Borough {number}" for number in range(8)],
    "Howard Township",
    "ALDER TOWNSHIP",
    " Alder  Township ",
    "Álder Township",
    "Álder Township",
    'Ward 1, "east"',
    "Ｗide",
    "\U0001d416ide",
    "x" * 1200,
    "",
    None,
]

TIMES = [
    *map(
        datetime.fromisoformat,
        (
            "1020-11-04 07:00:00",
            "2020-03-08 02:30:00",
            "2020-11-02 23:59:59",
            "2020-11-03 00:00:00",
            "2020-11-03 21:00:00",
            "2020-11-04 04:00:00",
            "2020-11-04 06:00:00",
            "2020-11-04 06:00:00.400000",
            "2020-11-04 08:00:01",
            "2020-11-05 00:00:00",
            "2020-11-05 05:59:59",
            "2020-11-07 12:00:00",
            "2020-11-11 23:59:59",
            "2020-11-12 00:00:00",
            "2021-05-04 12:00:00",
            "9020-11-04 12:00:00",
        ),
    ),
    None,
]


def november_ts(day_and_time: str) -> datetime:
    """Parse a string such as ``"04 22:00"`` as a timestamp in November 2020."""
    return datetime.fromisoformat(f"2020-11-{day_and_time}")


def write_table(path: Path, name: str, rows: Sequence[dict]) -> None:
    """Write rows to one Parquet file using the named table's schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name])), path
    )


def write_tables(input_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_table(input_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(input_dir)


def read_rows(input_dir: str | Path, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(input_dir) / f"{name}.parquet").to_pylist()


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables from low-cardinality values to force ties and key collisions."""
    generator = _RandomRowGenerator(seed)
    feed = generator.with_repeats([generator.row() for _ in range(420)])
    facts = generator.with_repeats(
        [generator.row(NAMES[::2]) for _ in range(50)] + feed[:8]
    )
    stored_names = generator.sample([name for name in NAMES if name is not None], 16)
    return {
        "vote_feed": feed,
        "stored_facts": facts,
        "stored_precincts": [generator.row([name]) for name in stored_names],
        "precinct_requests": [
            generator.request(request_id, facts) for request_id in generator.ids(160)
        ],
        "fact_requests": [
            generator.request(request_id, facts) for request_id in generator.ids(320)
        ],
        "move_requests": [
            generator.move(request_id, feed) for request_id in generator.ids(300)
        ],
        "report_calls": [
            generator.call(call_id, facts) for call_id in generator.ids(300)
        ],
        "precinct_audit": generator.with_repeats(
            [generator.request(0, facts) for _ in range(40)]
        ),
        "fact_audit": generator.with_repeats(
            [generator.request(0, facts) for _ in range(160)]
        ),
    }


class _RandomRowGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        """Return sparse, unordered IDs. IDs may overlap between tables."""
        return [number * 1000 for number in self.sample(range(-50, 450), count)]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)

    def count(self, max_value: int) -> int | None:
        is_edge_case = self.random() < 0.1
        return (
            self.choice([None, None, -1, INT_MAX, INT_MIN])
            if is_edge_case
            else self.randint(0, max_value)
        )

    def row(self, names: Sequence[str | None] = NAMES) -> dict:
        return {
            "id": self.choice(["1", "2", "3", "", None, "é" * 255, "i" * 256]),
            "ts": self.choice(TIMES),
            "state": self.choice(["QA", "QA", "QA", "QB", "ÖÖ", "", None, "QAX"]),
            "locality": self.choice(
                ["North", "North", "South", "north", "", None, "l" * 256]
            ),
            "precinct": self.choice(names),
            "geo": self.choice(["", " ", None, *[f"G{self.randrange(3000)}"] * 6]),
            "totalvotes": self.count(20),
            "amber": self.count(6),
            "cobalt": self.count(6),
            "filestamp": self.choice(["a.json", "b.json", None]),
        }

    def request(self, request_id: int, facts: list[dict]) -> dict:
        target = self.choice(facts) if self.random() < 0.5 else self.row()
        unchanged_values = {
            column: target[column] for column in FACT_COLUMNS if self.random() < 0.3
        }
        return {
            **self.row(),
            **unchanged_values,
            "request_id": request_id,
            "op": self.choice(
                ["insert"] * 7 + ["update"] * 10 + ["delete"] * 2 + ["", "Insert"]
            ),
            "old_precinct": target["precinct"],
            "old_ts": target["ts"],
        }

    def move(self, request_id: int, feed: list[dict]) -> dict:
        source_candidates = ["Amber", "Cobalt", "AMBER", "cobalt"] * 3 + [
            " Cobalt",
            "Other",
            None,
        ]
        return {
            **(
                self.choice(feed)
                if self.random() < 0.5
                else self.row([*NAMES, "Nowhere"])
            ),
            "request_id": request_id,
            "from_candidate": self.choice(source_candidates),
            "vote_num": self.count(4),
        }

    def call(self, call_id: int, facts: list[dict]) -> dict:
        ts_override = {
            "ts": self.choice(
                [
                    november_ts("01 00:00"),
                    november_ts("04 06:00:01"),
                    november_ts("20 00:00"),
                ]
            )
        }
        return {
            **(
                self.choice(facts)
                if self.random() < 0.4
                else self.row([*NAMES, "birch twp"])
            ),
            **(ts_override if self.random() < 0.2 else {}),
            "call_id": call_id,
            "report": self.choice([*REPORTS, "unheard_of"]),
            "category": self.choice(["ALL", "all", "Amber", "COBALT", "Amber ", None]),
            "vote_count": self.count(22),
            "day_no": self.count(13),
        }
