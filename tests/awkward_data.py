"""Small input tables in which nearly every row exercises an edge case.

All data is synthetic, including the malformed CSV lines.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from callmetry.sources.inputs import INPUT_SCHEMAS

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    "unknown",
    "all",
    "#1",
    '"',
    'a "b", c\\',
    " pad ",
    "ｚ",
    "𝐀",
]
CUSTOMERS = [1] * 20 + [2, 3, 4, 5] * 4 + [*range(6, 30), 0, -5, 2**63 - 1, -(2**63)]
MODELS = ["alpha"] * 20 + ["beta"] * 10 + ["gamma"] * 6 + ["preview", "Alpha"]
USE_CASES = (
    ["qa"] * 12 + ["code_gen"] * 8 + ["chat"] * 5 + ["translation", "extraction", " qa"]
)

# Timestamps near boundaries: midnight, year end, a leap day, the Unix epoch and DST transitions.
HOT_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2024, 2, 29, 23, 59),
    datetime(2024, 3, 10, 1, 59),
    datetime(2024, 11, 3, 0, 45),
    datetime(2024, 12, 29, 23, 29),
    datetime(2024, 12, 31, 23, 14, 30),
    datetime(2025, 2, 1),
]
OFFSET_SECONDS = [
    0,
    0,
    0.0001,
    1,
    30,
    59,
    60,
    60.000001,
    61,
    120,
    1800,
    1860,
    3660,
    5460.5,
    7261,
]

CATALOG = [
    {"model": "alpha", "cost_per_1k": 0.03, "avg_latency_ms": 1800.0, "weight": 0.4},
    {"model": "beta", "cost_per_1k": 0.0007, "avg_latency_ms": 400.0, "weight": 0.3},
    {"model": "gamma", "cost_per_1k": 0.0025, "avg_latency_ms": 400.0, "weight": 0.3},
    {"model": "retired", "cost_per_1k": 0.01, "avg_latency_ms": 100.0, "weight": 0.0},
    {"model": "unknown", "cost_per_1k": 0.5, "avg_latency_ms": 900.0, "weight": 0.0},
]

BAD_FIELDS = [
    *[
        "",
        " 7",
        "7 ",
        "+7",
        "1.5",
        "1e3",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        "-",
        ".",
        "٣",
    ],
    *["9223372036854775808", "-9223372036854775808", "007", "5.", ".5", "1_000"],
    *[
        "2025-02-30",
        "2025-3-1",
        "2025-03-01",
        "2025-03-01T10:00:00",
        "2025-03-01 24:00:00",
    ],
    *["2025-03-01 10:00:60", "2025-03-01 10:00:00.5", "2024-03-10 02:30:00"],
    *[
        '"',
        'a"b',
        '"a"b',
        '"a" ',
        ' "a"',
        '"""',
        '""""',
        '""',
        '"a\\"',
        "a,b",
        '"a,""b"""',
    ],
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, enforcing only the constraints on IDs and duplicates."""
    generator = _RowGenerator(random.Random(seed))
    logs = [generator.call(i) for i in range(1500)]
    outage = {"model": "gamma", "use_case": "translation", "is_success": 0}
    logs[-30:] = [call | outage for call in logs[-30:]]
    profiles = [
        generator.profile(customer_id)
        for customer_id in [*sorted(set(CUSTOMERS))[:-5], 2**63 - 1, 99]
    ]
    experiments = [generator.experiment(i) for i in range(120)]
    return {
        "inference_logs": generator.with_copies(logs),
        "customer_profiles": profiles,
        "model_experiments": experiments,
        "model_catalog": CATALOG,
        "log_revisions": generator.with_copies(
            [generator.revision(i) for i in range(200)]
        ),
        "profile_updates": generator.with_copies(
            [generator.update(i) for i in range(150)]
        ),
        "log_csv_lines": generator.csv_lines(logs[:900]),
        "profile_csv_lines": generator.csv_lines(profiles * 10),
        "experiment_csv_lines": generator.csv_lines(experiments * 3),
    }


class _RowGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.rng = rng

    def pick(self, values: list) -> object:
        return None if self.rng.random() < 0.06 else self.rng.choice(values)

    def label(self, values: list[str]) -> str | None:
        return self.pick(EDGE_CASE_STRINGS if self.rng.random() < 0.08 else values)

    def moment(self) -> datetime:
        if self.rng.random() < 0.3:
            return datetime(2024, 11, 20) + timedelta(
                seconds=self.rng.randrange(80 * 86400)
            )
        return self.rng.choice(HOT_TIMESTAMPS) + timedelta(
            seconds=self.rng.choice(OFFSET_SECONDS)
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
        return self.rng.sample(rows, len(rows))

    def call(self, index: int) -> dict:
        input_tokens = self.rng.randrange(-1, 3000)
        output_tokens = self.rng.randrange(-1, 500)
        latency = self.rng.randrange(50_000) / 10
        cost = self.rng.randrange(200_000) / 1e6
        return {
            "log_id": f"{'Ll#'[index % 3]}-{index}",
            "timestamp": self.pick([self.moment()]),
            "customer_id": self.pick(CUSTOMERS),
            "model": self.label(MODELS),
            "use_case": self.label(USE_CASES),
            "input_tokens": self.pick([input_tokens]),
            "output_tokens": self.pick([output_tokens]),
            "total_tokens": self.pick([input_tokens + output_tokens] * 12 + [0, 2**33]),
            "latency_ms": self.pick(
                [latency] * 9 + [-1.0, 0.0, 0.1, 300.0, 1e3, 3e3, 6e4, 2e8]
            ),
            "cost_usd": self.pick([cost] * 8 + [-0.25, 0.0, 0.0005, 0.001, 0.01, 0.1]),
            "error_type": self.label([None] * 9 + ["timeout", "rate_limit", "TIMEOUT"]),
            "csat_score": self.pick([1, 2, 3, 4, 5] * 6 + [0, 10]),
            "is_success": self.pick([1] * 20 + [0] * 9 + [2]),
        }

    def profile(self, customer_id: int) -> dict:
        return {
            "customer_id": customer_id,
            "company": self.pick([*EDGE_CASE_STRINGS, 'x""' * 3000]),
            "industry": self.label(["saas", "media"]),
            "plan": self.label(["starter", "growth"]),
            "signup_date": self.pick([self.moment().date()]),
            "region": self.label(["NA", "EU"]),
            "monthly_budget_usd": self.pick([0.1, 0.1, 0.1, 0.0, -0.1, 0.001, 1e18]),
            "is_churned": self.pick([0, 0, 1, 2]),
        }

    def experiment(self, index: int) -> dict:
        return {
            "experiment_id": f"E{index}",
            "model": self.label(MODELS),
            "variant": self.label(["control"]),
            "start_date": self.pick([self.moment().date()] * 20 + [date(1900, 1, 1)]),
            "duration_days": self.pick([1, 1, 2, 3, 7, 8, 30, 180, 0, -3, 2**62]),
            "metric": self.label(["latency", "csat", "cost", "error_rate"]),
            "baseline_value": self.pick([0.0, -2.0, 1.5, 3.0]),
            "treatment_value": self.pick([0.0, 1.5, 1e-7, 2.5e21]),
            "p_value": self.pick(
                [self.rng.random()] * 5 + [0.0, 0.01, 0.01, 0.05, 1.0, -1.0, 2.0]
            ),
            "significant": self.pick([0, 1, 2]),
        }

    def revision(self, index: int) -> dict:
        call = self.call(self.rng.choice([7, self.rng.randrange(1400, 1520), index]))
        is_deleted = self.rng.choice([0, 0, 1])
        return {
            "revision_id": index - 50,
            "received_at": datetime(2025, 3, self.rng.randrange(1, 4), 12),
            "is_deleted": is_deleted,
            **({"log_id": call["log_id"]} if is_deleted else call),
        }

    def update(self, index: int) -> dict:
        return {
            "update_id": index * 2**55 - 2**60,
            "changed_at": self.moment(),
            "is_deleted": self.rng.choice([0, 0, 0, 1]),
            **self.profile(self.rng.choice(CUSTOMERS)),
        }

    def csv_lines(self, rows: list[dict]) -> list[dict]:
        header = ",".join(rows[0])
        lines = self.with_copies(
            [*map(self.csv_line, rows), header, f" {header}", "", " ", ","]
        )
        return [
            {
                "file_name": f"drop {file_index}.csv",
                "line_no": line_no,
                "line_text": line,
            }
            for file_index in range(5)
            for line_no, line in enumerate([header, *lines[file_index::5]], start=1)
        ]

    def csv_line(self, row: dict) -> str:
        quoting = self.rng.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
        fields = [_format_csv_field(value, quoting) for value in row.values()]
        if self.rng.random() < 0.5:
            fields[self.rng.randrange(len(fields))] = self.rng.choice(BAD_FIELDS)
        line = ",".join(fields)
        return (
            line[: self.rng.randrange(len(line))] if self.rng.random() < 0.05 else line
        )


def _format_csv_field(value: object, quoting: int) -> str:
    if value is None and quoting == csv.QUOTE_MINIMAL:
        return ""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow([value])
    return buffer.getvalue()
