"""Builders for small test DataFrames, where each row specifies only the columns under test."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callmetry import schemas
from callmetry.sources.inputs import INPUT_SCHEMAS

NOON = datetime(2024, 6, 3, 12)

_CALL_DEFAULTS = {
    "timestamp": NOON,
    "customer_id": 1,
    "model": "a",
    "use_case": "qa",
    "input_tokens": 30,
    "output_tokens": 10,
    "total_tokens": 40,
    "latency_ms": 100.0,
    "cost_usd": 1.0,
    "csat_score": 4,
    "is_success": 1,
}
_PROFILE_DEFAULTS = {
    "customer_id": 1,
    "plan": "starter",
    "monthly_budget_usd": 10.0,
    "is_churned": 0,
}
_EXPERIMENT_DEFAULTS = {
    "model": "a",
    "metric": "csat",
    "start_date": date(2024, 6, 3),
    "duration_days": 1,
}
_MODEL_DEFAULTS = {"cost_per_1k": 0.03, "avg_latency_ms": 500.0, "weight": 0.2}


def offset_from_noon(**offset: float) -> datetime:
    """Return a timestamp offset from ``NOON``, the default call timestamp."""
    return NOON + timedelta(**offset)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def call_rows(*calls: dict) -> list[dict]:
    """Build log rows with default values and sequential IDs."""
    return [
        {"log_id": f"L{n:05d}", **_CALL_DEFAULTS, **call}
        for n, call in enumerate(calls)
    ]


def profile_rows(*customers: dict) -> list[dict]:
    return [{**_PROFILE_DEFAULTS, **row} for row in customers]


def revision_rows(*changes: dict) -> list[dict]:
    return [
        {"received_at": NOON, "is_deleted": 0, **_CALL_DEFAULTS, **change}
        for change in changes
    ]


def catalog_rows(*names: str, **model_overrides: dict) -> list[dict]:
    models = {**{name: {} for name in names}, **model_overrides}
    return [
        {"model": name, **_MODEL_DEFAULTS, **overrides}
        for name, overrides in models.items()
    ]


@contextmanager
def made_up_stop(owner: type, step: str) -> Iterator[None]:
    """Simulate a job crash by patching the method ``step`` to raise, and assert that the block fails."""

    def simulate_crash(*_args, **_kwargs):
        raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(owner, step, simulate_crash)
        yield


def write_extracts(extracts_dir: Path) -> str:
    """Write three small CSV extracts with headers as batch load input and return their directory."""
    extracts = {
        "inference_logs": [
            "L1,2024-06-03 12:00:00,1,a,qa,30,10,40,100.0,0.5,,5,1",
            "L2,2024-06-03 13:00:00,1,a,qa,30,0,30,300.0,7e-05,timeout,1,0",
            "L3,2024-07-01 00:00:00,9,a,qa,30,10,40,100.0,0.5,,4,1",
        ],
        "customer_profiles": [
            '1,"A ""B"", C",saas,growth,2023-01-05,NA,10.0,0',
            "2,,,,,EU,,1",
        ],
        "model_experiments": ["E1,a,control,2024-06-01,7,csat,4.0,4.2,0.3,1"],
    }
    extracts_dir.mkdir()
    for name, lines in extracts.items():
        header = ",".join(INPUT_SCHEMAS[name].names)
        (extracts_dir / f"{name}.csv").write_text("\n".join([header, *lines, ""]))
    return str(extracts_dir)


class InputBuilder:
    """Build input DataFrames from dicts that override default column values."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def table(self, schema: StructType, records: list[dict]) -> DataFrame:
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        return self._spark.createDataFrame(table, schema)

    def frame(self, ddl: str, values: list[tuple]) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        return self.table(
            schema, [dict(zip(schema.names, row, strict=True)) for row in values]
        )

    def logs(self, *calls: dict) -> DataFrame:
        return self.table(schemas.INFERENCE_LOGS, call_rows(*calls))

    def revisions(self, *changes: dict) -> DataFrame:
        return self.table(schemas.LOG_REVISIONS, revision_rows(*changes))

    def profiles(self, *customers: dict) -> DataFrame:
        return self.table(schemas.CUSTOMER_PROFILES, profile_rows(*customers))

    def updates(self, *changes: dict) -> DataFrame:
        defaults = {"changed_at": NOON, "is_deleted": 0, **_PROFILE_DEFAULTS}
        records = [
            {"update_id": n, **defaults, **change} for n, change in enumerate(changes)
        ]
        return self.table(schemas.PROFILE_UPDATES, records)

    def experiments(self, *overrides: dict) -> DataFrame:
        records = [
            {"experiment_id": f"E{n}", **_EXPERIMENT_DEFAULTS, **row}
            for n, row in enumerate(overrides)
        ]
        return self.table(schemas.MODEL_EXPERIMENTS, records)

    def catalog(self, *names: str, **model_overrides: dict) -> DataFrame:
        return self.table(
            schemas.MODEL_CATALOG, catalog_rows(*names, **model_overrides)
        )
