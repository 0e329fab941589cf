"""Fixtures that provide small corpus tables as DataFrames and Parquet directories."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callmetry.llm.tables import SCHEMAS
from tests.llm.corpus import with_conflicting_columns


@pytest.fixture
def documents(make):
    """Build a documents DataFrame with extra conflicting columns. IDs default to 0, 1, 2, ..."""

    def build(texts, ids=None):
        rows = list(zip(ids or range(len(texts)), texts, strict=True))
        return with_conflicting_columns(
            make.frame("doc_id long, text string", rows).coalesce(2)
        )

    return build


@pytest.fixture
def data_folder(spark, tmp_path):
    """Write rows to a data directory. Omitted tables are empty and omitted columns are null."""

    def write(**tables):
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = [
                dict(zip(schema.names, row, strict=False))
                for row in tables.get(name, ())
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Read a sample table by name and return its rows as tuples."""
    return lambda name: [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
    ]
