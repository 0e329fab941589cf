"""Read and write well-formed CSV files with headers: raw extracts and published reports.

Quotes inside a field are doubled, backslashes are literal and whitespace is never trimmed.
Values such as ``NA`` and ``null`` are read as strings. For files that may contain malformed lines,
see :mod:`callmetry.sources.csv_lines`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, keep_empty_text: bool = False
) -> DataFrame:
    """Read a CSV file or directory, failing on a header mismatch or a malformed value.

    Empty fields are null. With ``keep_empty_text``, a quoted empty field is an empty string.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    if keep_empty_text:
        # Spark reads strings equal to nullValue as null, so use a newline, which no field equals.
        reader = reader.option("nullValue", "\n")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory ``path`` with ``df`` as CSV and return the rows read back from it.

    If ``df`` is sorted, the output files preserve its row order.
    """
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    return read_csv(df.sparkSession, path, df.schema, keep_empty_text=True)
