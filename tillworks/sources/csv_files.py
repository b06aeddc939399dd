"""Read and write quoted CSV with a header, preserving every value across a round trip.

The dialect is RFC 4180 as databases write it: quotes are doubled, an unquoted empty field is null
and a quoted one is an empty string. Fields may contain newlines, so ``read_csv`` uses one task per file.
That is fine for ``write_csv`` output; use ``csv_ranges`` to split larger files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MALFORMED_RECORD_COLUMN = "malformed_record"

_RECORDS_PER_FILE = 1_000_000
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, path: str, *, quote_all: bool = False) -> None:
    """Write CSV files to a new directory. ``quote_all`` also quotes nulls, so they read back as empty strings."""
    writer = rows.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.option("maxRecordsPerFile", _RECORDS_PER_FILE).csv(
        path, quoteAll=quote_all, lineSep="\n"
    )


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV files whose header matches ``schema``.

    The extra ``malformed_record`` column holds the raw text of each record that doesn't match the schema.
    Spark only validates the columns a query uses, so select all of them to detect every malformed record.
    """
    reader = spark.read.schema(_add_malformed_record_field(schema)).options(
        **_build_read_options()
    )
    return reader.csv(path, multiLine=True, lineSep=line_sep, enforceSchema=False)


def parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the complete CSV records in the ``record`` column with the same semantics as ``read_csv``."""
    # The parser strips a leading byte order mark, so prepend an empty field to preserve it.
    padded_record = F.concat(F.lit(","), F.col("record").cast("string"))
    ddl = _add_malformed_record_field(schema).toDDL()
    fields = F.from_csv(padded_record, f"_padding string, {ddl}", _build_read_options())
    # Expanding through a generator parses each record only once, however its fields are used downstream.
    parsed_df = records_df.select(F.inline(F.array(fields)))
    return parsed_df.drop("_padding").withColumn(
        MALFORMED_RECORD_COLUMN, F.substr(MALFORMED_RECORD_COLUMN, F.lit(2))
    )


def _add_malformed_record_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(MALFORMED_RECORD_COLUMN, StringType())])


def _build_read_options() -> dict[str, str]:
    # Spark maps unquoted empty fields to nullValue and then to null. A random sentinel won't collide with real data.
    return {
        **_CSV_OPTIONS,
        "columnNameOfCorruptRecord": MALFORMED_RECORD_COLUMN,
        "nullValue": uuid.uuid4().hex,
    }
