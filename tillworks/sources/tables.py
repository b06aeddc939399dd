"""Input table readers. Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.schemas import INPUT_SCHEMAS


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables, keyed by name. Files are listed eagerly, so files added later are not picked up."""
    return {name: load_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one table as a file stream. By default, each micro-batch processes all new files."""
    # With the default maxFileAge, a late-arriving file a week older than the newest one would be ignored.
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source requires a plain path to be a directory. A glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def filter_by_values(rows: DataFrame, **values: object) -> DataFrame:
    """Filter rows by equality on the given column values. None values are ignored."""
    for column, value in values.items():
        if value is not None:
            rows = rows.where(rows[column] == value)
    return rows
