"""The malformed files in these tests are intentionally corrupted."""

import gzip
import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.sources.test_csv_files import SPECIAL_CHARACTERS
from tests.support import assert_matches_sql, make_df, sort_rows, collect_sorted
from tillworks.delivery import jobs, log_store
from tillworks.sources import csv_ranges
from tillworks.sources.csv_files import read_csv, write_csv
from tillworks.sources.csv_ranges import read_csv_in_ranges
from tillworks.sources.tables import load_table

SCHEMA = StructType().add("n", "integer").add("text", "string")


def test_single_multiline_file_round_trips_across_multiple_partitions(spark, tmp_path):
    texts = {
        "".join(chars) for chars in itertools.product(SPECIAL_CHARACTERS, repeat=3)
    } | {None, 'x\n"' * 30_000}
    df = make_df(spark, "first string, last string", [(text, text) for text in texts])
    write_csv(df.coalesce(1), str(tmp_path / "a b%20c"))
    result_df = read_csv_in_ranges(
        spark, str(tmp_path / "a b%20c"), df.schema, split_bytes=12_000
    )
    actual = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert sort_rows(row[:-1] for row in actual) == sort_rows(
        (text, text, None) for text in texts
    )
    assert len({row["task"] for row in actual}) > 3


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("ending", ["", "\n"])
def test_each_record_is_read_once_for_any_block_size(tmp_path, line_end, ending):
    records = [
        '1,"a\n""b""\n"',
        "2,",
        '"3",""',
        '4,"""\n\n"',
        '5,7" nail',
        '6"",x"""',
        '7,"a,"',
    ]
    data = (
        line_end.join(["n,text", *records[:2], "", *records[2:]])
        + ending.replace("\n", line_end)
    ).encode()
    (file := tmp_path / "file.csv").write_bytes(data)
    for block_size in range(1, len(data) + 1):
        actual, in_quotes = [], False
        for start in range(0, len(data), block_size):
            (block,) = csv_ranges._scan_block(
                SCHEMA.names, block_size, file.as_uri(), start
            ).to_pylist()
            assert block["fits"][in_quotes]
            actual += csv_ranges._read_block_records(
                line_end, block_size, file.as_uri(), start, in_quotes
            ).to_pylist()
            in_quotes = block["ends_inside"][in_quotes]
        assert actual == [record.encode() for record in records]


def test_unsplittable_files_fall_back_to_whole_file_reads(spark, tmp_path):
    files = {
        "regular.csv": '\ufeff"n","text"\n1,"a\nb"\nx,misfit\n2,too,many\n3\n'.encode(),
        "stray.csv": b'n,text\n4,5" nail\n5,plain\n6,7" nail\n',
        "goes_on.csv": b'n,text\n12,"5" nail\n13,plain\n14,"7" nail\n',
        "unclosed.csv": b'n,text\n7,fine enough\n8,"never closed\n9,swallowed\n',
        "packed.csv.gz": gzip.compress(b'n,text\n10,"c\nd"\n'),
        "small.csv": b"n,text\n11,\n",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    result_df = read_csv_in_ranges(spark, str(tmp_path), SCHEMA, split_bytes=20)
    assert collect_sorted(result_df) == collect_sorted(
        read_csv(spark, str(tmp_path), SCHEMA)
    )
    unsplit_files = {file.rpartition("/")[2] for file in result_df.inputFiles()} & set(
        files
    )
    assert unsplit_files == set(files) - {"regular.csv", "stray.csv"}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quotes_in_unquoted_fields_are_literal_and_do_not_prevent_splitting(
    spark, tmp_path, line_end
):
    rng = random.Random(5)

    def generate_field():
        if rng.random() < 0.5:
            return rng.choice("a ") + "".join(rng.choices('a" ', k=rng.randrange(5)))
        return (
            '"'
            + "".join(rng.choices(["a", '""', ",", "\n"], k=rng.choice([0, 1, 3, 400])))
            + '"'
        )

    fields = [generate_field() for _ in range(3000)]
    fields[1000], fields[2000] = "a" + '"' * 150_001, '"' + "\n," * 75_000 + '"'
    lines = ["n,text", *(f"{n},{text}" for n, text in enumerate(fields))]
    (tmp_path / "part.csv").write_bytes(line_end.join(lines).encode())
    result_df = read_csv_in_ranges(
        spark, str(tmp_path), SCHEMA, line_end, split_bytes=30_000
    )
    actual = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert sort_rows(row[:-1] for row in actual) == collect_sorted(
        read_csv(spark, str(tmp_path), SCHEMA, line_end)
    )
    assert len(actual) == len(fields) and len({row["task"] for row in actual}) > 3


def test_header_mismatch_in_large_file_raises(spark, tmp_path):
    (tmp_path / "part.csv").write_text("text,n\n" + "1,2\n" * 10)
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv_in_ranges(spark, str(tmp_path), SCHEMA, split_bytes=20).collect()


def test_user_log_import_is_idempotent(
    spark, awkward_dir, tmp_path, warehouse, warehouse_dir
):
    write_csv(
        load_table(spark, awkward_dir, "user_logs").coalesce(1),
        str(tmp_path / "written"),
    )
    (export_path := tmp_path / "log.csv").write_bytes(
        next(tmp_path.glob("written/*.csv")).read_bytes() + b"v,e,noon,u\n"
    )
    for _ in range(2):
        jobs.import_user_logs(
            spark, str(export_path), warehouse_dir, split_bytes=16_000
        )
    assert_matches_sql(
        warehouse.read(log_store.BY_QUARTER_TABLE).drop("period"),
        awkward_dir,
        "FROM user_logs",
    )
    assert collect_sorted(warehouse.read("malformed_log_records")) == [("v,e,noon,u",)]
