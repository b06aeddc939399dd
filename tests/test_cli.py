from datetime import date
from decimal import Decimal
from unittest import mock

import pytest

from tests.support import add_input_file, collect_sorted
from tillworks import cli
from tillworks.delivery.parameters import ReportParameters


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.COMMANDS)


def test_options_are_passed_to_report(spark, data_dir, tmp_path):
    add_input_file(data_dir, "dishes", [(1, "soup"), (2, "salat")])
    cli.main(
        [
            "dishes_by_prefix",
            data_dir,
            "--prefix",
            "so",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == [(1, "soup")]


@pytest.mark.usefixtures("spark")
def test_dataclass_fields_are_exposed_as_options(monkeypatch):
    command = cli.COMMANDS["delivery_report_suite"]
    mock_command = mock.Mock()
    mock_command.__wrapped__, mock_command.__doc__ = command, command.__doc__
    monkeypatch.setitem(cli.COMMANDS, "delivery_report_suite", mock_command)
    options = [
        "--as-of",
        "2022-02-03",
        "--last-names",
        "A",
        "B",
        "--price-threshold",
        "9.50",
    ]
    cli.main(["delivery_report_suite", "somewhere", *options])
    expected = ReportParameters(
        as_of=date(2022, 2, 3), last_names=("A", "B"), price_threshold=Decimal("9.50")
    )
    assert mock_command.call_args.kwargs["parameters"] == expected


def test_compacts_table_and_lists_unused_folders(
    spark, warehouse, warehouse_dir, capsys
):
    for _ in range(3):
        with warehouse.transaction() as tx:
            tx.append("numbers", spark.range(2))
    cli.main(["compact_table", warehouse_dir, "numbers"])
    assert capsys.readouterr().out.count("|  1|") == 3
    assert collect_sorted(
        cli.COMMANDS["list_tables"](spark, warehouse_dir), "version", "n_writes"
    ) == [(4, 1)]
    assert (
        cli.COMMANDS["read_table"](spark, warehouse_dir, "numbers", version=2).count()
        == 4
    )
    unused_folders_df = cli.COMMANDS["list_unused_folders"](spark, warehouse_dir)
    assert collect_sorted(unused_folders_df) == [
        (folder,) for folder in sorted(tx.locations("numbers"))
    ]
