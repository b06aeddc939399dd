from tests.bare_workers import run_without_pythonpath
from tests.support import sample_dir

SCRIPT = """
from tillworks.delivery.jobs import import_user_logs
from tillworks.streaming.payroll import stream_rate_history

assert stream_rate_history(spark, {data_dir!r}).where("version > 1").collect()
assert import_user_logs(spark, "log.csv", split_bytes=100).first()["n_rows"] == 20
"""


def test_task_code_is_shipped_to_executors(tmp_path):
    (tmp_path / "log.csv").write_text(
        "visitor_uuid,event,datetime,user_id\n" + 'v,"two\nlines",,\n' * 20
    )
    run_without_pythonpath(tmp_path, SCRIPT.format(data_dir=sample_dir("sf0.001")))
