import pytest

from tests.support import SimulatedCrash
from tillworks.llm.task_files import creating, open_file


def test_failed_write_leaves_no_visible_file_and_retries_are_idempotent(tmp_path):
    uri = f"file:{tmp_path}/new folder/shard"
    with pytest.raises(SimulatedCrash), creating(uri) as stream:
        stream.write(b"half")
        raise SimulatedCrash
    assert list(tmp_path.glob("*/[!.]*")) == []
    for _ in range(2):
        with creating(uri) as stream:
            stream.write(b"whole")
    assert (
        open_file(uri).read() == b"whole" and len(list(tmp_path.glob("*/[!.]*"))) == 1
    )
