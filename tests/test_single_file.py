"""Tests for concatenating text rows into a single file."""

from unittest.mock import Mock

import pytest

from tallymill.filesystem import HadoopPath
from tallymill.sinks.single_file import write_single_file
from tallymill.sources.text_folders import BYTE_ORDER_MARK
from tests.helpers import create_df


@pytest.fixture(params=["mounted", "concatenating", "plain"])
def store(request, monkeypatch):
    """Simulate each type of storage backend on the local file system."""
    original_init = HadoopPath.__init__

    def init_without_checksums(self, spark, path):
        original_init(self, spark, path)
        self._file_system = self._file_system.getRawFileSystem()

    if request.param == "concatenating":
        monkeypatch.setattr(HadoopPath, "__init__", init_without_checksums)
    if request.param != "mounted":
        monkeypatch.setattr(HadoopPath, "is_local", lambda self: False)
    if request.param != "plain":
        monkeypatch.setattr(
            HadoopPath, "create_joined", Mock(side_effect=AssertionError)
        )


@pytest.mark.parametrize("mark", ["", BYTE_ORDER_MARK])
def test_concatenation_preserves_order_and_content(
    spark, tmp_path, configure, store, mark
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = [f"{mark}line {n}" for n in range(40)]
    rows = list(enumerate([*[None, ""] * 10, *lines]))[::-1]
    write_single_file(
        create_df(spark, "n bigint, text string", rows), "text", "n", f"{tmp_path}/all"
    )
    assert (tmp_path / "all").read_bytes().decode() == "\n".join(lines) + "\n"
    assert not list(tmp_path.glob("_*"))
