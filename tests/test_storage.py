"""Tests for text folders, committed tables and scratch space."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallymill import workspace
from tallymill.sinks.journal import Journal
from tallymill.sinks.results import write_result
from tallymill.sinks.tables import (
    AppendOnlyTable,
    VersionedTable,
    publish,
    read_published,
)
from tallymill.sources.feeds import feed
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.tables import read_table, table_path
from tallymill.sources.text_folders import (
    BYTE_ORDER_MARK,
    read_lines,
    stream_lines,
    write_texts,
)
from tests import by_hand
from tests.helpers import ingest_new_lines, assert_rows_equal, create_df, records


@pytest.mark.parametrize("texts_per_file", [1, 3, 1_000])
def test_text_folder_round_trip(spark, awkward_dir, tmp_path, texts_per_file):
    texts = [file.file_text for file in records(awkward_dir, "text_files")]
    df = create_df(spark, "text string", [(text,) for text in texts]).repartition(3)
    write_texts(df, "text", f"{tmp_path}/batch", texts_per_file)
    expected = [(line,) for text in texts for line in by_hand.lines(text)]
    assert_rows_equal(read_lines(spark, f"{tmp_path}/batch"), expected)
    assert_rows_equal(
        ingest_new_lines(spark, f"{tmp_path}/batch", f"{tmp_path}/stream"), expected
    )


def test_large_file_is_read_correctly_across_partitions(spark, tmp_path, configure):
    text = BYTE_ORDER_MARK + "ab c\r\n\r\nd\re \n" * 500
    (tmp_path / "large.txt").write_bytes(text.encode())
    configure({"spark.sql.files.maxPartitionBytes": "301"})
    lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 13
    assert_rows_equal(lines_df, [(line,) for line in by_hand.lines(text)])


def test_reopened_journal_has_correct_length_after_each_append(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    assert writer.last() == {}
    for number in range(20):
        assert len(Journal(spark, str(tmp_path))) == number
        writer.append(number=number, text="é\n")
    assert list(Journal(spark, str(tmp_path))) == [
        {"number": n, "text": "é\n"} for n in range(20)
    ]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    publish(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="broken on purpose"):
        publish(
            spark.range(5).where(F.raise_error("broken on purpose").isNull()),
            str(tmp_path),
        )
    assert_rows_equal(read_published(spark, str(tmp_path)), [(0,), (1,)])
    assert_rows_equal(spark.read.parquet(str(tmp_path)).select("id"), [(0,), (1,)])
    assert not VersionedTable(spark, str(tmp_path)).unused_folders()


def test_publish_archives_previous_version_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    (tmp_path / "version=mine").mkdir()
    initial_df = publish(spark.range(2), str(tmp_path))
    publish(initial_df.select((F.col("id") + 5).alias("id")), str(tmp_path))
    assert_rows_equal(read_published(spark, str(tmp_path)), [(5,), (6,)])
    (archived_path,) = VersionedTable(spark, str(tmp_path)).unused_folders()
    assert_rows_equal(spark.read.parquet(archived_path), [(0,), (1,)])
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert (tmp_path / "version=mine").is_dir()


def test_native_parquet_reader_returns_only_latest_version(spark, tmp_path):
    for start in (0, 5):
        df = spark.range(start, start + 2).withColumn("parity", F.col("id") % 2)
        publish(df, str(tmp_path), partition_by=["parity"])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).drop("version"), [(5, 1), (6, 0)]
    )


def test_hidden_files_are_read_in_batch_and_logged_in_streaming(
    spark, tmp_path, caplog
):
    (tmp_path / "sub").mkdir()
    for name in ("seen.txt", "_first.txt", "sub/.second.txt"):
        (tmp_path / name).write_text("a line\n")
    (tmp_path / "_SUCCESS").touch()
    assert read_lines(spark, str(tmp_path)).count() == 3
    stream_lines(spark, str(tmp_path))
    assert [Path(record.args[0]).name for record in caplog.records] == [
        "_first.txt",
        ".second.txt",
    ]


def test_read_table_rejects_schema_mismatch_and_unpublished_table(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(ValueError, match="lacks guitar_id, make, model, quantity"):
        read_table(spark, table_path(awkward_dir, "players"), "guitars")
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMAS["guitars"])
    table.append(create_df(spark, "guitars", [(1, "Oak", "One", 0)]), 0)
    with pytest.raises(FileNotFoundError, match="no table has been published"):
        read_table(spark, str(tmp_path), "guitars")


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_reads_many_batches_without_opening_journal_records(
    spark, tmp_path, monkeypatch
):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(12):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    table.stage(spark.range(99, 100))
    monkeypatch.setattr(Journal, "_read", Mock(side_effect=AssertionError))
    assert_rows_equal(
        AppendOnlyTable(spark, str(tmp_path), "id bigint").read(),
        [(n,) for n in range(12)],
    )


def test_feed_cleans_up_temporary_table_copy(spark):
    def list_feed_dirs():
        return list(Path(workspace.get_shared_folder(spark)).glob("feed-*"))

    for _ in feed(spark.range(9)):
        assert len(list_feed_dirs()) == 1
    assert not list_feed_dirs()


def test_write_result_supports_parquet_noop_and_console_sinks(spark, tmp_path, capsys):
    df = spark.range(2_500)
    write_result(df, "parquet", str(tmp_path))
    assert_rows_equal(
        read_published(spark, str(tmp_path)), [(n,) for n in range(2_500)]
    )
    write_result(df, "noop")
    assert capsys.readouterr().out == ""
    write_result(df, "console")
    printed_rows = map(json.loads, capsys.readouterr().out.splitlines())
    assert [row["id"] for row in printed_rows] == list(range(2_500))
    with pytest.raises(ValueError, match="needs a path"):
        write_result(df, "parquet")


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = Path(workspace.create_scratch_folder(spark, "earlier"))
    with workspace.scratch_scope():
        inner_dir = Path(workspace.create_scratch_folder(spark, "inner"))
        assert inner_dir.is_dir()
    assert outer_dir.is_dir() and not inner_dir.exists()


def make_session(master, shared_folder):
    session = Mock()
    session.conf = {"spark.checkpoint.dir": shared_folder}
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_checkpoint_dir_or_local_default():
    assert (
        workspace.get_shared_folder(make_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert Path(workspace.get_shared_folder(make_session("local[2]", None))).is_dir()


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_session(master, None))
