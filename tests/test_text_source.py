"""Tests for reading text file trees by byte range and ingesting them as numbered lines."""

import bz2
import gzip
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.jobs import word_count
from tallymill.sinks.tables import read_published
from tallymill.sources import byte_ranges, text_source
from tallymill.sources.byte_ranges import FileTree
from tallymill.sources.tables import read_table
from tallymill.sources.text_folders import BYTE_ORDER_MARK, read_lines
from tests import by_hand
from tests.helpers import assert_rows_equal

FILE_TREE = {
    "plain.txt": "a b\r\n\r\nc\rd \n",
    "_underscore.txt": "no terminator",
    ".dot": "\n\n",
    "_old/.cache/deep.txt": "é\N{LINE SEPARATOR}🎸\x85\x0c\n" * 200,
    "day=1/a b%20c.txt": "x\r",
    "[1]*{a,b}?:#.txt": "y\n",
    "marked.txt": f"{BYTE_ORDER_MARK}  \nz",
    "only-a-mark": BYTE_ORDER_MARK,
    "empty.txt": "",
    "not-packed.gz": "just text\n" * 90,
    ".plain.txt.crc": "text, despite its name\n",
}


@pytest.fixture
def root(tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "601",
            "spark.sql.files.openCostInBytes": "9",
        }
    )
    for name, text in FILE_TREE.items():
        path = tmp_path / "_tree [a]*" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return tmp_path / "_tree [a]*"


def expected_line_tasks(tree):
    lines_by_path = {name: by_hand.lines(text) for name, text in tree.items()}
    return [
        (p, n, len(lines) - 1, line)
        for p, lines in lines_by_path.items()
        for n, line in enumerate(lines)
    ]


@settings(max_examples=300)
@given(st.text("a é\r\n", max_size=30), st.sets(st.integers(1, 40)), st.integers(1, 9))
def test_byte_ranges_can_split_at_any_offset(
    tmp_path, monkeypatch, text, offsets, block_bytes
):
    monkeypatch.setattr(byte_ranges, "BLOCK_BYTES", block_bytes)
    data = text.encode()
    (tmp_path / "file").write_bytes(data)
    tree, actual = FileTree(tmp_path.as_uri()), []
    for start, end in pairwise(
        [0, *sorted(pos for pos in offsets if pos < len(data)), None]
    ):
        for texts, bounds in tree.lines(*tree.files(), start, end):
            actual += zip(texts.to_pylist(), pairwise(bounds))
    bounds = accumulate(map(len, data.splitlines(keepends=True)), initial=0)
    assert actual == list(zip(by_hand.lines(text), pairwise(bounds)))


def test_counts_files_with_any_name_and_preserves_bom(spark, root, tmp_path):
    lines = [line for *_, line in expected_line_tasks(FILE_TREE)]
    assert_rows_equal(read_lines(spark, str(root)), zip(lines))
    totals_df = word_count.count_by_line(spark, str(root), f"{tmp_path}/total")
    assert_rows_equal(totals_df, [(len(lines), sum(map(by_hand.word_count, lines)))])


def test_data_source_returns_line_byte_offsets(spark, root):
    text_source.register(spark)
    lines_df = spark.read.load(
        (root / "plain.txt").as_uri(), "text_ranges", max_range_bytes=4
    )
    expected = [(0, "a b"), (5, ""), (7, "c"), (9, "d ")]
    assert_rows_equal(lines_df, [("plain.txt", *line) for line in expected])


def test_ingests_file_tree_as_line_tasks(spark, root, tmp_path, caplog):
    word_count.ingest_folder(spark, str(root), f"{tmp_path}/out")
    lines_df = read_table(spark, f"{tmp_path}/out/lines", "line_tasks")
    assert_rows_equal(lines_df.drop("read_at"), expected_line_tasks(FILE_TREE))
    assert (
        read_published(spark, f"{tmp_path}/out/unreadable").isEmpty()
        and not caplog.records
    )


def test_ingests_single_file_without_glob_expansion(spark, tmp_path):
    for name in ("[1]* %20.txt", "1  .txt"):
        (tmp_path / name).write_text(name)
    lines_df = word_count.ingest_folder(
        spark, f"{tmp_path}/[1]* %20.txt", f"{tmp_path}/out"
    )
    assert_rows_equal(
        lines_df.drop("read_at"), [("[1]* %20.txt", 0, 0, "[1]* %20.txt")]
    )
    with pytest.raises(FileNotFoundError):
        word_count.ingest_folder(spark, f"{tmp_path}/*.txt", f"{tmp_path}/out")


def test_ingest_reports_and_skips_unreadable_files(spark, root, tmp_path, caplog):
    # These files are corrupted on purpose.
    (root / "dangling").symlink_to(tmp_path / "nowhere")
    (root / "latin.txt").write_bytes(b"fine\n" * 500 + b"caf\xe9\n")
    (root / "cut-off.gz").write_bytes(gzip.compress(b"line\n" * 500)[:-12])
    lines_df = word_count.ingest_folder(spark, str(root), f"{tmp_path}/out")
    assert_rows_equal(lines_df.drop("read_at"), expected_line_tasks(FILE_TREE))
    reasons = dict(read_published(spark, f"{tmp_path}/out/unreadable").collect())
    assert reasons.keys() == {"dangling", "latin.txt", "cut-off.gz"}
    assert (
        reasons["latin.txt"] == "not valid UTF-8"
        and "3 files could not be" in caplog.text
    )
    with pytest.raises(Exception, match="is not a file that can be read|Truncated"):
        read_lines(spark, str(root)).count()


def test_ingest_decompresses_gzip_and_bzip2_files(spark, root, tmp_path):
    text = "".join(f"line {n**3}\r\n" for n in range(900))
    (root / "text.gz").write_bytes(gzip.compress(text.encode()))
    (root / "text.bz2").write_bytes(bz2.compress(text.encode()))
    lines_df = word_count.ingest_folder(spark, str(root), f"{tmp_path}/out")
    assert_rows_equal(
        lines_df.drop("read_at"),
        expected_line_tasks(FILE_TREE | {"text.gz": text, "text.bz2": text}),
    )


def test_empty_folder_returns_no_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert_rows_equal(
        word_count.ingest_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out"), []
    )


def test_resolves_viewfs_mount_points(spark, tmp_path):
    (tmp_path / "_hidden").write_text("a line\n")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.texts.link./in", tmp_path.as_uri()
    )
    assert_rows_equal(read_lines(spark, "viewfs://texts/in"), [("a line",)])


def test_unsupported_arrow_scheme_falls_back_to_spark_reader(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setitem(text_source._ARROW_SCHEMES, "file", "unheard")
    for name in ("seen.txt", "_hidden.txt"):
        (tmp_path / name).write_text(name)
    assert_rows_equal(read_lines(spark, str(tmp_path)), [("seen.txt",)])
    assert "only the visible files" in caplog.text and "_hidden.txt" in caplog.text
