"""Tests for the command-line interface."""

import pytest

from tallymill import cli
from tallymill.sinks.tables import read_published
from tests.helpers import assert_rows_equal


def test_job_runs_with_typed_options(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    for name in "ab":
        (tmp_path / "in" / name).write_text("one two three\n")
    path_args = ["--input-path", f"{tmp_path}/in", "--job-path", f"{tmp_path}/job"]
    cli.main(
        ["start-count", *path_args, "--bytes-per-batch", "14", "--max-batches", "1"]
    )
    assert_rows_equal(read_published(spark, f"{tmp_path}/job/result"), [(1, 3)])
    cli.main(["resume-count", "--job-path", f"{tmp_path}/job"])
    cli.main(["read", "--path", f"{tmp_path}/job/result"])
    assert capsys.readouterr().out.count("|      2|          6|") == 2


def test_published_query_result_survives_scratch_cleanup(spark, small_dir, tmp_path):
    options = ["--name", "word_count_files", "--data-dir", small_dir]
    cli.main(["query", *options, "--publish-to", str(tmp_path)])
    assert read_published(spark, str(tmp_path)).first().total_words > 0


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exit_info:
        cli.main([command.replace("_", "-"), "--help"])
    assert exit_info.value.code == 0
    assert "--" in capsys.readouterr().out


def test_rejects_unknown_job_and_query_names(spark):
    with pytest.raises(SystemExit):
        cli.main(["follow", "--job", "nothing", "--input-path", "a", "--job-path", "b"])
    with pytest.raises(SystemExit, match="unknown query"):
        cli.main(["query", "--name", "nothing", "--data-dir", "a"])
