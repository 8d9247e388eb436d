"""End-to-end CLI tests, from loading JSON files to generating reports."""

import json
import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

from playmart.cli import main
from playmart.jobs import JOBS
from playmart.schema import LOG_FEED, SONG_FEED
from playmart.scratch import unique_name
from tests.support import (
    DEFAULT_PLAY_EVENT,
    DEFAULT_SONG_RECORD,
    make_log_events,
    write_feed_files,
    write_file_tree,
)


@pytest.fixture
def playmart(spark, tmp_path, capsys):
    """Return a function that runs a CLI command on a test warehouse and returns its exit code and output."""
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--name",
        unique_name("cli"),
    ]

    def run_cli(*args):
        exit_code = main([*map(str, args), *warehouse_args])
        return exit_code, "".join(capsys.readouterr())

    yield run_cli
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture
def roots(samples, tmp_path):
    song_root, log_root = (
        write_feed_files(samples / "sf0.001", feed, tmp_path)
        for feed in (SONG_FEED, LOG_FEED)
    )
    return "--songs", song_root, "--logs", log_root


def make_play_line(**overrides):
    return json.dumps(
        {name: DEFAULT_PLAY_EVENT.get(name.lower()) for name in LOG_FEED.fields}
        | overrides
    )


def test_warehouse_passes_checks_after_repairs(playmart, roots):
    song_args, log_args = roots[:2], roots[2:]
    assert playmart("load", *log_args)[0] == 0
    # A second load adds another file to the December partition, so there is something to compact.
    write_file_tree(
        log_args[1], {"late.json": [make_play_line(ts=DEFAULT_PLAY_EVENT["ts"] - 1)]}
    )
    assert playmart("load", *log_args)[0] == playmart("load", *song_args)[0] == 0
    assert "matched_plays" in playmart("check")[1]
    assert re.fullmatch(r"Resolved [1-9]\d* plays\n", playmart("rematch", *roots)[1])
    assert re.fullmatch(r"Removed [1-9]\d* plays\n", playmart("remove-repeats")[1])
    assert (
        playmart("readmit-songs")[0]
        == playmart("compact", "--months", "2020-12")[0]
        == 0
    )
    assert "time/version=1/play_month=2020-12-01" in playmart("superseded")[1]
    assert playmart("check", *log_args) == (0, "All checks passed\n")


def test_folder_filters_apply_per_feed(playmart, tmp_path):
    song_root = write_file_tree(
        tmp_path / "s", {"A/a.json": [json.dumps(DEFAULT_SONG_RECORD)]}
    )
    log_root = write_file_tree(
        tmp_path / "l",
        {f"2021/0{month}/a.json": [make_play_line()] for month in (1, 2)},
    )
    exit_code, output = playmart(
        "load", "--songs", song_root, "--logs", log_root, "--log-folders", "2021/01"
    )
    assert exit_code == 0 and "'songplays': 1" in output and "matched_plays=1" in output
    assert playmart("load", "--logs", log_root, "--song-folders", "A")[0] == 1


def test_reset_in_new_session_empties_tables_and_reports_old_files(playmart, tmp_path):
    song_root = write_file_tree(
        tmp_path / "songs", {"a.json": [json.dumps(DEFAULT_SONG_RECORD)]}
    )
    assert playmart("load", "--songs", song_root)[0] == 0
    (old_generation,) = (tmp_path / "warehouse").glob("*/generation-1")
    warehouse_args = [
        "--warehouse",
        tmp_path / "warehouse",
        "--name",
        old_generation.parent.name,
    ]
    output = subprocess.run(
        [sys.executable, "-m", "playmart", "reset", *warehouse_args],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": str(Path(__file__).parents[1])},
        capture_output=True,
        text=True,
        check=True,
    ).stdout
    assert re.findall(r"(\d+)\|$", output, re.MULTILINE) == ["0"] * 35
    assert f"left for you to remove: file:{old_generation}" in output


def test_live_command_builds_table_from_json_files(playmart, roots, tmp_path):
    exit_code, output = playmart(
        "live", "hours", *roots[2:], "--state", tmp_path / "state"
    )
    assert exit_code == 0 and "total_seconds" in output and "|202" in output


def test_rejected_data_and_failed_checks_exit_with_code_one(playmart, roots):
    assert playmart("reset")[0] == 0
    exit_code, output = playmart("load", "--strict", *roots)
    assert exit_code == 1 and "Refused song file" in output
    exit_code, output = playmart("check")
    assert exit_code == 1 and "too few rows" in output
    exit_code, output = playmart("run", "dim_time")
    assert (
        exit_code == 1
        and output == "playmart: log_events needs the root of the log files\n"
    )


def test_invalid_query_is_reported_without_traceback(playmart):
    assert playmart("reset")[0] == 0
    exit_code, output = playmart("sql", "SELECT nothing FROM users")
    assert exit_code == 1 and output.startswith("playmart: [UNRESOLVED_COLUMN")


def test_stream_command_loads_events_from_inbox(spark, playmart, tmp_path):
    make_log_events(spark, {"lastname": "Streamed"}).write.parquet(
        str(tmp_path / "inbox")
    )
    stream_args = ["--inbox", tmp_path / "inbox", "--state", tmp_path / "state"]
    assert playmart("stream", "logs", *stream_args)[0] == 0
    assert (
        "Streamed"
        in playmart("sql", "SELECT * FROM songplays JOIN users USING (user_id)")[1]
    )


def test_run_command_accepts_job_parameters_and_data_directory(
    spark, awkward_data, capsys
):
    song = (
        spark.read.parquet(f"{awkward_data}/stored_songs.parquet")
        .filter("title > 'T'")
        .first()
    )
    command = ["run", "song_by_title", "--data", awkward_data, "--set"]
    assert main([*command, f"title={song.title}"]) == 0
    assert f"{song.song_id}|" in capsys.readouterr().out
    assert main([*command, "year=1999"]) == 1
    assert "no parameter year" in capsys.readouterr().err


def test_help_and_docs_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"{name}: " in help_text for name in JOBS)
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", guide, re.MULTILINE)) == set(JOBS)
