"""Tests for JSON file discovery, line numbering and parsing. The corrupt records are synthetic."""

import json
import os

import pytest

from playmart.quality.feeds import field_drift
from playmart.schema import LOG_FEED, POSITION_COLUMNS, SONG_FEED
from playmart.sources import sql
from playmart.sources.json_tree import (
    file_report,
    parse_lines,
    read_feed,
    read_lines,
    scan_feed,
)
from tests.support import (
    assert_matches_sql,
    make_dataframe,
    collect_rows,
    settings,
    write_feed_files,
    collect_values,
    write_file_tree,
)


def test_recursive_scan_reads_only_visible_json_files(spark, tmp_path):
    expected_files = ["a.json", "x/y/z/b.json", "k=v/c.json", "sp ace/50% +ü#.json"]
    ignored_files = [
        "_a.json",
        ".a.json",
        "a.json.tmp",
        "a.JSON",
        "_k=v/a.json",
        "x/.y/a.json",
    ]
    root = write_file_tree(
        tmp_path / "_the röot%20",
        {name: ["{}"] for name in expected_files + ignored_files},
    )
    assert collect_values(scan_feed(spark, root, SONG_FEED), "src_file") == sorted(
        expected_files
    )


def test_line_numbers_are_preserved_when_files_are_split_across_tasks(spark, tmp_path):
    names = ("a.json", "b.json")
    files = {name: [f"{name} {n}" * (n % 4) for n in range(1, 400)] for name in names}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        lines = collect_rows(read_lines(spark, write_file_tree(tmp_path, files)))
    assert lines == [
        (name, n, text) for name in files for n, text in enumerate(files[name], 1)
    ]


def test_read_feed_handles_crlf_and_byte_order_mark(spark, tmp_path):
    root = write_file_tree(
        tmp_path, {"a.json": ['\ufeff{"year": 1}\r', "\r", '{"year":\r2}\r']}
    )
    parsed_df = read_feed(spark, root, SONG_FEED)
    assert collect_rows(parsed_df, "src_seq", "year", "fault") == [
        (1, 1, None),
        (2, None, "blank"),
        (3, 2, None),
    ]


def test_parse_lines_classifies_parse_errors(spark):
    expected_errors = {
        "{}": None,
        ' {"year": null, "duration": 3, "title": 12, "more": {"year": "x"}} ': None,
        '{"Year": "case matters"}': None,
        "": "blank",
        " \t": "blank",
        '{"title": "cut off': "not_object",
        '{"year": 1}{"year": 2}': "not_object",
        '{"year": 1},{"year": 2}': "not_object",
        '{"year": 1}]} trailing': "not_object",
        '{"title":"a"},{"_end_of_line_":""}]} junk': "not_object",
        '{"title": 01.5}': "not_object",
        '[{"year": 1}]': "not_object",
        "null": "not_object",
        "{'year': 1}": "not_object",
        '{"duration": NaN}': "not_object",
        '{"year": "1999"}': "wrong_type",
        '{"year": 1999.5}': "wrong_type",
        '{"year": 2147483648}': "wrong_type",
        '{"duration": "NaN"}': "wrong_type",
        '{"num_songs": true}': "wrong_type",
    }
    parsed_df = parse_lines(
        spark.createDataFrame(zip(expected_errors), "raw_line string"), SONG_FEED
    )
    assert dict(collect_rows(parsed_df, "raw_line", "fault")) == expected_errors


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    numbers = ["12345678.90", "0.00001", "1.50", "-0", "1e2", "-1E+999", "12", "9" * 30]
    quoted = json.dumps('"title": 1.50}')
    template = (
        '{{"duration": 1.50, "title" : {0} , "song_id": {1}, "artist\\u005Fid":{0}}}'
    )
    lines_df = spark.createDataFrame(
        [(template.format(n, quoted),) for n in numbers], "raw_line string"
    )
    actual = collect_rows(
        parse_lines(lines_df, SONG_FEED), "title", "artist_id", "song_id", "duration"
    )
    assert actual == sorted(
        (number, number, json.loads(quoted), 1.5) for number in numbers
    )


def test_strict_scan_fails_on_invalid_unselected_field(spark, tmp_path):
    valid_lines = ['{"title": "a"}', ""]
    valid_root = write_file_tree(tmp_path / "sound", {"a.json": valid_lines})
    invalid_root = write_file_tree(
        tmp_path / "broken", {"a.json": [*valid_lines, '{"num_songs": "one"}']}
    )
    assert collect_values(
        scan_feed(spark, valid_root, SONG_FEED, strict=True), "title"
    ) == ["a"]
    assert collect_values(scan_feed(spark, invalid_root, SONG_FEED), "title") == ["a"]
    with pytest.raises(Exception, match=r"Unreadable line \(wrong_type\) in a.json"):
        scan_feed(spark, invalid_root, SONG_FEED, strict=True).select("title").collect()


@pytest.mark.parametrize(
    ("feed", "readable"),
    [(SONG_FEED, sql.READABLE_SONG_LINES), (LOG_FEED, sql.READABLE_LOG_LINES)],
    ids=["songs", "logs"],
)
def test_parsed_feeds_match_reference_sql(spark, data, tmp_path, feed, readable):
    parsed_df = read_feed(spark, write_feed_files(data, feed, tmp_path), feed).filter(
        "fault IS NULL"
    )
    assert_matches_sql(
        parsed_df.select(*POSITION_COLUMNS, *feed.columns), data, readable
    )


def test_read_feed_excludes_skipped_files_and_does_not_open_old_ones(spark, tmp_path):
    names = ["a-old.json", "b-new.json", "c-loaded.json", "d-new.json", "e-old.json"]
    root = write_file_tree(tmp_path, {name: ["{}"] for name in names})
    os.utime(tmp_path / "e-old.json", (1, 1))
    # A checksum mismatch makes Hadoop fail on any attempt to read these two files.
    for name in ("a-old.json", "e-old.json"):
        (tmp_path / f".{name}.crc").write_bytes(b"crc\0" + (512).to_bytes(4) + bytes(4))
    skip_df = spark.createDataFrame(
        zip(name for name in names if "new" not in name), ["src_file"]
    )
    parsed_df = read_feed(spark, root, SONG_FEED, skip_df)
    assert collect_rows(parsed_df, *POSITION_COLUMNS) == [
        ("b-new.json", 1),
        ("d-new.json", 1),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_feed(spark, root, SONG_FEED)


def test_file_report_numbers_files_per_root(spark, tmp_path):
    song_files = {"b.json": ["x", "", "{}"], "B.json": ["{}"], "c.json": [" "]}
    song_root = write_file_tree(tmp_path / "s", song_files)
    log_root = write_file_tree(tmp_path / "l", {"d/a.json": ["{}"], "empty.json": []})
    assert collect_rows(file_report(spark, {"song": song_root, "log": log_root})) == [
        ("log", "d/a.json", 1, 1, 1),
        ("song", "B.json", 1, 1, 2),
        ("song", "b.json", 2, 2, 2),
    ]


def test_field_drift_uses_last_value_of_duplicate_key(spark):
    line = '{"year": 1, "t\\u0061g": "[1]", "year": "1", "deep": {"a": 1, "a": 2}, "": null}'
    lines_df = make_dataframe(
        spark, "song_lines", [{"src_file": "a.json", "src_seq": 1, "raw_line": line}]
    )
    assert collect_rows(
        field_drift(lines_df, SONG_FEED), "field_name", "json_type", "declared"
    ) == [
        ("", "null", False),
        ("deep", "object", False),
        ("tag", "string", False),
        ("year", "string", True),
    ]


def test_field_drift_preserves_quotes_and_backslashes_in_field_names(spark):
    line = r'{"a\" b": "1", "c\u0022 d": -1, "e\\u0022": false, "f\\": "\\", " ": [""]}'
    lines_df = make_dataframe(
        spark, "song_lines", [{"src_file": "a.json", "src_seq": 1, "raw_line": line}]
    )
    actual = collect_rows(field_drift(lines_df, SONG_FEED), "field_name", "json_type")
    assert actual == sorted(
        zip(json.loads(line), "string number boolean string array".split())
    )


def test_field_drift_handles_very_long_strings(spark):
    line = '{"title": "' + 'a\\"' * 200_000 + '"}'
    lines_df = make_dataframe(
        spark, "song_lines", [{"src_file": "a.json", "src_seq": 1, "raw_line": line}]
    )
    actual = collect_rows(field_drift(lines_df, SONG_FEED), "field_name", "json_type")
    assert actual == [("title", "string")]
