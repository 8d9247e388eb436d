"""Test that journal retention expires applied batches and never silently skips pending ones."""

import re

import pytest
from pyspark.sql import SparkSession

from playmart.folders import Folder
from playmart.streaming import journal
from playmart.streaming.journal import ExpiredBatchError, for_each_batch
from tests.support import settings, collect_values

# Files expire when Spark compacts the file sink log. This setting compacts it every two batches.
FREQUENT_COMPACTION_CONF = {"spark.sql.streaming.fileSink.log.compactInterval": "2"}


@pytest.fixture
def follow(spark, tmp_path):
    """Return a function that streams one row and returns the history of each applied batch."""

    def stream_row(row_id):
        input_dir, histories = str(tmp_path / "inbox"), []
        spark.range(row_id, row_id + 1, numPartitions=1).write.mode("append").parquet(
            input_dir
        )
        with settings(spark, FREQUENT_COMPACTION_CONF):
            for_each_batch(
                spark.readStream.schema("id bigint").parquet(input_dir),
                str(tmp_path / "state"),
                lambda batch: histories.append(collect_values(batch.history, "id")),
                retention="1h",
            )
        return histories

    return stream_row


def backdate_first_batch(tmp_path):
    """Set the first batch's file modification times to the Unix epoch in the sink's metadata log."""
    log_path = tmp_path / "state/journal/_spark_metadata/0"
    backdated_log = re.sub(
        r'"modificationTime":\d+', '"modificationTime":0', log_path.read_text()
    )
    file_system, path = Folder(SparkSession.active(), str(log_path)).locate()
    stream = file_system.create(path, True)
    stream.write(backdated_log.encode())
    stream.close()


def test_expired_batches_are_dropped_from_history(follow, tmp_path):
    assert follow(0) == [[0]]
    backdate_first_batch(tmp_path)
    assert follow(1) == [[1]]
    assert follow(2) == [[1, 2]]


def test_expired_pending_batch_fails_stream(follow, tmp_path, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(journal._Journal, "apply_waiting", lambda *_, **__: None)
        follow(0)
        backdate_first_batch(tmp_path)
        follow(1)
    with pytest.raises(ExpiredBatchError, match="batch_stamp="):
        follow(2)
