"""Tests for running corpus jobs from the command line."""

import struct

import pytest

from playmart.llm.__main__ import main
from tests.llm.support import make_documents
from tests.support import collect_rows


@pytest.fixture
def run_job(spark, tmp_path):
    """Return a function that runs a job on one input table and reads back its output."""

    def run(job_name, table_name, df):
        df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
        main([job_name, str(tmp_path), str(tmp_path / "result")], spark)
        return spark.read.parquet(str(tmp_path / "result"))

    return run


def test_redacted_documents_masks_secrets_and_pii(spark, run_job):
    # The password and email address are fake.
    docs = make_documents(
        spark, ["password=nothing-real for a@example.com", "plain", None]
    )
    redacted_df = run_job("redacted_documents", "documents", docs)
    assert collect_rows(redacted_df) == [
        (0, "[REDACTED] for [EMAIL]"),
        (1, "plain"),
        (2, None),
    ]


def test_formatted_chats_outputs_text_and_loss_spans(spark, run_job):
    # The conversation is synthetic.
    rows = [(1, 0, '{"prompt": "Hi", "completion": "Hello"}')]
    records_df = spark.createDataFrame(rows, "conv_id bigint, part int, record string")
    (chat,) = run_job("formatted_chats", "chat_records", records_df).collect()
    assert chat.text == "<turn>user<text>Hi</turn>\n<turn>assistant<text>Hello</turn>\n"
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["Hello"]


def test_training_sequences_packs_token_ids_of_all_documents(spark, run_job):
    docs = make_documents(spark, ["Hello world", None])
    (sequence,) = run_job("training_sequences", "documents", docs).collect()
    assert dict(zip(sequence.doc_ids, sequence.lengths)) == {0: 3, 1: 1}
    assert sorted(struct.unpack("<4I", sequence.ids)) == [0, 0, 995, 15496]


def test_job_writes_report_and_refuses_to_overwrite(spark, tmp_path, capsys):
    docs = make_documents(spark, ["Released under the MIT License.", None])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    output_path = str(tmp_path / "report")
    args = ["license_report", str(tmp_path), output_path]

    main(args, spark)
    with pytest.raises(SystemExit):
        main(args, spark)
    assert "exists already" in capsys.readouterr().err
    assert collect_rows(spark.read.parquet(output_path), "doc_id", "labels") == [
        (0, "mit"),
        (1, ""),
    ]


def test_reports_missing_input_directory(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            ["secret_report", str(tmp_path / "absent"), str(tmp_path / "report")], spark
        )
    assert "absent does not exist" in capsys.readouterr().err
