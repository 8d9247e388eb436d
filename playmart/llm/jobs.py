"""Jobs that run the corpus operators on full tables and return a report or training data.

| Table        | Columns                      |
|--------------|------------------------------|
| documents    | doc_id, text, lang           |
| benchmark    | item_id, text                |
| labels       | doc_id, quality (0/1)        |
| embeddings   | vec_id, embedding            |
| chat_records | conv_id, part, record (JSON) |
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from playmart.llm import packing
from playmart.llm.chat_layouts import normalize_turns
from playmart.llm.chat_template import format_conversations
from playmart.llm.decontamination import find_contamination
from playmart.llm.language import fit_languages, identify_languages
from playmart.llm.license_templates import MENTIONS
from playmart.llm.licenses import scan_licenses
from playmart.llm.near_duplicates import find_near_duplicates
from playmart.llm.neighbours import find_nearest_neighbours
from playmart.llm.personal_data import ENTITY_RULES, sanitise
from playmart.llm.quality import fit_quality, score_quality
from playmart.llm.secret_scan import GENERIC_RULES, find_secrets, redact_secrets
from playmart.scratch import materialize
from playmart.sources.datasets import Dataset, read_table

TOKENIZER_NAME = "byte_bpe_50k.json"


def benchmark_contamination(spark: SparkSession, data: Dataset) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs_df, benchmark_df = (
        read_table(spark, data, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df)


def document_languages(spark: SparkSession, data: Dataset) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict on all of them."""
    docs_df = read_table(spark, data, "documents")
    predictions_df = identify_languages(
        docs_df, fit_languages(docs_df.filter(~_is_held_out()))
    )
    return predictions_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        _format_spans(col("spans"), "lang").alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, data: Dataset, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in a training sequence and its token id checksum.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    docs_df = read_table(spark, data, "documents")
    chunks_df = packing.tokenize_and_split(
        docs_df, _resolve_tokenizer_path(tokenizer_dir)
    )
    return packing.pack_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def near_duplicate_groups(spark: SparkSession, data: Dataset) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return find_near_duplicates(read_table(spark, data, "documents"))


def secret_report(spark: SparkSession, data: Dataset) -> DataFrame:
    """Report each document's secrets, with counts and a digest of the `GENERIC_RULES` matches."""
    secrets_df = find_secrets(read_table(spark, data, "documents"))
    return _build_span_report(secrets_df, [rule.kind for rule in GENERIC_RULES])


def personal_data_report(spark: SparkSession, data: Dataset) -> DataFrame:
    """Report each document's sanitised spans, with counts and a digest of the PII entities."""
    sanitised_df = sanitise(read_table(spark, data, "documents"))
    return _build_span_report(sanitised_df, [rule.kind for rule in ENTITY_RULES])


def quality_scores(spark: SparkSession, data: Dataset) -> DataFrame:
    """Score all documents with a quality model trained using two thirds of the positive labels."""
    docs_df, labels_df = (
        read_table(spark, data, name) for name in ("documents", "labels")
    )
    model = fit_quality(
        docs_df, labels_df.filter((col("quality") == 1) & ~_is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = score_quality(docs_df, model)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def license_report(spark: SparkSession, data: Dataset) -> DataFrame:
    """Report each document's licenses. The base columns cover only the short `MENTIONS`."""
    matches = col("matches")
    mentions = F.filter(matches, lambda match: match["template"] < len(MENTIONS))

    def format_labels(license_matches: Column) -> Column:
        return array_join(sort_array(array_distinct(license_matches["label"])), ",")

    return scan_licenses(read_table(spark, data, "documents")).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def embedding_neighbours(
    spark: SparkSession, data: Dataset, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Search all embeddings for the `k` nearest to each whose id is divisible by `query_stride`."""
    vectors_df = read_table(spark, data, "embeddings")
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter(col("vec_id") % query_stride == 0), k
    )


def redacted_documents(spark: SparkSession, data: Dataset) -> DataFrame:
    """Return each document's text with secrets redacted and PII sanitised."""
    docs_df = read_table(spark, data, "documents").select("doc_id", "text")
    return sanitise(materialize(redact_secrets(docs_df))).select("doc_id", "text")


def formatted_chats(spark: SparkSession, data: Dataset) -> DataFrame:
    """Render chat records in any supported layout as training text with a loss mask."""
    return format_conversations(
        normalize_turns(read_table(spark, data, "chat_records"))
    )


def training_sequences(
    spark: SparkSession, data: Dataset, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into token id sequences, treating special tokens as plain text."""
    docs_df = read_table(spark, data, "documents")
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir)
    chunks_df = packing.tokenize_and_split(
        docs_df, tokenizer_path, match_special_tokens=False
    )
    return packing.assemble_sequences(packing.pack_sequences(chunks_df))


def _resolve_tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _is_held_out() -> Column:
    """Flag a deterministic third of the ids, whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _format_spans(spans: Column, label: str = "kind") -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s[label], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def _build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return spans_df.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )
