"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory.
All stages process texts without truncation and return no rows for empty input. All but the last
preserve every input column, regardless of its name or null values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from playmart.llm.decontamination import drop_contaminated
from playmart.llm.jobs import packed_sequences
from playmart.llm.language import fit_languages, filter_by_language_coverage
from playmart.llm.near_duplicates import drop_near_duplicates
from playmart.llm.secret_scan import redact_secrets
from playmart.scratch import RollingCheckpoint, materialize
from playmart.sources.datasets import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have too few letters in the scripts of the labelled languages.

    Only script coverage is checked, so other languages or gibberish in a known script are kept.
    Null texts and texts without letters are dropped. Rows without a `lang` are excluded from
    fitting but are still filtered by their text. Duplicate rows are all kept or all dropped.
    """
    return filter_by_language_coverage(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Among rows with the same id, the one whose text sorts first is kept. Rows with a null or empty
    text or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark.

    Only the text is checked, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if the column is present.

    All rows are kept, including duplicates. A null text stays null, and its `n_chars` is null.
    """
    redacted = redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))
    return redacted if "n_chars" in docs.columns else redacted.drop("n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence.

    A null or empty text yields one EOS-only chunk. Rows with null or duplicate ids are also packed.
    """
    return packed_sequences(spark, {"documents": docs}.get)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple] = STAGES
) -> DataFrame:
    """Run the stages on the dataset's documents, materializing each result as Parquet.

    Pass `STAGES[:-1]` to get the cleaned documents without packing. A stage's tables are deleted
    once the next stage is written, so scratch storage holds at most two copies of the corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint(spark)
    for _, stage in stages:
        with checkpoint.turn():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
