"""Helpers for building small synthetic test corpora."""

import random
import string

import pyarrow as pa

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = "document digest key node label kept spans score rules risky length _key_hash".split()


def make_documents(spark, texts, ids=None):
    """Build a documents DataFrame from texts, with extra columns to expose name collisions."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array([name] * len(texts), pa.string())
            for name in [*CONFLICTING_COLUMNS, "a.b"]
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def random_words(seed, count, alphabet=string.ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def random_text(seed, word_count, alphabet=string.ascii_lowercase):
    return " ".join(random_words(seed, word_count, alphabet))


def random_sequences(seed, fragments, count, longest=14):
    """Return random concatenations of `fragments`, for fuzzing patterns at fragment boundaries."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def collect_by_id(df, key="doc_id"):
    """Collect a DataFrame's rows as dicts, indexed by the `key` column."""
    return {row[key]: row for row in df.toArrow().to_pylist()}


def get_spans(row, *fields):
    return [tuple(span[field] for field in fields) for span in row["spans"]]


def assert_preserves_columns(result, docs):
    assert result.dtypes == docs.dtypes
    assert {tuple(row) for row in result.select(*CONFLICTING_COLUMNS).collect()} <= {
        tuple(CONFLICTING_COLUMNS)
    }
