"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
COLLIDING_COLUMNS = "revision hash position key count population label anchor origin row digest weight salt tile plan step".split()


def ascii_lower(text):
    return text.translate(_ASCII_LOWER_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng, length, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(rng, words, num_edits):
    """Return a copy of `words` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + num_deleted] = [
            f"x{rng.randrange(10**9)}"
        ] * num_inserted
    return words


def long_text(seed, num_words=150_000):
    return " ".join(prose(random.Random(seed), num_words))


def documents(spark, rows, **extra_columns):
    """Build a DataFrame with up to three partitions from `(doc_id, text)` rows."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64())} | columns)
    ).coalesce(3)


def with_colliding_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def assert_colliding_columns_preserved(rows):
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def duckdb_rows(folder, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return connection.sql(query).fetchall()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
