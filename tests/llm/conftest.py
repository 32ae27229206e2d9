"""Fixtures for the corpus operators."""

import pytest

from cityshade.llm import skew, staging
from tests.llm.corpus import physical_plan


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings("spark.sql.shuffle.partitions", "3")


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Take the paths meant for large tables: shuffled joins, several partitions, and salted keys."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame that an operator stages."""
    plans, original_write = [], staging._write

    def write_spy(df, folder):
        plans.append(physical_plan(df))
        return original_write(df, folder)

    monkeypatch.setattr(staging, "_write", write_spy)
    return plans


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")
