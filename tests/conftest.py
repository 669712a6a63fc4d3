"""Shared fixtures: one local Spark session."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from reelhouse.session import work_root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    work_root(session)
    return session
