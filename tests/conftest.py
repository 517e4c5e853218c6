"""Shared pytest fixtures: a local Spark session, input datasets and a temporary warehouse."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from pagejury.session import build_session, setting
from pagejury.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import get_test_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@contextmanager
def planned_as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


@pytest.fixture
def as_if_large(spark):
    with planned_as_if_large(spark):
        yield


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def any_tables(request, spark, awkward_tables, tmp_path_factory):
    """Yield the directory of each raw dataset. The edge-case dataset uses large-table plans."""
    if request.param == "sample":
        yield get_test_data_dir("sf0.01")
    elif request.param == "empty":
        yield write_tables(tmp_path_factory.mktemp("empty"))
    else:
        with planned_as_if_large(spark):
            yield awkward_tables


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
