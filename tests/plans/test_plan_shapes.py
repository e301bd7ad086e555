"""Check the physical plan properties that jobs need in order to scale to large tables."""

import re

import pyarrow.parquet as pq
import pytest

from casegraph.operators.graph import map_graph
from casegraph.plans.dispatch import mappings
from casegraph.plans.registry import JOBS
from casegraph.sources.tables import read_table
from tests.support.tables import physical_plan


@pytest.fixture
def session(spark):
    """Return a session that does not truncate scan metadata in query plans."""
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return verbose_session


def test_full_dispatch_graph_uses_one_scan_per_table_and_one_shuffle(
    session, sample_tables
):
    all_mappings = (
        mappings.staff_mapping(),
        mappings.call_mapping(),
        mappings.unit_mapping(),
        mappings.party_mapping(),
    )
    graph = map_graph(
        *(
            (mapping, read_table(session, sample_tables, mapping.source))
            for mapping in all_mappings
        )
    )
    plan = physical_plan(graph.frame)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (4, 1)


def test_mapping_prunes_unused_columns(session, sample_tables):
    graph = mappings.vehicle_mapping().apply(
        read_table(session, sample_tables, "dispatch_persons")
    )
    (read_schema,) = re.findall("ReadSchema: (.*)", physical_plan(graph.frame))
    assert (
        "vin:" in read_schema
        and "osq:" not in read_schema
        and "oname:" not in read_schema
    )


@pytest.fixture
def without_broadcast(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_arrest_to_court_trace_does_not_reparse_feeds_per_join(
    without_broadcast, sample_tables
):
    plan = physical_plan(
        JOBS["arrest_to_court_trace"](without_broadcast, sample_tables)
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*record_text", plan)) == 1
