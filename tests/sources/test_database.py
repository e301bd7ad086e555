"""Test JDBC reads against Derby, embedded in the Spark session's JVM so no database server is needed."""

import uuid
from datetime import datetime

import pytest
from casegraph.sources.database import Database
from casegraph.sources.schemas import TABLES
from casegraph.sources.tables import read_table
from tests.support.tables import arrow_table, have_same_rows

WINDOW_START = datetime(2017, 10, 3)
ROWS = {
    "dispatch_staff": [{"systemuserid": "u1", "title": "Officer"}],
    "dispatch_calls": [
        {"dis_id": 1, "cfs_datetime": datetime(2017, 10, 2, 23, 59)},
        {"dis_id": 2, "cfs_datetime": WINDOW_START, "cfs_fire": True},
        {"dis_id": 30, "cfs_datetime": datetime(2017, 11, 5, 1, 30)},
        {"dis_id": 30, "cfs_datetime": datetime(2017, 11, 5, 1, 30), "upsize_ts": 2},
        {"dis_id": 40},
    ],
    "dispatch_persons": [{"dis_id": call_id} for call_id in (1, 2, 30, 40, None)],
}


@pytest.fixture(scope="module")
def url(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for table_name, rows in ROWS.items():
        df = spark.createDataFrame(arrow_table(table_name, rows), TABLES[table_name])
        df.toDF(*map(str.upper, df.columns)).coalesce(1).write.jdbc(
            jdbc_url, table_name
        )
    return jdbc_url


def test_full_table_read_is_partitioned_and_preserves_rows(spark, url):
    calls_df = read_table(spark, url, "dispatch_calls")
    assert calls_df.rdd.getNumPartitions() == 8
    assert have_same_rows(
        calls_df,
        spark.createDataFrame(
            arrow_table("dispatch_calls", ROWS["dispatch_calls"]), calls_df.schema
        ),
    )


def test_database_repr_hides_credentials(spark):
    # Dummy credentials.
    assert "made-up" not in repr(
        Database(spark, "jdbc:x://host?password=made-up", "made-up", "made-up")
    )
