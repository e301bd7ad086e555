"""Compute expected job results by running the reference SQL statements in DuckDB."""

from functools import cache

import duckdb

from casegraph.sources.schemas import TABLES
from casegraph.sql_statements import load_macros, load_statements

SQL_STATEMENTS = load_statements()


@cache
def connection(source_dir):
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    conn.execute(load_macros())
    for name in TABLES:
        conn.execute(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
    return conn


def expected_rows(source_dir, statement):
    return (
        connection(source_dir)
        .execute(SQL_STATEMENTS.get(statement, statement))
        .fetchall()
    )


def assert_matches_sql(actual_table, source_dir, statement):
    """Assert that an Arrow table matches the schema and rows, including duplicates, of a statement (name or SQL)."""
    conn = connection(source_dir)
    conn.register("actual", actual_table)
    conn.execute(
        f"CREATE OR REPLACE TEMP TABLE expected AS {SQL_STATEMENTS.get(statement, statement)}"
    )

    def get_schema(table):
        return [row[:2] for row in conn.execute(f"DESCRIBE {table}").fetchall()]

    def diff_rows(left_table, right_table):
        diff_query = f"SELECT COLUMNS(*)::VARCHAR FROM (FROM {left_table} EXCEPT ALL FROM {right_table}) LIMIT 5"
        return conn.execute(diff_query).fetchall()

    assert get_schema("actual") == get_schema("expected")
    unexpected = diff_rows("actual", "expected")
    missing = diff_rows("expected", "actual")
    assert (
        not unexpected and not missing
    ), f"unexpected rows: {unexpected}\nmissing rows: {missing}"
