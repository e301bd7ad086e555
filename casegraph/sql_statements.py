"""Load the DuckDB reference queries (``.sql`` files) that define each job's expected output.

Tests run these queries and compare the results with the job output; the jobs never use them. Each
file holds one query, named after its result, and may call the macros in ``functions/cell_macros.sql``.
Directives in a file's header comments compose it with other queries:

``-- uses: a, b``
    exposes queries ``a`` and ``b`` as CTEs. Generated views are also available: ``raw_<feed>`` holds
    a feed's data rows, and ``clean_<feed or table>`` trims strings and converts blanks to null.
``-- then: member_facts``
    passes the file's result to that query as the ``members`` CTE.
"""

import re
from pathlib import Path

from pyspark.sql.types import StringType

from casegraph.sources.feeds import FEED_COLUMNS, HEADERS
from casegraph.sources.schemas import TABLES

_MACROS_FILE = Path(__file__).parent / "functions" / "cell_macros.sql"


def load_macros() -> str:
    """Return the ``CREATE MACRO`` statements, which must run before any query."""
    return _MACROS_FILE.read_text(encoding="utf-8")


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Build one statement per SQL file, with its dependencies included as CTEs."""
    paths = [
        path
        for folder in (Path(__file__).parent, *extra_dirs)
        for path in folder.rglob("*.sql")
    ]
    file_queries = {
        path.stem: path.read_text(encoding="utf-8")
        for path in paths
        if path != _MACROS_FILE
    }
    queries = _source_views() | file_queries

    def parse_directive(directive: str, name: str) -> list[str]:
        return [
            ref
            for line in re.findall(rf"^-- {directive}: (.*)", queries[name], re.M)
            for ref in line.split(", ")
        ]

    def resolve_deps(name: str) -> list[str]:
        return list(
            dict.fromkeys(
                dep
                for ref in parse_directive("uses", name)
                for dep in (*resolve_deps(ref), ref)
            )
        )

    def build_cte_body(name: str) -> str:
        sql = queries[name]
        for downstream in parse_directive("then", name):
            sql = f"WITH members AS (\n{sql}\n)\nSELECT * FROM (\n{queries[downstream]}\n)"
        return sql

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{build_cte_body(cte_name)}\n)"
            for cte_name in (*resolve_deps(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in file_queries}


def _source_views() -> dict[str, str]:
    def quote_literal(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    def build_clean_query(table: str, columns: list[str]) -> str:
        replace_exprs = ", ".join(f'cleaned("{name}") AS "{name}"' for name in columns)
        return f"SELECT * REPLACE ({replace_exprs}) FROM {table}"

    header_rows = ", ".join(
        f"('{feed}', {quote_literal(HEADERS[feed])}, [{', '.join(map(quote_literal, column_names))}])"
        for feed, column_names in FEED_COLUMNS.items()
    )
    views = {
        "feed_headers": f"SELECT * FROM (VALUES {header_rows}) AS listed (feed, header_line, names)"
    }
    for table, schema in TABLES.items():
        views[f"clean_{table}"] = build_clean_query(
            table, [field.name for field in schema if field.dataType == StringType()]
        )
    for feed, column_names in FEED_COLUMNS.items():
        select_exprs = ", ".join(
            f'cells[{position}] AS "{name}"'
            for position, name in enumerate(column_names, start=1)
        )
        feed_query = f"SELECT record_id, file_name, {select_exprs} FROM data_rows WHERE feed = '{feed}'"
        views[f"raw_{feed}"] = f"-- uses: data_rows\n{feed_query}"
        views[f"clean_{feed}"] = f"-- uses: raw_{feed}\n" + build_clean_query(
            f"raw_{feed}", column_names
        )
    return views
