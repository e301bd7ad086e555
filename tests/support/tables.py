"""Building small source tables, and reading small results."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import struct, udf
from pyspark.sql.pandas.types import to_arrow_schema

from casegraph.folders import materialize, materialize_paged
from casegraph.sources.feeds import HEADERS
from casegraph.sources.literals import literal_table
from casegraph.sources.schemas import TABLES

DELIVERED_AT = datetime(2017, 11, 1, tzinfo=UTC)


def arrow_table(name, rows):
    """Rows of one of the known tables. Ids, versions and delivery times are filled in; the rest is null."""
    schema = to_arrow_schema(TABLES[name])
    defaults = {
        "upsize_ts": 1,
        "snapshot_at": DELIVERED_AT,
        "delivered_at": DELIVERED_AT,
        "modified_at": DELIVERED_AT,
    }
    numbered = [
        {schema.names[0]: number, **defaults, **row}
        for number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered, schema)


class SourceFolder:
    """A source location in which every table is empty until a test fills it."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True)
        self.folder, self.path = folder, str(folder)
        self._records = []
        for name in TABLES:
            self.table(name, [])

    def table(self, name, rows):
        pq.write_table(arrow_table(name, rows), self.folder / f"{name}.parquet")

    def feed(self, feed, *records, file_name=None):
        """Deliver one file of a feed: its header, then the records."""
        self._records += [
            {
                "feed": feed,
                "file_name": file_name or f"{feed}.csv",
                "line_no": line,
                "record_text": text,
            }
            for line, text in enumerate([HEADERS[feed], *records], start=1)
        ]
        self.table("export_records", self._records)


def collect_sorted(frame, *columns):
    """The rows as tuples in a fixed order, for comparing with a list."""
    selected = frame.select(*columns) if columns else frame
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(cell is not None, cell) for cell in row],
    )


def have_same_rows(left, right):
    return Counter(map(repr, left.collect())) == Counter(map(repr, right.collect()))


def evaluate_column_function(spark, function, texts):
    """``{text: function(text)}`` for a column function; several columns come as a tuple."""
    result = function("cell")
    several = isinstance(result, tuple)
    frame = literal_table(spark, [[text] for text in texts], "cell string")
    rows = frame.select("cell", struct(*result) if several else result).collect()
    return {text: tuple(value) if several else value for text, value in rows}


def max_join_output_rows(frame):
    """Run a frame, and count the rows that its largest join gave."""

    def largest(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return largest(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return largest(node.plan())
        own = (
            node.metrics().apply("numOutputRows").value()
            if "Join" in node.nodeName()
            else 0
        )
        return max(
            [
                own,
                *(
                    largest(node.children().apply(at))
                    for at in range(node.children().size())
                ),
            ]
        )

    frame.collect()
    return largest(frame._jdf.queryExecution().executedPlan())


def track_scratch_reads(spark, monkeypatch, module):
    """An accumulator of the rows that a module takes back from its scratch tables from now on."""
    taken = spark.sparkContext.accumulator(0)

    @udf("boolean", useArrow=False)
    def counted():
        taken.add(1)
        return True

    def watched(write):
        return lambda *arguments: write(*arguments).where(counted())

    for write in (materialize, materialize_paged):
        monkeypatch.setattr(f"{module}.{write.__name__}", watched(write), raising=False)
    return taken


def physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()
