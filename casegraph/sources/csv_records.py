"""Assemble CSV lines into RFC 4180 records and parse them into fields, without repairing or dropping any data."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    every,
    expr,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_like,
    some,
    sort_array,
    split,
    transform,
    when,
)

from casegraph.folders import materialize
from casegraph.functions.text import Cell, column, quoted, replace
from casegraph.operators.cleaning import with_columns_evaluated_once
from casegraph.operators.joins import skew_safe_join
from casegraph.operators.rejects import (
    BAD_QUOTING,
    REJECT_COLUMN,
    WRONG_WIDTH,
    build_reject,
)
from casegraph.operators.running import max_before, sum_before, with_running_aggregates

RUNS_PER_PAGE = 100_000
_LINES_PER_FILE = 1 << 40

# All quantifiers are possessive, so matching takes linear time and long records cannot overflow the stack.
_QUOTED_BODY_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_BODY_PATTERN}"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_CELL_BODY_PATTERN = rf'"?+((?<="){_QUOTED_BODY_PATTERN}|[^,]*+)"?+,'


def split_record(record: Cell) -> Column:
    """Split an RFC 4180 record into an array of fields, or return null if its quoting is invalid.

    Spark's ``from_csv`` is unsuitable because it silently repairs bad quoting.
    """
    text = column(record)
    fields = regexp_extract_all(concat(text, lit(",")), lit(_CELL_BODY_PATTERN), 1)
    return when(regexp_like(text, lit(r'\A[^"\r\n]*+\z')), split(text, ",")).when(
        regexp_like(text, lit(_RECORD_PATTERN)),
        transform(fields, lambda field: replace(field, '""', '"')),
    )


def parse_records(
    records_df: DataFrame, header: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse records into ``record_id, file_name, <columns>, reject``. Input also needs ``line_no`` and ``record_text``.

    Records with bad quoting or a field count that differs from ``header`` are kept, with ``reject`` populated.
    """
    reason = expr(
        f"CASE WHEN _cells IS NULL THEN '{BAD_QUOTING}' WHEN size(_cells) != {len(header)} THEN '{WRONG_WIDTH}' END"
    )
    reject = build_reject(
        column("file_name"), column("line_no"), reason, text=column("record_text")
    )
    field_exprs = (
        f"get(_cells, {header.index(name)}) AS {quoted(name)}"
        for name in columns or header
    )
    return (
        with_columns_evaluated_once(records_df, _cells=split_record("record_text"))
        .withColumn(REJECT_COLUMN, when(isnotnull(reason), reject))
        .selectExpr("record_id", "file_name", *field_exprs, REJECT_COLUMN)
    )


def position_in_file() -> Column:
    """Return a record's unique position within its file, regardless of which other files are read."""
    return col("record_id") % _LINES_PER_FILE


def assemble_records(
    lines_df: DataFrame, width: int | None = None, page_runs: int = RUNS_PER_PAGE
) -> DataFrame:
    """Assemble scanned ``file_name, split, line`` rows into CSV records of any length.

    Returns ``record_id, file_name, record_no, line_no, lines, record_text`` and the file's ``width``, which defaults
    to the field count of its first line. ``record_id`` is ordered by file name and line number.

    A line with an odd number of quotes toggles the quote state (the ``turns`` column), and a multi-line record is a
    *run* of lines from one toggle to the next. In a well-formed file, alternate runs are valid records and are
    assembled regardless of width. Otherwise, a record was truncated inside quotes. In that case a run is assembled
    only if it is valid and matches the file's width, so the truncated line becomes its own record and does not
    consume the lines after it.

    The files are scanned only once, so the result is unaffected by input splits or cluster changes during the job.
    """
    numbered_df = _number_lines(lines_df)
    tagged_df = skew_safe_join(
        numbered_df,
        materialize(_classify_runs(numbered_df, width, page_runs)),
        ["file_number", "run"],
    )
    tagged_df = tagged_df.withColumn(
        "start", expr("if(joined, opener, line_no)")
    ).selectExpr(
        f"file_number * {_LINES_PER_FILE} + start AS record_id",
        "file_name",
        "start - absorbed AS record_no",
        "start AS line_no",
        "width",
        "struct(line_no, line) AS piece",
        "joined OR turns AS in_run",
    )
    key_columns = tagged_df.columns[:5]
    single_line_df = tagged_df.filter("NOT in_run").selectExpr(
        *key_columns, "1L AS lines", "piece.line AS record_text"
    )
    record_text = array_join(sort_array(collect_list("piece"))["line"], "\n")
    records_df = single_line_df.union(
        tagged_df.filter("in_run").groupBy(key_columns).agg(count("*"), record_text)
    )
    return records_df.withColumn("record_text", _strip_carriage_return("record_text"))


def _strip_carriage_return(line: Cell) -> Column:
    text = column(line)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _number_lines(lines_df: DataFrame) -> DataFrame:
    """Number files and lines, and assign each line a ``run``: the count of preceding quote toggles in its file.

    Each task computes partition-local counts, which are then adjusted using an offset table with one row per split.
    """

    @arrow_udf("long")
    def count_prior_toggles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = [0]
        for toggles in batches:
            counts = np.cumsum(
                np.append(counts[-1], toggles.to_numpy(zero_copy_only=False))
            )
            yield pa.array(counts[:-1])

    quote_count = octet_length("line") - octet_length(replace("line", '"', ""))
    toggles_df = lines_df.withColumn("turns", quote_count % 2 == 1).withColumn(
        "run", count_prior_toggles("turns")
    )
    indexed_df = materialize(toggles_df.withColumn("at", monotonically_increasing_id()))

    agg_exprs = (
        "min(at) AS first_at",
        "min(run) AS first_run",
        "count(*) AS lines",
        "count_if(turns) AS turns",
    )
    file_window = "OVER (PARTITION BY file_name ORDER BY split)"
    offsets_df = (
        indexed_df.groupBy("file_name", "split")
        .agg(*map(expr, agg_exprs))
        .select(
            "file_name",
            "split",
            expr(f"sum(lines) {file_window} - lines - first_at + 1 AS line_shift"),
            expr(f"sum(turns) {file_window} - turns - first_run AS run_shift"),
            (dense_rank().over(Window.orderBy("file_name")).cast("long") - 1).alias(
                "file_number"
            ),
        )
    )
    return indexed_df.join(materialize(offsets_df), ["file_name", "split"]).selectExpr(
        "file_number",
        "file_name",
        "at + line_shift AS line_no",
        "run + run_shift AS run",
        "turns",
        "line",
    )


def _classify_runs(
    numbered_df: DataFrame, width: int | None, page_runs: int
) -> DataFrame:
    """Determine, per file and run, whether the run forms one record (``joined``) starting at line ``opener``.

    ``absorbed`` counts the continuation lines merged by earlier runs.

    Runs are validated without being assembled: a run is valid if each line is valid once its open quotes are
    balanced. This avoids collecting the lines between two multi-line records, which may be most of a file.
    """
    # A quote toggle closes one run and opens the next. Lines without quotes do not affect a run's validity.
    parts_df = numbered_df.filter(
        col("line").contains('"') | (col("line_no") == 1)
    ).selectExpr("*", "explode(if(turns, array(false, true), array(false))) AS opens")
    opens = col("opens")
    closes = expr("turns AND NOT opens")
    quote = lit('"')
    balanced_line = (
        when(opens, concat("line", quote))
        .when(closes, concat(quote, _strip_carriage_return("line")))
        .otherwise(concat(quote, "line", quote))
    )
    header_width = (
        lit(width)
        if width
        else array_size(split_record(_strip_carriage_return("line")))
    )
    comma_counts_df = with_columns_evaluated_once(
        parts_df, commas=array_size(split_record(balanced_line)) - 1
    )
    runs_df = comma_counts_df.groupBy(
        "file_number", expr("run + int(opens) AS run")
    ).agg(
        F.min(when(opens, col("line_no"))).alias("opener"),
        F.min(when(closes, col("line_no"))).alias("closer"),
        when(
            every(isnotnull("commas")) & some(opens) & some(closes), F.sum("commas") + 1
        ).alias("cells"),
        F.min(when(col("line_no") == 1, header_width)).alias("header"),
    )
    files_df = runs_df.groupBy("file_number").agg(
        expr("every(run % 2 = 0 OR cells IS NOT NULL) AS sound"),
        F.min("header").alias("width"),
    )
    validated_df = skew_safe_join(runs_df, files_df, "file_number").selectExpr(
        "*", "if(sound, run % 2 = 1, ifnull(cells = width, false)) AS fits"
    )
    # Adjacent runs share a boundary line, so among consecutive valid runs select the first, third and so on.
    window_args = (["file_number"], "run", page_runs)
    streaks_df = with_running_aggregates(
        materialize(validated_df),
        *window_args,
        misfit=max_before(expr("if(fits, NULL, run)")),
    )
    flagged_df = streaks_df.selectExpr("*", "fits AND (run - misfit) % 2 = 1 AS joined")
    classified_df = with_running_aggregates(
        flagged_df,
        *window_args,
        absorbed=sum_before(expr("if(joined, closer - opener, 0)")),
    )
    return classified_df.select(
        "file_number", "run", "joined", "opener", "absorbed", "width"
    )
