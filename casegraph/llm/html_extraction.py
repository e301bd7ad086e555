"""Main-text extraction from web pages using per-host wrapper induction."""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, regexp_extract

from casegraph.folders import materialize
from casegraph.llm.article_slots import extract_article_blocks, mark_article
from casegraph.llm.batches import (
    map_batches,
    to_string_list,
    split_text_batches,
    sanitize_text,
)
from casegraph.llm.html_tokens import parse_page
from casegraph.llm.wrappers import Term, expression_of, generalise, prune
from casegraph.operators.joins import skew_safe_join

MERGE_GROUPS = 32
_MAX_BUFFERED_TERMS = (
    200_000  # A task flushes its buffered wrappers once they exceed this many terms.
)
_WRAPPERS_PER_BATCH = 128
_PARTIAL_WRAPPER_SCHEMA = pa.schema(
    {"host": pa.string(), "group": pa.int32(), "wrapper": pa.string()}
)
_WRAPPER_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "n_pages": pa.int64(),
        "expression": pa.string(),
        "wrapper": pa.string(),
    }
)
_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one wrapper per host from all of its ``pages`` (``url, html``).

    Returns ``host, n_pages, expression, wrapper``, where ``expression`` is human-readable and ``wrapper`` is the
    serialized form used by :func:`extract_main_text`. Each task aligns the pages it scans, so only partial wrappers
    are shuffled. These are merged in two stages to keep a large host from becoming a hot key.
    """

    def build_partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        group = TaskContext.get().partitionId() % MERGE_GROUPS
        return (
            (host, group, wrapper.to_json()) for host, wrapper in _align_pages(batches)
        )

    def merge_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (host, 0, wrapper.to_json()) for host, wrapper in _merge_wrappers(batches)
        )

    def merge_by_host(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for host, wrapper in _merge_wrappers(batches):
            yield host, wrapper.count, str(wrapper), mark_article(wrapper).to_json()

    df = pages.select(
        _extract_host().alias("host"), sanitize_text("html").alias("text")
    ).filter("host != ''")
    df = map_batches(
        df,
        lambda batches: _batch_rows(
            build_partial_wrappers(batches), _PARTIAL_WRAPPER_SCHEMA
        ),
        _PARTIAL_WRAPPER_SCHEMA,
    )
    df = df.repartition("host", "group").sortWithinPartitions("host", "wrapper")
    df = map_batches(
        df,
        lambda batches: _batch_rows(merge_by_group(batches), _PARTIAL_WRAPPER_SCHEMA),
        _PARTIAL_WRAPPER_SCHEMA,
    )
    df = df.repartition("host").sortWithinPartitions("host", "wrapper")
    return materialize(
        map_batches(
            df,
            lambda batches: _batch_rows(merge_by_host(batches), _WRAPPER_SCHEMA),
            _WRAPPER_SCHEMA,
        )
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id, url, text`` for each row of ``pages``, with one article block per line of ``text``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed. If the URL is
    null or has no host, the host has no wrapper, or the wrapper does not match, extraction falls back to a wrapper
    inferred from that page alone. Null or empty HTML gives an empty text. Pages are processed in linear time and
    never truncated. Ids are passed through, duplicate rows are preserved, empty input gives empty output, and other
    columns are ignored.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        parse_wrapper = lru_cache(256)(
            lambda wrapper_json: wrapper_json and Term.from_json(wrapper_json)
        )
        for batch in split_text_batches(batches):
            html_wrapper_pairs = zip(
                to_string_list(batch["text"]),
                map(parse_wrapper, to_string_list(batch["wrapper"])),
            )
            texts = [
                "\n".join(extract_article_blocks(parse_page(html), wrapper))
                for html, wrapper in html_wrapper_pairs
            ]
            yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    page_id = col("page_id").cast("long").alias("page_id")
    url = col("url").cast("string").alias("url")
    df = pages.select(
        page_id, url, _extract_host().alias("host"), sanitize_text("html").alias("text")
    )
    return map_batches(
        skew_safe_join(df, wrappers.select("host", "wrapper"), "host", "left"),
        extract_batches,
        _TEXT_SCHEMA,
    )


def _extract_host() -> Column:
    """Return the lowercased host of ``url``, or an empty string if it has none."""
    return lower(
        regexp_extract(
            sanitize_text("url"),
            r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)",
            1,
        )
    )


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Term]]:
    wrappers, term_counts, total_terms = {}, {}, 0
    for batch in split_text_batches(batches):
        for host, html in zip(
            to_string_list(batch["host"]), to_string_list(batch["text"])
        ):
            page = expression_of(parse_page(html))
            wrappers[host] = (
                generalise(wrappers[host], page) if host in wrappers else page
            )
            n_terms = prune(wrappers[host])
            total_terms, term_counts[host] = (
                total_terms + n_terms - term_counts.get(host, 0),
                n_terms,
            )
            if total_terms > _MAX_BUFFERED_TERMS:
                yield from wrappers.items()
                wrappers, term_counts, total_terms = {}, {}, 0
    yield from wrappers.items()


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Term]]:
    """Merge the partial wrappers of each host. Rows for the same host must be contiguous."""
    rows = (
        row
        for batch in batches
        for row in zip(to_string_list(batch["host"]), to_string_list(batch["wrapper"]))
    )
    for host, host_rows in groupby(rows, itemgetter(0)):
        partial_wrappers = (
            Term.from_json(wrapper_json) for _, wrapper_json in host_rows
        )
        wrapper = next(partial_wrappers)
        for partial_wrapper in partial_wrappers:
            prune(generalise(wrapper, partial_wrapper))
        yield host, wrapper


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[dict]:
    while batch := list(islice(rows, _WRAPPERS_PER_BATCH)):
        yield dict(zip(schema.names, zip(*batch)))
