"""Vectorized fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) over batches of texts.

Texts are never sliced or concatenated individually. A batch is one byte buffer in which each text has three
segments, and all bytes in a segment move by the same shift. The shift deltas form a difference array whose cumulative
sum gives each byte's output position: one scatter builds all outputs, and a gather from those positions inverts it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, sha2, substring, unhex

from casegraph.llm.batches import (
    MAX_SLICE_BYTES,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    make_record_udf,
    sanitize_text,
)
from casegraph.llm.keys import unique_column_name
from casegraph.session import UsageError

FIM_FORMATS = ("plain", "psm", "spm")
SPLIT_UNITS = ("line", "word", "character")

_PLAIN, _PSM, _SPM = range(3)
_PREFIX, _MIDDLE, _SUFFIX = range(3)
# Output order of the segments for each format.
_SEGMENT_ORDER = np.array(
    [
        [_PREFIX, _MIDDLE, _SUFFIX],
        [_PREFIX, _SUFFIX, _MIDDLE],
        [_SUFFIX, _PREFIX, _MIDDLE],
    ]
)
_RESULT_TYPE = pa.struct(
    {
        "n_units": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": pa.string(),
    }
)


def _can_overlap(left: str, right: str) -> bool:
    return (
        left != right
        and left in right
        or any(right.startswith(left[i:]) for i in range(1, len(left)))
    )


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for splitting and rearranging texts.

    ``percent`` of the texts are rearranged, and ``spm_percent`` of those use the suffix-first format. Texts are
    split at ``unit`` boundaries: a line or word including its trailing delimiter, or a code point. ``markers``
    are the sentinel tokens that precede the prefix, middle and suffix.
    """

    seed: int = 0
    percent: int = 100
    spm_percent: int = 50
    unit: str = "line"
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in SPLIT_UNITS:
            raise UsageError(f"the unit must be one of {', '.join(SPLIT_UNITS)}")
        if len(set(self.markers)) != 3 or any(
            _can_overlap(*pair) for pair in product(self.markers, repeat=2)
        ):
            raise UsageError(
                "give three markers that cannot overlap, or outputs could not be restored"
            )


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to each text, adding ``output``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    ``psm`` is prefix, suffix, middle and ``spm`` is suffix, prefix, middle, with each segment preceded by its marker.
    The split points and format come from a hash of the seed and ``doc_id``, so they are deterministic across retries
    and partitionings, and duplicate rows get the same output. A null id is hashed as an empty string. Equal split
    points produce an empty middle.

    A text that is null, empty or contains a marker stays ``plain``: its output is the input (``''`` for null), and
    both lengths are null. Long texts are copied a few megabytes at a time and never truncated. No shuffle is needed,
    empty input gives empty output, and other columns are preserved unless their names clash with the new ones.
    """
    seeded_hash = sha2(
        concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("long")), 256
    )
    rearrange_udf = make_record_udf(
        lambda texts, random_bytes: rearrange_batch(texts, random_bytes, config),
        _RESULT_TYPE,
    )
    result_col = unique_column_name(documents, "infilled")
    rearranged_df = documents.withColumn(
        result_col, rearrange_udf(sanitize_text(), unhex(substring(seeded_hash, 1, 32)))
    )
    return rearranged_df.withColumns(
        {field.name: col(result_col)[field.name] for field in _RESULT_TYPE}
    ).drop(result_col)


def restore_text(
    config: InfillingConfig = InfillingConfig(),
    output_col: str = "output",
    format_col: str = "form",
) -> Column:
    """Reconstruct the original text from only an output and its format, so this also works on model completions.

    The result is null if the format is unknown, or unless the output contains each marker exactly once, in the
    format's order, and starts with the first one. A null output is treated as empty.
    """
    restore_udf = make_record_udf(
        lambda outputs, formats: restore_batch(outputs, formats, config.markers),
        pa.string(),
    )
    return restore_udf(sanitize_text(output_col), col(format_col).cast("string"))


def rearrange_batch(
    texts: pa.Array, random_bytes: pa.Array, config: InfillingConfig
) -> pa.StructArray:
    """Split and rearrange a batch of texts.

    ``random_bytes`` holds four big-endian 32-bit integers per text: two choose the split points, one whether to
    apply FIM, and one the format.
    """
    data, offsets = flatten_bytes(texts)
    random_ints = (
        flatten_bytes(random_bytes)[0].view(">u4").reshape(-1, 4).astype(np.int64)
    )
    markers = _encode_markers(config.markers)

    boundaries = _find_unit_boundaries(data, offsets, config.unit)
    first_boundary = np.searchsorted(boundaries, offsets)
    n_units = np.diff(first_boundary)
    split_points = boundaries[
        first_boundary[:-1, None] + np.sort(random_ints[:, :2] % (n_units[:, None] + 1))
    ]
    segment_offsets = np.append(
        np.column_stack([offsets[:-1], split_points]), len(data)
    )

    is_plain = (n_units == 0) | (random_ints[:, 2] % 100 >= config.percent)
    for marker in markers:
        is_plain[_find_marker_positions(data, offsets, marker)[0]] = True
    formats = np.where(
        is_plain,
        _PLAIN,
        np.where(random_ints[:, 3] % 100 < config.spm_percent, _SPM, _PSM),
    )

    marker_sizes = np.outer(~is_plain, [len(marker) for marker in markers])
    output_offsets = sizes_to_offsets(
        np.take_along_axis(
            marker_sizes + np.diff(segment_offsets).reshape(-1, 3),
            _SEGMENT_ORDER[formats],
            1,
        )
    )
    marker_positions = np.empty_like(marker_sizes)
    np.put_along_axis(
        marker_positions, _SEGMENT_ORDER[formats], output_offsets[:-1].reshape(-1, 3), 1
    )

    output = np.empty(output_offsets[-1], np.uint8)
    for chunk, positions in _iter_output_positions(
        segment_offsets, (marker_positions + marker_sizes).ravel()
    ):
        output[positions] = data[chunk]
    for segment, marker in enumerate(markers):
        output[marker_positions[~is_plain, segment, None] + np.arange(len(marker))] = (
            marker
        )

    char_counts = (
        pc.utf8_length(_to_string_array(data, segment_offsets))
        .to_numpy()
        .astype(np.int64)
        .reshape(-1, 3)
    )
    length_columns = (
        pa.array(char_counts[:, segment], mask=is_plain)
        for segment in (_PREFIX, _MIDDLE)
    )
    columns = [
        pa.array(n_units),
        pa.array(FIM_FORMATS).take(formats),
        *length_columns,
        _to_string_array(output, output_offsets[::3]),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_RESULT_TYPE))


def restore_batch(
    outputs: pa.Array, format_names: pa.Array, markers: tuple[str, str, str]
) -> pa.Array:
    """Locate the markers in each output and gather the segments back into their original order."""
    data, offsets = flatten_bytes(outputs)
    format_indices = pc.index_in(format_names, pa.array(FIM_FORMATS, format_names.type))
    formats = format_indices.fill_null(_PLAIN).to_numpy()
    is_plain = formats == _PLAIN
    is_valid = format_indices.is_valid().to_numpy(zero_copy_only=False)

    # Treat a plain output as all prefix: its three markers have zero length, and the last two are at its end.
    marker_positions = np.column_stack([offsets[:-1], offsets[1:], offsets[1:]])
    marker_sizes = np.zeros_like(marker_positions)
    for segment, marker in enumerate(_encode_markers(markers)):
        rows, positions = _find_marker_positions(data, offsets, marker)
        rows, positions = rows[~is_plain[rows]], positions[~is_plain[rows]]
        marker_positions[rows, segment], marker_sizes[rows, segment] = positions, len(
            marker
        )
        is_valid &= is_plain | (np.bincount(rows, minlength=len(formats)) == 1)

    ordered_positions = np.take_along_axis(marker_positions, _SEGMENT_ORDER[formats], 1)
    span_sizes = np.empty_like(marker_positions)
    np.put_along_axis(
        span_sizes,
        _SEGMENT_ORDER[formats],
        np.diff(ordered_positions, append=offsets[1:, None]),
        1,
    )
    is_valid &= (ordered_positions[:, 0] == offsets[:-1]) & (
        span_sizes >= marker_sizes
    ).all(axis=1)

    segment_offsets = sizes_to_offsets((span_sizes - marker_sizes) * is_valid[:, None])
    restored = np.empty(segment_offsets[-1], np.uint8)
    for chunk, positions in _iter_output_positions(
        segment_offsets, (marker_positions + marker_sizes).ravel()
    ):
        restored[chunk] = data[positions]
    return pc.if_else(is_valid, _to_string_array(restored, segment_offsets[::3]), None)


def _iter_output_positions(
    segment_offsets: np.ndarray, target_offsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk of the original bytes with its output positions, given each segment's target offset."""
    segment_starts = segment_offsets[:-1]
    shift_deltas = np.diff(target_offsets - segment_starts, prepend=0)
    last_position = -1
    for start in range(0, segment_offsets[-1], MAX_SLICE_BYTES):
        chunk = slice(start, min(start + MAX_SLICE_BYTES, segment_offsets[-1]))
        chunk_segments = slice(
            *np.searchsorted(segment_starts, [chunk.start, chunk.stop])
        )
        steps = np.ones(chunk.stop - start, np.int64)
        steps[0] += last_position
        np.add.at(
            steps, segment_starts[chunk_segments] - start, shift_deltas[chunk_segments]
        )
        positions = np.cumsum(steps, out=steps)
        last_position = positions[-1]
        yield chunk, positions


def _find_unit_boundaries(
    data: np.ndarray, offsets: np.ndarray, unit: str
) -> np.ndarray:
    """Return the start offset of every unit, followed by the end offset of the batch."""
    is_boundary = np.ones(len(data) + 1, bool)
    if unit == "character":
        is_boundary[:-1] = data & 0xC0 != 0x80
    else:
        is_boundary[1:] = data == ord("\n") if unit == "line" else data <= ord(" ")
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _find_marker_positions(
    data: np.ndarray, offsets: np.ndarray, marker: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and byte position of each marker occurrence that lies within a single text."""
    positions = np.flatnonzero(data == marker[0])
    rows = np.searchsorted(offsets, positions, side="right") - 1
    matches = np.flatnonzero(positions + len(marker) <= offsets[rows + 1])
    for i in range(1, len(marker)):
        matches = matches[data[positions[matches] + i] == marker[i]]
    return rows[matches], positions[matches]


def _encode_markers(markers: tuple[str, ...]) -> list[np.ndarray]:
    return [np.frombuffer(marker.encode(), np.uint8) for marker in markers]


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(data, offsets).view(pa.large_string()).cast(pa.string())
