"""Directly addressable codes (DACs) for a block of token ids.

The method is from Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).
Ids are mapped to codes in descending frequency order, and each code is split into chunks, least significant bits
first. Each level stores the next chunk of every code that reaches it, a continuation bitmap, and a rank directory
over that bitmap, which locates a code's chunk in the next level.
"""

from typing import NamedTuple

import numpy as np

MAX_CHUNK_BITS = 8
RANK_WORDS = 8  # 64-bit bitmap words per rank directory entry


class Level(NamedTuple):
    """One DAC level. All integers are little-endian. The last level has no bitmap or rank directory."""

    width: int
    size: int
    chunks: bytes
    continues: bytes
    ranks: bytes

    def all_chunks(self) -> np.ndarray:
        groups = np.zeros((len(self.chunks) // self.width, 8), np.uint8)
        groups[:, : self.width] = np.frombuffer(self.chunks, np.uint8).reshape(
            -1, self.width
        )
        words = groups.view("<u8").ravel().copy()
        for lane in range(8):
            groups[:, lane] = words >> (lane * self.width)
        return groups.ravel()[: self.size] & ((1 << self.width) - 1)

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        data = np.frombuffer(self.chunks, np.uint8)
        byte_index, shift = np.divmod(positions * self.width, 8)
        byte_pairs = (
            data[byte_index]
            | data.take(byte_index + 1, mode="clip").astype(np.int64) << 8
        )
        return byte_pairs >> shift & ((1 << self.width) - 1)

    def continue_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.continues, np.uint8)[positions // 8] >> positions % 8 & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each position, using a directory entry plus a few popcounts."""
        entry_index, bit_offset = np.divmod(positions, 64 * RANK_WORDS)
        words = np.frombuffer(self.continues, "<u8").reshape(-1, RANK_WORDS)[
            entry_index
        ]
        prefix_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(RANK_WORDS), 0, 64
        ).astype(np.uint64)
        popcounts = np.where(
            prefix_bits > 0, np.bitwise_count(words << (64 - prefix_bits) % 64), 0
        )
        return np.frombuffer(self.ranks, "<u4")[entry_index] + popcounts.sum(
            axis=1, dtype=np.int64
        )


class EncodedBlock(NamedTuple):
    """A DAC-encoded block. ``symbols`` holds its distinct ids as 32-bit integers, most frequent first."""

    symbols: bytes
    levels: list[Level]

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the ids at the given positions, using one rank query per id and level."""
        codes = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            codes[pending] |= level.chunks_at(positions) << shift
            if level.continues:
                has_next = level.continue_at(positions)
                pending = pending[has_next]
                positions = level.rank(positions[has_next])
                shift = shift + level.width
        return np.frombuffer(self.symbols, "<u4")[codes]

    def all_ids(self) -> np.ndarray:
        """Decode all ids in order. A full scan reads each level sequentially, so it needs no rank queries."""
        codes = self.levels[-1].all_chunks().astype(np.uint32)
        for level in self.levels[-2::-1]:
            has_next = np.unpackbits(
                np.frombuffer(level.continues, np.uint8),
                count=level.size,
                bitorder="little",
            )
            high_bits = codes << level.width
            codes = level.all_chunks().astype(np.uint32)
            codes[np.flatnonzero(has_next.view(bool))] |= high_bits
        return np.frombuffer(self.symbols, "<u4").take(codes)


def encode_block(ids: np.ndarray) -> EncodedBlock:
    """Encode a non-empty array of ids using the chunk widths that minimize its size."""
    frequencies = np.bincount(ids)
    symbols = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    code_by_id = np.zeros(len(frequencies), np.uint32)
    code_by_id[symbols] = np.arange(len(symbols))
    codes, levels = code_by_id.take(ids), []
    for width in find_optimal_widths(frequencies[symbols]):
        chunks = _pack_chunks(codes.astype(np.uint8) & ((1 << width) - 1), width)
        high_bits = codes >> width
        has_next = high_bits > 0
        levels.append(
            Level(
                width,
                len(codes),
                chunks,
                *(_build_rank_bitmap(has_next) if has_next.any() else (b"", b""))
            )
        )
        codes = high_bits.compress(has_next)
    return EncodedBlock(symbols.astype("<u4").tobytes(), levels)


def find_optimal_widths(frequencies: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the total bit count, where code ``i`` occurs ``frequencies[i]`` times."""
    code_bits = max(1, (len(frequencies) - 1).bit_length())
    flag_bits = 1 + 32 / (64 * RANK_WORDS)
    best: dict[int, tuple[float, list[int]]] = {code_bits: (0, [])}
    for low in reversed(range(code_bits)):
        level_size = int(frequencies[1 << low if low else 0 :].sum())
        best[low] = min(
            (
                level_size * (high - low + flag_bits * (high < code_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, min(code_bits, low + MAX_CHUNK_BITS) + 1)
        )
    return best[0][1]


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack each group of eight chunks into ``width`` bytes."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    words = np.zeros(len(groups), "<u8")
    for lane in range(8):
        words |= groups[:, lane].astype(np.uint64) << (lane * width)
    return words.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _build_rank_bitmap(flags: np.ndarray) -> tuple[bytes, bytes]:
    bitmap = np.packbits(
        np.pad(flags, (0, -len(flags) % (64 * RANK_WORDS))), bitorder="little"
    )
    counts = np.bitwise_count(bitmap.view("<u8")).reshape(-1, RANK_WORDS).sum(axis=1)
    return bitmap.tobytes(), (np.cumsum(counts) - counts).astype("<u4").tobytes()
