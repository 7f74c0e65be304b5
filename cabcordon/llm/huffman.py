"""Length-limited canonical Huffman coding, with encoding and decoding vectorised across blocks."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

from cabcordon.llm import ragged

# A code plus its bit offset within a byte (up to 7) must fit in the decoder's 32-bit window.
MAX_CODE_LENGTH = 24


class EncodedRows(NamedTuple):
    """Bit-packed rows of symbols. Each row is byte-aligned and has one checkpoint per block.

    A checkpoint is the bit offset of the block's first code from the start of the row.
    """

    content: np.ndarray
    byte_offsets: np.ndarray
    checkpoints: np.ndarray
    block_offsets: np.ndarray


@dataclass(frozen=True, eq=False)
class HuffmanCode:
    """A canonical Huffman code, stored as per-symbol code lengths (0 if unused) and the number of symbols per block.

    The lengths fully determine the code: consecutive codes are assigned in (length, symbol) order.
    """

    lengths: np.ndarray
    block_size: int

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int, block_size: int) -> Self:
        """Build the optimal prefix code for ``counts`` using package-merge, limiting code lengths to ``max_bits``."""
        symbols = np.flatnonzero(counts)
        if not 1 <= max_bits <= MAX_CODE_LENGTH or len(symbols) > 1 << max_bits:
            raise ValueError(
                f"cannot code {len(symbols)} symbols in {max_bits} bits; the most is {MAX_CODE_LENGTH} bits"
            )
        symbols = symbols[np.argsort(counts[symbols], kind="stable")]
        leaves = counts[symbols].astype(np.int64)

        packages, leaf_masks = leaves[:0], []
        for _ in range(max_bits):
            items = np.concatenate([leaves, packages])
            order = np.argsort(items, kind="stable")
            leaf_masks.append(order < len(leaves))
            packages = items[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

        lengths = np.zeros(len(counts), np.uint8)
        num_selected = max(2 * len(leaves) - 2, len(leaves))
        for is_leaf in reversed(leaf_masks):
            num_selected_leaves = int(is_leaf[:num_selected].sum())
            lengths[symbols[:num_selected_leaves]] += 1
            num_selected = 2 * (num_selected - num_selected_leaves)
        return cls(lengths, block_size)

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> EncodedRows:
        """Encode rows of symbols, most significant bit first. Every row must be non-empty."""
        bit_widths = self.lengths.take(symbols)
        if not bit_widths.all():
            raise ValueError("a symbol has no code")
        row_bits = np.add.reduceat(bit_widths, offsets[:-1], dtype=np.int64)
        bit_widths[offsets[1:] - 1] += (-row_bits % 8).astype(np.uint8)
        bit_offsets = ragged.lengths_to_offsets(bit_widths)

        # Pack codes into 64-bit windows at a 32-bit stride, then merge the overlapping halves.
        shifts = bit_offsets[:-1].astype(np.uint8) & 31
        shifted_codes = self._left_aligned_codes.take(symbols) >> shifts
        window_starts = np.flatnonzero(
            np.concatenate([[True], shifts[1:] < shifts[:-1]])
        )
        windows = np.bitwise_or.reduceat(shifted_codes, window_starts)
        words = np.append(windows >> 32, np.uint64(0)).astype(np.uint32)
        words[1:] |= windows.astype(np.uint32)

        row_indices, block_starts, block_offsets = self._blocks(np.diff(offsets))
        checkpoints = (
            bit_offsets[offsets[row_indices] + block_starts]
            - bit_offsets[offsets[row_indices]]
        )
        return EncodedRows(
            words.astype(">u4").view(np.uint8),
            bit_offsets[offsets] // 8,
            checkpoints,
            block_offsets,
        )

    def decode(self, encoded: EncodedRows, row_lengths: np.ndarray) -> np.ndarray:
        """Decode all rows into a flat symbol array. Per-block checkpoints let all blocks be decoded in lockstep."""
        row_indices, block_starts, _ = self._blocks(row_lengths)
        block_sizes = np.minimum(
            row_lengths[row_indices] - block_starts, self.block_size
        )
        padded = np.concatenate([encoded.content, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        table_symbols, table_widths = self._table

        bit_offsets = 8 * encoded.byte_offsets[row_indices] + encoded.checkpoints
        decoded = np.empty((block_sizes.max(initial=0), len(row_indices)), np.uint32)
        for step_symbols in decoded:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            prefixes = (lookahead >> (32 - self._longest)).astype(np.intp)
            step_symbols[:] = table_symbols[prefixes]
            bit_offsets += table_widths[prefixes]
        return decoded.T[np.arange(len(decoded)) < block_sizes[:, None]]

    def _blocks(
        self, row_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's row index, each block's start index within its row, and the per-row block offsets."""
        block_offsets = ragged.lengths_to_offsets(-(-row_lengths // self.block_size))
        row_indices = ragged.row_numbers(block_offsets)
        return (
            row_indices,
            (np.arange(len(row_indices)) - block_offsets[row_indices])
            * self.block_size,
            block_offsets,
        )

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _canonical_order(self) -> tuple[np.ndarray, np.ndarray]:
        """The symbols in canonical order, and the number of decoding table entries each one spans."""
        symbols = np.flatnonzero(self.lengths)
        symbols = symbols[np.argsort(self.lengths[symbols], kind="stable")]
        return symbols, 1 << (self._longest - self.lengths[symbols].astype(np.int64))

    @cached_property
    def _left_aligned_codes(self) -> np.ndarray:
        symbols, spans = self._canonical_order
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[symbols] = ragged.lengths_to_offsets(spans)[:-1].astype(np.uint64) << (
            64 - self._longest
        )
        return codes

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """The decoding table, mapping each maximum-length bit string to its leading symbol and code length."""
        symbols = np.repeat(*self._canonical_order)
        return symbols.astype(np.uint32), self.lengths[symbols]
