"""SentencePiece byte-pair encoding (BPE) with BPE-dropout (Provilkov et al., 2020).

Text is first split into characters. A priority queue holds every adjacent pair that forms a vocabulary piece. The
highest-scoring candidate (leftmost on ties) is popped and either dropped or merged; a merge enqueues the newly
adjacent pairs. Dropout is decided by a hash of the text's key, the position and the two pieces, so the result is
independent of batching. Without dropout, the output matches SentencePiece.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cartlore.llm.workers import to_list_array, sizes_to_offsets, sum_segments

_SPACE_MARK = "▁"

# Sentinel piece ids: a character that needs byte fallback, and one that was merged into its left neighbour.
_UNKNOWN, _MERGED = -1, -2

# Length buckets for vectorised merging. Longer words are merged one at a time using a heap.
_WIDTHS = (1, 2, 3, 4, 6, 8, 11, 16, 32, 64)
_PLACES = _WIDTHS[-1]
_SENTINEL = np.iinfo(np.int32).max

_LOW_32_BITS = 0xFFFFFFFF


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 21) + right


class PieceVocabulary:
    """The pieces and merge rules of a serialized SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(processor.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                "only a model with byte fallback can encode every text without loss"
            )
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        }
        char_ids = {
            ord(piece): piece_id
            for piece, piece_id in piece_ids.items()
            if len(piece) == 1
        }
        self.character_ids = np.full(0x110000, _UNKNOWN, np.int32)
        self.character_ids[list(char_ids)] = list(char_ids.values())

        merges = [
            (piece_ids[piece[:split]], piece_ids[piece[split:]], piece_id)
            for piece, piece_id in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        ]
        left, right, self.merge_results = np.array(merges, np.int32).T.copy()
        self._merges = pd.Index(_pack_pair_keys(left, right))
        self.merge_numbers = {
            merge[:2]: merge_id for merge_id, merge in enumerate(merges)
        }
        scores = np.array([processor.get_score(result) for _, _, result in merges])
        self.merge_ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        char_bigrams = np.array(
            [
                (ord(first), ord(second))
                for piece in piece_ids
                for first, second in pairwise(piece)
            ]
        )
        self._inside_a_piece = pd.Index(np.unique(_pack_pair_keys(*char_bigrams.T)))

        # The extra final entry is used for all out-of-range ids.
        decode_table = [
            "" if processor.is_control(piece_id) else "�"
            for piece_id in range(len(processor))
        ] + ["�"]
        for piece, piece_id in piece_ids.items():
            decode_table[piece_id] = piece
        for byte, piece_id in enumerate(self.byte_ids):
            decode_table[piece_id] = bytes([byte])
        self._spellings = pa.array(decode_table, pa.binary())

    def find_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge id for each pair of pieces, or -1 if the pair has no merge rule."""
        return self._merges.get_indexer(_pack_pair_keys(left, right))

    def encode(
        self, texts: Sequence[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as piece ids. As in SentencePiece, non-empty text is prefixed with a space."""
        prefixed = [" " + text if text else "" for text in texts]
        sizes = np.array([len(text) for text in prefixed])
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<i4")
        text_offsets = sizes_to_offsets(sizes)
        salts = np.repeat(keys - text_offsets[:-1], sizes) + np.arange(len(code_points))
        segmentation = _Segmentation(
            self, self.character_ids[code_points], salts.astype(np.uint32), dropout
        )

        # No merge can span a character pair that appears in no piece, so treat such pairs as word boundaries.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._inside_a_piece.get_indexer(
                _pack_pair_keys(code_points[:-1], code_points[1:])
            )
            < 0
        )
        is_boundary[text_offsets] = True
        symbols = segmentation.merge_words(np.flatnonzero(is_boundary))

        unknown = code_points[symbols == _UNKNOWN]
        id_counts = (symbols != _MERGED).astype(np.int64)
        id_counts[symbols == _UNKNOWN] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown, side="right"
        )
        ids = np.repeat(symbols, id_counts)
        ids[ids == _UNKNOWN] = self.byte_ids[
            np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        return to_list_array(ids, sum_segments(id_counts, sizes))

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Control ids are omitted; invalid ids and bytes decode to U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        out_of_range = len(self._spellings) - 1
        piece_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > out_of_range), out_of_range, ids)
        )
        joined = pc.binary_join(
            to_list_array(
                piece_bytes, id_lists.value_lengths().fill_null(0).to_numpy()
            ),
            b"",
        )
        return [
            text.decode(errors="replace").removeprefix(" ")
            for text in joined.to_pylist()
        ]


class _Segmentation:
    """Mutable BPE merge state. Each piece is stored at the position of its first character."""

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        symbols: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ):
        self._vocabulary = vocabulary
        self._symbols = symbols
        self._salts = salts
        self._skip_below = round(dropout * 2**32)
        self._following = np.arange(1, len(symbols) + 1)
        self._preceding = np.arange(-1, len(symbols))
        self._merges = vocabulary.find_merges(symbols[:-1], symbols[1:])

    def merge_words(self, boundaries: np.ndarray) -> np.ndarray:
        """Apply merges within each word delimited by ``boundaries``, and return the symbol at each position."""
        starts = boundaries[:-1]
        ends = boundaries[1:]
        lengths = np.diff(boundaries)
        for prev_width, width in pairwise(_WIDTHS):
            in_bucket = (lengths > prev_width) & (lengths <= width)
            self._merge_side_by_side(starts[in_bucket], ends[in_bucket], width)
        for start, end in zip(
            starts[lengths > _PLACES].tolist(), ends[lengths > _PLACES].tolist()
        ):
            self._merge_by_heap(start, end)
        return self._symbols

    def _is_skipped(
        self, salt: np.ndarray | int, merge_id: np.ndarray | int
    ) -> np.ndarray | bool:
        """Decide dropout with a salted 32-bit hash based on MurmurHash3's finaliser. Ints and unsigned arrays agree."""
        hashed = (salt * 0x9E3779B1 + merge_id * 0x27D4EB2F) & _LOW_32_BITS
        hashed = ((hashed ^ (hashed >> 16)) * 0x85EBCA6B) & _LOW_32_BITS
        hashed = ((hashed ^ (hashed >> 13)) * 0xC2B2AE35) & _LOW_32_BITS
        return hashed < self._skip_below

    def _merge_side_by_side(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> None:
        """Run vectorised merges. Each word's queue is a column of priorities by position; each pass pops from all."""
        positions = np.arange(width)[:, None]
        initial_merges = np.where(
            positions < ends - starts - 1,
            self._merges.take(starts + positions, mode="clip"),
            -1,
        )
        queues = self._priorities(initial_merges, positions).astype(np.int32)
        while len(
            active_words := np.flatnonzero((best := queues.min(axis=0)) != _SENTINEL)
        ):
            offsets = best[active_words] % _PLACES
            queues[offsets, active_words] = _SENTINEL
            left = starts[active_words] + offsets
            accepted = np.flatnonzero(
                ~self._is_skipped(
                    self._salts[left], self._merges[left].astype(np.uint32)
                )
            )
            active_words = active_words[accepted]
            left = left[accepted]

            right = self._following[left]
            word_starts = starts[active_words]
            prev_pos, next_pos = self._join(left, right)
            queues[right - word_starts, active_words] = _SENTINEL
            for pair_left, pair_right, in_word in (
                (prev_pos, left, left > word_starts),
                (left, next_pos, next_pos < ends[active_words]),
            ):
                in_word = np.flatnonzero(in_word)
                pair_left, offsets = (
                    pair_left[in_word],
                    pair_left[in_word] - word_starts[in_word],
                )
                merge_ids = self._vocabulary.find_merges(
                    self._symbols[pair_left], self._symbols[pair_right[in_word]]
                )
                self._merges[pair_left] = merge_ids
                queues[offsets, active_words[in_word]] = self._priorities(
                    merge_ids, offsets
                )

    def _priorities(self, merge_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.where(
            merge_ids < 0,
            _SENTINEL,
            self._vocabulary.merge_ranks[merge_ids] * _PLACES + positions,
        )

    def _merge_by_heap(self, start: int, end: int) -> None:
        ranks = self._vocabulary.merge_ranks
        symbols = self._symbols
        merge_ids = self._merges
        candidates = enumerate(merge_ids[start : end - 1].tolist(), start)
        heap = sorted(
            (ranks.item(merge_id), left, merge_id)
            for left, merge_id in candidates
            if merge_id >= 0
        )
        while heap:
            _, left, merge_id = heapq.heappop(heap)
            is_stale = symbols.item(left) == _MERGED or merge_ids.item(left) != merge_id
            if is_stale or self._is_skipped(self._salts.item(left), merge_id):
                continue
            prev_pos, next_pos = self._join(left, self._following.item(left))
            for pair_left, pair_right in ((int(prev_pos), left), (left, int(next_pos))):
                if start < pair_right < end:
                    merge_ids[pair_left] = new_merge_id = (
                        self._vocabulary.merge_numbers.get(
                            (symbols.item(pair_left), symbols.item(pair_right)), -1
                        )
                    )
                    if new_merge_id >= 0:
                        heapq.heappush(
                            heap, (ranks.item(new_merge_id), pair_left, new_merge_id)
                        )

    def _join(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge adjacent pieces and return the positions of the previous and next pieces."""
        next_pos = self._following[right]
        self._symbols[left], self._symbols[right] = (
            self._vocabulary.merge_results[self._merges[left]],
            _MERGED,
        )
        self._following[left], self._preceding[next_pos] = next_pos, left
        return self._preceding[left], next_pos
