"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006) balances the
number of open windows (bins) across fill levels, so the next piece is likely to fill one whatever
its length. It runs online: each task packs its partition as it reads it, every text is tokenised
once, and no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    inline,
    monotonically_increasing_id,
    substring,
    transform,
)

from tremorlake.llm.tasks import map_rows, chunk_texts
from tremorlake.llm.tokens import (
    BYTES_PER_TOKEN_ID,
    default_tokenizer_path,
    pack_token_ids,
    broadcast_encoder,
)

SEQUENCE_TOKENS = 2048
END_ID = 1
PAD_ID = 0
MAX_PADDING = 0.005
MAX_OPEN_WINDOWS = 4096

_CHUNK_BYTES = 5_000_000
_SEQUENCES_SCHEMA = """n_tokens bigint, token_ids binary, pieces array<struct<
    doc_id: {}, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // BYTES_PER_TOKEN_ID

    def part(self, begin: int, end: int) -> "Piece":
        ids = self.ids[begin * BYTES_PER_TOKEN_ID : end * BYTES_PER_TOKEN_ID]
        return self._replace(start=self.start + begin, ids=ids)


Window = list[Piece]


class LevelPacker:
    """An online bin packer that tracks the open windows and their count at each fill level."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._open: dict[int, list[Window]] = defaultdict(list)
        self._tokens = 0

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding a piece minimises the sum of squared counts.

        Level 0 opens a new window. Empty and full windows are not counted, and ties go to the
        highest level.
        """
        levels = np.append(
            np.flatnonzero(self.counts[: self.capacity - length + 1])[::-1], 0
        )
        removal_delta = np.where(levels > 0, 1 - 2 * self.counts[levels], 0)
        new_levels = levels + length
        insertion_delta = np.where(
            new_levels < self.capacity, 2 * self.counts[new_levels] + 1, 0
        )
        return int(levels[np.argmin(removal_delta + insertion_delta)])

    def place(self, piece: Piece) -> Window | None:
        """Add a piece of at most ``capacity`` tokens, and return its window if it is now full."""
        level, window = self.best_level(piece.length), []
        if level:
            window = self._open[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        level += piece.length
        self._tokens += piece.length
        if level == self.capacity:
            return window
        self._open[level].append(window)
        self.counts[level] += 1
        return None

    def close(self, max_padding: float) -> Iterator[Window]:
        """Flush all open windows.

        The fullest are emitted unchanged while their total padding stays within ``max_padding``, a
        fraction of the tokens placed. The rest are concatenated and repacked, at the cost of
        splitting one piece per window.
        """
        padding_budget = max_padding * self._tokens
        leftover_pieces = []
        for level in sorted(self._open, reverse=True):
            for window in self._open.pop(level):
                padding_budget -= self.capacity - level
                if padding_budget >= 0:
                    yield window
                else:
                    leftover_pieces += window
        self.counts[:], self._tokens = 0, 0
        window, free_tokens = [], self.capacity
        for piece in leftover_pieces:
            if piece.length >= free_tokens:
                yield [*window, piece.part(0, free_tokens)]
                piece = piece.part(free_tokens, piece.length)
                window = []
                free_tokens = self.capacity
            if piece.length:
                window.append(piece)
                free_tokens -= piece.length
        if window:
            yield window


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING,
    end_id: int = END_ID,
    pad_id: int = PAD_ID,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    Each document is encoded as its token ids followed by ``end_id``; a null or empty text yields
    only ``end_id``. Long documents are split into full sequences, and the remainder is packed like
    any other document. ``token_ids`` is padded to ``sequence_tokens``, unless ``n_tokens`` is a
    power of two and can be batched as is. Total padding stays within ``max_padding``, plus one
    sequence per partition.

    All rows are packed, including duplicates and rows with a null id; other columns are ignored.
    Each partition is sorted by id, so task retries produce the same packing.
    """
    get_encoder = broadcast_encoder(
        documents.sparkSession, tokenizer_path or default_tokenizer_path()
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_encoder()
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
                ids = encode(batch["text"][chunk].fill_null(""))
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], "ids": ids})

    def pack_windows(rows: Iterator[tuple]) -> Iterator[Window]:
        packer = LevelPacker(sequence_tokens)
        for doc_id, text_ids in rows:
            ids = text_ids + pack_token_ids([end_id])
            document = Piece(doc_id, 0, len(ids) // BYTES_PER_TOKEN_ID, ids)
            for start in range(0, document.length, sequence_tokens):
                if window := packer.place(
                    document.part(start, start + sequence_tokens)
                ):
                    yield window
            if packer.counts.sum() >= MAX_OPEN_WINDOWS:
                yield from packer.close(max_padding)
        yield from packer.close(max_padding)

    def build_sequences(rows: Iterator[tuple]) -> Iterator[tuple]:
        for window in pack_windows(rows):
            pieces, n_tokens = [], 0
            for piece in window:
                pieces.append(
                    (
                        piece.doc_id,
                        piece.start,
                        piece.length,
                        piece.doc_tokens,
                        n_tokens,
                    )
                )
                n_tokens += piece.length
            padding = (
                pack_token_ids([pad_id])
                * (sequence_tokens - n_tokens)
                * (n_tokens.bit_count() > 1)
            )
            yield n_tokens, b"".join(piece.ids for piece in window) + padding, pieces

    sorted_df = documents.select("doc_id", "text").sortWithinPartitions(
        "doc_id", "text"
    )
    schema = _SEQUENCES_SCHEMA.format(
        sorted_df.schema["doc_id"].dataType.simpleString()
    )
    packed_df = map_rows(sorted_df, build_sequences, schema, prepare=tokenize_batches)
    return packed_df.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``token_ids`` and its document and sequence offsets."""

    def with_token_ids(piece):
        byte_offset, byte_length = (
            BYTES_PER_TOKEN_ID * piece[name].cast("int")
            for name in ("offset", "length")
        )
        return piece.withField(
            "token_ids", substring("token_ids", byte_offset + 1, byte_length)
        )

    return sequences.select(
        "sequence_id", inline(transform("pieces", with_token_ids))
    ).select(
        "doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"
    )
