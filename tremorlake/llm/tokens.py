"""Encode texts as token ids, packed as little-endian unsigned 32-bit integers."""

import os
import struct
from collections.abc import Callable, Sequence
from itertools import chain, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tremorlake.llm.tasks import build_list_array, tokenize_words

BYTES_PER_TOKEN_ID = 4
TOKENIZER_FILE = "word_bpe_49k.json"

_MAX_CACHE_BYTES = 64_000_000
_WORD_BATCH_SIZE = 64
_SEPARATOR = " ^ "
_PROBE_TEXT = "It's one,  two.\n\nThree\t(4.5) fünf, <|endoftext|> six... e.g. 7, "

Encoder = Callable[[pa.Array], pa.Array]


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get their worker's :func:`build_text_encoder` encoder.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    Workers retain broadcast values between tasks, so the encoder's word cache is reused too.
    """
    broadcast = spark.sparkContext.broadcast(
        {"file": Path(tokenizer_path).read_text("utf-8")}
    )

    def get_worker_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = build_text_encoder(broadcast.value["file"])
        return broadcast.value["encoder"]

    return get_worker_encoder


def build_text_encoder(tokenizer_json: str) -> Encoder:
    """Build a function that encodes texts as token ids from a tokenizer's JSON definition.

    A tokenizer that drops whitespace and splits off punctuation encodes a word the same way in any
    context. In that case each distinct word is encoded once and cached, which is several times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                pack_token_ids(_encode_text(tokenizer, text))
                for text in texts.to_pylist()
            ),
            "binary",
        )

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe_texts = pa.array([_PROBE_TEXT, *added_tokens, *map(str.upper, added_tokens)])
    for ignores_case in (True, False):
        cached_encode = _WordTokenCache(tokenizer, ignores_case).encode
        if cached_encode(probe_texts) == encode(probe_texts):
            return cached_encode
    return encode


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class _WordTokenCache:
    """A size-bounded cache of token ids per word.

    There is no eviction: once full, it already holds the common words and stops adding entries.
    """

    def __init__(self, tokenizer: Tokenizer, ignores_case: bool) -> None:
        self._tokenizer = tokenizer
        self._ignores_case = ignores_case
        self._separator_ids = _encode_text(tokenizer, _SEPARATOR)
        self._known = pa.table({"word": [""], "ids": [b""]})

    def encode(self, texts: pa.Array) -> pa.Array:
        words, text_indices = tokenize_words(texts.cast("string"))
        ids = self._of_spellings(words.dictionary).take(words.indices)
        return pc.binary_join(build_list_array(ids, text_indices, len(texts)), b"")

    def _of_spellings(self, words: pa.Array) -> pa.Array:
        """Encode words, normalizing them so that variants share a cache entry.

        A trailing period or comma is looked up separately, and case is folded if the tokenizer is
        case-insensitive.
        """
        last_char = pc.utf8_slice_codeunits(words, -1)
        second_last_char = pc.utf8_slice_codeunits(words, -2, -1)
        has_punctuation = pc.and_(
            pc.is_in(last_char, pa.array(".,")), pc.ascii_is_alpha(second_last_char)
        )
        normalized = pc.if_else(has_punctuation, pc.ascii_rtrim(words, ".,"), words)
        if self._ignores_case:
            normalized = pc.if_else(
                pc.utf8_is_alpha(normalized), pc.ascii_lower(normalized), normalized
            )
        parts = pa.concat_arrays(
            [normalized, pc.if_else(has_punctuation, last_char, "")]
        ).dictionary_encode()
        ids = self._looked_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _looked_up(self, words: pa.Array) -> pa.Array:
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        uncached_words = misses.to_numpy(False)
        batch_starts = range(0, len(misses), _WORD_BATCH_SIZE)
        ids = (
            self._encoded(uncached_words[start : start + _WORD_BATCH_SIZE])
            for start in batch_starts
        )
        new_entries = pa.table(
            {"word": misses, "ids": pa.array(chain.from_iterable(ids), "binary")}
        )
        if (
            len(new_entries)
            and self._known.nbytes + new_entries.nbytes <= _MAX_CACHE_BYTES
        ):
            self._known = pa.concat_tables([self._known, new_entries])
        lookup_table = pa.concat_tables([hits, new_entries])
        return (
            lookup_table["ids"]
            .combine_chunks()
            .take(pc.index_in(words, lookup_table["word"]))
        )

    def _encoded(self, words: Sequence[str]) -> list[bytes]:
        """Encode all words in one tokenizer call and split the result on the separator id.

        Fall back to one call per word if any word also produces the separator id.
        """
        ids = _encode_text(self._tokenizer, _SEPARATOR.join(["", *words, ""]))
        split_offsets = [
            BYTES_PER_TOKEN_ID * i
            for i, token_id in enumerate(ids)
            if token_id in self._separator_ids
        ]
        if len(split_offsets) != len(words) + 1:
            return [
                pack_token_ids(_encode_text(self._tokenizer, word)) for word in words
            ]
        packed_ids = pack_token_ids(ids)
        return [
            packed_ids[start + BYTES_PER_TOKEN_ID : end]
            for start, end in pairwise(split_offsets)
        ]
