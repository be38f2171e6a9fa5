"""Byte-pair encoding (BPE) by traversing a trie of distinct words.

A prefix is encoded as a shorter prefix plus one final token: the only token ending at that position
that is compatible with its predecessor, meaning that no merge crosses their boundary. A depth-first
traversal therefore only tracks the final tokens along the current path, and common prefixes are
encoded once.

Each task builds tries for the words it has not cached yet. A corpus-wide trie would avoid some
duplicate work, but would shuffle every word occurrence twice. This approach needs no shuffle.
"""

from __future__ import annotations

import gc
import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col

from orderloom.llm.batches import split_batches_by_text_size, apply_batch_udf
from orderloom.llm.bpe_vocabulary import (
    NUM_BASE_SYMBOLS,
    WORD_END_OFFSET,
    Vocabulary,
    WordSplitter,
    encode_special_token,
)

_SLICE_BYTES = 1 << 20
# To bound memory usage, a task clears its caches once they exceed this many bytes.
_REMEMBERED_BYTES = 16 << 20
_WORD_START = -1


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, ``token_ids`` and ``ids_sha256``.

    The checksum is computed over the ids as little-endian 32-bit integers. ``round_trip`` adds a
    ``decoded`` column matching the output of :func:`decode`. Special tokens in the text map to their
    ids, but none are inserted. Null, empty or blank text yields no tokens. Null and duplicate
    document ids are preserved, and other columns are ignored. Empty input produces empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused Python worker still holds garbage and unused buffers from its previous task.
        gc.collect()
        encoder = TextEncoder(vocabulary)
        token_texts = pa.array(vocabulary.texts)
        for batch in split_batches_by_text_size(batches, _SLICE_BYTES):
            pa.default_memory_pool().release_unused()
            packed = encoder.encode(batch["text"]).to_pylist()
            ids = pa.array(
                [np.frombuffer(row, "<i4") for row in packed], pa.list_(pa.int32())
            )
            checksums = [hashlib.sha256(row).hexdigest() for row in packed]
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": ids,
                "ids_sha256": checksums,
            }
            yield pa.record_batch(
                columns
                | (
                    {"decoded": _join_token_texts(ids, token_texts)}
                    if round_trip
                    else {}
                )
            )

    schema = "doc_id long, token_ids array<int>, ids_sha256 string"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, f"{schema}, decoded string" if round_trip else schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the vocabulary strings of ``token_ids``, joined by spaces.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    token_texts = pa.array(vocabulary.texts)
    ids = coalesce("token_ids", array())
    valid_ids = F.filter(
        ids, lambda token_id: token_id.between(0, len(token_texts) - 1)
    )
    return encoded.withColumn(
        "decoded",
        apply_batch_udf(
            lambda batch: _join_token_texts(batch, token_texts), valid_ids, "string"
        ),
    )


def _join_token_texts(ids: pa.ListArray, token_texts: pa.Array) -> pa.Array:
    return pc.binary_join(
        _rebuild_list_array(token_texts.take(ids.flatten()), ids), " "
    )


def _rebuild_list_array(values: pa.Array, template: pa.ListArray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pc.subtract(template.offsets, template.offsets[0]), values
    )


class _TokenCache:
    """Caches packed token ids by text piece in two Arrow arrays, far smaller than a dict."""

    def __init__(self):
        self._pieces = self._ids = pa.array([], pa.binary())

    @property
    def nbytes(self) -> int:
        return self._pieces.nbytes + self._ids.nbytes

    def join(
        self,
        piece_lists: pa.ListArray,
        encode_misses: Callable[[list[bytes]], pa.Array],
    ) -> pa.Array:
        """Concatenate the ids of each list of pieces. ``encode_misses`` gets each cache miss once."""
        dict_encoded = piece_lists.flatten().cast(pa.binary()).dictionary_encode()
        hit_indices = pc.index_in(self._pieces, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1, dtype=np.int32)
        cache_indices[hit_indices.drop_null().to_numpy()] = np.flatnonzero(
            hit_indices.is_valid()
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._pieces) + np.arange(is_miss.sum())
        new_pieces = dict_encoded.dictionary.filter(is_miss)
        new_ids = encode_misses(new_pieces.to_numpy(zero_copy_only=False).tolist())
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return pc.binary_join(_rebuild_list_array(ids, piece_lists), b"")


class TextEncoder:
    """Encodes batches of text, caching token ids by word and by whitespace-delimited chunk.

    The caches are separate because case and punctuation produce many chunks for the same word.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._chunks = _TokenCache()
        self._words = _TokenCache()
        self._splitter = WordSplitter(vocabulary)
        self._walker = TrieWalker(vocabulary)
        self._specials = {
            encode_special_token(text): _pack_token(token_id)
            for text, token_id in vocabulary.special_ids.items()
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as little-endian 32-bit integers."""
        if self._chunks.nbytes + self._words.nbytes > _REMEMBERED_BYTES:
            self._chunks, self._words = _TokenCache(), _TokenCache()
            self._walker.forget_pairs()
        chunks = pc.ascii_split_whitespace(texts.fill_null(""))
        return self._chunks.join(chunks, self._encode_chunks)

    def _encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        words = [self._splitter.split(chunk.decode()) for chunk in chunks]
        return self._words.join(
            pa.array(words, pa.list_(pa.binary())), self._encode_words
        )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        encoded = self._walker.walk(
            build_trie(w for w in words if w not in self._specials)
        )
        encoded.update(self._specials)
        return pa.array([encoded[word] for word in words], pa.binary())


def build_trie(words: Iterable[bytes]) -> list[tuple[int, bytes]]:
    """Build a trie of ``words`` as (branch depth, word) pairs in depth-first order.

    Words are inserted in sorted order, so each one branches off the previous word's path. The last
    byte is a distinct end-of-word symbol, so every word ends in a leaf.
    """
    branches, prev_prefix = [], b""
    for word in sorted(words):
        prefix, depth = word[:-1], 0
        for byte, prev_byte in zip(prefix, prev_prefix):
            if byte != prev_byte:
                break
            depth += 1
        branches.append((depth, word))
        prev_prefix = prefix
    return branches


@dataclass(slots=True)
class _SuffixState:
    """Automaton state for the longest suffix of the input so far that is also a token prefix.

    ``endings`` lists the tokens that end here, longest first, as tuples of rank, length and cached
    compatibility with preceding tokens.
    """

    spelling: str
    endings: list[tuple[int, int, dict[int, bool]]]
    moves: dict[int, _SuffixState] = field(default_factory=dict)


class TrieWalker:
    """Encodes words by traversing a trie and tracking the last token of each prefix."""

    def __init__(self, vocabulary: Vocabulary):
        self._merges = vocabulary.merges
        self._ranks = {
            pair: rank for rank, pair in enumerate(vocabulary.merges, NUM_BASE_SYMBOLS)
        }
        self._packed_ids = [_pack_token(token_id) for token_id in vocabulary.ids]
        token_symbols = [chr(symbol) for symbol in range(NUM_BASE_SYMBOLS)]
        for left, right in vocabulary.merges:
            token_symbols.append(token_symbols[left] + token_symbols[right])
        self._lengths = [len(symbols) for symbols in token_symbols]
        self._tokens = {symbols: rank for rank, symbols in enumerate(token_symbols)}
        self._in_order = sorted(token_symbols)
        self._tails = {"": _SuffixState("", [])}

    def walk(self, trie: Iterable[tuple[int, bytes]]) -> dict[bytes, bytes]:
        """Return the packed token ids of every word in the trie."""
        encoded = {}
        last_tokens = [_WORD_START]
        states = [self._tails[""]]
        for depth, word in trie:
            del last_tokens[depth + 1 :], states[depth + 1 :]
            state = states[depth]
            for symbol in (*word[depth:-1], word[-1] + WORD_END_OFFSET):
                state = state.moves.get(symbol) or self._move(state, symbol)
                for token, length, pair_cache in state.endings:
                    prev_token = last_tokens[-length]
                    is_compatible = pair_cache.get(prev_token)
                    if is_compatible is None:
                        is_compatible = pair_cache[prev_token] = self._stay_apart(
                            prev_token, token, len(self._lengths)
                        )
                    if is_compatible:
                        break
                last_tokens.append(token)
                states.append(state)
            ids, end = [], len(word)
            while end:
                ids.append(self._packed_ids[last_tokens[end]])
                end -= self._lengths[last_tokens[end]]
            encoded[word] = b"".join(reversed(ids))
        return encoded

    def forget_pairs(self) -> None:
        """Clear the token-pair compatibility caches. Other state is bounded by vocabulary size."""
        for state in self._tails.values():
            for _, _, pair_cache in state.endings[:1]:
                pair_cache.clear()
                pair_cache[_WORD_START] = True

    def _move(self, state: _SuffixState, symbol: int) -> _SuffixState:
        state.moves[symbol] = self._tail(state.spelling + chr(symbol))
        return state.moves[symbol]

    def _tail(self, suffix: str) -> _SuffixState:
        while not self._starts_token(suffix):
            suffix = suffix[1:]
        if suffix not in self._tails:
            endings = self._tail(suffix[1:]).endings
            token = self._tokens.get(suffix)
            if token is not None and self._can_form(token):
                endings = [(token, len(suffix), {_WORD_START: True}), *endings]
            self._tails[suffix] = _SuffixState(suffix, endings)
        return self._tails[suffix]

    def _starts_token(self, prefix: str) -> bool:
        index = bisect_left(self._in_order, prefix)
        return index < len(self._in_order) and self._in_order[index].startswith(prefix)

    def _can_form(self, token: int) -> bool:
        """Return whether a token's symbols merge into that token. An earlier merge may prevent it."""
        if token < NUM_BASE_SYMBOLS:
            return True
        left, right = self._merges[token - NUM_BASE_SYMBOLS]
        return self._stay_apart(left, right, token) and all(
            map(self._can_form, (left, right))
        )

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Return True if no merge before rank ``until`` crosses the boundary between two tokens.

        Merges at the boundary are undone in reverse order; on equal ranks, the left was applied first.
        """
        while self._ranks.get((left, right), until) >= until:
            if left < NUM_BASE_SYMBOLS and right < NUM_BASE_SYMBOLS:
                return True
            if left > right:
                until = left
                left = self._merges[left - NUM_BASE_SYMBOLS][1]
            else:
                until = right + 1
                right = self._merges[right - NUM_BASE_SYMBOLS][0]
        return False


def _pack_token(token_id: int) -> bytes:
    return token_id.to_bytes(4, "little")
