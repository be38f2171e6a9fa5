"""A BPE vocabulary with end-of-word markers, loaded from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import regex
from tokenizers import Tokenizer

# A word's symbols are its bytes, with WORD_END_OFFSET added to the last one.
WORD_END_OFFSET = 256
NUM_BASE_SYMBOLS = 2 * WORD_END_OFFSET

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return str(Path(directory, filename))


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary ordered by rank: base symbols first, then one token per merge."""

    texts: list[str]  # token strings, indexed by id
    ids: list[int]  # token ids, indexed by rank
    merges: list[tuple[int, int]]  # (left, right) ranks of each merge
    special_ids: dict[str, int]
    splitting: str  # tokenizer JSON with the vocab, merges and added tokens removed

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a lowercasing, byte-level BPE that drops whitespace and uses an end-of-word suffix."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        if (
            model["type"] != "BPE"
            or not model.get("end_of_word_suffix")
            or spec["decoder"]
        ):
            raise ValueError(
                f"{path} is not a BPE with word ends and without a decoder"
            )
        tokens = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        tokens += [token + model["end_of_word_suffix"] for token in tokens]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        tokens += [left + right for left, right in pairs]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merges = [(ranks[left], ranks[right]) for left, right in pairs]
        if len(ranks) < len(tokens) or any(
            max(m) >= rank for rank, m in enumerate(merges, NUM_BASE_SYMBOLS)
        ):
            raise ValueError(
                f"the merges of {path} must each make a new token of earlier ones"
            )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = model["vocab"] | special_ids
        splitter_spec = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        ids_by_rank = [ids[token] for token in tokens]
        return cls(
            sorted(ids, key=ids.get),
            ids_by_rank,
            merges,
            special_ids,
            json.dumps(splitter_spec),
        )


def encode_special_token(token: str) -> bytes:
    """Encode a special token with a 0xFF prefix, which is invalid UTF-8 and so matches no word."""
    return b"\xff" + token.encode()


class WordSplitter:
    """Pre-tokenizes a whitespace-free chunk of text into words that are encoded independently."""

    def __init__(self, vocabulary: Vocabulary):
        self._special_ids = vocabulary.special_ids
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._tokenizer = Tokenizer.from_str(vocabulary.splitting)
        split_config = json.loads(vocabulary.splitting)["pre_tokenizer"][
            "pretokenizers"
        ][0]
        self._latin_words = regex.compile(split_config["pattern"]["Regex"]).findall

    def split(self, chunk: str) -> list[bytes]:
        """Split ``chunk`` into UTF-8 words, using :func:`encode_special_token` for special tokens."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk.lower().encode()]
        words: list[bytes] = []
        for part in self._specials.split(chunk):
            if part in self._special_ids:
                words.append(encode_special_token(part))
            elif max(part, default="") <= "\xff":
                words += map(str.encode, self._latin_words(part.lower()))
            else:
                words += self._unicode_words(part)
        return words

    def _unicode_words(self, text: str) -> list[bytes]:
        """Split text with ``tokenizers`` itself, since Unicode versions differ beyond Latin-1."""
        normalized = self._tokenizer.normalizer.normalize_str(text)
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return [bytes(map(_CHAR_TO_BYTE.get, piece)) for piece, _ in pieces]
