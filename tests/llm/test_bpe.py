"""Test that the trie-based BPE encoder produces the same token IDs as the tokenizers library."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import bpe
from orderloom.llm.bpe_vocabulary import Vocabulary, get_tokenizer_path
from orderloom.llm.queries import WORD_VOCABULARY_FILE
from tests.builders import make_df
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(get_tokenizer_path(WORD_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(WORD_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def check(vocabulary, library):
    encoder = bpe.TextEncoder(vocabulary)

    def assert_same_token_ids(texts: list[str]) -> None:
        expected = library.encode_batch(texts, add_special_tokens=False)
        actual = encoder.encode(pa.array(texts)).to_pylist()
        for text, packed_ids, expected_encoding in zip(texts, actual, expected):
            assert (
                np.frombuffer(packed_ids, "<u4").tolist() == expected_encoding.ids
            ), text

    return assert_same_token_ids


def test_trie_branches_at_end_of_common_prefix():
    trie = bpe.build_trie([b"team", b"tea", b"ten", b"teams", b"a"])
    assert trie == [(0, b"a"), (0, b"tea"), (2, b"team"), (3, b"teams"), (2, b"ten")]


def test_vocabulary_tokens_and_repeated_characters_match_reference(check, vocabulary):
    check([token.removesuffix("</w>") for token in vocabulary.texts])
    check(
        [
            pattern * n
            for pattern in ("a", "o", "!", ".", "ha", "😂", "-_")
            for n in range(1, 70)
        ]
    )


def test_all_latin1_character_pairs_match_reference(check):
    check(
        [f"{chr(first)}{chr(second)}s" for first in range(256) for second in range(256)]
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.text() | st.sampled_from(["<|endoftext|>", "'ll", " ", "é", "ΑΣ", "İ"])
    )
)
def test_arbitrary_text_matches_reference(check, parts):
    check(["".join(parts)])


def test_encodes_each_word_once_regardless_of_case_and_punctuation(
    vocabulary, monkeypatch
):
    visited_words = []
    original_walk = bpe.TrieWalker.walk

    def recording_walk(walker, trie):
        visited_words.extend(word for _, word in trie)
        return original_walk(walker, trie)

    monkeypatch.setattr(bpe.TrieWalker, "walk", recording_walk)
    encoder = bpe.TextEncoder(vocabulary)
    encoder.encode(pa.array(["team Team, team"]))
    encoder.encode(pa.array(["TEAM tea, team,"]))
    assert visited_words == [b",", b"team", b"tea"]


def test_round_trip_matches_reference_for_edge_cases(
    spark, vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_SLICE_BYTES", 100_000)
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 1_000)
    texts = [None, "", " \n", generate_text(1, 40_000), "ab" * 60_000]
    texts.append("It's<|startoftext|> <|ENDOFTEXT|> 42")
    rows = [*enumerate(texts), (1, ""), (None, "no id", None, None)]
    docs = with_conflicting_columns(documents(spark, rows)).coalesce(1)
    encoded_df = bpe.encode(docs, vocabulary, round_trip=True)
    for (doc_id, text, *_), row in zip(rows, encoded_df.collect(), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        checksum = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert tuple(row) == (
            doc_id,
            ids,
            checksum,
            library.decode(ids, skip_special_tokens=False),
        )


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = make_df(
        spark, "token_ids array<int>", ([320, None, -1, 10**6, 49407],), (None,), ([],)
    )
    decoded = [row.decoded for row in bpe.decode(ids_df, vocabulary).collect()]
    assert decoded == ["a</w> <|endoftext|>", "", ""]


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(get_tokenizer_path("byte_bpe_50k.json"))


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()
