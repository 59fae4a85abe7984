import base64
import hashlib
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from newsgraph.llm.bpe import (
    DEFAULT_RANK_FILE,
    SPLIT_PATTERN,
    Tokenizer,
    encode_documents,
)
from newsgraph.llm.queries import bpe_round_trip
from newsgraph.llm.splitting import Splitter
from newsgraph.llm.transducer import END, Merges, StreamDecoder, Transducer
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def merges():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    return Merges.from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@pytest.mark.parametrize("max_states", [200_000, 20])
def test_transducer_matches_tiktoken(merges, max_states):
    rng, tokens = random.Random(8), list(merges.ids)
    transducer = Transducer(merges, max_states)
    reference = make_tiktoken_encoding(merges.ids, r"(?s).+")
    texts = [
        b"".join(rng.choices(tokens, k=6)).replace(b" ", b"").decode(errors="ignore")
        for _ in range(1500)
    ]
    texts += [
        unit * repeats
        for unit in ("a", " ", ".", "ha", "0", "-", "中", "😀")
        for repeats in (*range(1, 40), 3000)
    ]
    assert transducer.encode(pa.array(texts, pa.binary())).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


@pytest.mark.parametrize(
    "pattern", [r"\p{L}+", r"\p{N}+", r"\s+", r"[^\s\p{L}\p{N}]{1,99}"]
)
def test_unicode_character_classes_match_tiktoken(pattern):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        characters[start : start + 128] for start in range(0, len(characters), 128)
    ]
    actual = [
        b"".join(pieces.to_pylist()) for pieces in Splitter(pattern)(pa.array(texts))
    ]
    assert actual == list(
        map(
            bytes,
            map(make_tiktoken_encoding(BYTE_RANKS, pattern).encode_ordinary, texts),
        )
    )


def test_splitter_breaks_words_at_new_unicode_letters_and_ignores_capture_groups():
    (pieces,) = Splitter(SPLIT_PATTERN)(pa.array(["ab\ua7ce's"]))
    assert pieces.to_pylist() == [b"ab", "\ua7ce'".encode(), b"s"]
    (pieces,) = Splitter(r"'(s|t)|\w+")(pa.array(["it's"]))
    assert pieces.to_pylist() == [b"it", b"'s"]


def test_transducer_emits_tokens_with_bounded_lookahead(merges):
    transducer = Transducer(merges)
    for unit in ("a", " ", "-", "ha", "the", "中"):
        states = np.array([Transducer.START])
        for byte in (unit * 500).encode():
            states, (_, num_buffered), _ = transducer.step(
                states[[0, 0]], np.array([byte, END])
            )
            assert num_buffered <= 12


def test_token_unreachable_by_merges_matches_only_whole_piece():
    ranks = BYTE_RANKS | {b"bc": 256, b"ab": 257, b"cd": 258, b"abcd": 259}
    pieces = ["abcd", "", "abcde", "abab"]
    actual = Transducer(Merges.from_ranks(ranks)).encode(pa.array(pieces, pa.binary()))
    assert actual.to_pylist() == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, pieces)
    )


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_RANKS | {b"abc": 256, b"ab": 257}])
def test_rejects_invalid_bpe_vocabularies(ranks):
    with pytest.raises(ValueError):
        Merges.from_ranks(ranks)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe4\xed\xf0\xf4\xff")),
    st.sets(st.integers(0, 30)),
)
def test_incremental_decoding_matches_one_shot_decoding(token_ids, split_points):
    decoder = StreamDecoder(Merges(BYTE_RANKS, {}))
    chunks = [
        decoder.feed(token_ids[start:end])
        for start, end in pairwise([0, *sorted(split_points), None])
    ]
    assert "".join(chunks) + decoder.finish() == bytes(token_ids).decode(
        errors="replace"
    )


def test_decoder_emits_character_on_its_last_byte():
    decoder = StreamDecoder(Merges(BYTE_RANKS, {}))
    assert [decoder.feed([byte]) for byte in "a😀é".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]


def test_edge_case_documents_match_tiktoken_and_round_trip(spark, merges):
    rows = [
        *make_edge_case_documents(),
        (1, "it's  <|endoftext|>  12½ \x1c\x85\xa0 x \n\n"),
        (2, "z" * 50_000),
    ]
    tokenizer = Tokenizer(spark, merges)
    reference = make_tiktoken_encoding(merges.ids)
    encoded_df = encode_documents(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)), tokenizer
    )
    actual = collect_dicts(
        encoded_df.withColumn("decoded", tokenizer.decode("token_ids"))
    )
    assert len(actual) == len(rows) and collect_dicts(encoded_df.limit(0)) == []
    for row in actual:
        assert row["token_ids"] == reference.encode_ordinary(row["text"] or "") and row[
            "decoded"
        ] == (row["text"] or "")

    invalid_df = table(
        spark,
        "ids array<int>",
        [(None,), ([merges.ids[b"a"], None, 10**6, merges.ids[b"\xc3"]],)],
    )
    assert collect_sorted_tuples(invalid_df.select(tokenizer.decode("ids"))) == [
        ("",),
        ("a\ufffd\ufffd\ufffd",),
    ]


def test_sample_digests_match_tiktoken(spark, sample_dir, merges):
    encode = make_tiktoken_encoding(merges.ids).encode_ordinary
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        token_ids = encode(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_sorted_tuples(bpe_round_trip(spark, sample_dir)) == sorted(
        expected, key=repr
    )
