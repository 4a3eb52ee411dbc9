"""Tests for byte-level BPE against tiktoken and Python's UTF-8 decoder."""

import codecs
import hashlib
import random
from itertools import product
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlens.llm import queries
from chatlens.llm.batches import lengths_to_offsets
from chatlens.llm.tokenizer import SPLIT_PATTERN, Tokenizer
from chatlens.llm.transducer import MergeTransducer, Utf8StreamDecoder
from chatlens.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, get_final_plan, table

SINGLE_BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
UTF8_BOUNDARY_BYTES = [
    0x41,
    0x80,
    0x8F,
    0x90,
    0x9F,
    0xA0,
    0xBF,
    0xC0,
    0xC2,
    0xE0,
    0xE1,
    0xED,
    0xF0,
    0xF4,
]


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    st.text("abc", min_size=5),
)
def test_transducer_matches_tiktoken_with_arbitrary_ranks_and_low_arc_limit(
    merges, text
):
    ranks = {
        token: rank
        for rank, token in enumerate(
            SINGLE_BYTE_TOKENS + [merge.encode() for merge in merges]
        )
    }
    texts = [
        text * 40,
        *("".join(prefix) + text for prefix in product("abc", repeat=4)),
    ]
    transducer = MergeTransducer(ranks, max_arcs=80)
    ids = transducer.encode(pa.array(texts))
    assert MergeTransducer(ranks, 80, transducer.close()).encode(pa.array(texts)) == ids
    assert ids.to_pylist() == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            *[st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=6).map(bytes)] * 2
        )
    )
)
def test_stream_decoder_matches_python_decoder(chunk_pairs):
    decoder = Utf8StreamDecoder(2)
    decoded = [b"", b""]
    for i, pair in enumerate([*chunk_pairs, (b"", b"")]):
        data = np.frombuffer(b"".join(pair), np.uint8)
        offsets = lengths_to_offsets(list(map(len, pair)))
        text, offsets = decoder.feed(data, offsets, final=i == len(chunk_pairs))
        for stream in (0, 1):
            decoded[stream] += text[offsets[stream] : offsets[stream + 1]].tobytes()
            codecs.decode(decoded[stream])
    for stream in (0, 1):
        input_bytes = b"".join(pair[stream] for pair in chunk_pairs)
        assert decoded[stream].decode() == input_bytes.decode(errors="replace")


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer):
    rng = random.Random(0)
    # Libraries use different Unicode versions, so only compare characters assigned in older versions.
    characters = [
        c for c in map(chr, range(0x40000)) if category(c) not in ("Cs", "Cn")
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "It's 2024: we'll see  \n\n  <|endoftext|> I'M   ",
        *(
            fragment * n
            for fragment in ("=", "-", "a", " ", "\n", "0", "ÃÂ", "ab")
            for n in (63, 700)
        ),
        "".join(rng.choices("abcdefgh", k=20_000)),
        *("'s".join(characters[start::40]) for start in range(40)),
        generate_prose(0, 50_000),
    ]
    docs = documents(spark, texts, [None, *range(len(texts) - 1)]).withColumn(
        "ids", F.lit("old")
    )
    encode = make_tiktoken_encoding(tokenizer.ranks).encode_ordinary
    assert_same_rows(
        tokenizer.decode(tokenizer.encode(docs)).select("text", "ids", "decoded"),
        [(text, encode(text or ""), text or "") for text in texts],
    )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"(?s).{1,2}"])
def test_pretokenization_matches_tiktoken_for_all_short_texts(spark, pattern):
    alphabet = "sZ' \n1[é"
    # Every character pair has a merge, so an incorrect split changes the token IDs.
    merges = ["é", *map("".join, product(alphabet, repeat=2))]
    ranks = {
        token: rank
        for rank, token in enumerate(
            SINGLE_BYTE_TOKENS + [merge.encode() for merge in merges]
        )
    }
    texts = list(map("".join, product(alphabet, repeat=4)))
    encoded_df = (
        Tokenizer(ranks, pattern).encode(documents(spark, texts)).select("text", "ids")
    )
    encode = make_tiktoken_encoding(ranks, pattern).encode_ordinary
    assert_same_rows(encoded_df, [(text, encode(text)) for text in texts])


def test_unknown_ids_and_truncated_utf8_decode_to_replacement_character(
    spark, tokenizer
):
    a_id = tokenizer.ranks[b"a"]
    lead_byte_id = tokenizer.ranks[b"\xc3"]
    cases = [
        (None, ""),
        ([], ""),
        ([a_id, None, -1, 10**6, a_id], "a���a"),
        ([a_id, lead_byte_id], "a�"),
    ]
    ids_df = create_small_table(spark, cases, "ids array<int>, decoded string")
    assert_same_rows(tokenizer.decode(ids_df), cases)


def test_decode_stream_buffers_incomplete_characters(tokenizer):
    chunks = [[tokenizer.ranks[bytes([byte])]] for byte in "a€".encode() + b"\xc3"]
    assert list(tokenizer.decode_stream(chunks)) == ["a", "", "", "€", "", "�"]


def test_empty_table(spark, tokenizer):
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []


def test_query_matches_tiktoken_without_shuffle(spark, corpus_dir, tokenizer):
    encode = make_tiktoken_encoding(tokenizer.ranks).encode_ordinary
    expected = []
    for row in table(corpus_dir, "documents"):
        ids = encode(row.text or "")
        hash_inputs = " ".join(map(str, ids)), row.text or ""
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((row.doc_id, len(ids), *digests))
    result = queries.token_round_trip(spark, corpus_dir)
    assert_same_rows(result, expected)
    assert "Exchange" not in get_final_plan(result)
