"""Test BPE encoding against tiktoken with the same vocabulary, and lossless round trips."""

import heapq
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeloom.errors import SpecError
from placeloom.llm import bpe
from placeloom.llm.vocabulary import read_pieces, vocabulary_path
from tests.helpers import assert_rows, frame
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents

FRAGMENTS = [*"a aa the 's 'LL é 漢 🙂 7 ²".split(), " ", "  ", "\n", "\x1c", "\x85"]


def test_rank_queue_matches_heap_order_with_interleaved_pushes():
    rng = random.Random(0)
    queue = bpe.RankQueue(70_000)
    heap = []

    def push() -> None:
        entry = rng.choice([0, 255, 256, 69_999, rng.randrange(70_000)]), rng.randrange(
            50
        )
        queue.push(*entry)
        heapq.heappush(heap, entry)

    for _ in range(500):
        push()
    for entry in queue.drain():
        assert entry == heapq.heappop(heap)
        if rng.random() < 0.8:
            push()
    assert not heap


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "!", "<|endoftext|>"]), max_size=40).map(
        "".join
    )
)
def test_token_ids_match_tiktoken(tokenizer, library_encoding, text):
    encoded = tokenizer.encode(pa.array([text.encode()]))
    assert encoded.to_pylist() == [library_encoding.encode_ordinary(text)]


def test_tokenization_matches_tiktoken_for_all_unicode_scripts(
    tokenizer, library_encoding
):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x33500),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    samples = [
        f"{chr(code_point)}'s\n\n{chr(code_point)}" for code_point in code_points
    ]
    texts = [" ".join(samples[i : i + 256]) for i in range(0, len(samples), 256)]
    encoded = tokenizer.encode(pa.array([text.encode() for text in texts])).to_pylist()
    expected = map(library_encoding.encode_ordinary, texts)
    assert [
        hex(ord(text[0])) for text, a, b in zip(texts, encoded, expected) if a != b
    ] == []


@settings(deadline=None)
@given(st.lists(st.binary(max_size=60), max_size=4))
def test_arbitrary_bytes_round_trip(tokenizer, texts):
    assert (
        tokenizer.decode(tokenizer.encode(pa.array(texts, pa.binary()))).to_pylist()
        == texts
    )


def test_long_pre_token_matches_tiktoken(tokenizer, library_encoding):
    word = "".join(random.Random(1).choices("aaeinst", k=60_000))
    assert tokenizer.merge(word.encode()) == library_encoding.encode_ordinary(word)


def test_merge_can_enable_lower_rank_merge():
    pieces = [b"abc", b"ab", b"cd", *(bytes([byte]) for byte in range(256))]
    assert [pieces[rank] for rank in bpe.Tokenizer(pieces).merge(b"abcd")] == [
        b"abc",
        b"d",
    ]


def test_encodes_and_decodes_dataframe(spark, tokenizer, library_encoding):
    decoded_df = bpe.decode(
        bpe.encode(make_documents(spark, EDGE_CASE_ROWS), tokenizer), tokenizer
    )
    expected = [
        (
            doc_id,
            text,
            library_encoding.encode_ordinary(text or ""),
            (text or "").encode(),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(decoded_df, expected)


def test_unknown_ids_decode_to_null(spark, tokenizer):
    cases = [(None, b""), ([], b""), ([64], b"a")]
    cases += [([64, None], None), ([-1], None), ([10**6], None)]
    token_ids_df = frame(spark, [case[:1] for case in cases], "token_ids array<int>")
    assert_rows(bpe.decode(token_ids_df, tokenizer), cases)


@pytest.mark.parametrize(
    ("content", "fault"), [("YQ== 1\n", "gaps"), ("YQ== 0\n", "single byte")]
)
def test_rejects_invalid_vocabulary(tmp_path, content, fault):
    (tmp_path / "ranks").write_text(content)
    with pytest.raises(SpecError, match=fault):
        read_pieces(vocabulary_path("ranks", str(tmp_path)))


def test_decode_replaces_conflicting_column_and_handles_empty_input(spark, tokenizer):
    schema = "DECODED int, token_ids array<int>, _fields int"
    assert_rows(
        bpe.decode(frame(spark, [(1, None, 2)], schema), tokenizer), [(None, 2, b"")]
    )
    assert_rows(bpe.decode(frame(spark, [], schema), tokenizer), [])
