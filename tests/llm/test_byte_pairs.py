"""Tests byte-level BPE against tiktoken. The edge-case texts and small vocabularies are synthetic."""

import os
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from funnelbook.llm.byte_pairs import DEFAULT_RANKS_FILE, BytePairTokenizer, Codec
from funnelbook.llm.piece_model import (
    chars_to_bytes,
    bytes_to_chars,
    read_ranks,
    serialise_model,
)
from funnelbook.llm.pre_tokens import SPLIT_PATTERN, Splitter
from funnelbook.llm.queries import byte_pair_round_trip
from tests.llm.support import documents, random_text
from tests.support import physical_plan, collect_sorted_rows

BYTES = {bytes([byte]): byte for byte in range(256)}
RANKS = read_ranks(Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
SPLITTER = Splitter.of()
CODEC = Codec(serialise_model(RANKS), SPLITTER)
FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\xa0\u2028\u2581\ufeff\ufffd\ufb01\u0301'sé1²Ā",
    "'ll",
    "  ",
    "中文",
    "🙂",
    " the",
]


def make_reference_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


reference_encode = make_reference_encoder(RANKS)


def test_model_scores_tokens_by_negative_rank_and_skips_normalisation():
    model = SentencePieceProcessor(model_proto=serialise_model(RANKS))
    piece_ids = list(range(len(RANKS)))
    tokens = chars_to_bytes(pa.array(model.id_to_piece(piece_ids))).to_pylist()
    assert {
        token: -score for token, score in zip(tokens, model.get_score(piece_ids))
    } == RANKS
    [byte_alphabet] = bytes_to_chars(pa.array([bytes(range(256))])).to_pylist()
    assert (
        len(set(byte_alphabet)) == 256
        and model.normalize(byte_alphabet) == byte_alphabet
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
    )
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(texts):
    ids = CODEC.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_encode(text) for text in texts]
    assert CODEC.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_splitter_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" \n\u2028'sle1!中", repeat=length)
    ]
    expected = list(map(regex.compile(SPLIT_PATTERN).findall, texts))
    assert SPLITTER.split(pa.array(texts)).to_arrow().to_pylist() == expected


def test_code_points_between_letter_and_apostrophe_match_tiktoken():
    text = "".join(
        f"a{chr(codepoint)}'s"
        for codepoint in [*range(0xD800), *range(0xE000, 0x40000), 0xE0100, 0x10FFFF]
    )
    assert CODEC.encode(
        pa.array([text])
    ).values.to_numpy().tolist() == reference_encode(text)


def test_single_and_doubled_tokens_match_tiktoken():
    texts = [
        token.decode(errors="ignore") * repeats for token in RANKS for repeats in (1, 2)
    ]
    assert CODEC.encode(pa.array(texts)).to_pylist() == [
        reference_encode(text) for text in texts
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab ", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab ", max_size=30)),
)
def test_handles_rank_gaps_merge_ties_and_unreachable_tokens(tokens, texts):
    ranks = BYTES | {token.encode(): 300 + 7 * i for i, token in enumerate(tokens)}
    actual = Codec(serialise_model(ranks), SPLITTER).encode(
        pa.array(texts + tokens, pa.string())
    )
    assert actual.to_pylist() == list(
        map(make_reference_encoder(ranks), texts + tokens)
    )


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTES | {b"ab": 5}, BYTES | {b"ab": 2**24}, BYTES | {b"": 256}]
)
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        serialise_model(ranks)


def test_sample_corpus_round_trips_without_shuffle(spark, data_dir):
    expected = []
    for row in pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist():
        ids = reference_encode(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    actual = byte_pair_round_trip(spark, str(data_dir / "sf0.01"))
    assert "Exchange" not in physical_plan(actual)
    assert collect_sorted_rows(actual) == sorted(expected)


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|> <unk>",
        random_text(0, 400_000),
        "ab" * 50_000,
        " " * 30_000 + "x",
    ]
    rows = [(None, "no id"), *enumerate(texts), (9, "twice"), (9, "twice")]
    tokenizer = BytePairTokenizer(spark)
    tokenizer.encode(documents(spark, rows)).write.parquet(str(tmp_path / "ids"))
    encoded = spark.read.parquet(str(tmp_path / "ids"))
    assert collect_sorted_rows(encoded) == [
        (doc_id, reference_encode(text or "")) for doc_id, text in rows
    ]
    assert collect_sorted_rows(tokenizer.decode(encoded)) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []


def test_handles_custom_vocabulary_custom_pattern_and_unknown_ids(spark):
    tokenizer = BytePairTokenizer(
        spark, BYTES | {b"12": 300, b"23": 299}, pattern=r"\d{1,2}|\D+"
    )
    assert collect_sorted_rows(tokenizer.encode(documents(spark, [(1, "123")]))) == [
        (1, [300, 51])
    ]
    ids = list(
        enumerate([[300, 195], [], None, [97, None], [97, 256], [-1], [2**40], [98]])
    )
    decoded = tokenizer.decode(
        spark.createDataFrame(ids, "doc_id int, ids array<long>").coalesce(1)
    )
    assert [value for _, value in collect_sorted_rows(decoded)] == [
        b"12\xc3",
        b"",
        None,
        None,
        None,
        None,
        None,
        b"b",
    ]
    with pytest.raises(ValueError, match="groups"):
        BytePairTokenizer(spark, BYTES, pattern="(a)b")
