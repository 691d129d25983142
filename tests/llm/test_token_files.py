import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from funnelbook.llm import pfor
from funnelbook.llm.queries import packed_tokens
from funnelbook.llm.token_files import ShardReader, read_token_files, write_token_files
from funnelbook.llm.tokenizer import Encoder, default_tokenizer_path
from tests.llm.support import documents, random_text
from tests.support import collect_sorted_rows

TOKENIZER = Tokenizer.from_file(str(default_tokenizer_path()))
ENCODER = Encoder(default_tokenizer_path().read_text("utf-8"))
FRAGMENTS = [
    *" \n\t\r\x1c\x85  　\0'saé1.中😀",
    "  ",
    "word",
    "'ll",
    "<|endoftext|>",
    ",",
    "Z",
]


def reference_encode(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_encode(text) for text in texts
    ]


def test_cache_eviction_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr("funnelbook.llm.tokenizer._REMEMBERED_BYTES", 100)
    for seed in range(3):
        assert ENCODER.encode(pa.array([random_text(seed, 200)]))[
            0
        ].tolist() == reference_encode(random_text(seed, 200))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(
            default_tokenizer_path().with_name("word_bpe_49k.json").read_text("utf-8")
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), max_size=400),
    st.sampled_from([0, 0.5, 0.9, 1]),
)
def test_blocks_round_trip(values, percentile):
    assert (
        pfor.unpack(*pfor.pack(np.array(values, np.uint32), percentile))[
            : len(values)
        ].tolist()
        == values
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 50_000 + np.arange(128, dtype=np.uint32) % 8
    values[[3, 77]] = 50_000 + 2**18
    data, sizes = pfor.pack(values)
    assert data[:7].tobytes() == (50_000).to_bytes(4, "little") + bytes([3, 2, 2])
    assert data[7 + 3 * 16 :].tolist() == [3, 77, 0, 128, 0, 128]
    with pytest.raises(ValueError):
        pfor.unpack(data, sizes - 1)


def test_sample_corpus_matches_reference(spark, data_dir):
    expected, start = [], 0
    for row in (
        pq.read_table(data_dir / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = np.array([*reference_encode(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_rows(packed_tokens(spark, str(data_dir / "sf0.001"))) == expected
    )


def test_edge_case_rows_round_trip_across_shards(spark, tmp_path, as_if_large):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "!"),
        (1, "!"),
        (2, random_text(2, 100_000)),
        (2**40, "last 😀"),
    ]
    folder = write_token_files(
        documents(spark, reversed(rows)), tmp_path / "token files"
    )
    (tmp_path / "token files" / "shard-000000-of-a-lost-task.pfor").write_bytes(
        b"unfinished"
    )
    actual = read_token_files(spark, folder).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in actual] == [
        (doc_id, [*reference_encode(text), 0]) for doc_id, text in rows
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual]
    )[:-1].tolist()
    assert len(list((tmp_path / "token files").glob("*.pfor"))) > 3
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), folder)


def test_shard_reader_reads_arbitrary_ranges(spark, tmp_path):
    write_token_files(documents(spark, [(1, random_text(1, 500))]), tmp_path)
    [path] = Path(tmp_path).glob("*.pfor")
    with pa.OSFile(str(path)) as file:
        for start, stop in (0, 1), (127, 129), (128, 256), (300, 900), (128, 128):
            assert (
                ShardReader(file).ids(start, stop).tolist()
                == reference_encode(random_text(1, 500))[start:stop]
            )


def test_handles_empty_table(spark):
    assert (
        read_token_files(spark, write_token_files(documents(spark, []))).collect() == []
    )
