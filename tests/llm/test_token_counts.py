import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelbook.llm.personal_data import PII_DETECTORS
from funnelbook.llm.queries import token_counts
from funnelbook.llm.secrets import SECRET_DETECTORS
from funnelbook.llm.spans import detect_spans, placeholder, replace
from funnelbook.llm.token_counts import (
    apply_edits,
    count_batch_tokens,
    count_tokens,
    edit_batch,
)
from tests.llm.support import documents, random_text
from tests.llm.test_token_files import ENCODER, FRAGMENTS, reference_encode
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows

PARTS = [*FRAGMENTS, " a", " word", " x y z", "'", "l", "re", "<|endoftext|", "|>"]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=60).map("".join)
EDIT_FIELDS = {"start": pa.int64(), "end": pa.int64(), "new": pa.string()}
EDITS = st.builds(
    lambda start, length, replacement: {
        "start": start,
        "end": start + length,
        "new": replacement[:9],
    },
    st.integers(-1, 120),
    st.integers(-1, 8),
    TEXTS,
)


@settings(deadline=None, max_examples=400)
@given(TEXTS, st.lists(st.lists(EDITS, max_size=4), max_size=4), st.integers(1, 12))
def test_tree_matches_full_recount_after_any_edit_sequence(
    text, edit_sequence, leaf_characters
):
    batch = count_batch_tokens(
        pa.record_batch({"doc_id": [1], "text": [text]}), ENCODER, leaf_characters
    )
    edits_type = pa.list_(pa.struct(EDIT_FIELDS))
    for edits in [[], *edit_sequence]:
        batch = edit_batch(
            batch.append_column("edits", pa.array([edits], edits_type)),
            ENCODER,
            leaf_characters,
        )
        [row] = batch.to_pylist()
        sums = np.frombuffer(row["tree"], "<i4").reshape(-1, 2)
        assert (
            sums[1].tolist() == [len(row["text"]), len(reference_encode(row["text"]))]
            and sums[1, 1] == row["n_tokens"]
        )
        assert (sums[1 : len(sums) // 2] == sums[2::2] + sums[3::2]).all()


def test_handles_edge_case_rows_and_edits(spark, as_if_large):
    long_text = random_text(0, 100_000)
    docs = documents(
        spark,
        [
            (None, "no id"),
            (1, None),
            (2, "twice over"),
            (2, "twice over"),
            (3, long_text),
            (4, "all"),
        ],
    )
    edits = [
        (1, 5, 9, "new"),
        (2, 0, 5, "once"),
        (2, 0, 5, "once"),
        (2, 3, 7, "lost"),
        (3, 400_000, 400_003, " "),
    ]
    edits += [(4, 0, 99, None), (4, None, 1, "x"), (None, 0, 1, "x"), (77, 0, 1, "x")]
    edits = spark.createDataFrame(
        edits, "doc_id long, start int, end int, replacement string"
    )
    actual = collect_sorted_rows(
        apply_edits(count_tokens(docs), edits),
        "doc_id",
        "text",
        "n_tokens",
        "n_chars_encoded",
    )
    expected_texts = [
        "no id",
        "new",
        "oncever",
        "oncever",
        f"{long_text[:400_000]} {long_text[400_003:]}",
        "",
    ]
    assert [row[1:3] for row in actual] == [
        (text, len(reference_encode(text))) for text in expected_texts
    ]
    assert max(row[3] for row in actual) < 400
    assert apply_edits(count_tokens(documents(spark, [])), edits).collect() == []


def test_single_character_edits_around_contractions_and_added_tokens():
    text = "a'll!'ll1'rex \n\t'l<|endoftext|'s<|endoftext|>'ll中，" * 2
    edits_type = pa.list_(pa.struct(EDIT_FIELDS))
    edits = [
        [(pos, pos + length, new)]
        for pos in range(len(text))
        for length in (0, 1)
        for new in ["", *"'l >!"]
    ]
    counted = count_batch_tokens(
        pa.record_batch({"doc_id": [1] * len(edits), "text": [text] * len(edits)}),
        ENCODER,
        1,
    )
    edited = edit_batch(
        counted.append_column("edits", pa.array(edits, edits_type)), ENCODER, 1
    ).to_pydict()
    assert edited["n_tokens"] == [
        len(reference_encode(text)) for text in edited["text"]
    ]


@pytest.mark.parametrize(
    "unit", ["春天来了，花开了。", "12\tcell\t", "สวัสดีครับ", "a/b-c;"]
)
def test_editing_stored_tree_reencodes_few_leaves_in_any_script(spark, tmp_path, unit):
    text = unit * 7_000
    counts_df = count_tokens(documents(spark, [(1, text)]))
    for pos in (20_000, 383):
        counts_df.write.parquet(str(tmp_path / str(pos)))
        edits = spark.createDataFrame(
            [(1, pos, pos + 1, "x")],
            "doc_id long, start int, end int, replacement string",
        )
        counts_df = apply_edits(spark.read.parquet(str(tmp_path / str(pos))), edits)
        text = f"{text[:pos]}x{text[pos + 1 :]}"
        [(n_tokens, n_chars_encoded)] = collect_sorted_rows(
            counts_df, "n_tokens", "n_chars_encoded"
        )
        assert n_tokens == len(reference_encode(text)) and n_chars_encoded < 400


def test_redacts_rows_independently_with_null_or_duplicate_ids(spark, tmp_path):
    # This email address is synthetic test data.
    address = "someone.long.winded@example.org"
    rows = [
        (None, address),
        (1, f"mail {address}"),
        (1, "nothing to hide in this one"),
        (2, None),
        (3, ""),
    ]
    rows += [(4, f"{address} twice")] * 2
    for name, input_rows in {"odd": rows, "empty": []}.items():
        documents(spark, input_rows).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        versions = [
            (doc_id, text or "", (text or "").replace(address, "[EMAIL]"))
            for doc_id, text in input_rows
        ]
        expected = [
            (doc_id, *(len(reference_encode(text)) for text in texts))
            for doc_id, *texts in versions
        ]
        result_df = token_counts(spark, str(tmp_path / name))
        assert_same_rows(
            collect_sorted_rows(result_df, "doc_id", "n_tokens", "n_tokens_redacted"),
            expected,
        )


def test_sample_corpus_matches_reference_without_shuffle(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.001/documents.parquet")
    expected = []
    all_spans = detect_spans(
        table["text"].combine_chunks(), [*SECRET_DETECTORS, *PII_DETECTORS]
    )
    for row, spans in zip(table.to_pylist(), all_spans):
        redacted = replace(
            row["text"], [(start, end, placeholder(kind)) for kind, start, end in spans]
        )
        expected.append(
            (
                row["doc_id"],
                len(reference_encode(row["text"])),
                len(reference_encode(redacted)),
            )
        )
    result_df = token_counts(spark, str(data_dir / "sf0.001"))
    assert collect_sorted_rows(
        result_df, "doc_id", "n_tokens", "n_tokens_redacted"
    ) == sorted(expected)
    assert "Exchange" not in physical_plan(result_df)
