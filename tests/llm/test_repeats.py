import hashlib
import os.path
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelbook.llm.queries import repeat_removal
from funnelbook.llm.repeat_groups import maximal_repeats
from funnelbook.llm.repeats import remove_repeats
from funnelbook.llm.suffix_array import maximal_intervals, sort_suffixes
from tests.llm.support import documents, replace_words, random_text
from tests.support import collect_sorted_rows


def brute_force_remove_repeats(
    texts: list[bytes], length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes of each text."""
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, masked in zip(text, mask) if not masked))
        )
    return results


def brute_force_find_repeats(
    texts: list[bytes], length: int
) -> set[tuple[int, frozenset]]:
    occurrences = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + length, len(text) + 1):
                occurrences[text[start:end]].add((doc_id, start))
    counts = Counter(
        {substr: len(positions) for substr, positions in occurrences.items()}
    )
    extensible = {
        part
        for substr in occurrences
        for part in (substr[1:], substr[:-1])
        if counts[part] == counts[substr]
    }
    return {
        (len(substr), frozenset(positions))
        for substr, positions in occurrences.items()
        if len(positions) > 1 and substr not in extensible
    }


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=30).map(str.encode))
def test_lcp_scan_finds_every_maximal_repeat_with_all_occurrences(text):
    starts = np.arange(len(text))
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, len(text) - starts
    )
    assert suffix_array.tolist() == sorted(starts, key=lambda start: text[start:])
    assert lcp.tolist() == [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise(suffix_array)
    ]
    left_differs = [
        not a or not b or text[a - 1] != text[b - 1] for a, b in pairwise(suffix_array)
    ]
    intervals = maximal_intervals(zip(lcp.tolist(), left_differs))
    result = {
        (length, frozenset((0, start) for start in suffix_array[first:stop]))
        for first, stop, length in intervals
    }
    assert result == brute_force_find_repeats([text], 1)


def test_sample_corpus_matches_brute_force(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.001/documents.parquet").sort_by("doc_id")
    texts = [text.encode() for text in table["text"].to_pylist()]
    assert collect_sorted_rows(repeat_removal(spark, str(data_dir / "sf0.001"))) == [
        (
            doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, (spans, remaining) in zip(
            table["doc_id"].to_pylist(), texts, brute_force_remove_repeats(texts, 200)
        )
    ]


def test_edge_case_rows_and_split_buckets_match_brute_force(spark, as_if_large):
    passage = random_text("passage", 60)
    letters = "".join(random.Random(0).choices("abcdefgh", k=600))
    texts = [
        f"{random_text(seed, 30)} {passage[seed : -1 - 2 * seed]} {random_text(-seed, 30)}"
        for seed in range(1, 60)
    ]
    texts += [replace_words(random_text("near", 150), 2, seed) for seed in range(30)]
    texts += [
        f"1{letters[:200]}1",
        f"2{letters[:200]}2",
        f"3{letters[200:399]}3",
        f"4{letters[200:399]}4",
    ]
    texts += [
        letters[400:500],
        letters[500:],
        letters[400:],
        "z" * 200,
        "y" * 201,
        "\0" * 450,
        "é😀" * 300,
        None,
        "",
        "short",
    ]
    texts += [f"{random_text('long', 30_000)} {passage} {random_text('long', 9_000)}"]
    rows = [
        *enumerate(texts),
        (None, passage),
        (0, "same id, other text"),
        *[(999, random_text("twice", 50))] * 2,
    ]

    expected = brute_force_remove_repeats(
        [(text or "").encode() for _, text in rows], 200
    )
    result = remove_repeats(documents(spark, rows), bucket_pieces=3).collect()
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    ) == Counter(
        (doc_id, tuple(spans), remaining)
        for (doc_id, _), (spans, remaining) in zip(rows, expected)
    )
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in result)


def test_finds_nested_repeats_and_repeats_spanning_chunks(spark):
    rng = random.Random(3)
    base = "".join(rng.choices("abc", k=150))
    texts = [
        base,
        base,
        base[:90],
        f"x{base[40:]}",
        base[20:70] + base[30:80],
        "ab" * 30,
        "",
        "c" * 40,
    ]
    texts += ["".join(rng.choices("ab", k=150)) for _ in range(4)]
    for length in range(12, 32):
        variant = (
            rng.choice(["", "x", "y"])
            + base[:length]
            + "".join(rng.choices("de", k=14))
        )
        texts += [variant] * rng.randint(1, 2)
    groups = defaultdict(list)
    for row in maximal_repeats(
        documents(spark, enumerate(texts)), min_bytes=12, bucket_pieces=6
    ).collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))
    expected = brute_force_find_repeats([text.encode() for text in texts], 12)
    assert sorted(
        (length, sorted(positions)) for (_, length), positions in groups.items()
    ) == sorted((length, sorted(positions)) for length, positions in expected)


def test_maximal_repeats_handles_edge_case_rows(spark):
    long_text = random_text("long", 40_000)
    docs = documents(
        spark,
        [
            (None, long_text),
            (1, f"x {long_text}"),
            (2, None),
            (3, ""),
            (4, "short"),
            (4, "short"),
        ],
    )
    size = len(long_text.encode())
    assert collect_sorted_rows(maximal_repeats(docs), "doc_id", "start", "length") == [
        (None, 0, size),
        (1, 2, size),
    ]


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    assert maximal_repeats(documents(spark, [])).collect() == []
