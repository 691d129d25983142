"""End-to-end tests for the corpus pipeline. The toxic text, benchmark item and sensitive data are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from funnelbook.llm.arrays import SLICE_BYTES
from funnelbook.llm.corpus import in_small_batches, store, materialize_and_clean_up
from funnelbook.llm.token_files import read_token_files
from funnelbook.sources.workspace import shared_folder
from tests.llm.support import documents, replace_words, random_text
from tests.llm.test_token_files import reference_encode
from tests.support import collect_sorted_rows, settings

ITEM = random_text("item", 30)


def write_corpus(spark, folder, rows: list[tuple], labels: dict[int, int]) -> str:
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    columns = {
        "doc_id": pa.array(labels.keys(), pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), folder / "benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_exactly_the_expected_rows(spark, tmp_path, monkeypatch):
    clean = [(n, random_text(n, 120), [None, "a", "b"][n % 3]) for n in range(90)]
    clean += [
        (None, "no id", "a"),
        (90, None, "a"),
        (91, "", None),
        (92, random_text(92, 20_000), "b"),
    ]
    toxic = [
        (100 + n, f"{random_text(100 + n, 60)} you numbskull", "a") for n in range(20)
    ]
    duplicates = [
        (200, random_text(0, 120), "b"),
        (201, replace_words(random_text(1, 120), 1, 0), "b"),
        clean[2],
    ]
    leaked = [(300, f"{random_text(300, 200)} {ITEM} {random_text(301, 9)}", "a")]
    labels = dict.fromkeys(range(60), 0) | dict.fromkeys(range(100, 115), 1)
    folder = write_corpus(spark, tmp_path, clean + toxic + duplicates + leaked, labels)

    stage_inputs = []

    def spy_on(stage):
        return lambda session, docs, sf_dir: stage_inputs.append(docs) or stage(
            session, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    index = corpus_pipeline.run(spark, folder).collect()

    assert all(docs.columns == stage_inputs[0].columns for docs in stage_inputs)
    *filtered, mixed = (
        Counter(collect_sorted_rows(docs, "doc_id", "text", "source"))
        for docs in stage_inputs[1:]
    )
    assert filtered == [
        Counter(clean + duplicates + leaked),
        Counter(clean + leaked),
        Counter(clean),
    ]
    assert mixed.keys() <= set(clean) and max(mixed.values()) == 2
    written = Counter(
        (row.doc_id, tuple(row.ids))
        for row in read_token_files(spark, index[0].folder).collect()
    )
    assert written == {
        (doc_id, (*reference_encode(text), 0)): count
        for (doc_id, text, _), count in mixed.items()
    }
    assert len(index) == mixed.total()


def test_redacts_sensitive_data_and_retains_only_stage_outputs(spark, tmp_path):
    rows = [
        (1, "write to nobody@example.org, password: opensesame1"),
        (2, None),
        (3, "all is calm"),
    ]
    folder = write_corpus(spark, tmp_path, rows, {})
    with settings(spark, {corpus_pipeline.REDACT_SETTING: "true"}):
        existing_dirs = set(Path(shared_folder(spark)).glob("*/step-*"))
        index = corpus_pipeline.run(spark, folder).collect()
    written = {
        row.doc_id: row.ids[:-1]
        for row in read_token_files(spark, index[0].folder).collect()
    }
    assert [written[1], written[3]] == [
        reference_encode("write to [EMAIL], [ASSIGN]"),
        reference_encode("all is calm"),
    ]
    assert len(set(Path(shared_folder(spark)).glob("*/step-*")) - existing_dirs) == len(
        corpus_pipeline.STAGES
    )


@pytest.mark.parametrize("on_its_own", [False, True])
def test_stage_limits_arrow_batch_size_without_splitting_texts(spark, on_its_own):
    def measure_batches(batches):
        return (
            pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})
            for batch in batches
        )

    @in_small_batches
    def stage(session, docs, folder):
        return store(docs.mapInArrow(measure_batches, "size long"))

    max_text_bytes = 3 * SLICE_BYTES
    texts = spark.range(0, 200, 1, 1).selectExpr(
        f"repeat('a', if(id = 0, {max_text_bytes}, 50000)) AS text"
    )
    if on_its_own:
        result = stage(spark, texts, "")
    else:
        result = materialize_and_clean_up(
            spark, lambda: texts.mapInArrow(measure_batches, "size long")
        )
    *other_sizes, max_size = (size for (size,) in collect_sorted_rows(result))
    assert (
        max_size == max_text_bytes
        and sum(other_sizes) == 199 * 50_000
        and max(other_sizes) < 1.1 * SLICE_BYTES
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], {})).collect()
        == []
    )
