"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, added to inputs to detect name collisions.
CLASHING_COLUMNS = (
    "row",
    "key_id",
    "node",
    "score",
    "spans",
    "size",
    "start",
    "position",
    "matches",
    "kept",
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding ``CLASHING_COLUMNS``."""
    rows = [(*row, None)[:3] for row in rows]
    dtypes = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(dtypes.items())
    }
    extra = {
        name: pa.array(["x"] * len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra))


def make_embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (vec_id, embedding) rows, adding columns that collide with internal names."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    extra = dict.fromkeys(
        [
            *CLASHING_COLUMNS,
            "vector",
            "digest",
            "point",
            "cluster",
            "weight",
            "whitened",
        ],
        ids,
    )
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors, **extra})
    )


def run_as_stream(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], folder: Path
) -> DataFrame:
    """Apply ``transform`` to the rows of ``df`` in a streaming query and return the output."""
    spark, (source, sink, checkpoint) = df.sparkSession, (
        str(folder / name) for name in ("in", "out", "progress")
    )
    df.coalesce(1).write.parquet(source)
    writer = transform(
        spark.readStream.schema(df.schema).parquet(source)
    ).writeStream.trigger(availableNow=True)
    writer.start(sink, checkpointLocation=checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def random_text(seed: int | str, num_words: int) -> str:
    """Generate a text of random words. Texts from different seeds share words but not phrases."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka lé mi no pü ra se ti vo wu za".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def brute_force_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using label propagation."""
    labels, edges = {node: node for node in ids}, list(edges)
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
