"""Writes a corpus as one stream of token ids in compressed binary shards, and reads it back.

A shard holds whole documents. It consists of :mod:`funnelbook.llm.pfor` blocks, the byte offset of each block, one
record per document, and a trailer with the counts. All numbers are little-endian.

Each task streams one range partition into a uniquely named file. The Parquet table ``manifest``, written last, lists
the committed files, so orphan files from failed tasks are never read.
"""

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.llm import pfor
from funnelbook.llm.arrays import (
    slice_batches,
    to_list_array,
    lengths_to_offsets,
    chunk_ranges,
)
from funnelbook.llm.corpus import doc_id, repartition_by_keys, store, valid_utf8_text
from funnelbook.llm.tokenizer import Encoder, broadcast_encoder
from funnelbook.operators.ranking import rank_rows
from funnelbook.sources import files
from funnelbook.sources.workspace import output_folder

_MAGIC = b"TOKPFOR1"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_TRAILER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])
_TOKENS_PER_READ = 500_000


def _resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", path), safe="/:@")
    )


class ShardReader:
    """Random-access reader for a shard. Decodes only the blocks that overlap the requested range of token ids.

    Attributes:
        documents: One record per document: ``doc_id``, ``has_id`` and ``n_tokens``.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_offset = file.size() - _TRAILER_DTYPE.itemsize
        n_blocks, n_documents, magic = self._read(
            trailer_offset, _TRAILER_DTYPE, 1
        ).item()
        if magic != _MAGIC:
            raise ValueError("the file is not a complete token shard")
        documents_offset = trailer_offset - n_documents * _DOCUMENT_DTYPE.itemsize
        self.documents = self._read(documents_offset, _DOCUMENT_DTYPE, n_documents)
        self._block_starts = self._read(
            documents_offset - 8 * (n_blocks + 1), np.dtype("<i8"), n_blocks + 1
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, relative to the start of this shard."""
        first_block, offset_in_block = divmod(start, pfor.BLOCK_VALUES)
        block_starts = self._block_starts[
            first_block : -(-stop // pfor.BLOCK_VALUES) + 1
        ]
        data = self._read(
            block_starts[0], np.dtype(np.uint8), block_starts[-1] - block_starts[0]
        )
        return pfor.unpack(data, np.diff(block_starts))[
            offset_in_block : offset_in_block + stop - start
        ]

    def _read(self, offset: int, dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(count * dtype.itemsize, offset), dtype)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Callable[[], Encoder],
    end_id: int,
    percentile: float,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to one shard file and yield its manifest entry."""
    slices = slice_batches(batches)
    if (first_batch := next(slices, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.pfor"
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    sizes = []
    documents = []
    pending_ids = np.empty(0, np.uint32)
    with file_system.open_output_stream(files.join(path, file_name)) as file:

        def write_blocks(ids: np.ndarray) -> None:
            data, block_sizes = pfor.pack(ids, percentile)
            file.write(data)
            sizes.append(block_sizes)

        for batch in chain([first_batch], slices):
            ids, offsets = encoder().encode(batch["text"])
            fields = [
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_valid(),
                np.diff(offsets) + 1,
            ]
            documents.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
            ids = np.concatenate([pending_ids, np.insert(ids, offsets[1:], end_id)])
            full_blocks, pending_ids = np.split(
                ids, [len(ids) - len(ids) % pfor.BLOCK_VALUES]
            )
            write_blocks(full_blocks)
        write_blocks(pending_ids)

        block_starts = lengths_to_offsets(np.concatenate(sizes)).astype("<i8")
        doc_index = np.concatenate(documents)
        for section in (
            block_starts,
            doc_index,
            np.array((len(block_starts) - 1, len(doc_index), _MAGIC), _TRAILER_DTYPE),
        ):
            file.write(section.tobytes())
        counts = {
            "n_documents": len(doc_index),
            "n_tokens": int(doc_index["n_tokens"].sum()),
            "n_bytes": file.tell(),
        }
    yield pa.RecordBatch.from_pylist([{"shard": shard_id, "file": file_name, **counts}])


def write_token_files(
    docs: DataFrame,
    output: str | os.PathLike | None = None,
    tokenizer: str | os.PathLike | None = None,
    end_id: int = 0,
    percentile: float = 0.9,
) -> str:
    """Tokenize and write documents in ascending ``doc_id`` order, each followed by ``end_id``; return the folder.

    Rows are not deduplicated. Null ids sort first, and ties are broken by a hash of the text. A null or empty text
    is written as ``end_id`` alone. Empty input produces an empty manifest.

    Args:
        output: A folder with no existing manifest, on a file system accessible to both Spark and PyArrow. Defaults
            to a new folder under the shared folder.
        percentile: The fraction of a block's token ids that must fit its bit width without patching.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, output_folder(spark, output, "tokens"))
    if files.exists(spark, manifest_path := files.join(folder, "manifest")):
        raise FileExistsError(f"{folder} already holds token files")
    write_partition = partial(
        _write_shard,
        folder=folder,
        encoder=broadcast_encoder(spark, tokenizer),
        end_id=end_id,
        percentile=percentile,
    )
    keyed_docs = docs.select(doc_id(), valid_utf8_text()).withColumns(
        {"tie": F.xxhash64("text"), "part": F.spark_partition_id()}
    )
    sorted_docs = keyed_docs.repartitionByRange(
        "doc_id", "tie", "part"
    ).sortWithinPartitions("doc_id", "tie")
    shards = store(
        sorted_docs.mapInArrow(
            write_partition,
            "shard long, file string, n_documents long, n_tokens long, n_bytes long",
        )
    )
    ranked_shards = rank_rows(shards, ["shard"], "number", add_up="n_tokens")
    ranked_shards.select(
        *shards.columns, (F.col("running_total") - F.col("n_tokens")).alias("start")
    ).write.parquet(manifest_path)
    return folder


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_file_system(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(files.join(path, entry["file"])) as file:
            reader = ShardReader(file)
            doc_starts = lengths_to_offsets(reader.documents["n_tokens"])
            for first, stop in chunk_ranges(
                reader.documents["n_tokens"], _TOKENS_PER_READ
            ):
                documents, offsets = (
                    reader.documents[first:stop],
                    doc_starts[first : stop + 1] - doc_starts[first],
                )
                ids = reader.ids(doc_starts[first], doc_starts[stop]).astype("<u4")
                columns = {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": entry["start"] + doc_starts[first:stop],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)
                    ],
                }
                if with_ids:
                    columns["ids"] = to_list_array(offsets, ids.astype(np.int64))
                yield pa.record_batch(columns)


def read_token_files(
    spark: SparkSession, folder: str | os.PathLike, with_ids: bool = True
) -> DataFrame:
    """Decode the shards in a folder into one row per document.

    The columns are ``doc_id``, ``start`` (the token offset in the whole stream), ``n_tokens`` (including the end id),
    ``ids_crc32`` (a checksum of the ids as little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``.
    """
    folder = files.qualify_path(spark, os.fspath(folder))
    manifest = spark.read.parquet(files.join(folder, "manifest"))
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<long>" * with_ids
    )
    return repartition_by_keys(manifest, "shard").mapInArrow(
        partial(_read_shards, folder=folder, with_ids=with_ids), schema
    )
