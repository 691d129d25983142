"""Byte-level BPE encoding and decoding of documents, using a SentencePiece model built from a ranks file.

The model is serialised once and broadcast; its size is proportional to the vocabulary. Each task splits its texts into
pre-tokens and applies the merges once per distinct pre-token. Decoding maps the characters of each piece back to bytes.
Both directions are a single stateless pass with no shuffle, so failed tasks can safely be retried.
"""

import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from funnelbook.llm.arrays import (
    SLICE_BYTES,
    slice_batches,
    flat,
    to_list_array,
    chunk_ranges,
)
from funnelbook.llm.corpus import doc_id, valid_utf8_text
from funnelbook.llm.piece_model import (
    chars_to_bytes,
    bytes_to_chars,
    read_ranks,
    serialise_model,
)
from funnelbook.llm.pre_tokens import SPLIT_PATTERN, Splitter

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class Codec:
    """A loaded BPE model that encodes and decodes Arrow arrays. A token's id is its rank."""

    def __init__(self, model: bytes, splitter: Splitter) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._splitter = splitter
        piece_ids = list(range(self._processor.unk_id()))
        self._ranks = -np.array(self._processor.get_score(piece_ids), np.int32)
        self._tokens = chars_to_bytes(pa.array(self._processor.id_to_piece(piece_ids)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. The input must not contain nulls."""
        pre_tokens = self._splitter.split(texts)
        piece_ids, offsets = flat(
            self._pieces(pre_tokens.vocabulary).take(pre_tokens.ids)
        )
        return to_list_array(offsets[pre_tokens.offsets], self._ranks[piece_ids])

    def _pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each pre-token. An exact vocabulary match is one token, even if no merges produce it."""
        vocab_indices = pc.index_in(pre_tokens.cast(pa.large_binary()), self._tokens)
        in_vocab = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        oov_strings = (
            bytes_to_chars(pre_tokens.filter(~in_vocab))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        merged_pieces = pa.array(
            self._processor.encode(oov_strings, num_threads=1), _TOKEN_IDS_TYPE
        )
        single_pieces = to_list_array(
            np.arange(in_vocab.sum() + 1), vocab_indices.drop_null()
        )
        take_indices = (
            np.where(
                in_vocab, len(merged_pieces) + np.cumsum(in_vocab), np.cumsum(~in_vocab)
            )
            - 1
        )
        return pa.concat_arrays([merged_pieces, single_pieces]).take(take_indices)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to bytes. Return null for a list that is null or contains a null or unknown id."""
        tokens = self._tokens.take(pc.index_in(ids.values, pa.array(self._ranks))).cast(
            pa.binary()
        )
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(to_list_array(ids.offsets, tokens), b""),
            None,
        )


def _get_codec(model_bc: Broadcast) -> Codec:
    """Load the codec once per Python worker by caching it in the broadcast value, which persists across tasks."""
    if "codec" not in model_bc.value:
        model_bc.value["codec"] = Codec(
            model_bc.value["model"], model_bc.value["splitter"]
        )
    return model_bc.value["codec"]


class BytePairTokenizer:
    """BPE tokenizer that converts between DataFrames of text and DataFrames of token ids.

    Each input row produces one output row, even if its id is null or duplicated, and empty input produces empty output.
    Other columns are ignored. There are no special tokens: '<|endoftext|>' is encoded as ordinary text.

    Args:
        ranks: A token-to-rank mapping, or the path to a ranks file, which is only read on the driver. Defaults to
            :data:`DEFAULT_RANKS_FILE` in the directory given by the TOKENIZER_DIR environment variable.
        pattern: The pre-tokenization regex, without capturing groups. Each match is encoded independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int] | str | os.PathLike | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if not isinstance(ranks, Mapping):
            ranks = read_ranks(
                ranks or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
            )
        self._shared = spark.sparkContext.broadcast(
            {"model": serialise_model(ranks), "splitter": Splitter.of(pattern)}
        )

    def encode(self, docs: DataFrame, decode_again: bool = False) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each full text. Null or empty text produces an empty array.

        Args:
            decode_again: Also return the round-tripped bytes as ``decoded``, which avoids a second Python worker.
        """
        model_bc = self._shared

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                ids = _get_codec(model_bc).encode(batch["text"])
                decoded = (
                    {"decoded": _get_codec(model_bc).decode(ids)}
                    if decode_again
                    else {}
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids, **decoded}
                )

        schema = "doc_id long, ids array<int>" + (
            ", decoded binary" if decode_again else ""
        )
        return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
            encode_batches, schema
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the bytes ``decoded`` from ``ids``, which may end in the middle of a character.

        ``decoded`` is null if ``ids`` is null or contains a null or out-of-vocabulary id.
        """
        model_bc = self._shared

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, stop in chunk_ranges(
                    np.diff(batch["ids"].offsets), SLICE_BYTES
                ):
                    chunk = batch[start:stop]
                    yield pa.record_batch(
                        {
                            "doc_id": chunk["doc_id"],
                            "decoded": _get_codec(model_bc).decode(chunk["ids"]),
                        }
                    )

        ids = F.col("ids").try_cast("array<int>").alias("ids")
        return encoded_df.select(doc_id(), ids).mapInArrow(
            decode_batches, "doc_id long, decoded binary"
        )
