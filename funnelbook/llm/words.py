"""Splits a batch of texts into dictionary-encoded words, so expensive operations run once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from funnelbook.llm.arrays import (
    flatten_bytes,
    is_run_start,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

TERM_CHARACTERS = r"\p{L}\p{N}\p{M}"

# Scripts written without spaces between words. In UTF-8 their characters all have a leading byte of E0 or higher.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded word lists: list ``i`` is ``vocabulary`` indexed by ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of strings, dropping empty strings."""
        values = lists.flatten()
        offsets = lists.offsets.to_numpy()
        non_empty = pc.binary_length(values).to_numpy() > 0
        encoded = values.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(non_empty)[offsets - offsets[0]],
        )

    def rewrite(self, replacements: pa.ListArray) -> "Words":
        """Replace each word with a list of words; ``replacements`` has one list per vocabulary entry."""
        parts = Words.of(replacements)
        lengths = np.diff(parts.offsets)[self.ids]
        ids = parts.ids[concat_ranges(parts.offsets[self.ids], lengths)]
        return Words(parts.vocabulary, ids, lengths_to_offsets(lengths)[self.offsets])

    def distinct(self) -> "Words":
        """Deduplicate the words within each list."""
        pairs = np.sort(parent_indices(self.offsets) << 32 | self.ids)
        is_first = is_run_start(pairs)
        return Words(
            self.vocabulary,
            pairs[is_first] & 0xFFFFFFFF,
            lengths_to_offsets(is_first)[self.offsets],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each vocabulary entry."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def to_arrow(self) -> pa.ListArray:
        """Decode to Arrow lists of strings."""
        return to_list_array(self.offsets, self.vocabulary.take(self.ids))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    return Words.of(pc.ascii_split_whitespace(texts))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into terms: lowercased runs of letters and digits."""
    words = split_words(pc.ascii_lower(texts))
    return words.rewrite(
        pc.split_pattern_regex(
            pc.utf8_lower(words.vocabulary), f"[^{TERM_CHARACTERS}]+"
        )
    )


def split_unspaced_scripts(terms: Words) -> Words:
    """Split scripts written without spaces into one term per character, so a whole clause is not a single term."""
    if flatten_bytes(terms.vocabulary)[0].max(initial=0) < 0xE0:
        return terms
    return terms.rewrite(
        pc.ascii_split_whitespace(
            pc.replace_substring_regex(
                terms.vocabulary, _UNSPACED_SCRIPT_PATTERN, r" \0 "
            )
        )
    )


def with_stems(terms: pa.Array, *lengths: int) -> pa.ListArray:
    """Return each term with one stem per length: its prefix plus ``*``, or '' if the term is no longer than that."""
    forms = [terms]
    for length in lengths:
        stems = pc.utf8_replace_slice(
            pc.utf8_slice_codeunits(terms, 0, length), length, length, "*"
        )
        forms.append(
            pc.if_else(
                pc.greater(pc.utf8_length(terms), length),
                stems,
                pa.scalar("", terms.type),
            )
        )
    interleaved = np.arange(len(forms) * len(terms)).reshape(len(forms), -1).T.ravel()
    return to_list_array(
        len(forms) * np.arange(len(terms) + 1),
        pa.concat_arrays(forms).take(interleaved),
    )
