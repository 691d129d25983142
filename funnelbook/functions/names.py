"""Normalize company names, the only join key shared by the CRM and the ledger."""

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each accented Latin letter to the base letter of its NFD decomposition.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def without_accents(name: Column | str) -> Column:
    """Strip accents from Latin letters, handling both precomposed characters and combining marks."""
    without_marks = F.regexp_replace(name, r"(?<=\p{IsLatin})\p{M}+", "")
    return F.translate(
        without_marks,
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )


def normalize_name(name: Column | str, legal_forms: Sequence[str]) -> Column:
    """Lowercase a name, normalize its separators and strip a trailing legal form. Return null if nothing remains.

    Runs of letters and digits are joined by single spaces, so padding and punctuation style do not affect the result.
    """
    cleaned_name = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))
    legal_suffix_pattern = rf"(?:\A| )(?:{'|'.join(map(re.escape, legal_forms))})\z"
    return F.nullif(F.regexp_replace(cleaned_name, legal_suffix_pattern, ""), F.lit(""))
