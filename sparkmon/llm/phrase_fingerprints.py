"""Lempel-Ziv phrase fingerprints for compression-based text similarity.

Each text is parsed as in LZ78, where the next phrase is the shortest one not yet in the dictionary. The
smallest phrase hashes form a bottom-k signature, and two signatures estimate the Jaccard similarity of
their dictionaries (Raff and Nicholas, 2017). These are column functions, so they need no shuffle and do
not affect other columns or the row count.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmon.llm.rows import utf8
from sparkmon.llm.tasks import values

SIGNATURE_SIZE = 128

# The shifts and multipliers of the SplitMix64 finalizer.
_HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def extract_phrases(text: bytes) -> set[int]:
    """Return a text's LZ78 dictionary. Each phrase is encoded in base 257 as a leading 1 followed by its bytes."""
    dictionary, phrase = set(), 1
    for byte in text:
        phrase = phrase * 257 + byte
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = 1
    return dictionary


def _compute_signature(text: bytes, size: int) -> np.ndarray:
    dictionary = extract_phrases(text)
    # Python hashes integers modulo 2^61 - 1, where powers of 256 cycle quickly, so phrases use base 257.
    hashes = np.fromiter(map(hash, dictionary), np.int64, len(dictionary)).view(
        np.uint64
    )
    for shift, multiplier in _HASH_MIX_STEPS:
        hashes = (hashes ^ (hashes >> shift)) * multiplier
    sorted_hashes = np.sort((hashes >> 33).astype(np.int32))
    return sorted_hashes[np.diff(sorted_hashes, prepend=-1) > 0][:size]


def phrase_signatures(*texts: str | Column, size: int = SIGNATURE_SIZE) -> list[Column]:
    """Return the ``size`` smallest phrase hashes of each text column, in ascending order.

    Texts are never truncated, and identical texts have identical signatures. A null or empty text has an
    empty signature. A text repeated in adjacent rows or columns is parsed only once.
    """

    @F.arrow_udf("array<array<int>>")
    def signatures_udf(*columns: pa.Array) -> pa.Array:
        cached_signature = lru_cache(maxsize=2 * len(columns))(
            partial(_compute_signature, size=size)
        )
        rows = zip(*map(values, columns), strict=True)
        return pa.array(
            [list(map(cached_signature, row)) for row in rows],
            pa.list_(pa.list_(pa.int32())),
        )

    signatures = signatures_udf(*map(utf8, texts))
    return [signatures[i] for i in range(len(texts))]


def likeness(a: Column, b: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the union's ``size`` smallest hashes found in both signatures.

    The result is exact if the union has at most ``size`` phrases, and is 1 if both signatures are empty.
    """
    sample = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    shared = F.array_intersect(F.array_intersect(a, b), sample)
    return F.coalesce(F.try_divide(F.size(shared), F.size(sample)), F.lit(1.0))


def as_hex(signature: Column) -> Column:
    """Format a signature as a string with eight lowercase hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(signature, lambda value: F.lpad(F.hex(value), 8, "0")), ""
        )
    )
