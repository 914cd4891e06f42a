"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every shingle hash below a fixed share of the hash range, so its size
follows the text's and two fingerprints sample the same shingles. The union of two is the
fingerprint of both texts together, and overlaps estimate containment even between a
sentence and a book. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One hash in so many is kept.
SCALE = 8


def _limit(scale: int) -> int:
    """Hashes below this one are the lowest ``1/scale`` of all."""
    return min(-(1 << 63) + (1 << 64) // scale, (1 << 63) - 1)


def fingerprint(text: Column | str, words: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    """Sorted distinct 64-bit hashes, the lowest ``1/scale`` of all that the text's shingles have.

    Case is ignored and words are parted by ASCII white space. A text with fewer words is one
    shingle. If no hash is low enough, the lowest of all is kept, so that only a null, empty or
    blank text has an empty fingerprint.
    """
    text = F.col(text) if isinstance(text, str) else text
    split = F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[\x09-\x0D\x20]+"), lambda w: w != "")
    below = F.lit(_limit(scale))

    def sketch(w: Column) -> Column:
        count = F.greatest(F.size(w) - words + 1, F.lit(1))
        shingles = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(words))))
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(_lowest(shingles, below))

    return _with(split, sketch)


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _lowest(hashes: Column, below: Column) -> Column:
    def choose(h: Column) -> Column:
        low = F.filter(h, lambda x: x < below)
        return _with(low, lambda kept: F.when(F.size(kept) > 0, F.sort_array(F.array_distinct(kept)))
                     .otherwise(F.array(F.array_min(h))))

    return _with(hashes, choose)


def merged(left: Column | str, right: Column | str, scale: int = SCALE) -> Column:
    """The fingerprint of two texts' shingles together, from fingerprints of the same scale.

    The one hash of a short text that was kept for want of a low one goes if the other text has any.
    """
    both = F.array_union(left, right)
    return F.when(F.size(both) == 0, both).otherwise(_lowest(both, F.lit(_limit(scale))))


def resemblance(left: Column | str, right: Column | str) -> Column:
    """Estimated share of the two texts' shingles that both have: 1 for equal fingerprints, also empty ones."""
    union = F.size(F.array_union(left, right))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / union)


def containment(part: Column | str, whole: Column | str) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too; 1 if ``part`` has none."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def as_text(sketch: Column | str) -> Column:
    """A fingerprint as a string of numbers parted by spaces."""
    sketch = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.array_join(sketch.cast("array<string>"), " ")
