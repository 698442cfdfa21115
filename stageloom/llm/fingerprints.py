"""Document fingerprints that scale with the document: the shingle hashes below a threshold.

Every text keeps the same share of the hash space, so the sketch of a passage is a subset of the
sketch of any text that contains it, however long. That makes containment measurable between very
unequal texts, and the sketch of a collection is the union of its members' sketches.
Everything here is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.llm.frames import WORD_PATTERN, bind, text_or_empty

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class Sketcher:
    """Makes sketches that keep one in ``scale`` of the shingles of ``shingle_words`` words.

    A sketch is a sorted array of distinct hashes. Only those of one sketcher can be compared.
    """

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.scale < 1 or self.shingle_words < 1:
            raise ValueError("scale and shingle_words must be at least 1")

    def sketch(self, text: Column) -> Column:
        """The sketch of a text, whatever its case and white space.

        A null or blank text has an empty sketch. A text shorter than a shingle is one shingle.
        A text with no hash below the threshold keeps its least hash, so that short texts still
        differ from each other; they are too short to be found inside longer ones.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
        )
        return bind(bind(words, self._shingle_hashes), self._retained)

    def merge(self, *sketches: Column) -> Column:
        """The sketch of all shingles of several texts, from their sketches. Null ones are empty."""
        return bind(F.flatten(F.array_compact(F.array(*sketches))), self._retained)

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, self.shingle_words)), 1
            )

        last_start = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        hashes = F.transform(F.sequence(F.lit(1), last_start), hash_at)
        return F.when(F.size(words) > 0, hashes).otherwise(
            F.array().cast("array<bigint>")
        )

    def _retained(self, hashes: Column) -> Column:
        def up_to(limit: Column) -> Column:
            return F.sort_array(
                F.array_distinct(F.filter(hashes, lambda value: value <= limit))
            )

        return bind(
            F.greatest(F.array_min(hashes), F.lit(_MAX_HASH // self.scale)), up_to
        )


def resemblance(first: Column, second: Column) -> Column:
    """The estimated Jaccard similarity of two sketched texts; 1 if both are empty."""
    shared = F.size(F.array_intersect(first, second))
    either = F.size(F.array_union(first, second))
    return F.coalesce(F.try_divide(shared, either), F.lit(1.0))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has; 1 if it has none."""
    shared = F.size(F.array_intersect(part, whole))
    return F.coalesce(F.try_divide(shared, F.size(part)), F.lit(1.0))


def sketch_to_hex(sketch: Column) -> Column:
    """A sketch as text: sixteen hexadecimal digits for each hash."""
    return F.lower(
        F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def fingerprint_documents(
    docs: DataFrame,
    text_column: str = "text",
    compare_with: Mapping[str, str] | None = None,
    sketcher: Sketcher = Sketcher(),
) -> DataFrame:
    """Add ``fingerprint``, the sketch of each text, and compare it with other texts of its row.

    For each label and text column of ``compare_with`` there are ``{label}_fingerprint``,
    ``near_{label}`` (resemblance) and ``within_{label}`` (containment in that text).
    Every row, repeated or not, gives one row, and nothing is shuffled.
    """
    others = compare_with or {}
    sources = {"fingerprint": text_column} | {
        f"{k}_fingerprint": v for k, v in others.items()
    }
    measures = {
        f"{prefix}_{label}": measure(
            F.col("fingerprint"), F.col(f"{label}_fingerprint")
        )
        for label in others
        for prefix, measure in (("near", resemblance), ("within", containment))
    }
    sketches = {
        name: sketcher.sketch(text_or_empty(source)) for name, source in sources.items()
    }
    return docs.withColumns(sketches).withColumns(measures)
