"""FracMinHash document sketches, implemented as native Spark expressions.

A sketch retains every shingle hash in the lowest `1 / scale` of the hash range. Unlike a fixed-size
sketch it grows with the text, and each shingle is sampled independently of the rest of the text.
The union of sketches therefore equals the sketch of the union, and containment can be estimated
between texts of very different sizes (Broder, "On the resemblance and containment of documents",
1997; Irber et al., FracMinHash, 2022).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.llm.documents import ascii_lower, extract_words

SCALE = 8
SHINGLE_WORDS = 5


def fingerprint_documents(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id` and the `fingerprint` of `text` for every row, without a shuffle.

    Rows are processed independently: null ids and duplicates pass through, and empty input returns
    no rows.
    """
    sketch = fingerprint(F.col("text").cast("string"), scale, shingle_words)
    return docs.select("doc_id", sketch.alias("fingerprint"))


def fingerprint(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a struct of the retained `hashes`, sorted ascending, and a `digest` of all the words.

    Text is split on ASCII whitespace, A-Z is lowercased, and nothing is truncated. A text shorter
    than a shingle is treated as a single shingle. Null or empty text retains no hashes. The digest
    distinguishes texts that are too short to retain a hash.
    """
    if scale < 1 or shingle_words < 1:
        raise ValueError("The scale and the words of a shingle are at least 1")

    def build_sketch(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = [F.get(words, start + offset) for offset in range(shingle_words)]
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        hashes = F.when(F.size(words) > 0, F.transform(starts, hash_shingle)).otherwise(
            F.array()
        )
        retained = F.filter(hashes, lambda value: value <= (2**63 - 1) // scale)
        return F.struct(
            F.xxhash64(words).alias("digest"),
            F.sort_array(F.array_distinct(retained)).alias("hashes"),
        )

    # Bind the words to a lambda argument so the text is tokenized once, not once per shingle.
    return F.transform(F.array(extract_words(ascii_lower(text))), build_sketch)[0]


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Merge two fingerprints by taking the union of their hashes and combining their digests."""
    digests = F.sort_array(F.array(left["digest"], right["digest"]))
    hashes = F.sort_array(F.array_union(left["hashes"], right["hashes"]))
    return F.struct(F.xxhash64(digests).alias("digest"), hashes.alias("hashes"))


def estimate_containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in `part` that are also in `whole`, regardless of size."""
    return _overlap_ratio(part, whole, F.size(part["hashes"]))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets."""
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return _overlap_ratio(left, right, union_size)


def format_fingerprint(sketch: Column) -> Column:
    """Format a fingerprint in hexadecimal as `digest:hash,hash,...`."""
    hashes = F.array_join(
        F.transform(sketch["hashes"], lambda value: F.hex(value)), ","
    )
    return F.concat(F.hex(sketch["digest"]), F.lit(":"), hashes)


def _overlap_ratio(left: Column, right: Column, total: Column) -> Column:
    """Divide the intersection size by `total`. If `total` is 0, return 1 for equal digests, else 0."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    digests_match = left["digest"] == right["digest"]
    return F.coalesce(
        F.try_divide(intersection_size, total), digests_match.cast("double")
    )
