"""Detect benchmark contamination in documents with a prefix-filtered set join in native Spark.

Each window of a benchmark item is a set of shingles, each with its offset in the window. If a
document span contains `needed` of a window's `n` shingles, it contains at least one of any
`n - needed + 1` of them. Only that many, the rarest in the corpus, are joined with the documents
(Chaudhuri et al., 2006; Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). A match determines the window's alignment. If the aligned window fits inside the document,
the candidate is verified by comparing the words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.llm.documents import (
    ascii_lower,
    deduplicate_by_id,
    null_to_empty,
    extract_words,
)
from ordersift.operators.joins import join_lookup
from ordersift.workspace import checkpoint_eagerly

# After lowercasing, a word is a sequence of a-z, digits and non-ASCII characters.
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BITMAP_SLOTS = 2**21


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment_percent: int = 100,
) -> DataFrame:
    """Find the word spans in each document's `text` that match a window of a benchmark item.

    `benchmark` has columns `item_id` and `text`. A non-empty item shorter than a window is treated
    as a single window. A window matches where at least `containment_percent` of its shingles appear
    at the expected offsets; 100 requires an exact match. ASCII case and punctuation are ignored.

    Returns one row per document with `doc_id`, `n_words`, `n_hit`, the matched `spans` (`start`
    word and `length`) and the sorted matching `item_ids`. The corpus is scanned twice, to count the
    benchmark's shingles and to match them, and no text is shuffled.

    Null or empty text in either table has no words, and long texts are never truncated. Items with
    identical text are all reported, a duplicate `item_id` is reported once, and an item with a null
    id contributes hits but is not listed. Null and duplicate `doc_id`s are handled by
    `deduplicate_by_id`. An empty corpus returns no rows, and an empty benchmark matches nothing.
    """
    if min(window_words, shingle_words) < 1 or not 0 < containment_percent <= 100:
        raise ValueError(
            "Windows and shingles have words, and containment is a percentage"
        )
    words = extract_words(ascii_lower(null_to_empty("text")), ALPHANUMERIC_WORD).alias(
        "words"
    )
    item_windows = checkpoint_eagerly(
        _windows(benchmark.select("item_id", words), window_words)
    )
    shingles = checkpoint_eagerly(
        _build_window_shingles(item_windows.select("window").distinct(), shingle_words)
    )
    widths = sorted(row.width for row in shingles.select("width").distinct().collect())

    corpus = deduplicate_by_id(docs).select(F.col("doc_id").cast("long"), words)
    candidates = _find_candidate_shingles(
        corpus, shingles, widths or [shingle_words], reach=window_words - 1
    )
    prefixes = checkpoint_eagerly(
        _select_prefix_shingles(shingles, candidates, containment_percent)
    )
    doc_matches = checkpoint_eagerly(
        _verify_occurrences(join_lookup(candidates, prefixes, ["shingle"], "left"))
    )

    matched_windows = doc_matches.select("doc_id", F.explode("windows").alias("window"))
    matched_items = join_lookup(matched_windows, item_windows, ["window"]).groupBy(
        "doc_id"
    )
    matched_items = matched_items.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return doc_matches.join(matched_items, "doc_id", "left").select(
        "doc_id",
        F.col("n_words").cast("long"),
        _count_covered_words(F.col("spans")).alias("n_hit"),
        "spans",
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    start = F.explode(F.sequence(F.lit(1), last_start))
    window_starts = items.filter(F.size("words") > 0).withColumn("at", start)
    window = F.slice("words", F.col("at"), window_words).alias("window")
    return window_starts.select("item_id", window).distinct()


def _build_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode windows into shingles with their `offset`. A short window gets a narrower shingle."""
    with_width = windows.withColumn(
        "width", F.least(F.size("window"), F.lit(shingle_words))
    )
    offsets = F.explode(F.sequence(F.lit(0), F.size("window") - F.col("width")))
    shingle = _shingle_hash(F.col("window"), F.col("offset"), shingle_words)
    return with_width.withColumn("offset", offsets).withColumn("shingle", shingle)


def _shingle_hash(words: Column, start: Column, max_width: int) -> Column:
    offsets = range(max_width)
    return F.xxhash64(
        *(F.when(F.col("width") > k, F.get(words, start + k)) for k in offsets)
    )


def _find_candidate_shingles(
    corpus: DataFrame, shingles: DataFrame, widths: Sequence[int], reach: int
) -> DataFrame:
    """Return document shingles that may match the benchmark, with the words within `reach`.

    A Bloom filter, capped at `BITMAP_SLOTS` longs regardless of benchmark size, drops most other
    shingles during the scan. The first position always passes, so every document keeps a row.
    """
    slot = F.pmod("shingle", F.lit(BITMAP_SLOTS)).alias("slot")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.shiftright("shingle", shift) % 64
        )
        for shift in (32, 40, 48)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bitmap = checkpoint_eagerly(
        shingles.groupBy(slot).agg(F.bit_or(mask).alias("bits"))
    )

    doc_shingles = (
        corpus.select("*", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("width", F.explode(F.lit(list(widths))))
        .withColumn(
            "shingle", _shingle_hash(F.col("words"), F.col("position"), max(widths))
        )
    )
    may_match = F.col("bits").bitwiseAND(mask) == mask
    candidates = doc_shingles.select("*", slot).join(
        F.broadcast(bitmap), "slot", "left"
    )
    candidates = candidates.filter(may_match | (F.coalesce("position", F.lit(0)) == 0))
    context_start = F.greatest(F.col("position") - reach, F.lit(0))
    return candidates.select(
        "doc_id",
        "position",
        "shingle",
        may_match.alias("may_match"),
        F.size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * reach + 1).alias("context"),
    )


def _select_prefix_shingles(
    shingles: DataFrame, candidates: DataFrame, containment_percent: int
) -> DataFrame:
    """Select enough of each window's rarest shingles that any match must contain at least one."""
    frequencies = candidates.filter("may_match").groupBy("shingle").count()
    by_frequency_asc = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "shingle", "offset"
    )
    n_shingles = F.size("window") - F.col("width") + 1
    ranked = shingles.join(frequencies, "shingle", "left").withColumns(
        {
            "rank": F.row_number().over(by_frequency_asc),
            "needed": F.ceil(n_shingles * containment_percent / 100),
        }
    )
    return ranked.filter(F.col("rank") <= n_shingles - F.col("needed") + 1).drop(
        "count", "rank"
    )


def _verify_occurrences(candidates: DataFrame) -> DataFrame:
    """Verify candidates word by word and collect the matching `spans` and `windows` per document."""
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    width = F.col("width")

    def shingle_matches_at(offset: Column) -> Column:
        doc_words = F.slice(
            "context", start - F.col("context_start") + offset + 1, width
        )
        return doc_words == F.slice("window", offset + 1, width)

    is_in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    n_matching = F.size(
        F.filter(F.sequence(F.lit(0), length - width), shingle_matches_at)
    )
    flagged = candidates.withColumn(
        "occurs", F.when(is_in_bounds, n_matching >= F.col("needed"))
    )
    span = F.struct(start.alias("start"), length.alias("length"))
    return flagged.groupBy("doc_id", "n_words").agg(
        F.sort_array(F.collect_set(F.when(F.col("occurs"), span))).alias("spans"),
        F.collect_set(F.when(F.col("occurs"), F.col("window"))).alias("windows"),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        stop = F.greatest(acc["stop"], span["start"] + span["length"])
        n_new_words = stop - F.greatest(acc["stop"], span["start"])
        return F.struct((acc["total"] + n_new_words).alias("total"), stop.alias("stop"))

    initial = F.struct(F.lit(0).alias("total"), F.lit(0).alias("stop"))
    return F.aggregate(spans, initial, merge_span)["total"].cast("long")
