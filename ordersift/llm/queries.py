"""Queries that run the corpus operators with production parameters on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url, html). Large values are returned as digests
so that runs can be compared. Queries that train a model flag the rows excluded from training as
`held_out` so that accuracy can be measured.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.llm.decontamination import find_benchmark_overlap
from ordersift.llm.documents import extract_words
from ordersift.llm.language_id import fit_dictionaries, identify_languages
from ordersift.llm.near_dedup import find_near_duplicate_groups
from ordersift.llm.packing import pack_documents
from ordersift.llm.quality import fit_quality_model, score_quality
from ordersift.llm.substring_dedup import remove_duplicate_substrings
from ordersift.llm.training import in_fold
from ordersift.llm.url_filters import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from ordersift.sources.tables import constant_table, read_table

END_OF_DOCUMENT_ID = 2

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 20-word windows; return word counts and a digest of the remaining words."""
    remaining_text = F.array_join(extract_words(F.col("text")), " ")
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_table(spark, folder, "documents"), END_OF_DOCUMENT_ID)
    return with_checksums(pieces).drop("ids")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality from its text and length, holding out 25% from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    labels = _read_labels(spark, folder, "quality").filter(~held_out)
    model = fit_quality_model(docs, labels, metadata=["n_chars"])
    return score_quality(docs, model).select(*_prediction_columns(held_out, 0.7))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict and matching `URL_RULES` entry. Unmatched pages are allowed."""
    rules = constant_table(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_table(spark, folder, "pages"), rules)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates (75% similarity on 5-word shingles) and flag the documents to keep."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict document languages and flag low-margin predictions, holding out 25% from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    return identify_languages(docs, fit_dictionaries(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so that readers can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
