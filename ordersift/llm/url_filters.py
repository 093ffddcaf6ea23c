"""Match URLs against allow and block rules on hosts and paths, using built-in Spark functions.

Each URL is expanded into candidate match keys, each a host suffix followed by a path prefix. The
candidates are equi-joined to the rules on a SHA-256 hash prefix. The full digest then confirms each
match, and the matching rule with the highest precedence is selected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.llm.documents import ascii_lower, null_to_empty
from ordersift.operators.joins import join_lookup
from ordersift.workspace import checkpoint_eagerly

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return `page_id`, the `host` and `path` of `url`, `rule` and `verdict` for each page row.

    The host follows the first `://` and is ASCII-lowercased; the path ends before `?` or `#`.
    `rules` must follow `RULE_SCHEMA`. A rule matches its host and all subdomains when its path is
    a prefix of the URL's path. The longest rule takes precedence; ties go to block rules, then to
    the last in alphabetical order. If none matches, `rule` is null and the verdict is `default`.

    A URL that is null, empty or missing `://` has an empty host and path and matches no rule. URLs
    of any length are only expanded at the host depths and path lengths present in the rules. Null
    ids and duplicate rows are preserved. Empty input returns an empty DataFrame. A rule with a null
    path matches every path. Rules with no host, an unknown verdict or a non-empty path without a
    leading `/` are ignored.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("A hash prefix has 1 to 7 bytes")

    def get_hash_prefix(digest_col: str) -> Column:
        hex_digits = F.substring(digest_col, 1, 2 * prefix_bytes)
        return F.conv(hex_digits, 16, 10).cast("long").alias("prefix")

    unique_rules = checkpoint_eagerly(_deduplicate_rules(rules))
    depths, lengths = unique_rules.agg(
        F.collect_set("depth"), F.collect_set("length")
    ).first()

    urls = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 1)).alias(
            "host"
        ),
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 2).alias("path"),
    )
    host_suffixes = [
        F.substring_index("host", ".", -depth) for depth in sorted(depths or [1])
    ]
    path_prefixes = [
        F.substring("path", 1, length) for length in sorted(lengths or [0])
    ]
    candidates = (
        urls.select(
            "*",
            F.posexplode(F.array_distinct(F.array(host_suffixes))).alias("i", "suffix"),
        )
        .select(
            "*",
            F.posexplode(F.array_distinct(F.array(path_prefixes))).alias(
                "j", "beginning"
            ),
        )
        .select(
            *urls.columns,
            (F.col("i") + F.col("j") == 0).alias("is_first"),
            F.sha2(F.concat("suffix", "beginning"), 256).alias("digest"),
        )
        .select("*", get_hash_prefix("digest"))
    )
    # One row per hash prefix avoids join fan-out, so each page keeps exactly one `is_first` row.
    rule_buckets = unique_rules.groupBy(get_hash_prefix("rule_digest")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule_digest", "precedence"))).alias(
            "rules"
        )
    )
    matched_rule = F.try_element_at("rules", F.col("digest"))
    best_matches = (
        join_lookup(candidates, checkpoint_eagerly(rule_buckets), ["prefix"], "left")
        .filter(F.col("is_first") | matched_rule.isNotNull())
        .groupBy(*urls.columns)
        .agg(F.max(matched_rule).alias("best"), F.count_if("is_first").alias("n_rows"))
    )
    return best_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).select(
        *urls.columns,
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path. "block" sorts after "allow", so it wins ties."""
    valid_rules = (
        rules.select(
            ascii_lower(null_to_empty("host")).alias("host"),
            null_to_empty("path"),
            "verdict",
        )
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .filter(F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(r"\A(/|\z)"))
    )
    rule = F.concat("host", "path")
    precedence = F.struct(F.length(rule).alias("size"), "verdict", rule.alias("rule"))
    unique_rules = valid_rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    return unique_rules.select(
        F.sha2(rule, 256).alias("rule_digest"),
        precedence.alias("precedence"),
        F.size(F.split("host", r"\.")).alias("depth"),
        F.length("path").alias("length"),
    )
