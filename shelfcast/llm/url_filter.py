"""Classify URLs against allow and block rules using hashed host-suffix and path-prefix expressions.

Each URL is expanded into the candidate expressions that a rule could match. Candidates are
equi-joined to the rules on a SHA-256 prefix, matches are verified against the full digest, and the
rule with the highest precedence is selected. URLs that no rule can distinguish share a match key
(the ``section`` column), which is expanded only once, so a hot host adds no extra matching cost.

The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A to Z lowercased, and
the path from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    expr,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from shelfcast.llm.bloom import build_bloom_filter
from shelfcast.llm.rows import pack_row, unpack_rows
from shelfcast.llm.words import ascii_lower, text_or_empty
from shelfcast.operators.joins import max_salt_buckets, hash_salt, union_by_name
from shelfcast.schema import require_columns
from shelfcast.session import fits_broadcast, materialize_to_parquet

ALLOW, BLOCK = "allow", "block"
_RULE_COLUMNS = ("host", "path", "verdict")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Stripped when normalizing a host: leading credentials, trailing dots and the port.
_HOST_STRIP_PATTERN = r"(?s)^.*@|(?<!\.)\.*+(?::\d*+)?\z"


@dataclass(frozen=True)
class UrlRules:
    """A materialized ``table`` of hashed rules, with their distinct host depths and path lengths.

    ``depths`` holds host label counts. ``folder_lengths`` holds the lengths of paths that end in a
    slash, and ``other_lengths`` the rest. Producing k distinct values takes about k * k / 2
    characters of rules, so these lists stay short even for large rule sets.
    """

    table: DataFrame
    prefix_bytes: int
    depths: list[int]
    folder_lengths: list[int]
    other_lengths: list[int]


def compile_rules(rules: DataFrame, prefix_bytes: int = 4) -> UrlRules:
    """Hash and materialize a ``host, path, verdict`` rule table of any size.

    A rule matches its host and all subdomains if the URL path starts with the rule path; a null
    path is treated as empty and matches every path. Rows without a host or a verdict are ignored,
    and any verdict other than ``allow`` or ``block`` raises ``ValueError``. Rules are deduplicated,
    and ``block`` takes precedence if a rule is listed with both verdicts.
    """
    require_columns(rules.columns, _RULE_COLUMNS, source="rules")
    if not 1 <= prefix_bytes <= 7:
        raise ValueError(f"prefix_bytes must be from 1 to 7, not {prefix_bytes}")
    host = col("host")
    path = col("path")
    verdict = col("verdict")
    normalized = rules.select(ascii_lower(host), text_or_empty("path"), verdict).toDF(
        *_RULE_COLUMNS
    )
    digest = _hash_host_and_path(host, path)
    rule = concat(host, path)
    precedence = struct(length(rule), length(host), rule.alias("rule"), verdict)
    valid_rules = normalized.filter((host != "") & verdict.isNotNull()).distinct()
    table = materialize_to_parquet(
        valid_rules.select(
            "*",
            _hash_prefix(digest, prefix_bytes).alias("prefix"),
            digest.alias("rule_digest"),
            precedence.alias("precedence"),
        ),
        "url-rules",
    )
    invalid_verdict, *depths_and_lengths = table.agg(
        F.min(when(~verdict.isin(ALLOW, BLOCK), verdict)),
        collect_set(size(split(host, r"\."))),
        collect_set(when(path.endswith("/"), length(path))),
        collect_set(when(~path.endswith("/"), length(path))),
    ).first()
    if invalid_verdict is not None:
        _require_verdict(invalid_verdict)
    return UrlRules(
        table.drop(*_RULE_COLUMNS), prefix_bytes, *map(sorted, depths_and_lengths)
    )


def classify_urls(pages: DataFrame, rules: UrlRules, default: str = ALLOW) -> DataFrame:
    """Add ``host, path, rule, verdict, decided_by`` to each row by ``url``, keeping duplicates.

    ``rule`` is the longest matching rule, formatted as host plus path; ties go to the longer host.
    If no rule matches, ``rule`` is null and matching falls back to the normalized URL: credentials,
    port and trailing dots removed, and ``/`` for an empty path. ``decided_by`` is the rule matched
    by either attempt; if there is none, the verdict is ``default``. Existing columns with these
    names are overwritten. Match keys are evaluated eagerly; pages are shuffled only if the matched
    keys are too large to broadcast.
    """
    output_columns = {
        name: col(name) for name in ("host", "path", "rule", "verdict", "decided_by")
    }
    return unpack_rows(_apply_rules(pages, rules, default), **output_columns)


def drop_blocked(pages: DataFrame, rules: UrlRules, default: str = ALLOW) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, with their original columns."""
    return unpack_rows(
        _apply_rules(pages, rules, default).filter(col("verdict") == ALLOW)
    )


def _apply_rules(pages: DataFrame, rules: UrlRules, default: str) -> DataFrame:
    require_columns(pages.columns, ("url",), source="pages")
    _require_verdict(default)
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        pack_row(),
        xxhash64(*sorted({"page_id", "url"}.intersection(pages.columns))).alias("lot"),
        ascii_lower(host).alias("host"),
        path.alias("path"),
    ).withColumn("section", _url_match_key(rules))
    decisions = materialize_to_parquet(
        _find_winning_rules(parsed.select("section").distinct(), rules), "url-sections"
    )
    decided_by = col("winner.precedence.rule")
    return _look_up(
        parsed, decisions, "section", "lot", keep_unmatched=True
    ).withColumns(
        {
            "rule": when(col("winner.as_written"), decided_by),
            "verdict": coalesce("winner.precedence.verdict", lit(default)),
            "decided_by": decided_by,
        }
    )


def _url_match_key(rules: UrlRules) -> Column:
    """Return the URL's distinct raw and normalized forms, truncated to what rules can match."""

    def truncate(host: Column, path: Column) -> Column:
        suffix = substring_index(host, ".", -max(rules.depths, default=0))
        prefix = left(path, coalesce(array_max(_prefix_lengths(path, rules)), lit(0)))
        return struct(suffix.alias("host"), prefix.alias("path"))

    host, path = col("host"), col("path")
    normalized = regexp_replace(host, _HOST_STRIP_PATTERN, ""), when(
        path == "", "/"
    ).otherwise(path)
    return array_distinct(array(truncate(host, path), truncate(*normalized)))


def _find_winning_rules(match_keys: DataFrame, rules: UrlRules) -> DataFrame:
    """Return the highest-precedence rule (``winner``) for each key that matches any rule."""
    host = col("spelling.host")
    path = col("spelling.path")

    def host_suffix(depth: Column) -> Column:
        return call_function("substring_index", host, lit("."), -depth)

    candidates = (
        match_keys.select("section", posexplode("section").alias("attempt", "spelling"))
        .withColumn(
            "suffix",
            explode(
                array_distinct(transform(_int_array_literal(rules.depths), host_suffix))
            ),
        )
        .withColumn("length", explode(_prefix_lengths(path, rules)))
        .withColumn("digest", _hash_host_and_path(col("suffix"), left(path, "length")))
        .select("section", "attempt", "digest")
        .withColumn("prefix", _hash_prefix(col("digest"), rules.prefix_bytes))
    )
    prefix_matches = _look_up(
        candidates, rules.table, "prefix", "section", keep_unmatched=False
    )
    # If a rule has both verdicts, "block" sorts last and therefore takes precedence.
    winner = F.max(struct((col("attempt") == 0).alias("as_written"), "precedence"))
    verified_matches = prefix_matches.filter(col("digest") == col("rule_digest"))
    return verified_matches.groupBy("section").agg(winner.alias("winner"))


def _look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_column: str,
    keep_unmatched: bool,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a materialized lookup table of any size.

    The lookup table is broadcast if it fits. Otherwise a Bloom filter keeps most unmatched rows out
    of the shuffle and the rest are salted, replicating lookup rows once per salt seen for the key.
    """
    how = "left" if keep_unmatched else "inner"
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)
    candidates, unmatched = build_bloom_filter(lookup_df, xxhash64(join_key)).split(
        df, xxhash64(join_key)
    )
    salted = candidates.withColumn(
        "salt", hash_salt([salt_column], max_salt_buckets(df.sparkSession))
    )
    salted_lookup = (
        salted.select(join_key, "salt")
        .distinct()
        .join(lookup_df.hint("merge"), join_key)
    )
    joined = salted.join(salted_lookup.hint("merge"), [join_key, "salt"], how).drop(
        "salt"
    )
    return union_by_name(joined, unmatched) if keep_unmatched else joined


def _prefix_lengths(path: Column, rules: UrlRules) -> Column:
    folder_lengths = F.filter(
        _int_array_literal(rules.folder_lengths), lambda n: substring(path, n, 1) == "/"
    )
    other_lengths = F.filter(
        _int_array_literal(rules.other_lengths), lambda n: n <= length(left(path, n))
    )
    return concat(folder_lengths, other_lengths)


def _hash_host_and_path(host: Column, path: Column) -> Column:
    """Hash host and path joined by ``#``, which is unambiguous because neither can contain it."""
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _hash_prefix(digest: Column, n_bytes: int) -> Column:
    return conv(F.hex(substring(digest, 1, n_bytes)), 16, 10).cast("bigint")


def _int_array_literal(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})").cast("array<int>")


def _require_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict must be {ALLOW} or {BLOCK}, not {verdict!r}")
