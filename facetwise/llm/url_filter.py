"""URL filtering with allow and block rules on host and path, for rule lists of any size.

``www.example.org/en/1`` has the key ``org.example.www./en/1``. A host and its subdomains then match
the prefix ``org.example.``, and a path on that host matches the prefix ``org.example./en/``. One
range join finds the rule hosts that equal a URL's host or are parent domains of it, and a second
finds those hosts' rules that match its path.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from facetwise.llm.prefix_join import prefix_join
from facetwise.sources.storage import Workspace, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column, bare: bool = False) -> Column:
    """Extract the lowercased host after the first ``://``. If ``bare``, strip user info, port and trailing dot."""
    host = _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )
    return regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?\z", "") if bare else host


def extract_path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _reversed_host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path, returning host_key, key and a ``value`` that sorts by precedence."""
    host = _ascii_lower(col("host").cast("string"))
    path = coalesce("path", lit(""))
    is_valid = (
        host.rlike(r"^[^/?#]+\z")
        & path.rlike(r"^(/[^?#]*)?\z")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    rule_text = concat("host", "path")
    precedence = struct(
        length(rule_text).alias("length"),
        length("host").alias("host_length"),
        rule_text.alias("rule"),
        "verdict",
    )
    return (
        rules.filter(is_valid)
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(
            when(bool_or(col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        .withColumn("host_key", _reversed_host_key(col("host")))
        .select(
            "host_key",
            concat("host_key", "path").alias("key"),
            precedence.alias("value"),
        )
    )


def _find_best_matching_rules(keys_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (key, rule, verdict) for the best match of each distinct URL key, omitting unmatched keys."""
    rule_hosts_df = rules.select(
        col("host_key").alias("key"), col("host_key").alias("value")
    ).distinct()
    # Rules never contain "?", so the suffix does not affect matching. It keeps probes distinct and carries the URL key.
    probe_key = concat("value", regexp_extract("key", "(?s)/.*", 0), lit("?"), "key")
    probes_df = materialize(
        prefix_join(keys_df, rule_hosts_df).select(probe_key.alias("key")), "probes"
    )
    return (
        prefix_join(probes_df, rules)
        .groupBy(substring_index("key", "?", -1).alias("key"))
        .agg(F.max("value").alias("value"))
        .select("key", "value.rule", "value.verdict")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bare_hosts: bool = False,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to each row.

    A rule (host, path, verdict) matches its host and all subdomains if its path is a prefix of the
    URL's path; an empty or null path matches every path. The longest host + path takes precedence,
    then the longer host, then block over allow. If no rule matches, ``rule`` is null and the verdict
    is ``default``. With ``bare_hosts``, user info, port and trailing dot are stripped from the URL's
    host before matching.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Rules with a
    missing host, an invalid path or an unknown verdict are ignored. All rows are preserved, including
    duplicates, and either input may be empty. Other columns are passed through, so prune unneeded
    ones first. Existing columns with the same names as the four new ones are overwritten.
    """
    host = extract_host(col(url), bare_hosts)
    path = extract_path(col(url))
    keyed_df = pages.select(
        concat(_reversed_host_key(host), path).alias("key"), struct("*").alias("cells")
    )
    with Workspace(pages.sparkSession, "url-filter") as workspace:
        keys_df = materialize(keyed_df.select("key").distinct(), "keys")
        matches_df = workspace.keep(
            _find_best_matching_rules(
                keys_df, materialize(_normalize_rules(rules), "rules")
            )
        )
    url_field = col("cells")[url]
    annotated_row = (
        col("cells")
        .withField("host", extract_host(url_field, bare_hosts))
        .withField("path", extract_path(url_field))
        .withField("rule", col("rule"))
        .withField("verdict", coalesce("verdict", lit(default)))
    )
    return (
        keyed_df.join(matches_df, "key", "left")
        .select(annotated_row.alias("cells"))
        .select("cells.*")
    )
