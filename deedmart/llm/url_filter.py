"""URL filtering with pattern rules indexed by their rarest literal token, using only built-in Spark functions.

Each URL is tokenized and joined to an inverted index of rules, and only the candidate rules' regular expressions
are evaluated. The cost per URL is therefore nearly independent of the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
    xxhash64,
)

from deedmart.llm.expressions import ascii_lower
from deedmart.operators.skew import lookup_join
from deedmart.storage.scratch import materialize

# Each rule is a (verdict, pattern) pair. See filter_urls for the pattern syntax.
SITE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Paths that rarely contain prose, regardless of host.
GENERIC_RULES = (
    ("block", "*/ads/"),
    ("block", "*/cart/"),
    ("block", "*/cgi-bin/"),
    ("block", "*/checkout/"),
    ("block", "*/login/"),
    ("block", "*/wp-admin/"),
    ("block", "*/wp-login.php"),
)

# Catch-all token added to every URL. Rules with no literal token are indexed under it.
_ANY = ""


def create_rule_table(
    spark: SparkSession,
    rules: Sequence[tuple[str, str]] = (*SITE_RULES, *GENERIC_RULES),
) -> DataFrame:
    """Build a rules DataFrame for :func:`filter_urls` from a short list. Prefer reading long lists from a file."""
    entries = array(*[struct(lit(verdict), lit(rule)) for verdict, rule in rules])
    typed_entries = entries.cast("array<struct<verdict: string, rule: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_entries))


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each row's ``url`` against ``rules``, a DataFrame with ``verdict`` and ``rule`` columns.

    A rule is a host followed by a path prefix, in which ``*`` is a wildcard. It matches that host and its subdomains,
    or any host if none is given. If several rules match, those with a host take precedence, then the longest,
    then ``block`` over ``allow``.

    Returns the input as the struct ``row``, with ``host``, ``path``, the best matching ``rule`` or null, whether that
    rule is ``generic`` (has no host), and its ``verdict``, falling back to ``default``. All input rows are preserved,
    including duplicates. A null URL, or one without ``://``, has an empty host and path. Rules with nulls are ignored.
    """

    def extract_url_part(group_idx: int) -> Column:
        return coalesce(
            regexp_extract("url", r"://([^/?#]*)([^?#]*)", group_idx), lit("")
        )

    parsed = pages.select(
        struct("*").alias("row"),
        ascii_lower(extract_url_part(1)).alias("host"),
        extract_url_part(2).alias("path"),
        xxhash64("page_id", "url").alias("spread"),
    )
    addresses = materialize(parsed.select("host", "path").distinct())
    address = concat("host", "path")
    tokens = array_union(
        regexp_extract_all(address, lit("[A-Za-z0-9]+"), 0), array(lit(_ANY))
    )
    postings = addresses.select(
        "host", "path", address.alias("address"), explode(tokens).alias("token")
    )

    rule_index = materialize(index_rules(rules, postings))
    candidates = lookup_join(
        postings, rule_index, ["token"], "inner", spread_by="address"
    )
    precedence = struct(~col("generic"), length("rule"), "verdict", "rule", "generic")
    matches = candidates.filter(regexp_like("address", "expression"))
    best_matches = materialize(
        matches.groupBy("host", "path").agg(F.max(precedence).alias("winner"))
    )
    return lookup_join(
        parsed, best_matches, ["host", "path"], spread_by="spread"
    ).select(
        "row",
        "host",
        "path",
        "winner.rule",
        "winner.generic",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Add each rule's regex as ``expression``, and its least frequent token in ``postings`` as ``token``.

    An alphanumeric sequence is not used as a token if it is adjacent to a ``*`` or ends the rule's path, because it
    may be part of a longer token in a URL.
    """
    host = ascii_lower(regexp_extract("rule", r"^[^/*]*", 0))
    path = regexp_replace("rule", r"^[^/*]*", "")
    glob_pattern = concat(
        host, when(path.startswith("/"), "").otherwise("/"), path, lit("*")
    )
    literals = regexp_extract_all(
        glob_pattern, lit(r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"), 0
    )
    rule_tokens = (
        rules.select("verdict", "rule")
        .dropna()
        .withColumn("token", explode_outer(literals))
    )
    token_counts = rule_tokens.join(
        postings.groupBy("token").count(), "token", "left"
    ).fillna({"count": 0, "token": _ANY})
    rarest_tokens = token_counts.groupBy("verdict", "rule").agg(
        F.min(struct("count", "token"))["token"].alias("token")
    )

    host_regex = when(host == "", "[^/]*+").otherwise(
        concat(lit(r"(?:[^/]*\.)?"), _escape_regex(host))
    )
    path_regex = replace(_escape_regex(path), lit(r"\*"), lit(".*?"))
    rule_regex = concat(lit("(?s)^"), host_regex, lit("(?![^/])"), path_regex)
    return rarest_tokens.withColumns({"expression": rule_regex, "generic": host == ""})


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
