"""Allow or block URLs by pattern rules, using a token equi-join instead of a cross join.

A pattern is a host, optionally followed by a path starting with ``/``. It matches URLs on that host
or its subdomains whose path starts with the pattern's path. ``*`` matches any characters within the
host or within the path. ``^`` matches a token boundary; tokens are ASCII alphanumeric runs.

Each rule is indexed by whichever of its literal tokens is least frequent among the URLs. URLs are
joined to candidate rules by token, and only those rules are evaluated as regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.columns import aliased_exprs
from ringtrace.llm.expressions import lower_ascii, matches, null_to_empty
from ringtrace.llm.tables import null_safe_lookup
from ringtrace.runtime.scratch import materialize

RULES_SCHEMA = "pattern string, verdict string, priority int"
ALLOW, BLOCK = "allow", "block"

TOKEN = "[A-Za-z0-9]+"
# A token adjacent to a wildcard may be only a substring of the URL's token.
WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Added to every URL as the fallback join key for rules without a whole token.
MATCH_ALL_TOKEN = ""


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``host``, ``path`` and the best matching rule (``RULES_SCHEMA``) per (page_id, url).

    Precedence is by highest priority, then longest pattern, then block over allow, then the pattern
    that sorts last. If no rule matches, ``pattern`` and ``priority`` are null and ``verdict`` is
    ``default``. The host is everything between ``://`` and the path, with ASCII letters lowercased;
    paths are compared exactly. A URL that is null or lacks ``://`` has an empty host and path.
    Duplicate rows are preserved. Rules with a null pattern or verdict are ignored, and a null
    priority defaults to 0.
    """
    url_regex = r"://([^/?#]*)([^?#]*)"
    urls = pages.select(
        "page_id",
        lower_ascii(F.regexp_extract(null_to_empty("url"), url_regex, 1)).alias("host"),
        F.regexp_extract(null_to_empty("url"), url_regex, 2).alias("path"),
    )
    host_and_path = F.concat("host", "path")
    token_array = F.array_append(
        F.array_distinct(matches(host_and_path, TOKEN)), MATCH_ALL_TOKEN
    )
    url_tokens = urls.withColumn("token", F.explode(token_array))
    best_matches = (
        url_tokens.join(index_rules(rules, url_tokens), "token")
        .where(F.regexp_like(host_and_path, F.col("regex")))
        .groupBy(*urls.columns)
        .agg(
            *aliased_exprs(
                winner="max(struct(priority, length(pattern), verdict, pattern))"
            )
        )
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    joined = null_safe_lookup(urls, best_matches, urls.columns)
    return joined.select(*urls.columns, "winner.pattern", "winner.priority", verdict)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Deduplicate rules and add each rule's ``regex`` and rarest ``token`` in ``url_tokens``."""
    host = lower_ascii(F.substring_index("pattern", "/", 1))
    path = F.regexp_extract("pattern", "(?s)/.*", 0)
    regex = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        _as_regex(host, wildcard="[^/]*"),
        F.lit("(?![^/])"),
        _as_regex(path, wildcard=".*"),
    )
    prefix_pattern = F.concat(host, F.when(path == "", "/").otherwise(path), F.lit("*"))
    rule_tokens = rules.dropna(subset=["pattern", "verdict"]).select(
        "pattern",
        "verdict",
        F.coalesce("priority", F.lit(0)).alias("priority"),
        F.explode_outer(matches(prefix_pattern, WHOLE_TOKEN)).alias("token"),
    )
    rarest_token = (
        f"coalesce(min(struct(coalesce(count, 0), token)).token, '{MATCH_ALL_TOKEN}')"
    )
    return materialize(
        rule_tokens.join(url_tokens.groupBy("token").count(), "token", "left")
        .groupBy("pattern", "verdict", "priority")
        .agg(*aliased_exprs(token=rarest_token))
        .withColumn("regex", regex)
    )


def _as_regex(pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return F.replace(
        F.replace(escaped, F.lit("^"), F.lit(TOKEN_BOUNDARY)),
        F.lit("*"),
        F.lit(wildcard),
    )
