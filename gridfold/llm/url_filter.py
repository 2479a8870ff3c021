"""URL filtering with explicit allow/block rules, falling back to host reputation."""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from gridfold.llm.beta_prior import (
    posterior_lower_bound,
    overall_rate,
    posterior_rate,
    fit_prior_strength,
)
from gridfold.llm.corpus import unique_column_name
from gridfold.llm.hot_keys import LookupTable
from gridfold.runtime import materialize

# Common multi-label public suffixes. Pass the full Public Suffix List for a real crawl.
COMPOUND_SUFFIXES = tuple(
    "ac.uk co.uk gov.uk org.uk com.au com.br com.cn co.in co.jp co.nz co.za".split()
)

# Words that are typical of gambling, pharmacy, adult and advertising spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    z_score: float = 1.645,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Assign each page a verdict from the longest matching rule, falling back to its host's reputation.

    ``labelled_pages`` has the columns ``url`` and ``is_bad``. A host is blocked if the lower bound of its bad-page rate
    exceeds ``max_bad_rate``. Ties between rules of equal length go to the longer host, then to ``block``.

    Adds ``host``, ``path``, ``rule`` (the matching rule's host and path, or null), ``verdict``, ``bad_rate`` and
    ``bad_rate_bound``, replacing existing columns with those names. A null URL, or one without ``://``, has an empty
    host and path, and the empty host is scored like any other. A null ``is_bad`` is treated as unlabelled. Rows are not
    deduplicated, URLs are never truncated, and empty input produces empty output.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is allow or block")
    host = url_host(col(url_col))
    path = url_path(col(url_col))
    unlabelled = pages.select(
        col(url_col).alias("url"), lit(None).cast("boolean").alias("is_bad")
    )
    reputation = estimate_host_reputation(
        labelled_pages.select("url", "is_bad").unionByName(unlabelled),
        z_score,
        suffixes,
    )

    reputation_col = unique_column_name(pages, "reputation")
    lower_bound = col(reputation_col)["bad_rate_bound"]
    rule = _longest_matching_rule(col("host"), col("path"), rules)
    result_columns = {
        "rule": concat(rule["host"], rule["path"]),
        "verdict": coalesce(
            rule["verdict"],
            when(lower_bound > max_bad_rate, "block").otherwise("allow"),
        ),
        "bad_rate": col(reputation_col)["bad_rate"],
        "bad_rate_bound": lower_bound,
    }
    joined = LookupTable(reputation, "host").join(
        pages, host, reputation_col, spread_by=struct(id_col, url_col)
    )
    return (
        joined.withColumns({"host": host, "path": path})
        .withColumns(result_columns)
        .drop(reputation_col)
    )


def estimate_host_reputation(
    pages: DataFrame,
    z_score: float = 1.645,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate each host's bad-page rate and its lower bound from the ``url`` and ``is_bad`` columns.

    Uses hierarchical shrinkage with a beta-binomial prior fitted per level: suffix towards the overall rate, registered
    domain towards its suffix, and host towards its domain. A host without labels inherits its domain's rate.
    """
    host_counts = pages.groupBy(url_host(col("url")).alias("host")).agg(
        F.count("is_bad").alias("trials"), count_if("is_bad").alias("failures")
    )
    hosts = materialize(
        host_counts.withColumns(_domain_and_suffix(col("host"), suffixes))
    )
    levels, rates = ("suffix", "domain", "host"), None
    for depth, level in enumerate(levels):
        groups = hosts.groupBy(*levels[: depth + 1]).agg(
            *(F.sum(name).alias(name) for name in ("trials", "failures"))
        )
        if rates is None:
            prior_mean = lit(overall_rate(hosts))
        else:
            groups = LookupTable(rates, "name").join(
                groups, col(levels[depth - 1]), "parent", spread_by=level
            )
            prior_mean = col("parent.rate")
        strength = fit_prior_strength(groups, prior_mean)
        rates = groups.select(
            col(level).alias("name"),
            "trials",
            posterior_rate(prior_mean, strength).alias("rate"),
        )
    lower_bound = posterior_lower_bound(col("rate"), strength, z_score).alias(
        "bad_rate_bound"
    )
    return rates.select(
        col("name").alias("host"), "trials", col("rate").alias("bad_rate"), lower_bound
    )


def looks_like_spam(html: Column, spam_words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return a noisy spam label: true if the page has a spam word or a word ending in a symbol run, null if null."""
    return html.rlike(
        rf"(?i)\b(?:{'|'.join(map(re.escape, spam_words))})\b|\p{{L}}[#*$%&]{{3}}"
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII letters only."""
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def _domain_and_suffix(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Return a host's registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    hostname = regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^[\d.]+$|^\[")
    suffix_labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        suffix_labels = when(
            substring_index(hostname, ".", -count).isin(*suffixes), count
        ).otherwise(suffix_labels)

    def last_labels(count: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -count)

    return {
        # Hosts never contain a slash, so the prefix prevents collisions with real domain names.
        "domain": when(is_ip_address, concat(lit("/"), hostname)).otherwise(
            last_labels(suffix_labels + 1)
        ),
        "suffix": when(is_ip_address, "").otherwise(last_labels(suffix_labels)),
    }


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = (
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(*(lit(value).alias(name) for name, value in rule._asdict().items())),
        )
        for rule in ranked
    )
    return coalesce(
        *matches, lit(None).cast("struct<verdict:string,host:string,path:string>")
    )
