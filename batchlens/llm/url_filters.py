"""Allowing and blocking URLs by pattern rules that are indexed by a literal token.

Each rule is a regular expression on host and path. Running every rule on every URL would
cost rules times URLs, so each rule is filed under the literal token it requires that is
rarest among the URLs; the tokens of a URL fetch its few candidate rules, and only those run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE = "struct<named: boolean, length: int, verdict: string, name: string, pattern: string>"
TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` (Java syntax) runs on the host and path joined; ``tokens`` are whole
    alphanumeric runs that every match contains. ``name`` is what results report, and of
    several matching rules the one with the longest name wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    named: bool = True


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule such as ``example.org/en/``: the host, all its subdomains, and paths with that start."""
    host, slash, path = site.partition("/")
    # The last run of the path may go on in a URL (``/en/1`` fits ``/en/12``), so it is no whole token.
    closed = path if not path or not path[-1].isalnum() else re.sub(f"{TOKEN}$", "", path)
    return UrlRule(
        site,
        verdict,
        rf"^(?:[^/]*\.)?{re.escape(host + slash + path)}",
        tuple(re.findall(TOKEN, host)) + tuple(re.findall(TOKEN, closed)),
    )


def phrase_rule(words: str, verdict: str, in_paths: bool = True) -> UrlRule:
    """A rule for hosts that contain these hyphenated words, between dots, hyphens or ends.

    ``free-bets`` fits ``best-free-bets.com``. With ``in_paths`` it also fits a whole part of
    a path, such as ``/free-bets/`` or ``/free_bets.html``, but no longer part: an article
    ``/free-bets-banned`` only speaks of them.
    """
    pattern = rf"^[^/]*?(?<![^.-]){re.escape(words)}(?![^./-])"
    if in_paths:
        pattern += rf"|/{'[-_]'.join(words.split('-'))}(?:\.html?)?(?:/|$)"
    return UrlRule(words, verdict, pattern, tuple(re.findall(TOKEN, words)), named=False)


# Words that alone tell a host's trade, and pairs of words that do so together.
UNWANTED_HOST_WORDS = "casino casinos poker porn porno xxx hentai viagra cialis warez adserver"
UNWANTED_PAIRS = (
    ("free best live online sports", "bet bets betting casino poker roulette slots"),
    ("buy cheap discount order", "cialis meds pills steroids viagra"),
    ("adult", "cams chat dating video videos x"),
    ("free hot live", "cams nudes porn sex"),
    ("ad ads", "banner click clicks server track tracker tracking"),
    ("link spam", "farm farms"),
)
DEFAULT_RULES = (
    *(phrase_rule(word, "block", in_paths=False) for word in UNWANTED_HOST_WORDS.split()),
    *(phrase_rule(f"{a}-{b}", "block") for first, second in UNWANTED_PAIRS for a in first.split() for b in second.split()),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty if it is NULL or has no ``://``."""
    whole = F.coalesce(url, F.lit(""))
    found = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(
        F.regexp_extract(whole, found, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return host, F.regexp_extract(whole, found, 2)


def judge_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...],
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    Site rules go before phrase rules; among several, the longest name wins, then
    ``block``. ``rule`` names the site rule that decided, else it is NULL; a URL that no
    rule fits, an empty or a NULL one gets ``default``. Each input row gives one result.
    Only the rules (a parameter) and the counts of their tokens are broadcast or held on
    the driver.
    """
    host, path = host_and_path(F.col(url_column))
    urls = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    wanted = sorted({t for r in rules for t in r.tokens})
    tokens = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN), F.lit(0)))
    counts = dict.fromkeys(wanted, 0)
    if wanted:
        used = urls.select(F.explode(tokens).alias("token")).where(F.col("token").isin(wanted))
        counts |= {r["token"]: r["n"] for r in used.groupBy("token").agg(F.count("*").alias("n")).collect()}
    index: dict[str, list[UrlRule]] = {}
    for rule in rules:
        # A rule without a literal token is a candidate for every URL; it is filed under "".
        key = min(rule.tokens, key=lambda t: (counts[t], t)) if rule.tokens else ""
        index.setdefault(key, []).append(rule)
    none = F.array().cast(f"array<{RULE}>")
    filed = [x for token, fits in index.items() for x in (F.lit(token), F.array(*map(_as_column, fits)))]
    lookup = F.create_map(*filed) if filed else F.create_map().cast(f"map<string, array<{RULE}>>")

    site = F.concat("host", "path")
    candidates = F.flatten(
        F.transform(F.concat(F.array(F.lit("")), tokens), lambda t: F.coalesce(F.try_element_at(lookup, t), none))
    )
    best = F.array_max(F.filter(candidates, lambda r: F.regexp_like(site, r["pattern"])))
    return urls.withColumn("best", best).select(
        id_column,
        "host",
        "path",
        F.when(F.col("best.named"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _as_column(rule: UrlRule) -> Column:
    """The rule as a struct whose order is its precedence: ``block`` sorts after ``allow``."""
    return F.struct(
        F.lit(rule.named).alias("named"),
        F.lit(len(rule.name)).alias("length"),
        F.lit(rule.verdict).alias("verdict"),
        F.lit(rule.name).alias("name"),
        F.lit(rule.pattern).alias("pattern"),
    )
