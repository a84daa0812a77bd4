"""URL filtering by pattern rules that are looked up by their rarest literal token.

A rule is a regular expression with the literal tokens that every URL it matches must
contain.  It is filed under the one that fewest URLs contain.  A URL's own tokens fetch
the rules filed under them, and only those run, so the work for a URL does not grow with
the length of the rule list.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.tables import read_table

TOKEN = re.compile("[a-z0-9]+")


class UrlRule(NamedTuple):
    """``pattern`` is searched in host and path; ``tokens`` are literals it cannot match without."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    is_site: bool = False


def site_rule(verdict: str, name: str) -> UrlRule:
    """A rule like ``example.net/en/``: this host and its subdomains, paths that start so."""
    host, slash, path = name.partition("/")
    pattern = r"\A(?:[^/?#]*\.)?" + re.escape(host) + re.escape(slash + path)
    return UrlRule(name, verdict, pattern, tuple(TOKEN.findall(host)), True)


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for URLs with ``word`` as a whole token of host or path."""
    return UrlRule(word, verdict, rf"(?<![a-z0-9]){word}(?![a-z0-9])", (word,))


SITE_RULES = (
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
)
# Words of gambling, adult and pill-selling addresses.
WORD_RULES = tuple(
    word_rule("block", w)
    for w in ("adult", "bet", "betting", "casino", "escort", "jackpot", "pharmacy", "poker", "porn", "sex", "slots",
              "viagra", "xxx")
)
RULES = SITE_RULES + WORD_RULES

JUDGED = T.StructType([T.StructField(n, T.StringType()) for n in ("host", "path", "rule", "verdict", "pattern")])


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters lower-cased) and path; both empty without a ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return host.encode().lower().decode(), path


def url_tokens(host: str, path: str) -> set[str]:
    return set(TOKEN.findall(host)) | set(TOKEN.findall(path.lower()))


def rule_index(rules: Sequence[UrlRule], urls_with: dict[str, int]) -> dict[str, list[UrlRule]]:
    """Rules by their token that the fewest URLs contain; ties go to the longest token."""
    index: dict[str, list[UrlRule]] = {}
    for rule in rules:
        if not rule.tokens:
            raise ValueError(f"rule {rule.name!r} has no literal token to be filed under")
        index.setdefault(min(rule.tokens, key=lambda t: (urls_with.get(t, 0), -len(t), t)), []).append(rule)
    return index


def judge_url(url: str | None, index: dict[str, list[UrlRule]], compiled: dict[str, re.Pattern]) -> tuple:
    """Host, path, site rule, verdict and the word rule that decided, if one did.

    The longest matching site rule wins; without one any word rule decides, the first
    by name; a URL that no rule fits is allowed.
    """
    host, path = split_url(url)
    fitting = []
    for token in url_tokens(host, path):
        for rule in index.get(token, ()):
            where = host + path if rule.is_site else (host + path).lower()
            if rule.pattern not in compiled:
                compiled[rule.pattern] = re.compile(rule.pattern)
            if compiled[rule.pattern].search(where):
                fitting.append(rule)
    if not fitting:
        return host, path, None, "allow", None
    best = min(fitting, key=lambda r: (not r.is_site, -len(r.name) if r.is_site else 0, r.name))
    return host, path, best.name if best.is_site else None, best.verdict, None if best.is_site else best.name


def token_counts(pages: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """URLs that contain each token of ``rules``; as many rows as the rules have tokens."""
    wanted = sorted({t for rule in rules for t in rule.tokens})
    found = F.array_intersect(F.split(F.lower(F.col("url")), "[^a-z0-9]+"), F.array(*[F.lit(t) for t in wanted]))
    counts = pages.select(F.explode(found).alias("token")).groupBy("token").count()
    return {row["token"]: row["count"] for row in counts.collect()}


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """``page_id`` and the judgement of ``url`` for every row of ``pages``.

    ``rule`` names the site rule that fits, else NULL; ``pattern`` the word rule that
    decided.  NULL and unusable URLs have an empty host and path and are allowed.
    """
    index = rule_index(rules, token_counts(pages, rules))

    @F.pandas_udf(JUDGED)
    def judged(urls: pd.Series) -> pd.DataFrame:
        compiled: dict[str, re.Pattern] = {}
        return pd.DataFrame([judge_url(u, index, compiled) for u in urls], columns=JUDGED.names)

    return pages.select("page_id", judged("url").alias("j")).select("page_id", "j.*")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, folder, "pages"))
