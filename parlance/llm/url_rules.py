"""Allowing and blocking URLs by rules.

Rules are indexed by the rarest literal token of their pattern. The tokens of a
URL fetch the rules filed under them, and only those run regular expressions, so
a URL costs about the same however many rules there are.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from parlance.llm.arrow import add_columns

TOKEN = re.compile(r"[a-z0-9]+")


def pieces(text: str) -> set[str]:
    """All runs of four characters inside the tokens of a text, marked by a star."""
    return {f"*{token[i:i + 4]}" for token in TOKEN.findall(text.lower()) for i in range(len(token) - 3)}


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with all its subdomains, and for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def regex(self) -> str:
        return rf"(?:[^\n]*\.)?{re.escape(self.host)}\n{re.escape(self.path)}"

    def tokens(self) -> set[str]:
        """Tokens that every fitting URL holds whole."""
        inner = TOKEN.findall(self.host.lower())
        # The last token of a path prefix may go on in the URL.
        return {*inner, *re.findall(r"[a-z0-9]+(?=[^a-z0-9])", self.path.lower())}


@dataclass(frozen=True)
class PatternRule:
    """A verdict for URLs whose path or host holds ``pattern``, in which ``*`` stands for anything.

    In a host, ends of the pattern without ``*`` are ends of a run of letters and digits.
    """

    pattern: str
    verdict: str
    part: str = "path"

    @property
    def name(self) -> str:
        return self.pattern

    def regex(self) -> str:
        if self.part == "host":
            first = "" if self.pattern.startswith("*") else r"(?:[^\n]*[^a-z0-9\n])?"
            last = "" if self.pattern.endswith("*") else r"(?![a-z0-9])"
            return first + r"[^\n]*".join(map(re.escape, self.pattern.split("*"))) + last
        return r"[^\n]*\n.*" + ".*".join(map(re.escape, self.pattern.split("*")))

    def tokens(self) -> set[str]:
        """Tokens that every fitting URL holds whole; if there are none, pieces of tokens that it holds."""
        if self.part == "host":
            whole = {*re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", self.pattern)}
        else:
            whole = {*re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", self.pattern.lower())}
        return whole or pieces(self.pattern)


# Pages that hold forms and listings rather than prose.
PAGE_PATTERNS = tuple(PatternRule(p, "block") for p in (
    "/cart/", "/checkout/", "/login/", "/register/", "/search/", "/wp-admin/", "/wp-json/"))

# Words in the names of hosts for gambling, adult content, pills, spam and advertising.
HOST_PATTERNS = tuple(PatternRule(p, "block", "host") for p in (
    "*casino*", "bet", "bets", "betting", "bingo", "gambling", "jackpot", "lottery", "poker", "roulette", "slots",
    "sportsbook", "*porn*", "adult", "escort", "escorts", "hentai", "nude", "nudes", "sex", "xxx",
    "*viagra*", "cialis", "levitra", "pharmacy", "pills", "tramadol", "xanax",
    "linkfarm", "spam", "spammer", "ad", "adclick", "ads", "adserver", "adservice", "advert", "advertising",
    "adverts", "banners", "doubleclick", "popads", "popunder"))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A to Z in lower case) and path; both empty for null or without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    page = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = page.partition("/")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path


class RuleIndex:
    """Rules filed under their rarest token, or piece of one; those with neither are tried on every URL."""

    def __init__(self, rules: Iterable[SiteRule | PatternRule]):
        rules = list(dict.fromkeys(rules))
        common = Counter(t for r in rules for t in r.tokens())
        self.by_token: dict[str, list] = defaultdict(list)
        for rule in rules:
            key = min(rule.tokens(), key=lambda t: (common[t], -len(t), t), default="")
            self.by_token[key].append((rule, re.compile(rule.regex(), re.DOTALL)))

    def best(self, host: str, path: str) -> SiteRule | PatternRule | None:
        """The fitting rule: site rules before patterns, then the longest, then by name."""
        page = f"{host}\n{path}"
        tokens = {"", *TOKEN.findall(page.lower()), *pieces(page)}
        fits = [rule for t in tokens & self.by_token.keys()
                for rule, regex in self.by_token[t] if regex.match(page)]
        return min(fits, key=lambda r: (isinstance(r, PatternRule), -len(r.name), r.name, r.verdict),
                   default=None)


URL_FIELDS = T.StructType([T.StructField("host", T.StringType(), False),
                           T.StructField("path", T.StringType(), False),
                           T.StructField("rule", T.StringType()),
                           T.StructField("verdict", T.StringType(), False)])


def judge_urls(df: DataFrame, rules: Iterable[SiteRule | PatternRule], url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Append ``host``, ``path``, the site ``rule`` that decided (else null) and the ``verdict``.

    The longest fitting site rule decides; without one a pattern rule may, and
    ``otherwise`` holds for the rest. Null, empty and odd URLs have an empty host
    and path, which only rules for those fit. Repeated rows are judged alike;
    columns with the names of the new ones are replaced.
    """
    rules = tuple(rules)

    def make():
        index = RuleIndex(rules)

        def run(urls: list[str | None]) -> list[pa.Array]:
            rows = []
            for host, path in map(split_url, urls):
                rule = index.best(host, path)
                site = rule.name if isinstance(rule, SiteRule) else None
                rows.append((host, path, site, rule.verdict if rule else otherwise))
            return [pa.array(c, pa.string()) for c in zip(*rows)]
        return run

    return add_columns(df, url_col, URL_FIELDS, make, rows=4096)
