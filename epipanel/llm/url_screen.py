"""Screen URLs with host rules and a weighted vocabulary.

Host rules come first: a rule is a host and the start of a path, fits that
host and its subdomains, and the longest fitting rule decides.  All other URLs
are judged by their words.  One Aho-Corasick pass counts the strict and soft
terms of a URL, each only where no letter adjoins it; one strict term or
several distinct soft ones block the URL.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from .batches import map_rows

STRICT_TERMS = (
    "porn", "porno", "xxx", "hentai", "camgirl", "camgirls", "escorts", "milf", "bukkake", "creampie", "cheap-pills", "viagra", "cialis",
)
SOFT_TERMS = (
    "adult", "sex", "sexy", "nude", "naked", "erotic", "fetish", "casino", "poker", "betting", "jackpot", "slots", "pills", "pharmacy",
    "cheap", "replica", "warez", "crack", "keygen", "torrent", "payday", "loans", "dating", "hookup",
)
SOFT_TERMS_TO_BLOCK = 2


class Rule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), slash + path


class UrlScreen:
    """The rules by host, and the automaton of all terms."""

    def __init__(self, rules: Iterable[Rule], strict: Iterable[str], soft: Iterable[str], enough: int):
        import ahocorasick

        self.by_host: dict[str, list[Rule]] = {}
        for rule in rules:
            self.by_host.setdefault(rule.host, []).append(rule)
        self.enough = enough
        self.terms = ahocorasick.Automaton()
        for term in soft:
            self.terms.add_word(term, (term, False))
        for term in strict:
            self.terms.add_word(term, (term, True))
        self.terms.make_automaton()

    def rule_for(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; ``block`` wins between equal ones."""
        labels, fitting = host.split("."), []
        for i in range(len(labels)):
            fitting += [r for r in self.by_host.get(".".join(labels[i:]), ()) if path.startswith(r.path)]
        return max(fitting, key=lambda r: (len(r.host) + len(r.path), r.verdict == "block"), default=None)

    def terms_in(self, url: str) -> tuple[list[str], list[str]]:
        """Distinct strict and soft terms of a URL that stand apart from other letters."""
        text, found = url.lower(), (set(), set())
        if len(self.terms):
            for last, (term, is_strict) in self.terms.iter(text):
                start = last - len(term) + 1
                if not text[last + 1:last + 2].isalpha() and not (start and text[start - 1].isalpha()):
                    found[not is_strict].add(term)
        return sorted(found[0]), sorted(found[1])

    def judge(self, url: str | None) -> tuple:
        """Host, path, rule, verdict, strict terms and soft terms of a URL."""
        host, path = host_and_path(url)
        rule = self.rule_for(host, path)
        strict, soft = self.terms_in(url or "")
        verdict = rule.verdict if rule else "block" if strict or len(soft) >= self.enough else "allow"
        return host, path, rule and rule.host + rule.path, verdict, strict, soft


def screen_urls(pages: DataFrame, rules: Iterable[Rule] = (), strict_terms: Iterable[str] = STRICT_TERMS, soft_terms: Iterable[str] = SOFT_TERMS,
                soft_terms_to_block: int = SOFT_TERMS_TO_BLOCK, key: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict on every URL.

    Returns ``key``, ``host``, ``path``, ``rule`` (the rule that decided, else
    null), ``verdict`` (``allow`` or ``block``), ``strict_terms`` and
    ``soft_terms``.  A null or empty URL, or one without ``://``, has an empty
    host and path and fits no rule; a null one has no terms and is allowed.
    Every input row gives one row; other columns are ignored.
    """
    parts = tuple(rules), tuple(strict_terms), tuple(soft_terms), soft_terms_to_block

    def prepare():
        judge = UrlScreen(*parts).judge
        return lambda one, address: (one, *judge(address))

    key_type = pages.schema[key].dataType.simpleString()
    return map_rows(pages.select(key, url), prepare, f"`{key}` {key_type}, host string, path string, rule string, verdict string, "
                    "strict_terms array<string>, soft_terms array<string>")
