"""Tests for URL rules and for glob matching against regular expressions. All hosts are synthetic."""

import random
import re

import pyarrow as pa

from tests.llm.texts import make_documents_df, collect_sorted
from tillhouse.llm import queries, wildcards
from tillhouse.llm.urls import UrlRule, apply_url_rules

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
CASES = {
    "http://a.example.net/en/1?x#y": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "https://WWW.Example.NET/EN/": ("www.example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "ftp://net/": ("net", "/", "net/", "block"),
    "http://example.com/de/x://y": (
        "example.com",
        "/de/x://y",
        "example.com/de/",
        "block",
    ),
    "http://casino.example.org/fr/": ("casino.example.org", "/fr/", "org/fr/", "allow"),
    "http://example.com/a.net/": ("example.com", "/a.net/", None, "allow"),
    "http://É.example.com?/de/": ("É.example.com", "", None, "allow"),
    "http://roads.example.com/\n": ("roads.example.com", "/\n", None, "allow"),
    "http://example.net": ("example.net", "", None, "block"),
    "http://me@example.com.:80//%64e/": (
        "me@example.com.:80",
        "//%64e/",
        None,
        "block",
    ),
    "http://top-casino.example.com/": ("top-casino.example.com", "/", None, "block"),
    "http://example.com/a/b.zip": ("example.com", "/a/b.zip", None, "block"),
    "http://example.com/"
    + "%" * 20_000: ("example.com", "/" + "%" * 20_000, None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_automaton_with_multiword_state_matches_regex(monkeypatch):
    monkeypatch.setattr(wildcards, "STATE_WORDS_AT_ONCE", 1_000)
    rng = random.Random(4)
    fragments = ["a", "b", "é", "/", "?", "a*", "b**", r"\*"]
    patterns = [
        "".join(rng.choices(fragments, k=rng.randrange(3, 8))) for _ in range(150)
    ]
    patterns += ["ab" * 70, ""]
    strings = ["".join(rng.choices("abé/*", k=rng.randrange(9))) for _ in range(2_000)]
    strings += ["ab" * 70, "ab" * 69]

    def compile_glob(pattern: str) -> re.Pattern:
        tokens = re.findall(r"\*\*|\\.|.", pattern)
        return re.compile("".join(GLOB_TO_REGEX.get(token, token) for token in tokens))

    regexes = list(enumerate(map(compile_glob, patterns)))
    expected = [
        next((n for n, regex in regexes if regex.fullmatch(s)), -1) for s in strings
    ]
    automaton = wildcards.GlobAutomaton(patterns)
    assert automaton.words > 10 and len(set(expected)) > 30
    assert automaton.first_match(pa.array(strings)[5:]).tolist() == expected[5:]


def test_url_rules_return_host_path_rule_and_verdict(spark):
    pages = make_documents_df(spark, CASES, "host", "rule").withColumnRenamed(
        "text", "url"
    )
    result = collect_sorted(apply_url_rules(pages, queries.SITE_RULES))
    assert [(row.host, row.path, row.rule, row.verdict) for row in result] == list(
        CASES.values()
    )


def test_block_rule_wins_ties_and_empty_rules_allow_all(spark):
    pages = make_documents_df(spark, ["http://a.example/x"] * 2)
    tied_rules = [UrlRule("allow", "a.example"), UrlRule("block", "?.example")]
    assert [
        row.verdict for row in apply_url_rules(pages, tied_rules, url="text").collect()
    ] == ["block"] * 2
    assert apply_url_rules(pages, [], [], url="text").first().verdict == "allow"
    assert (
        apply_url_rules(make_documents_df(spark, []), tied_rules, url="text").collect()
        == []
    )
