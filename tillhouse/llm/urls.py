"""URL allowlist and blocklist filtering that matches all rules in a single pass over the URL."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    translate,
    try_url_decode,
)

from tillhouse.llm.columns import make_batch_udf, sanitize_text, with_struct_fields
from tillhouse.llm.wildcards import GlobAutomaton

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule that matches a host and its subdomains when the URL path starts with `path`.

    Both parts use `GlobAutomaton` syntax. A trailing `$` anchors `path` to the end of the URL path.
    """

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def glob(self) -> str:
        """Return the glob pattern to match against `.<host><path>`."""
        path = (
            self.path.removesuffix("$") if self.path.endswith("$") else self.path + "**"
        )
        return f"*.{self.host}{path}"


# Hostname keywords that indicate gambling, adult, pharmacy, advertising or spam sites.
BLOCKED_HOST_KEYWORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
# Extensions of files with no natural-language content, and session-specific pages.
ASSET_EXTENSIONS = (
    "css",
    "exe",
    "gif",
    "gz",
    "iso",
    "jpg",
    "js",
    "mp3",
    "mp4",
    "png",
    "zip",
)
SESSION_PAGES = (
    "cart",
    "checkout",
    "login",
    "logout",
    "signup",
    "wp-admin",
    "wp-login.php",
)

DEFAULT_BLOCK_RULES = (
    *(
        UrlRule("block", f"{prefix}{keyword}{suffix}")
        for keyword in BLOCKED_HOST_KEYWORDS
        for prefix in ("", "*-")
        for suffix in (".*", "-*")
    ),
    *(UrlRule("block", "*", f"/**.{extension}$") for extension in ASSET_EXTENSIONS),
    *(
        UrlRule("block", "*", f"/{page}{suffix}")
        for page in SESSION_PAGES
        for suffix in "$/"
    ),
)


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    fallback_rules: Iterable[UrlRule] = DEFAULT_BLOCK_RULES,
    url: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` columns without a shuffle.

    The host extends from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The
    path continues to the next `?` or `#`. Both are empty if the URL is null or has no `://`. `rule`
    is the longest match in `rules` before normalisation; block rules take precedence on ties.

    If nothing matches, `rule` is null and the normalised URL is matched against both `rules` and
    `fallback_rules`, so ports, userinfo and percent-encoding cannot bypass the filter. URLs that
    still have no match are allowed.
    """
    rules = list(rules)
    host, path = (
        regexp_extract(sanitize_text(url), URL_PARTS_PATTERN, group) for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    parsed_df = with_struct_fields(
        pages, struct(host.alias("host"), path.alias("path"))
    )
    raw_matcher = _UrlRuleMatcher(rules)
    normalized_matcher = _UrlRuleMatcher([*rules, *fallback_rules])

    def match_rules(raw_urls: pa.Array, normalized_urls: pa.Array) -> pa.Array:
        rule, verdict = raw_matcher.longest_fit(raw_urls)
        _, fallback_verdict = normalized_matcher.longest_fit(normalized_urls)
        verdict = pc.coalesce(verdict, fallback_verdict, "allow")
        return pa.StructArray.from_arrays([rule, verdict], ["rule", "verdict"])

    match_result = make_batch_udf(match_rules, "rule string, verdict string")(
        concat(lit("."), "host", "path"),
        concat(lit("."), normalize_host(col("host")), normalize_path(col("path"))),
    )
    return with_struct_fields(parsed_df, match_result)


def normalize_host(host: Column) -> Column:
    """Percent-decode and lowercase a host, stripping any userinfo, port and trailing dot."""
    return lower(regexp_replace(_percent_decode(host), r"(?s)^.*@|\.?(:\d*)?\z|/", ""))


def normalize_path(path: Column) -> Column:
    """Return an absolute, percent-decoded path without `.` segments or repeated slashes."""
    return regexp_replace(concat(lit("/"), _percent_decode(path)), r"/(?:\.?/)++", "/")


def _percent_decode(component: Column) -> Column:
    return coalesce(try_url_decode(replace(component, lit("+"), lit("%2B"))), component)


class _UrlRuleMatcher:
    """Rules compiled into an automaton, ordered so the first match has the highest precedence."""

    def __init__(self, rules: list[UrlRule]):
        sorted_rules = sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", rule)
        )
        self.automaton = GlobAutomaton([rule.glob() for rule in sorted_rules])
        self.names = pa.array(map(str, sorted_rules), pa.string())
        self.verdicts = pa.array([rule.verdict for rule in sorted_rules], pa.string())

    def longest_fit(self, urls: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the name and verdict of each URL's longest matching rule, or nulls if none."""
        matches = self.automaton.first_match(urls)
        rule_indices = pa.array(matches, mask=matches < 0)
        return self.names.take(rule_indices), self.verdicts.take(rule_indices)
