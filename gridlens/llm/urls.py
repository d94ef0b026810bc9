"""URL rules, found by their rarest literal token.

Each rule is a regular expression with the tokens that every URL it matches must hold.
It is filed under that one of them which the fewest URLs have. A URL's tokens fetch the
rules worth trying, so its cost doesn't grow with the number of rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``name`` is set on site rules only; of those that match, the longest decides."""

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    name: str | None = None


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains and every path with the given start."""
    host, _, path = site.partition("/")
    # The path may go on after its last letters, so a token there may be part of a longer one.
    whole = re.sub(rf"{TOKEN}$", "", f"{host}/{path}")
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}"
    return Rule(pattern, tuple(re.findall(TOKEN, whole)), verdict, site)


# Sites whose verdict is fixed, then signs of advertising, tracking and log-in pages.
SITES = (
    site_rule("org/", ALLOW),
    site_rule("example.org/es/", BLOCK),
    site_rule("example.org/en/1", BLOCK),
    site_rule("com/fr/", ALLOW),
    site_rule("com/de/", BLOCK),
)
SIGNS = (
    Rule(r"^(?:[^/]*\.)?ads?\d*\.[^/]*/", (), BLOCK),
    Rule(r"^(?:[^/]*\.)?doubleclick\.net/", ("doubleclick", "net"), BLOCK),
    Rule(r"/wp-login\.php", ("wp", "login", "php"), BLOCK),
    Rule(r"/(?:[^/]*-)?casino[-/]", ("casino",), BLOCK),
    Rule(r"/track/(?:click|open)\b", ("track",), BLOCK),
    Rule(r"[?&]sessionid=", ("sessionid",), BLOCK),
    Rule(r"\.exe(?:$|[?#])", ("exe",), BLOCK),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A to Z lower-cased, and path; both empty for null or without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    text = F.coalesce(rest, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(text, r"^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(text, r"^[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITES + SIGNS, url_col: str = "url") -> DataFrame:
    """The input's rows with ``host``, ``path``, ``rule`` and ``verdict``.

    Site rules see host and path; other rules also see the query, and block or allow
    only where no site rule matches, block first. A URL that no rule matches is allowed,
    as is a null one. Input columns named like the results are replaced.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("link"))
    after_path = F.regexp_extract("link", r"(?s)^.*?://[^?#]*(.*)$", 1)
    links = pages.select(F.col(url_col).alias("link")).filter("link IS NOT NULL").distinct().select(
        "link", F.concat(host, path).alias("site"), F.concat(host, path, after_path).alias("whole")
    )
    known = spark.createDataFrame(
        [(i, r.pattern, list(r.tokens), r.verdict, r.name) for i, r in enumerate(rules)],
        "id int, pattern string, tokens array<string>, verdict string, name string",
    )
    tokens = F.array_distinct(F.regexp_extract_all("whole", F.lit(f"({TOKEN})"), 1))
    spread = links.select("*", F.explode(F.array_append(tokens, "")).alias("token"))

    # Rules without a sure token are filed under the empty one, which every URL fetches.
    filed = known.select("id", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))).alias("token"))
    uses = spread.join(F.broadcast(filed.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("uses"))
    rarest = filed.join(uses, "token", "left").groupBy("id").agg(
        F.min(F.struct(F.coalesce("uses", F.lit(0)), "token"))["token"].alias("token")
    )
    index = known.drop("tokens").join(rarest, "id")

    seen = F.when(F.col("name").isNotNull(), F.col("site")).otherwise(F.col("whole"))
    tried = spread.join(F.broadcast(index), "token").filter(F.regexp_like(seen, F.col("pattern")))
    strength = F.struct(F.coalesce(F.length("name"), F.lit(-1)), F.col("verdict") == BLOCK, "name", "verdict")
    decided = tried.groupBy("link").agg(F.max(strength).alias("best")).select(
        "link", F.col("best.name").alias("rule"), F.col("best.verdict").alias("verdict")
    )
    made = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c not in made]
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(*kept, F.col(url_col).alias("link"), host.alias("host"), path.alias("path"))
    return rows.join(decided, "link", "left").select(
        *kept, F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
        "rule", F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
    )
