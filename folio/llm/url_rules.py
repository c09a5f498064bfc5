"""Allow and block rules for urls, carried over to the aliases of a page.

A rule names a host and the beginning of a path and holds for the host and its
subdomains; of several rules that fit, the longest one decides. A url without
a rule takes the decision of its aliases: urls that redirect to each other or
name the same canonical address form a connected component, and a component
with an allowed page is allowed, else one with a blocked page is blocked. A
url with no rule and no decided alias is allowed.

Null urls and urls without ``://`` have an empty host and path and no alias.
Repeated pages and pages with one url keep all their rows. Null html has no
links. All columns of the pages are kept, except those that are added here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators.components import connected_components
from folio.session import materialize

_QUOTED = r"""\s*=\s*["']?\s*"""
CANONICAL_LINK = (r"(?is)<link\b(?=[^>]*\brel" + _QUOTED + r"canonical\b)[^>]*\bhref"
                  + _QUOTED + r"""([^"'\s>]+)""")
REFRESH = (r"(?is)<meta\b(?=[^>]*\bhttp-equiv" + _QUOTED + r"refresh\b)[^>]*\bcontent"
           + _QUOTED + r"""[^"'>]*?\burl\s*=\s*([^"'\s>]+)""")


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null.

    ``rules`` holds (verdict, host, path) and is meant for a hand-kept policy.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (((host == rule_host) | host.endswith("." + rule_host))
                & path.startswith(rule_path))
        value = F.struct(F.lit(rule_host + rule_path).alias("rule"),
                         F.lit(verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def resolve_link(link: Column, base: Column) -> Column:
    """The absolute url of a link on the page ``base``, as ``alias_address`` writes it.

    ``&amp;`` and its numeric forms stand for ``&``, as in any attribute.
    """
    link = F.regexp_replace(link, "(?i)&(amp|#0*38|#x0*26);", "&")
    site = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    folder = F.when(folder.endswith("/"), folder).otherwise(F.concat(site, F.lit("/")))
    full = (F.when(link.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(F.substring_index(base, "//", 1), link))
            .when(link.startswith("/"), F.concat(site, link))
            .when(link.startswith("?"), F.concat(site, url_path(base), link))
            .otherwise(F.concat(folder, link)))
    return alias_address(full)


def alias_address(url: Column) -> Column:
    """The form in which two spellings of one address are equal.

    Scheme and host are in lower case, ``.`` and ``..`` in the path are
    resolved, a site without a path has the path ``/``, and a fragment is left
    out. Text without ``://`` only loses its fragment.
    """
    plain = F.substring_index(url, "#", 1)
    site = F.lower(F.regexp_extract(plain, r"(?s)^(.*?://[^/?]*)", 1))
    query = F.regexp_extract(plain, r"(?s)^.*?://[^?]*(\?.*)$", 1)
    steps = F.split(F.substring(url_path(plain), 2, 1 << 30), "/")

    def step(done: Column, name: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(name == "..", up).when(name == ".", done).otherwise(
            F.concat(done, F.array(name)))

    # A path that ends in "." or ".." names a folder.
    folder = F.when(F.element_at(steps, -1).isin(".", ".."), F.array(F.lit(""))).otherwise(
        F.array().cast("array<string>"))
    path = F.array_join(F.concat(F.aggregate(steps, F.array().cast("array<string>"), step),
                                 folder), "/")
    return F.when(plain.contains("://"), F.concat(site, F.lit("/"), path, query)).otherwise(plain)


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs ``url``, ``target`` of redirects and canonical links found in the pages' html."""
    url = alias_address(F.col("url"))
    targets = F.array(*(F.nullif(F.regexp_extract("html", p, 1), F.lit(""))
                        for p in (REFRESH, CANONICAL_LINK)))
    # Most pages have neither, and a plain search is much cheaper than the patterns.
    marked = pages.where("url is not null").where(F.col("html").rlike("(?i)canonical|refresh"))
    return (marked.select(url.alias("url"), F.col("url").alias("base"), F.explode(targets).alias("link"))
            .where("link is not null")
            .select("url", resolve_link(F.col("link"), F.col("base")).alias("target")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]],
               redirects: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each page.

    ``redirects`` may add known pairs (``url``, ``target``) to those in the html.
    """
    kept = pages.drop("host", "path", "rule", "verdict", "alias_verdict")
    judged = (kept.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
              .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)))
    links = alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(alias_address(F.col("url")),
                                             alias_address(F.col("target"))))
    members = materialize(connected_components(links, "url", "target"), "aliases")
    # Each alias is judged by its own address, fetched or not.
    own = matching_rule(url_host(F.col("node")), url_path(F.col("node")), rules)["verdict"]
    # "allow" sorts before "block", so the least verdict gives allow the precedence.
    decided = (members.withColumn("own", own).groupBy("component")
               .agg(F.min("own").alias("alias_verdict")).where("alias_verdict is not null"))
    aliases = members.join(decided, "component").select(F.col("node").alias("_url"),
                                                        "alias_verdict")
    judged = judged.withColumn("_url", alias_address(F.col("url")))
    verdict = F.coalesce("_rule.verdict", "alias_verdict", F.lit("allow"))
    return (judged.join(aliases, "_url", "left")
            .withColumns({"rule": F.col("_rule.rule"), "verdict": verdict})
            .drop("_rule", "_url", "alias_verdict"))
