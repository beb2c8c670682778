"""Allow and block decisions for addresses, shared by all addresses of one page.

Rules name a host and a path. Addresses that redirect to one another, name the
same canonical address or differ only in how they are written belong to one page:
they are connected components of a graph. An address without a rule of its own is
blocked if one of its page's addresses is, unless another is explicitly allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.components import connected_components
from flowmetrics.llm.storage import saved

# Parameters that say where a visitor came from, not which page it is.
TRACKING = r"(?:(?<=[?&]))(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*&?"
CANONICAL = r"""(?i)<link\b[^>]*\brel=["']?canonical\b[^>]*>"""
REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*>"""


@dataclass(frozen=True)
class Rule:
    """A decision for a host with all its subdomains and the paths that begin with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_address(url: Column) -> Column:
    """One form for all ways to write an address, null if it has no host.

    Leaves out the scheme, a leading ``www.`` or ``m.``, the fragment, tracking
    parameters and a closing slash.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.(?=[^.]+\.)", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.regexp_replace(query, r"[?&]+$", "")))


def _without_dots(url: Column) -> Column:
    """An address whose path has no ``.`` and ``..`` left."""
    origin = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    parts = F.split(F.regexp_replace(path_of(url), r"/\.{1,2}$", "$0/"), "/")

    def walked(kept: Column, part: Column) -> Column:
        up = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))

    path = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array(F.lit("")), walked)
    return F.when(path_of(url).rlike(r"/\.{1,2}(?:/|$)"), F.concat(origin, F.array_join(path, "/"), F.regexp_extract(url, r"(?s)^[^?#]*(.*)$", 1))).otherwise(url)


def resolved(target: Column, page: Column) -> Column:
    """The full address of a link's target on ``page``, which may leave out what both have in common."""
    origin = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.concat(origin, F.coalesce(F.nullif(F.regexp_extract(path_of(page), r"(?s)^.*/", 0), F.lit("")), F.lit("/")))
    full = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(origin, path_of(page), target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(page, r"(?s)^[^#]*", 0), target))
        .otherwise(F.concat(folder, target))
    )
    return _without_dots(full)


def _fitting(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The number of the longest rule that fits, or null."""
    order = sorted(range(len(rules)), key=lambda i: (-len(rules[i].name), rules[i].allow is False, rules[i].name))
    fits = [F.when(((host == rules[i].host) | host.endswith("." + rules[i].host)) & path.startswith(rules[i].path), F.lit(i)) for i in order]
    return F.coalesce(*fits, F.lit(None).cast("int"))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Addresses that pages name as their canonical address or send visitors on to, as ``from_url`` and ``to_url``."""
    marked = pages.where(F.col(url).contains("://") & (F.col(html).rlike(CANONICAL) | F.col(html).rlike(REFRESH)))
    link = F.regexp_extract(F.regexp_extract(html, CANONICAL, 0), r"""(?i)\bhref=["']?([^"'\s>]+)""", 1)
    moved = F.regexp_extract(F.regexp_extract(html, REFRESH, 0), r"""(?i)\burl=["']?([^"'\s>]+)""", 1)
    target = F.explode(F.array(link, moved)).alias("to_url")
    named = marked.select(F.col(url).alias("from_url"), target).where("to_url <> ''")
    return named.select("from_url", resolved(F.col("to_url"), F.col("from_url")).alias("to_url"))


def url_verdicts(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Judges every address by its longest rule, or else by the rules of its aliases.

    Args:
        pages: ``key``, ``url`` and ``html``, which may name other addresses.
        redirects: further pairs of addresses of one page, ``from_url`` and ``to_url``,
            which may be relative.

    Returns ``key``, ``host``, ``path``, ``rule`` (the text of the address's own
    rule, else null) and ``verdict``, ``allow`` or ``block``. Addresses without
    ``://``, null ones included, have an empty host and path and are allowed
    unless a rule says otherwise. Repeated rows are judged each.
    """
    links = page_links(pages, url, html)
    if redirects is not None:
        links = links.union(redirects.select("from_url", resolved(F.col("to_url"), F.col("from_url")).alias("to_url")))
    # Addresses without a host belong to no page, so they connect none.
    ends = saved(links.where(page_address(F.col("from_url")).isNotNull() & page_address(F.col("to_url")).isNotNull()), "page-links")
    node = F.xxhash64(page_address(F.col("url")))

    judged = pages.select(pages[key].alias("key"), pages[url].alias("url"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"))
    judged = judged.withColumn("fits", _fitting(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("node", F.when(F.col("host") != "", node))

    # Addresses known from links only can carry a rule as well.
    others = ends.select(F.explode(F.array("from_url", "to_url")).alias("url")).select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = judged.select("node", "fits").union(others.select(node.alias("node"), _fitting(F.col("host"), F.col("path"), rules)))
    allows = F.array(*[F.lit(r.allow) for r in rules])
    ruled = ruled.where("node is not null and fits is not null").groupBy("node").agg(F.max(F.get(allows, "fits")).alias("allow"))

    edges = ends.select(F.xxhash64(page_address(F.col("from_url"))).alias("a"), F.xxhash64(page_address(F.col("to_url"))).alias("b"))
    components = connected_components(edges)
    decided = ruled.join(components, "node", "left").groupBy(F.coalesce("component", "node").alias("component")).agg(F.max("allow").alias("allow"))

    placed = judged.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = placed.join(decided, "component", "left")
    names = F.array(*[F.lit(r.name) for r in rules])
    allow = F.coalesce(F.get(allows, "fits"), F.col("allow"), F.lit(True))
    return placed.select(F.col("key").alias(key), "host", "path", F.get(names, "fits").alias("rule"), F.when(allow, "allow").otherwise("block").alias("verdict"))
