"""Block and allow rules for web addresses, carried over to their aliases.

A page is often reached by several addresses: other schemes and hosts, tracking
parameters, redirects, and copies that name a canonical address. `aliases`
collects these links and connects them into groups. A rule decides the pages it
fits. The others follow their group: they are blocked if an address of the group is
blocked by a rule and none is allowed by one, so an explicit allow goes first.
Addresses that are only named by a link count as well, whether or not they are pages here.

Everything is built-in expressions, joins and aggregates. Links are few compared
with pages, and groups are joined only where they block something.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.components import connected_components
from cohortkit.sources.stores import materialize

UPPER, PLAIN = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Hosts that serve the same pages as the host without the prefix.
HOST_PREFIX = r"^(www|m|amp)\."
#: Query parameters that do not change the page.
TRACKING = r"(?<=[?&])(utm_[a-z]+|ref|fbclid|gclid)=[^&]*(&|$)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Fits a host with its subdomains and the paths that begin with `path`."""

    host: str
    path: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (Rule("net", "/", False), Rule("example.net", "/en/", True), Rule("example.com", "/de/", False), Rule("org", "/fr/", True))


def host_of(url: Column) -> Column:
    """Between `://` and the next `/`, `?` or `#`, with A to Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, PLAIN)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address without scheme, host prefix, tracking parameters, fragment and last slash; null if it has no host."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    whole = F.concat(F.regexp_replace(host_of(url), HOST_PREFIX, ""), F.regexp_replace(path_of(url), "/$", ""),
                     F.regexp_replace(query, "[?&]$", ""))
    return F.when(host_of(url) != "", whole)


def decided(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as (length, allow, rule); of equally long ones an allow. Null if none fits."""
    fitting = [F.when(r.fits(host, path), F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.allow).alias("allow"),
                                                   F.lit(r.host + r.path).alias("rule"))) for r in rules]
    return F.array_max(F.array(*fitting))


def without_dots(path: Column) -> Column:
    """The path with its `.` and `..` folders resolved."""

    def step(folders: Column, name: Column) -> Column:
        return (F.when(name == "..", F.slice(folders, F.lit(1), F.greatest(F.size(folders) - 1, F.lit(0))))
                .when(name == ".", folders).otherwise(F.array_append(folders, name)))

    names = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    left = F.aggregate(F.slice(names, F.lit(2), F.size(names)), F.array().cast("array<string>"), step)
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(left, "/"))).otherwise(path)


def resolved(url: Column, to: Column) -> Column:
    """The whole address that `to` means on the page `url`; null if it is no web address, such as `mailto:`."""
    site = F.concat(F.lit("http://"), host_of(url))
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(url), "(?s)^/(.*/)", 1))
    full = (F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), to).when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(to.startswith("//"), F.concat(F.lit("http:"), to)).when(to.startswith("/"), F.concat(site, to))
            .when(to.startswith("?"), F.concat(site, path_of(url), to)).when(to.startswith("#"), url)
            .otherwise(F.concat(site, folder, to)))
    rest = F.regexp_extract(full, "(?s)^[^?#]*(.*)$", 1)
    return F.when(host_of(full) != "", F.concat(F.lit("http://"), host_of(full), without_dots(path_of(full)), rest))


def page_links(pages: DataFrame) -> DataFrame:
    """Links (source, target) from each page's address to the one that it names as canonical or redirects to."""
    url, html = F.col("url"), F.col("html")
    named = F.explode(F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1)))
    links = pages.where(html.rlike("(?i)canonical|refresh")).select("url", named.alias("to")).where("to <> ''")
    to = F.replace("to", F.lit("&amp;"), F.lit("&"))
    return links.select(url.alias("source"), resolved(url, to).alias("target")).where(
        (host_of(F.col("source")) != "") & (F.regexp_replace("source", "^.*?://", "") != F.regexp_replace("target", "^.*?://", "")))


def judged(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Host, path, rule and verdict of each row of `pages` (page_id, url).

    `links` (source, target) are whole addresses of one page. Pages with the
    same plain address are aliases too. A page without an address fits no rule,
    has no alias and is allowed.
    """
    url = F.col("url")
    rows = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), plain_address(url).alias("address"))
    rows = rows.withColumn("decision", decided(rules, F.col("host"), F.col("path")))
    named = None
    if not links.isEmpty():
        plain = links.select(plain_address(F.col("source")).alias("source"), plain_address(F.col("target")).alias("target"))
        aliases = materialize(connected_components(plain.select("source").limit(0), "source", plain, "source", "target", "group"))
        aliases = aliases.withColumnRenamed("source", "address")
        rows = rows.join(aliases, "address", "left").withColumn("address", F.coalesce("group", "address"))
        end = F.col("end")
        named = (links.select(F.explode(F.array("source", "target")).alias("end"))
                 .select(plain_address(end).alias("address"), decided(rules, host_of(end), path_of(end))["allow"].alias("allow"))
                 .where("allow is not null").groupBy("address").agg(F.bool_or("allow").alias("allow"))
                 .join(aliases, "address", "left").select(F.coalesce("group", "address").alias("address"), "allow"))
    rows = materialize(rows.select("page_id", "host", "path", "address", "decision"))
    fitting = rows.where("decision is not null and address is not null").select("address", F.col("decision.allow").alias("allow"))
    fitting = fitting.unionByName(named) if named else fitting
    blocked = materialize(fitting.groupBy("address").agg(F.bool_or("allow").alias("allowed"))
                          .where("not allowed").select("address", F.lit(True).alias("blocked")))
    allowed = F.coalesce(F.col("decision.allow"), F.col("blocked").isNull())
    return rows.join(blocked, "address", "left").select(
        "page_id", "host", "path", F.col("decision.rule").alias("rule"), F.when(allowed, "allow").otherwise("block").alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judged(pages, materialize(page_links(pages)))
