"""Allow or block pages by url rules that also hold for a page's aliases.

A rule names a host and the start of a path; it fits the host and all its
subdomains, and of the rules that fit a url the longest decides. A page no rule
fits takes the verdict of its aliases: urls that redirects and canonical
links tie together, directly or over others, form one group. If any member of
the group is allowed by a rule, the others are allowed; else, if any is blocked,
they are blocked; else they are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botica.llm.components import connected_components
from botica.llm.tables import stored

_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"


#: What may stand for a character of a url in an attribute.
ENTITIES = {"&(quot|#34);": '"', "&(apos|#39);": "'", "&(lt|#60);": "<", "&(gt|#62);": ">", "&(amp|#38);": "&"}


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, with A-Z lower-cased; empty if there is no ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def page_key(url: Column) -> Column:
    """One spelling for urls that name the same page: no scheme, fragment, tracking parameter or last slash."""
    query = F.regexp_replace(F.regexp_extract(url, _PARTS, 3), r"(?<=[?&])utm_[^&]*&?", "")
    place = F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""))
    return F.when(host_of(url) != "", F.concat(place, F.regexp_replace(query, "[?&]$", "")))


def without_dots(path: Column) -> Column:
    """The path with its . and .. steps taken."""
    steps = F.split(F.regexp_replace(path, r"(/\.{1,2})$", "$1/"), "/")
    taken = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.array_join(taken, "/")


def absolute_url(source: Column, target: Column) -> Column:
    """Where a link on the page source leads; null if that is no page, as for mailto:."""
    site = F.concat(F.regexp_extract(source, "(?s)^(.*?:)//", 1), F.lit("//"), host_of(source))
    place = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    rest = F.substring(target, F.length(place) + 1, F.length(target))
    folder = F.concat(F.lit("/"), F.regexp_replace(path_of(source), r"(?s)^/|[^/]*$", ""))
    path = (
        F.when(place == "", path_of(source))
        .when(place.startswith("/"), without_dots(place))
        .otherwise(without_dots(F.concat(folder, place)))
    )
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (host_of(source) == ""), F.lit(None))
        .when(target.startswith("//"), F.concat(F.regexp_extract(source, "(?s)^(.*?:)//", 1), target))
        .when(target.startswith("#"), source)
        .otherwise(F.concat(site, path, rest))
    )


def unescaped(text: Column) -> Column:
    """An attribute value as it reads in HTML; the ampersand comes last, so nothing is decoded twice."""
    for entity, character in ENTITIES.items():
        text = F.regexp_replace(text, entity, character)
    return text


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) urls of the canonical link and the refresh redirect in each page's html."""
    targets = F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))
    found = pages.select(F.col("url").alias("source"), F.explode(targets).alias("target")).where("target != ''")
    absolute = absolute_url(F.col("source"), unescaped(F.col("target")))
    return found.select("source", absolute.alias("target")).where("source IS NOT NULL AND target IS NOT NULL")


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """urls (url, ...) with host, path and the rule that decides, if any, as (rule, ruling).

    Rules meet the distinct hosts once, so a host with a large share of all
    urls costs no more there than any other.
    """
    urls = urls.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    labels = F.split("host", r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    fitting = (
        urls.select("host")
        .where("host != ''")
        .distinct()
        .select("host", F.explode(endings).alias("rule_host"))
        .join(rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict"), "rule_host")
        .select(
            "host",
            F.struct(
                (-F.length(F.concat("rule_host", "rule_path"))).alias("order"),
                F.col("verdict").alias("ruling"),
                F.col("rule_path").alias("start"),
                F.concat("rule_host", "rule_path").alias("rule"),
            ).alias("fit"),
        )
        .groupBy("host")
        .agg(F.sort_array(F.collect_set("fit")).alias("fits"))
    )
    best = F.get(F.filter("fits", lambda r: F.col("path").startswith(r["start"])), F.lit(0))
    return (
        urls.join(fitting, "host", "left")
        .withColumn("best", best)
        .withColumns({"rule": F.col("best.rule"), "ruling": F.col("best.ruling")})
        .drop("fits", "best")
    )


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, group) for every row of pages (page_id, url, html).

    rules has host, path and verdict, which is allow or block; of equally long
    rules an allowing one wins. redirects may add (source, target) urls, for example
    from a crawler's log, to the links found in the pages. A url that is null or
    holds no :// has an empty host and path, fits no rule, has no aliases
    and is allowed. Repeated pages are judged each; other columns are not read.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = stored(links.distinct(), "page-links")
    groups = connected_components(
        links.select(page_key(F.col("source")).alias("a"), page_key(F.col("target")).alias("b"))
    ).withColumnRenamed("node", "key")

    judged = apply_rules(pages.select("page_id", "url"), rules).withColumn("key", page_key(F.col("url")))
    judged = stored(
        judged.join(groups, "key", "left").withColumn("group", F.coalesce("component", "key")).drop("component"),
        "judged-pages",
    )
    # A link may lead to a url that was never fetched but that a rule names.
    unseen = (
        apply_rules(links.select(F.col("target").alias("url")).distinct(), rules)
        .withColumn("key", page_key(F.col("url")))
        .join(groups, "key")
        .select(F.col("component").alias("group"), "ruling")
    )
    known = judged.select("group", "ruling").unionByName(unseen).where("ruling IS NOT NULL AND group IS NOT NULL")
    group_verdicts = known.groupBy("group").agg(F.min("ruling").alias("inherited"))
    return judged.join(group_verdicts, "group", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruling", "inherited", F.lit("allow")).alias("verdict"),
        "group",
    )
