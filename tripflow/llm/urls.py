"""Allow and block rules for URLs that also reach a page's aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.graph import components

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CANONICAL = (
    r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
)
REFRESH = (
    r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)"""
    r"""[^>]*\bcontent\s*=\s*["'][^"'>]*?\burl\s*=\s*([^"'\s>]+)"""
)


def host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?` or `#`, in lower case; '' without any."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, CAPITALS, CAPITALS.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; '' without any."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """A URL without scheme and fragment: what tells one page from another."""
    query = F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), F.concat(host(url), path(url), query))


def page_aliases(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges (`a`, `b`) from each page to the URL it redirects to or names as canonical.

    Targets that start with `/` belong to the page's own host; other relative ones are left out.
    """
    targets = F.array(*[F.regexp_extract(F.col(f"`{html}`"), tag, 1) for tag in (CANONICAL, REFRESH)])
    found = pages.select(F.col(f"`{url}`").alias("a"), F.explode(targets).alias("target")).filter("target <> ''")
    root = F.regexp_extract("a", r"(?s)^.*?://[^/?#]*", 0)
    return found.select(
        "a",
        F.when(F.col("target").startswith("//"), F.concat(F.regexp_extract("a", "^[^:]*:", 0), "target"))
        .when(F.col("target").startswith("/"), F.concat(root, "target"))
        .otherwise(F.col("target"))
        .alias("b"),
    ).filter("contains(b, '://')")


def judge_urls(urls: DataFrame, url: str, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` (allow or block) to every row of `urls`.

    `rules` has `host`, `path` and `verdict`. A rule fits its host and all subdomains, if the
    URL's path starts with the rule's; the longest rule that fits decides, and of two equally long ones, allow.
    `aliases` holds edges (`a`, `b`) between URLs that lead to the same page, such as redirects and canonical
    links. Where no rule fits a URL itself, its aliases decide, over any number of steps: one that is
    explicitly allowed allows all of them, otherwise one that is blocked blocks them. The rest is
    allowed. A NULL URL or one without `://` has an empty host and path and fits no rule.
    """
    added = ["host", "path", "rule", "verdict"]
    kept = urls.drop(*added).withColumn("host", host(F.col(f"`{url}`"))).withColumn("path", path(F.col(f"`{url}`")))
    edges = aliases.select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b"))
    classes = components(edges)
    full = F.concat(F.lit("://"), "node")
    members = classes.withColumn("host", host(full)).withColumn("path", path(full))
    decided = _fitting(members.select("host", "path"), rules)
    by_class = (
        members.join(decided, (F.col("host") == F.col("on_host")) & (F.col("path") == F.col("on_path")))
        .groupBy("component")
        .agg(F.min("decision").alias("inherited"))  # allow sorts before block
    )
    inherited = classes.join(by_class, "component").select("node", "inherited")
    own = _fitting(kept.select("host", "path"), rules)
    return (
        kept.join(own, (F.col("host") == F.col("on_host")) & (F.col("path") == F.col("on_path")), "left")
        .join(inherited, address(F.col(f"`{url}`")) == F.col("node"), "left")
        .withColumn("verdict", F.coalesce("decision", "inherited", F.lit("allow")))
        .select(*[F.col(f"`{name}`") for name in kept.columns], "rule", "verdict")
    )


def _fitting(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule for each different host and path that has one."""
    suffixes = "transform(sequence(1, size(parts)), i -> array_join(slice(parts, i, size(parts)), '.'))"
    listed = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    name = F.concat("rule_host", "rule_path")
    best = F.min(F.struct((-F.length(name)).alias("order"), F.col("rule_verdict"), name.alias("rule")))
    return (
        places.distinct()
        .withColumn("parts", F.split("host", r"\."))
        .withColumn("suffix", F.explode(F.expr(suffixes)))
        .join(listed, F.col("suffix") == F.col("rule_host"))
        .filter(F.col("path").startswith(F.col("rule_path")))
        .groupBy(F.col("host").alias("on_host"), F.col("path").alias("on_path"))
        .agg(best.alias("best"))
        .select("on_host", "on_path", "best.rule", F.col("best.rule_verdict").alias("decision"))
    )
