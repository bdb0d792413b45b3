"""Allow or block pages by URL rules, and carry decisions over to a page's other addresses.

Addresses that only differ by scheme, mobile or www host, fragment, tracking parameters, file
ending or a last slash lead to one page, so they share a node.  Redirects and canonical links in
the pages join nodes, and connected components of that graph are pages under several addresses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.blocks import fresh_name
from tablecraft.llm.components import connected_components
from tablecraft.sources.tables import read_table

#: Verdict and rule; a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RESULTS = ("host", "path", "rule", "verdict")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty without ``://``."""
    at = F.instr(F.coalesce(url, F.lit("")), "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    order = sorted(rules, key=lambda r: (-len(r[1]), -r[1].index("/"), r))
    fits = lambda rule: ((host == rule[: rule.index("/")]) | F.endswith(host, F.lit("." + rule[: rule.index("/")]))) & F.startswith(path, F.lit(rule[rule.index("/") :]))
    choose = lambda value: reduce(lambda rest, r: F.when(fits(r[1]), F.lit(value(r))).otherwise(rest), reversed(order), F.lit(None).cast("string"))
    return choose(lambda r: r[1]), choose(lambda r: r[0])


def address(url: Column) -> Column:
    """A fingerprint that all usual spellings of one address share."""
    host, path = split_url(url)
    query = F.regexp_extract(url, "^[^?#]*\\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda part: ~part.rlike("^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"))), "&")
    return F.xxhash64(F.regexp_replace(host, "^(www|m|amp)\\.", ""), F.regexp_replace(path, "(/index)?(\\.html?)?/*$", ""), kept)


def _without_dots(path: Column) -> Column:
    """Drop ``.`` parts of a path, and ``..`` parts together with the part before them."""
    parts = F.split(F.substring(path, 2, 1 << 30), "/")
    last = F.element_at(parts, -1)
    step = lambda kept, part: F.when(part == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))
    kept = F.aggregate(parts, F.array().cast("array<string>"), step)
    return F.concat(F.lit("/"), F.array_join(F.when(last.isin(".", ".."), F.concat(kept, F.array(F.lit("")))).otherwise(kept), "/"))


def resolve(target: Column, url: Column) -> Column:
    """The whole address of a link on the page ``url``; null if it leads to no page, as ``mailto:`` does, or ``url`` has no ``://``."""
    scheme, site = F.regexp_extract(url, "^[^:/?#]+:", 0), F.regexp_extract(url, "^[^:/?#]+://[^/?#]*", 0)
    path = F.regexp_extract(url, "^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, "^.*/", 0))
    own, rest = F.regexp_extract(target, "^[^?#]*", 0), F.regexp_extract(target, "^[^?#]*(.*)$", 1)
    return (
        F.when(site == "", F.lit(None))
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(F.startswith(target, F.lit("//")), F.concat(scheme, target))
        .when(F.startswith(target, F.lit("/")), F.concat(site, _without_dots(own), rest))
        .when(F.startswith(target, F.lit("?")), F.concat(site, path, target))
        .when(F.startswith(target, F.lit("#")), url)
        .otherwise(F.concat(site, _without_dots(F.concat(folder, own)), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) for each canonical link and refresh without delay in the pages; those in comments don't count."""
    shown = F.when(F.contains("html", F.lit("<!--")), F.regexp_replace("html", "(?s)<!--.*?(-->|\\z)", "")).otherwise(F.col("html"))
    word = "(?<![\\w-])canonical(?![\\w-])"
    canonical = F.regexp_extract(shown, f"(?i)<link\\b[^>]*\\brel=(\"[^\">]*{word}|'[^'>]*{word}|{word})[^>]*>", 0)
    refresh = F.regexp_extract(shown, "(?i)<meta\\b[^>]*\\bhttp-equiv=[\"']?refresh\\b[^>]*>", 0)
    found = pages.select("url", F.explode(F.array(
        F.regexp_extract(canonical, "(?i)\\bhref=[\"']?([^\"'\\s>]+)", 1),
        F.regexp_extract(refresh, "(?i)\\bcontent=[\"']?\\s*0*(?:\\.[0-9]*)?\\s*[;,]\\s*url=[\"']?([^\"'\\s>]+)", 1),
    )).alias("target")).where("target != '' and url is not null")
    target = F.regexp_replace("target", "(?i)&(amp|#38|#x26);", "&")
    return found.select("url", resolve(target, F.col("url")).alias("target")).where("target is not null")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Each row of ``pages`` (``url``, ``html``) with ``host``, ``path``, ``rule`` and ``verdict``, in place of columns with these names.

    A page that a rule fits has that rule's verdict.  Any other page takes over what rules say of its
    other addresses, be they rows or only targets of links: allow if one of them is allowed, else block if
    one is blocked, else allow.  A url that is null or has no ``://`` has no other address and is allowed.  Repeated rows are judged alike.
    """
    pages = pages.drop(*RESULTS)
    own, place, group, shared = (fresh_name(pages, name) for name in ("_own", "_address", "_group", "_shared"))
    linked = page_links(pages)
    links = linked.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))
    found = connected_components(links).withColumnRenamed("node", place).withColumnRenamed("component", group)

    host, path = split_url(F.col("url"))
    judged = pages.drop("html").withColumn("host", host).withColumn("path", path)
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumn("rule", rule).withColumn(own, verdict).withColumn(place, F.when(F.col("host") != "", address(F.col("url"))))
    judged = judged.join(found, place, "left").withColumn(group, F.coalesce(group, place))
    _, said = match_rule(*split_url(F.col("target")), rules)
    targets = linked.select(address(F.col("target")).alias(place), said.alias(own)).where(F.col(own).isNotNull()).distinct()
    targets = targets.join(found, place, "left").select(F.coalesce(group, place).alias(group), own)
    said_of = judged.where(F.col(own).isNotNull()).select(group, own).union(targets).groupBy(group).agg(F.min(own).alias(shared))
    out = judged.join(said_of, group, "left").withColumn("verdict", F.coalesce(own, shared, F.lit("allow")))
    return out.drop(own, place, group, shared)


def run_url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page."""
    return judge_urls(read_table(spark, root, "pages")).select("page_id", "host", "path", "rule", "verdict")
