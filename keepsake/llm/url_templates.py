"""Judge web addresses by rules, and the rest by a tree of path templates per host.

Rare values of a path segment become a wildcard, so a host's addresses fall
into few templates. Templates that differ in one fixed segment and do not
differ in their labels are merged. A template is rejected if too few of its
labelled addresses are good; with little evidence the host's share counts, and
the share of all hosts where the host has none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.llm.tables import read, stored

#: Least share of its parent's addresses, and least number, with which a segment value stays fixed.
FIXED_SHARE = 0.05
FIXED_ROWS = 5
#: Standard deviations within which two branches count as alike.
ALIKE = 2.0
#: Labelled addresses that the wider share is worth, and the least share of good ones.
PRIOR_ROWS = 10
LEAST_PURITY = 0.3

#: Addresses known to be good (True) or bad: host, then the beginning of the path.
RULES = {"org/": True, "example.org/es/": False, "example.org/en/1": False, "com/fr/": True, "com/de/": False}


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, A-Z lower-cased."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, bool]) -> Column:
    """The longest rule that fits the host or a parent domain and the path's beginning, else NULL."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        own = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(own & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def path_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to a stored table with ``host`` and ``path``.

    Paths are followed segment by segment, each different one once. A branch
    ends, with ``/**`` for what is left, where no segment can stay fixed any
    more: it has too few addresses, or all of them go on alike.
    """
    key, done = ["host", "template"], []
    live = urls.groupBy("host", "path").agg(F.count("*").alias("n"))
    live = live.select("host", "path", "n", F.lit("").alias("template"), F.regexp_replace("path", "^/", "").alias("rest"))
    while True:
        live = stored(live, "open-paths")
        open_ = live.where("rest IS NOT NULL").groupBy(*key).agg(
            F.sum("n").alias("all"), (F.min("rest") != F.max("rest")).alias("differ")
        )
        open_ = stored(open_.where(F.col("differ") & (F.col("all") >= FIXED_ROWS)).select(*key, "all"), "open-branches")
        left = F.when(F.col("rest").isNull(), "").otherwise("/**")
        ended = live.where("rest IS NULL").unionByName(live.where("rest IS NOT NULL").join(open_, key, "left_anti"))
        done.append(stored(ended.select("host", "path", F.concat("template", left).alias("template")), "path-templates"))
        if open_.isEmpty():
            return urls.join(reduce(DataFrame.union, done), ["host", "path"])
        part, slash = F.substring_index("rest", "/", 1), F.instr("rest", "/")
        rows = live.where("rest IS NOT NULL").join(open_, key).withColumns(
            {"part": part, "rest": F.when(slash > 0, F.expr("substring(rest, instr(rest, '/') + 1)"))}
        )
        counts = rows.groupBy(*key, "part", "all").agg(F.sum("n").alias("rows"))
        fixed = counts.where((F.col("rows") >= FIXED_ROWS) & (F.col("rows") >= FIXED_SHARE * F.col("all")))
        rows = rows.join(fixed.select(*key, "part", F.lit(True).alias("fixed")), [*key, "part"], "left")
        step = F.when(F.col("fixed"), F.concat(F.lit("/"), "part")).otherwise("/*")
        live = rows.select("host", "path", "n", F.concat("template", step).alias("template"), "rest")


def template_purity(urls: DataFrame) -> DataFrame:
    """``host``, ``template``, ``purity`` for a table with those and ``good`` (boolean, NULL if unlabelled)."""
    counts = urls.groupBy("host", "template").agg(
        F.count("good").alias("n"), F.count_if(F.coalesce("good", F.lit(False))).alias("k")
    )
    counts = stored(counts, "templates")
    n, k = counts.agg(F.sum("n"), F.sum("k")).first()
    everywhere = ((k or 0) + 1) / ((n or 0) + 2)
    smooth = lambda good, seen, prior: (good + PRIOR_ROWS * prior) / (seen + PRIOR_ROWS)
    hosts = counts.groupBy("host").agg(smooth(F.sum("k"), F.sum("n"), everywhere).alias("prior"))
    # The last fixed segment is where a template differs from its siblings.
    shape = F.regexp_replace("template", r"/[^/*][^/]*(?=(/\*+)*$)", "/*")
    counts = counts.join(hosts, "host").withColumn("shape", shape)
    pool = counts.groupBy("host", "shape").agg(smooth(F.sum("k"), F.sum("n"), F.max("prior")).alias("share"))
    counts = counts.join(pool, ["host", "shape"])
    spread = ALIKE * F.sqrt(F.col("n") * F.col("share") * (1 - F.col("share")))
    alike = F.abs(F.col("k") - F.col("n") * F.col("share")) <= spread
    counts = stored(counts.withColumn("branch", F.when(alike, F.col("shape")).otherwise(F.col("template"))), "branches")
    merged = counts.groupBy("host", "branch", "prior").agg(smooth(F.sum("k"), F.sum("n"), F.col("prior")).alias("purity"))
    return stored(counts.join(merged.drop("prior"), ["host", "branch"]).select("host", "template", "purity"), "purity")


def judge(pages: DataFrame, rules: dict[str, bool]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity`` for every row.

    ``verdict`` is ``allow`` or ``block``: the rule's if one fits, else the
    template's. The addresses that rules decide are the labelled ones. A NULL
    address, or one without ``://``, has an empty host and path and is judged
    like any other. Repeated rows count one by one; other columns are ignored.
    ``rules`` is a short list: each is a condition on every row.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    good = F.when(F.col("rule").isin([r for r, allowed in rules.items() if allowed]), True)
    rows = path_templates(stored(rows.withColumn("good", good.when(F.col("rule").isNotNull(), False)), "addresses"))
    rows = stored(rows, "address-templates")
    rows = rows.join(template_purity(rows), ["host", "template"])
    allowed = F.coalesce("good", F.col("purity") >= LEAST_PURITY)
    verdict = F.when(allowed, "allow").otherwise("block").alias("verdict")
    return rows.select("page_id", "host", "path", "rule", verdict, "template", "purity")


def page_address_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the address of every page."""
    return judge(read(spark, source_dir, "pages"), RULES)
