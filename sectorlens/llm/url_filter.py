"""Judging urls by rules and by the purity of their path template.

Every host gets a tree of path templates.  From the first segment on, a segment
that takes a fair share of its node's urls stays as it is, and all others, such as
numbers and titles, become a wildcard.  Branches of one node whose labelled urls
are blocked about as often are merged.  A url's template is its way through the
tree, and it is rejected when nearly all labelled urls of the template are
blocked, smoothed so that a few labels don't decide.  Templates without labels
are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorlens.llm.staging import staged

#: Allow and block rules: host with all its subdomains, then the start of the path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for null or without ``://``."""
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``length``, ``rule`` and ``verdict``; else null."""
    found = []
    for verdict, rule in rules:
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def path_templates(paths: DataFrame, depth: int = 4, least_share: float = 0.05, least_urls: int = 3, apart: float = 2.0) -> DataFrame:
    """Add ``template`` to distinct ``host`` and ``path`` with counts ``n``, ``labelled`` and ``bad``.

    A node keeps at most ``1 / least_share`` segments as they are, so its branches
    can be compared side by side.  Branches merge when their blocked shares differ by
    less than ``apart`` standard errors; branches without labels merge only with each
    other.  Segments below ``depth`` don't count.
    """
    urls = paths.withColumn("_segments", F.filter(F.split("path", "/"), lambda s: s != "")).withColumn("template", F.col("host"))
    for level in range(depth):
        urls = staged(urls.withColumn("_segment", F.get("_segments", F.lit(level))), "url-tree")
        branch = (
            urls.where("_segment is not null")
            .groupBy("template", "_segment")
            .agg(F.sum("n").alias("n"), F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
        )
        size = branch.groupBy("template").agg(F.sum("n").alias("_all"))
        fixed = branch.join(size, "template").where((F.col("n") >= least_urls) & (F.col("n") >= least_share * F.col("_all")))
        fixed = fixed.withColumn("share", (F.col("bad") + 1) / (F.col("labelled") + 2))
        beside = Window.partitionBy("template").orderBy("share", "_segment")
        variance = F.col("share") * (1 - F.col("share")) / (F.col("labelled") + 2)
        fixed = fixed.withColumn("variance", variance)
        before = F.lag(F.struct("share", "variance")).over(beside)
        far = F.col("share") - before["share"] > apart * F.sqrt(F.col("variance") + before["variance"])
        unlabelled = F.col("share").isNull() & before.isNotNull() & before["share"].isNull()
        new = ~unlabelled & F.coalesce(far, F.lit(True))
        fixed = fixed.withColumn("_new", new.cast("int")).withColumn("_group", F.sum("_new").over(beside))
        names = Window.partitionBy("template", "_group")
        fixed = fixed.withColumn("_name", F.array_join(F.array_sort(F.collect_list("_segment").over(names)), "|"))
        urls = urls.join(fixed.select("template", "_segment", "_name"), ["template", "_segment"], "left")
        step = F.concat(F.lit("/"), F.coalesce("_name", F.lit("*")))
        urls = urls.withColumn("template", F.when(F.col("_segment").isNull(), F.col("template")).otherwise(F.concat("template", step)))
        urls = urls.drop("_segment", "_name")
    return urls.drop("_segments")


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    rules: Sequence[tuple[str, str]] = RULES,
    reject_above: float = 0.9,
    weight: float = 5.0,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` to every row.

    The longest rule that fits decides.  The urls that rules decide are the labels
    for all others: ``purity`` is the blocked share of a template's labelled urls,
    smoothed with ``weight`` urls of the overall share (at most one half), and from
    ``reject_above`` on the template is blocked.  Null urls and urls without a host are
    allowed unless a rule fits.  Columns of these names in the input are replaced.
    """
    pages = pages.drop("host", "path", "rule", "template", "purity", "verdict")
    host, path = host_and_path(F.col(url))
    rows = pages.withColumn("host", host).withColumn("path", path)
    rows = rows.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn("blocked", (F.col("_rule.verdict") == "block").cast("int"))
    counts = F.count(F.lit(1)).alias("n"), F.count("blocked").alias("labelled"), F.sum("blocked").alias("bad")
    paths = staged(path_templates(rows.groupBy("host", "path").agg(*counts)), "url-templates")
    overall = paths.agg(F.least(F.try_divide(F.sum("bad"), F.sum("labelled")), F.lit(0.5)).alias("_prior"))
    template = paths.groupBy("template").agg(F.sum("labelled").alias("_labelled"), F.sum("bad").alias("_bad"))
    template = template.crossJoin(F.broadcast(overall)).select(
        "template",
        ((F.coalesce("_bad", F.lit(0)) + weight * F.coalesce("_prior", F.lit(0.0))) / (F.col("_labelled") + weight)).alias("purity"),
    )
    rows = rows.join(paths.join(template, "template").select("host", "path", "template", "purity"), ["host", "path"])
    method = F.when(F.col("purity") >= reject_above, "block").otherwise("allow")
    return rows.select(
        *pages.columns,
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        "template",
        "purity",
        F.coalesce("_rule.verdict", method).alias("verdict"),
    )


def url_verdicts(spark, sf_dir: str) -> DataFrame:
    """Whether each page's url may be used, and the rule that says so if there is one."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
