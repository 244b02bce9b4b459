"""Verdicts on urls against a check of every rule."""

import re

import numpy as np

from keyhaven.llm import url_rules


def plain(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + (p or "")), h + (p or ""), v) for h, p, v in rules if h is not None and v is not None
            and (host == h or host.endswith("." + h)) and path.startswith(p or "")]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_longest_fitting_rule_decides(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("a.com", None, "allow"), ("a.com", "/x", "block"),
             ("a.com", "/x", "allow"), (None, "/", "block"), ("net", "/é", "block"), ("a.com", "/x/y/z", "allow")]
    rng = np.random.default_rng(3)
    hosts = ["example.org", "www.Example.ORG", "org", "xorg", "a.com", "b.a.com", "c.com", "x.net", "a..com", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?a=/es/", "/fr/#x", "/de/a/b", "/x", "/x/y", "/x/y/z/1", "/é/1", "?/de/", "/\U0010ffff"]
    urls = [f"http{'s' * int(rng.integers(2))}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no scheme", "a://b://c/d", "x://a.com/x\ny"] + ["http://b.a.com/x/hot"] * 300
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    known = spark.createDataFrame(rules, "host string, path string, verdict string")
    for slice_rows in (128, 1):
        got = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in
               url_rules.judge(pages, known, slice_rows=slice_rows).collect()}
        assert got == {i: plain(u, rules) for i, u in enumerate(urls)}
    assert {r.verdict for r in url_rules.judge(pages, known.limit(0), "block").collect()} == {"block"}
    assert url_rules.judge(pages.limit(0), known).count() == 0


def test_runs_without_python_on_the_executors(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string").repartition(2)
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    plan = url_rules.judge(pages, rules)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_slices_of_one_domain_are_dealt_to_tasks(spark):
    pages = spark.createDataFrame([("http://a.example/x",)], "url string")
    rules = spark.createDataFrame([("example", "/x", "block")], "host string, path string, verdict string")
    usual = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = url_rules.judge(pages, rules)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", usual)
    assert "hashpartitioning(part#" in plan
