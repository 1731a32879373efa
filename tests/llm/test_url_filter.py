"""URL parts, rules, and the language models on URLs that no rule fits."""

import pytest

from tests.llm.rows import prose
from txnrisk.llm.jobs import URL_RULES
from txnrisk.llm.url_filter import calibrate, judge_urls

PAGES = "page_id long, url string, host int"


def judged(spark, urls, rules):
    rows = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], PAGES)
    return [r for r in judge_urls(rows, rules).orderBy("page_id").collect()]


def test_parts_and_rules(spark):
    urls = ["https://Blog.Example.COM/en/1?x#y", "http://www.example.com/en/", "http://a.net/es/2", "http://other.org", "x://a.com", "ftp://b.com/#/z",
            "no scheme", None, "a://b://c/d", "http://notexample.com/en/"]
    got = judged(spark, urls, URL_RULES)
    assert [(r.host, r.path, r.rule) for r in got] == [
        ("blog.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"), ("a.net", "/es/2", "net/es/"), ("other.org", "", None),
        ("a.com", "", None), ("b.com", "/", "com/"), ("", "", None), ("", "", None), ("b:", "//c/d", None), ("notexample.com", "/en/", "com/")]
    assert [r.verdict for r in got[:3]] == ["block", "allow", "block"] and {r.verdict for r in got} == {"allow", "block"}


def test_models_generalise(spark):
    # Made up for the test: shops on one side, a library on the other.
    names = prose(3, 400)
    urls = [f"http://{n}.bad/casino-win/{n}" for n in names[:200]] + [f"http://{n}.good/library/{n}" for n in names[200:]]
    urls += [f"http://{n}.org/casino-win/{n}" for n in prose(4, 50)] + [f"http://{n}.org/library/{n}" for n in prose(5, 50)]
    got = judged(spark, urls, [("bad", "/", "block"), ("good", "/", "allow")])[400:]
    assert sum(r.verdict == v for r, v in zip(got, ["block"] * 50 + ["allow"] * 50)) >= 95


def test_models_read_the_query(spark):
    # Made up for the test: the pages differ only behind the question mark.
    names = prose(6, 300)
    urls = [f"http://{n}.{'bad' if i % 2 else 'good'}/go?to={'casino-win' if i % 2 else 'library'}" for i, n in enumerate(names)]
    got = judged(spark, [*urls, "http://x.org/go?to=casino-win", "http://x.org/go?to=library", "http://x.org/go#library"], [("bad", "/", "block"), ("good", "/", "allow")])
    assert [r.verdict for r in got[300:]] == ["block", "allow", "allow"] and {r.path for r in got} == {"/go"}


def test_without_rules_or_rows(spark):
    assert {r.verdict for r in judged(spark, ["http://a.com/", None], [])} == {"allow"}
    assert judge_urls(spark.createDataFrame([], PAGES), URL_RULES).count() == 0
    assert calibrate(spark.createDataFrame([(1.0, "allow"), (2.0, "allow"), (-3.0, "block")], "score double, verdict string")) == pytest.approx(-1.0, abs=0.01)
