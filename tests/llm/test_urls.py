from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.conftest import MEDIUM
from wareflow.llm import urls


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    # An observed write first: the filter has to work in sessions that have loaded tables.
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).write.parquet(str(tmp_path_factory.mktemp("observed") / "t"))
    assert seen.get["n"] == 3
    return urls.fit_url_filter(spark.createDataFrame(urls.labelled_urls(), "url string, label int"))


def judge(spark, model, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    return {r["page_id"]: r for r in urls.judge_urls(pages, "page_id", model, urls.DEFAULT_RULES).collect()}


def test_parts_and_rules(spark, model):
    got = judge(spark, model, [
        (1, "http://A.Example.ORG/es/1?x#y", "clash"),
        (2, "https://example.org/en/17", None),
        (3, "https://badexample.org/en/17", None),
        (4, "http://x.com/fr/", None),
        (5, "http://x.com/de/9", None),
        (6, None, None),
        (7, "no scheme/es/", None),
        (8, "http://x.net?a=/es/", None),
        (9, "a://b://c/d", None),
        (10, "http://É.Com/FR/\n1", None),
        (11, "", None),
    ])
    assert (got[1]["host"], got[1]["path"], got[1]["rule"], got[1]["verdict"]) == (
        "a.example.org", "/es/1", "example.org/es/", "block")
    assert (got[2]["rule"], got[2]["verdict"]) == ("example.org/en/1", "block")
    assert (got[3]["rule"], got[3]["verdict"]) == ("org/", "allow")
    assert (got[4]["rule"], got[4]["verdict"]) == ("com/fr/", "allow")
    assert (got[5]["rule"], got[5]["verdict"]) == ("com/de/", "block")
    for page in (6, 7, 11):
        assert (got[page]["host"], got[page]["path"], got[page]["rule"]) == ("", "", None)
    assert (got[8]["host"], got[8]["path"], got[8]["rule"]) == ("x.net", "", None)
    assert (got[9]["host"], got[9]["path"]) == ("b:", "//c/d")
    assert (got[10]["host"], got[10]["path"]) == ("É.com", "/FR/\n1")
    assert {r["verdict"] for r in got.values()} <= {"allow", "block"}


def test_learned_verdicts_on_unseen_hosts(spark, model):
    # Made-up URLs; none of their hosts' words is in the seed table.
    bad = ["http://m.casinoworld.example.net/en/831", "https://discount-pill.example.net/es/4", "https://pornhd.example.com/en/66",
           "http://spammy.example.com/x", "https://bet-slot.example.net/de/5", "http://replicas.example.net/en/1"]
    good = ["https://blog.thertion.example.com/en/369", "http://www.histories.example.net/fr/65.html", "https://m.therou.example.com/en/474",
            "http://schools.example.com/de/3", "https://cook.example.net/en/8", "http://observatory.example.com/es/2"]
    got = judge(spark, model, [(i, u, None) for i, u in enumerate(bad + good)])
    verdicts = [got[i]["verdict"] for i in range(len(bad + good))]
    assert verdicts[:len(bad)].count("block") >= 5 and verdicts[len(bad):].count("allow") >= 5


def test_parts_and_rules_of_all_pages(spark, model):
    pages = spark.read.parquet(os.path.join(MEDIUM, "pages.parquet"))
    got = {r["page_id"]: r for r in urls.judge_urls(pages, "page_id", model, urls.DEFAULT_RULES).collect()}
    rows = pages.select("page_id", "url").collect()
    assert len(got) == len(rows)
    for page, url in rows:
        _, _, rest = (url or "").partition("://")
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [r for r, _ in urls.DEFAULT_RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        assert (got[page]["host"], got[page]["path"], got[page]["rule"]) == (host, path, rule)
        assert rule is None or got[page]["verdict"] == dict(urls.DEFAULT_RULES)[rule]


def test_empty_table(spark, model):
    assert judge(spark, model, []) == {}
