import re

import pytest
from corpus import rows_of

from promolens.llm import jobs, url_rules


def brute_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for rule, verdict in jobs.URL_RULES:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fitting.append((len(rule), rule, verdict))
    if fitting:
        return host, path, *max(fitting)[1:]
    return host, path, None, "block" if set(re.split("[.-]", host)) & set(url_rules.BLOCKED_WORDS) else "allow"


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_verdicts_on_pages(spark, folder, request):
    root = request.getfixturevalue(folder)
    expected = [(p["page_id"], *brute_verdict(p["url"])) for p in rows_of(spark, root, "pages")]
    assert sorted(map(tuple, jobs.url_verdicts(spark, root).collect()), key=str) == sorted(expected, key=str)


def test_odd_addresses_and_clashing_columns(spark):
    urls = [None, "", "no address", "http://", "HTTP://A.Example.ORG/es/x?y", "http://example.org/en/12#z", "http://my-casino.net/", "http://xorg/", "http://a.com/de/" + "p" * 50_000]
    pages = spark.createDataFrame([(i, u, "mine", "old") for i, u in enumerate(urls)], "page_id long, url string, judged string, rule string")
    rules = spark.createDataFrame([*jobs.URL_RULES, ("casino", "block"), (None, "block"), ("com/de/", "allow")], "rule string, verdict string")
    got = sorted(url_rules.judge_urls(pages, rules).collect())
    assert [(r.rule, r.verdict) for r in got] == [brute_verdict(u)[2:] for u in urls]
    assert {r.judged for r in got} == {"mine"}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_colliding_digests_never_mislead(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules, "xxh64_intdigest", lambda text: len(text))
    url_rules.DigestArray.write(str(tmp_path / "r"), [("a.org/", "block"), ("b.org/", "allow"), ("cc.org/", "block")])
    found = url_rules.DigestArray(str(tmp_path / "r")).verdicts([b"b.org/", b"a.org/", b"x.org/", b"cc.org/", b"much longer"])
    assert found.tolist() == [0, 1, -1, 1, -1]
