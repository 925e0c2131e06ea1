"""Verdicts against a plain comparison of every address with every rule."""

from __future__ import annotations

import random

from eventide.llm.queries import URL_RULES
from eventide.llm.url_rules import judge_urls


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts(spark):
    rng = random.Random(2)
    hosts = ["com", "example.com", "www.example.com", "a.www.example.com", "EXAMPLE.com", "badexample.com", "net", "x.net",
             "example.com.", "example.com:80", "", "é.com", "org"]
    urls = [f"{s}{h}{p}{q}" for h in hosts for s in ("http://", "x", "a://b://") for p in ("", "/", "/en/", "/en", "/fr/x/en/")
            for q in ("", "?a=/en/", "#http://net/fr/")] + [None, "", "://", "http://a\nb.com/\n/x"]
    many = URL_RULES + [(".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "x" * rng.randint(0, 2), rng.choice(["allow", "block"]))
                        for _ in range(60)]
    urls += [f"http://{'.'.join(rng.choices('abc', k=rng.randint(1, 5)))}/{'x' * rng.randint(0, 3)}" for _ in range(300)]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, *urls[:5]])], "page_id long, url string, host string")
    for rules in (URL_RULES, many, []):
        table = spark.createDataFrame(rules, "host string, path string, verdict string")
        got = judge_urls(pages, table).collect()
        assert len(got) == len(urls) + 5
        for r in got:
            assert (r.host, r.path, r.rule, r.verdict) == plain(r.url, rules), r
    assert judge_urls(pages.limit(0), table).count() == 0
