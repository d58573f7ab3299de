import random
import re

from quiltgraph.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.b.org", "/", "block")]


def brute(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = m.groups() if m else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h), len(p), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path) + (max(fits)[2:] if fits else (None, "allow"))


def judge(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)],
                                  "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict)
            for r in judge_urls(pages, table).collect()}


def test_like_trying_every_rule(spark):
    rng = random.Random(3)
    hosts = ["net", "example.net", "m.Example.net", "xexample.net", "example.com", "b.org",
             "a.b.org", "www.a.b.org", "a-b.org", "com", "nets", "net.com", "a.b.org.", "É.net"]
    urls = [f"https://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/xy', '/de/1', '/fr/'])}"
            f"{rng.choice(['', '?q=/de/', '#://'])}" for _ in range(3000)]
    urls += [None, "", "no scheme", "://", "http://", "x://net/://org/fr/", "http://net/\n/en/"]
    got = judge(spark, urls)
    assert got == {i: brute(u, RULES) for i, u in enumerate(urls)}


def test_no_rules_and_no_pages(spark):
    assert judge(spark, ["http://a.net/"], []) == {0: ("a.net", "/", None, "allow")}
    assert judge(spark, []) == {}
