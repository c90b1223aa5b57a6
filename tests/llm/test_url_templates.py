"""Address parts, rules, and verdicts that the templates predict for pages without a rule."""

import random
import re

from martkit.llm import url_templates
from martkit.llm.url_templates import Rule

RULES = (Rule("allow", "org", "/"), Rule("block", "a.org", "/x/"), Rule("block", "a.org", "/x/1"), Rule("allow", "b.a.org", "/x/"))


def judged(spark, urls, rules):
    rows = [(k, url, "x") for k, url in enumerate(urls)]
    return {r["page_id"]: r for r in url_templates.judge(spark.createDataFrame(rows, "page_id long, url string, host string"), rules).collect()}


def test_parts_and_rules(spark):
    urls = [
        "http://A.org/x/2?q=http://b", "https://www.a.ORG/x/1/y#z", "http://b.a.org/x/1", "http://notorg/", "http://org", "http://org/", "a.org/x/", None, "",
        "://É.org/\nx", "http://xa.org/x/", "http://a.org?/x/", "http://a.org://b/c", "HTTP://q:80/a//b/" + "c/" * 3000,
    ]
    found = judged(spark, urls * 2, RULES)
    assert len(found) == 2 * len(urls)
    for k, url in enumerate(urls * 2):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host = parts[1].translate({c: c + 32 for c in range(65, 91)}) if parts else ""
        path = parts[2] if parts else ""
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.name), default=None)
        assert (found[k]["host"], found[k]["path"], found[k]["rule"]) == (host, path, rule and rule.name)
        assert found[k]["verdict"] in ((rule.verdict,) if rule else ("allow", "block"))
    assert judged(spark, [], RULES) == {}


def test_templates_predict_held_out_pages(spark):
    rng = random.Random(8)
    # Made-up site: /shop and /blog/ads are unwanted. Rules cover the pages with a number below 500.
    sections = {"shop": True, "news": False, "blog/ads": True, "blog/notes": False, "about": False}
    pages = [(f"http://site.test/{s}/{rng.randint(100, 999)}/{rng.random()}", bad) for s, bad in sections.items() for _ in range(80)]
    rules = tuple(Rule("block" if bad else "allow", "site.test", f"/{s}/{n}") for s, bad in sections.items() for n in range(1, 5))
    found = judged(spark, [url for url, _ in pages], rules)
    held_out = [(found[k]["verdict"] == "block", bad) for k, (_, bad) in enumerate(pages) if found[k]["rule"] is None]
    assert len(held_out) > 100 and all(verdict == bad for verdict, bad in held_out)
    assert {r["template"].count("*") for r in found.values()} == {2, 3}
