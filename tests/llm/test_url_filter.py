"""URL verdicts against a plain search through the rules."""

import numpy as np

from statusflow.llm import url_filter
from statusflow.llm.url_filter import Rule

RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
    Rule("block", "a.example.org", ""),
)
UNWANTED = ("bad-site",)
#: Addresses invented for the test.
URLS = [
    None, "", "no scheme.net/", "http://", "http://net/", "http://x.net", "HTTP://X.Example.NET/en/1?q=http://y.org/",
    "http://example.net/en", "http://notexample.net/en/", "http://b.example.com/de/#x", "http://b.example.com/DE/",
    "http://www.org/fr/", "http://org?/fr/", "x://a.example.org#z", "x://b.a.example.org/fr/1", "x://bad-site.example.com/",
    "x://bad-site.org/fr/", "x://É.net/", "x://a..net/", "x://.net/", "x://y.com:80/de/",
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fitting:
        rule = max(fitting, key=lambda r: len(r.text))
        return host, path, rule.text, rule.verdict
    return host, path, None, "block" if set(host.split(".")) & set(UNWANTED) else "allow"


def test_verdicts_match_plain_search(spark, odd):
    urls = URLS + URLS[:3] + [r.url for r in spark.read.parquet(f"{odd}/pages.parquet").select("url").collect()]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, RULES, UNWANTED).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0), RULES, UNWANTED).count() == 0
    assert url_filter.judge_urls(pages, (), ()).filter("verdict = 'block' or rule is not null").count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(-(2**62), 2**62, 60_000))
    rng.shuffle(keys)
    for size in (0, 1, 5_000, 40_000):
        filters = url_filter.build_cascade(keys[:size], spark.createDataFrame([(int(k),) for k in keys], "key long"))
        listed = url_filter.is_listed(filters, keys)
        assert listed[:size].all() and not listed[size:].any()
    assert len(filters) > 2
