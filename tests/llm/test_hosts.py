"""Rules for addresses and host reputations, against plain Python and by hand."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kelp.llm import hosts

# Addresses made up for the test, with host, path and the rule that fits.
ADDRESSES = [
    ("http://www.Example.com/en/a?b=/es/#c", "www.example.com", "/en/a", "www.example.com/en/"),
    ("https://a.www.example.com/en/", "a.www.example.com", "/en/", "www.example.com/en/"),
    ("https://example.com/en/1", "example.com", "/en/1", "example.com/en/"),
    ("https://badexample.com/en/1", "badexample.com", "/en/1", "com/"),
    ("https://x.example.com/en", "x.example.com", "/en", "com/"),
    ("https://x.example.com", "x.example.com", "", None),
    ("ftp://x.net/es/?q=://y.com/", "x.net", "/es/", "net/es/"),
    ("http://x.net?u=http://z.com/", "x.net", "", None),
    ("http://x.net/fr/\nx", "x.net", "/fr/\nx", "net/fr/"),
    ("HTTP://ÄX.ORG/A#://", "Äx.org", "/A", None),
    ("no address", "", "", None), ("", "", "", None), (None, "", "", None), ("://", "", "", None),
]


def test_rules(spark):
    rows = [(i, a[0], "clash") for i, a in enumerate(ADDRESSES)]
    got = hosts.judge_addresses(spark.createDataFrame(rows, "page_id long, url string, host string"), hosts.PAGE_RULES)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict", "bad_share"]
    found = {r.page_id: (r.host, r.path, r.rule) for r in got.collect()}
    assert found == {i: a[1:] for i, a in enumerate(ADDRESSES)}
    verdicts = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    assert all(r.verdict == verdicts[r.rule] for r in got.where("rule is not null").collect())


def test_domains(spark):
    expected = {
        "a.b.example.co.uk": ("example.co.uk", "co.uk"), "example.com": ("example.com", "com"), "user@x.y.org:8080": ("y.org", "org"),
        "co.uk": ("co.uk", "uk"), "10.0.0.1": ("10.0.0.1", ""), "localhost": ("localhost", "localhost"), "": ("", ""), "a.b.": ("a.b", "b"),
    }
    frame = spark.createDataFrame([(h,) for h in expected], "host string")
    got = frame.select("host", *hosts.domain_and_suffix(F.col("host"))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == expected


def shrunk(groups, above):
    """The share and weight of each group, by the formulas written out."""
    chance = {g: n * above[g][0] * (1 - above[g][0]) for g, (n, _) in groups.items()}
    excess = [((b - n * above[g][0]) ** 2 - chance[g]) / ((n - 1) * chance[g]) for g, (n, b) in groups.items() if n > 1]
    likeness = min(max(sum(excess) / len(excess), 0.001), 0.9)
    out = {}
    for g, (n, b) in groups.items():
        start = 1 / min(likeness + 1 / (above[g][1] + 1), 0.9) - 1
        out[g] = (start * above[g][0] + b) / (start + n), start + n
    return out


def test_reputations_by_hand(spark):
    counts = {"a.good.org": (40, 0), "b.good.org": (0, 0), "a.bad.org": (50, 48), "b.bad.org": (0, 0), "c.bad.org": (3, 0), "x.net": (30, 29), "new.info": (0, 0)}
    rows = [(h, n, b, "x") for h, (n, b) in counts.items()]
    got = {r.host: r for r in hosts.host_reputations(spark.createDataFrame(rows, "host string, pages long, bad long, share string")).collect()}

    def up(groups):
        total = {}
        for name, (n, b) in groups.items():
            above = name.split(".", 1)[1]
            total[above] = (total.get(above, (0, 0))[0] + n, total.get(above, (0, 0))[1] + b)
        return total

    domains = up({h if h.count(".") == 2 else "." + h: c for h, c in counts.items()})
    suffixes = up(domains)
    n, b = map(sum, zip(*counts.values()))
    by_suffix = shrunk(suffixes, dict.fromkeys(suffixes, ((b + 1) / (n + 2), n + 2)))
    by_domain = shrunk(domains, {d: by_suffix[d.split(".", 1)[1]] for d in domains})
    by_host = shrunk(counts, {h: by_domain[h.split(".", 1)[1] if h.count(".") == 2 else h] for h in counts})
    for host, (share, weight) in by_host.items():
        assert got[host].bad_share == pytest.approx(share)
        assert got[host].least_share == pytest.approx(max(0, share - hosts.DOUBT * math.sqrt(share * (1 - share) / (weight + 1))))
    # Unknown hosts follow their domain; a bad host is bad beyond doubt.
    assert got["b.bad.org"].bad_share > 2 * got["b.good.org"].bad_share
    assert got["a.bad.org"].least_share > hosts.LIMIT > got["new.info"].least_share


def test_reputation_decides_held_out_pages(spark):
    """Rules cover half of the pages of good and bad hosts; the rest must follow."""
    rows = [(f"http://h{i % 20}.{'bad' if i % 20 < 10 else 'fine'}.org/{'known' if i % 3 else 'other'}/{i}",) for i in range(2000)]
    rows += rows[:200] + [(f"http://h3.bad.org/other/{i}",) for i in range(1500)]
    rules = [("block", "bad.org", "/known/"), ("allow", "fine.org", "/known/")]
    frame = spark.createDataFrame(rows, "url string").withColumn("page_id", F.lit(None).cast("long"))
    got = hosts.judge_addresses(frame, rules)
    counted = Counter((r.host.split(".")[1], r.verdict) for r in got.collect())
    assert counted == {("bad", "block"): 1000 + 100 + 1500, ("fine", "allow"): 1000 + 100}


def test_empty(spark):
    assert hosts.judge_addresses(spark.createDataFrame([], "page_id long, url string"), hosts.PAGE_RULES).count() == 0
    assert hosts.judge_addresses(spark.createDataFrame([(1, "http://a.b/")], "page_id long, url string"), []).first().verdict == "allow"
