import random

from tests.oracle import assert_same, duck_frame, spark_frame
from tillcast.llm import url_rules
from tillcast.llm.url_rules import Rule


def test_automaton_against_plain_comparison():
    pick = random.Random(1)
    names = ["com", "a.com", "b.a.com", "xa.com", "org", "com.org"]
    paths = ["/", "/x", "/x/", "/x/y", "", "/a.com/", "/xé"]
    rules = [Rule("allow", h, p) for h in names for p in paths]
    urls = [(pick.choice(["", "www.", "a.", "x"]) + pick.choice(names), pick.choice(paths) + pick.choice(["", "/", "y" * 90])) for _ in range(400)]
    fits = url_rules.Automaton(rules).matches([h.encode() for h, _ in urls], [p.encode() for _, p in urls])
    for row, (host, path) in zip(fits, urls):
        assert row.tolist() == [("." + host).endswith("." + r.host) and path.startswith(r.path) for r in rules]


def test_wildcards_stay_inside_the_host():
    rules = [Rule("block", "ads*.net", "/*.js"), Rule("block", "a", "/")]
    fits = url_rules.Automaton(rules).matches([b"x.ads7.net", b"ads.net", b"b.c", b"ads", b""], [b"/lib/v.js", b"/v.css", b"/.a/", b"/x.net/v.js", b""])
    assert fits.tolist() == [[True, False], *[[False, False]] * 4]


def test_odd_urls(spark):
    rows = [(1, None), (1, None), (None, "http://B.ORG/"), (3, "no scheme"), (4, "s://"), (5, "h://x.com/fr/\n?q#f"), (6, "h://x.com?/fr/"), (7, "http://org/" + "z" * 100_000)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in rows], "page_id long, url string, host string")
    got = [tuple(r) for r in url_rules.judged(pages, url_rules.PAGE_RULES, "block").collect()]
    assert got[:6] == [(1, "", "", None, "block"), (1, "", "", None, "block"), (None, "b.org", "/", "org/", "allow"),
                       (3, "", "", None, "block"), (4, "", "", None, "block"), (5, "x.com", "/fr/\n", "com/fr/", "allow")]
    assert got[6] == (6, "x.com", "", None, "block") and got[7][3] == "org/"
    assert url_rules.judged(pages.limit(0), url_rules.PAGE_RULES).count() == 0


def test_pages_match_sql(spark, odd):
    assert_same(spark_frame(url_rules.page_verdicts(spark, odd)), duck_frame(url_rules.PAGE_VERDICTS_SQL, odd))
