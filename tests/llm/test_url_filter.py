import random

from trendlens.llm.url_filter import judge

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "bad.net/": "block"}


def test_longest_rule_decides(spark):
    want = {
        "http://a.com/x": ("a.com", "/x", "com/"), "https://Example.COM/en/1?q=/": ("example.com", "/en/1", "example.com/en/"), "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "http://www.example.com/en/2#top": ("www.example.com", "/en/2", "www.example.com/en/"), "http://example.com/EN/": ("example.com", "/EN/", "com/"), "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://a.com": ("a.com", "", None), "http://a.com?x=http://b.com/": ("a.com", "", None), "com/": ("", "", None), "": ("", "", None), None: ("", "", None), "x://y://z/": ("y:", "//z/", None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(want)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in judge(pages, RULES).collect()}
    for i, (host, path, rule) in enumerate(want.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == RULES.get(rule, got[i].verdict)
    assert judge(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge(pages.where("url is null"), {}).collect()} == {"allow"}


def test_models_learn_from_the_ruled_urls(spark):
    rng = random.Random(3)
    word = lambda bad: "".join(rng.choices("xzq0189-" if bad else "aeionrst", k=9))
    rows = [(i, f"http://{word(i % 2)}.{('bad.net' if i % 2 else 'com') if i < 600 else 'org'}/{word(i % 2)}") for i in range(900)]
    got = judge(spark.createDataFrame(rows, "page_id long, url string").repartition(3), RULES).where("rule is null").collect()
    assert len(got) == 300
    assert sum((r.verdict == "block") == r.page_id % 2 for r in got) > 285
