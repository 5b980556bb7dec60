"""Links, vectors and urls on small tables made up for the tests."""

import numpy as np
import pytest

from sparkfold.llm.cover_tree import placed_vectors, vector_links
from sparkfold.llm.links import connected_components, local_components
from sparkfold.llm.url_reputation import host_reputation, judge_pages


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (200, 201)]
    got = {r.id: r.root for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    want = {i: 0 for i in range(1, 61)} | {k: 100 for k in range(101, 140)} | {201: 200}
    assert got == want


@pytest.mark.parametrize("group_rows", [8192, 60])
def test_vector_links_against_all_pairs(spark, group_rows):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[i % 40] + 0.12 * rng.normal(size=16)).tolist() for i in range(240)]
    vectors += [vectors[0], [0.0] * 16, None, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, row long")
    unit = np.array(vectors[:241])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    root = local_components(241, *np.nonzero(near))
    want = [(i, int(near[i].sum()), int(root[i])) if i < 241 else (i, 0, i) for i in range(len(vectors))]
    got = vector_links(table, group_rows=group_rows).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert vector_links(table.limit(0)).count() == 0


def test_distant_groups_never_meet(spark):
    rng = np.random.default_rng(6)
    centres = np.linalg.qr(rng.normal(size=(24, 24)))[0]  # at right angles to each other
    rows = [(i, (centres[i % 24] + 0.01 * rng.normal(size=24)).tolist(), 24) for i in range(2400)]
    table = spark.createDataFrame(rows, "row long, vector array<double>, size int")
    copies = placed_vectors(table, 0.95, group_rows=10).collect()
    # Several centres lie in each direction; vectors visit those and no others.
    cells = {}
    for copy in copies:
        cells.setdefault((copy.cell_home, copy.cell_part), set()).add((copy.row % 24, copy.stored))
    visited = [{way for way, stored in cell if not stored} - {way for way, stored in cell if stored} for cell in cells.values()]
    assert not any(visited)
    assert len(copies) < 20 * len(rows)  # of 240 groups


RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/"))


def test_rules_and_url_parts(spark):
    urls = ["http://A.Example.ORG/es/1?x", "https://example.org/en", "http://badexample.org/es/", "x.org/es/", None,
            "http://b.com/de/9#t", "http://b.com?q=://z", "http://org/", "http://c.org"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in judge_pages(table, RULES).collect()}
    assert got == {0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("example.org", "/en", "org/"),
                   2: ("badexample.org", "/es/", "org/"), 3: ("", "", None), 4: ("", "", None),
                   5: ("b.com", "/de/9", "com/de/"), 6: ("b.com", "", None), 7: ("org", "/", "org/"), 8: ("c.org", "", None)}
    assert judge_pages(table.limit(0), RULES).count() == 0


def test_few_outcomes_are_shrunk_to_the_domain(spark):
    rows = [(f"h{i}.bad.com", True) for i in range(20) for _ in range(20)]
    rows += [(f"h{i}.good.com", False) for i in range(20) for _ in range(20)]
    rows += [("new.bad.com", None), ("new.good.com", None), ("new.good.com", True)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, blocked boolean")).collect()}
    assert got["new.bad.com"].share > 0.8 and got["new.good.com"].share < 0.7
    assert got["h1.bad.com"].lower > 0.5 > got["h1.good.com"].upper
    assert all(0 <= r.lower <= r.share <= r.upper <= 1 for r in got.values())


def plain_reputation(pages):
    """Shrunken shares by host, one level after the other."""
    counts = {}
    for host, blocked in pages:
        n, k = counts.get(host, (0, 0))
        counts[host] = (n + (blocked is not None), k + bool(blocked))
    total, hits = (sum(column) for column in zip(*counts.values()))
    above, means = {host: "" for host in counts}, {"": (hits + 1) / (total + 2)}
    for depth in (1, 2, 99):
        name = {host: ".".join(host.split(".")[-depth:]) for host in counts}
        groups = {}
        for host, (n, k) in counts.items():
            old = groups.get(name[host], (0, 0, above[host]))
            groups[name[host]] = (old[0] + n, old[1] + k, above[host])
        spread = size = 0
        for n, k, parent in groups.values():
            mean = means[parent]
            if n > 1:
                spread += (k - n * mean) ** 2 - n * mean * (1 - mean)
                size += n * (n - 1) * mean * (1 - mean)
        weight = 1 / min(max(spread / size if size else 0.5, 0.001), 0.5) - 1
        means = {group: (k + weight * means[parent]) / (n + weight) for group, (n, k, parent) in groups.items()}
        above = name
    return means


def test_reputation_decides_where_no_rule_fits(spark):
    pages = [(f"h{i % 7}.bad{i % 3}.com", i % 10 > 0) for i in range(400)] + [(f"h{i % 7}.good{i % 3}.net", i % 10 == 0) for i in range(400)]
    pages += [("new.bad1.com", None), ("new.good1.net", None)]
    shares = {r.host: r.share for r in host_reputation(spark.createDataFrame(pages, "host string, blocked boolean")).collect()}
    assert shares == pytest.approx(plain_reputation(pages))
    table = spark.createDataFrame([(i, f"https://{host}/x", blocked) for i, (host, blocked) in enumerate(pages)], "page_id long, url string, toxic boolean")
    verdicts = {r.host: r.verdict for r in judge_pages(table, RULES, blocked="toxic").collect()}
    assert verdicts["new.bad1.com"] == "block" and verdicts["new.good1.net"] == "allow"


def test_addresses_ports_and_suffixes(spark):
    rows = [("10.0.0.1:80", True)] * 30 + [("20.0.0.1", False)] * 30 + [("a.shop.zz", True)] * 30 + [("b.shop.zz:8080", None)] + [("c.b.zz", False)] * 30
    table = spark.createDataFrame(rows, "host string, blocked boolean")
    got = {r.host: r.share for r in host_reputation(table).collect()}
    assert got["10.0.0.1:80"] > 0.9 > 0.1 > got["20.0.0.1"] and got["b.shop.zz:8080"] > 0.6
    # Where shop.zz is a suffix itself, its domains tell less about each other.
    apart = {r.host: r.share for r in host_reputation(table, suffixes=["shop.zz"]).collect()}
    assert apart["a.shop.zz"] > 0.9 and apart != got
