"""Suffix arrays, byte-level BPE, vector links, URL rules and components on small made-up input."""

import random

import numpy as np

from campaignlens.llm import byte_bpe, graph, lattice, url_filter
from campaignlens.llm.graph import components
from campaignlens.llm.suffixes import common_prefix, suffix_array
from campaignlens.llm.token_files import pack, unpack
from campaignlens.llm.tokens import tokenizer_path


def test_suffix_array_orders_suffixes():
    rng = np.random.default_rng(1)
    for n, kinds in ((1, 2), (60, 1), (300, 2), (3000, 4), (5000, 256)):
        x = rng.integers(0, kinds, n).astype(np.int16)
        x[n // 2:n // 2 * 2] = x[:n // 2]
        order, y = suffix_array(x, 50), x.tolist()
        heads = [y[i:i + 50] for i in order]
        assert sorted(order) == list(range(n))
        assert all(a <= b for a, b in zip(heads, heads[1:]))
        shared = [next((k for k in range(50) if a[k:k + 1] != b[k:k + 1] or k >= len(a)), 50)
                  for a, b in zip(heads, heads[1:])]
        assert common_prefix(x, order[:-1], order[1:], 50).tolist() == shared


def test_packed_ids_round_trip():
    rng = np.random.default_rng(2)
    for n in (0, 1, 127, 128, 129, 3000):
        ids = rng.integers(0, 65536, n, dtype=np.uint16)
        ids[:n // 2] %= 40
        assert (unpack(pack(ids)) == ids).all()


def test_byte_bpe_equals_library(spark):
    import tiktoken

    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=byte_bpe.encoder(path).ranks)
    rng = random.Random(3)
    texts = ["", "  a", "a   b \n\n\n c\t\td ", "x\n", "don't 3.14!!, (x)", "a" * 50, "<|endoftext|>",
             "日本語 　 x   y é  z 😀😀", None]
    texts += ["".join(rng.choices("ab é\n,.'1 tion", k=80)) for _ in range(60)]
    encoded = byte_bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                              path)
    for row in encoded.collect():
        assert row.ids == plain.encode_ordinary(texts[row.doc_id] or "")
    for row in byte_bpe.decode(encoded, path).collect():
        assert bytes(row.data) == (texts[row.doc_id] or "").encode()


def test_vector_links(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 16))
    near = base + 0.05 * rng.normal(size=base.shape)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, base[:3]]))]
    rows += [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, []),
             (None, base[4].tolist()), (1, base[1].tolist())]
    found = lattice.link(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    good = [(i, np.array(v) / np.linalg.norm(v)) for i, v in rows[:63] + rows[-2:]]
    links = sorted((-1 if i is None else i, sum(v @ w >= 0.9 for _, w in good) - 1) for i, v in good)
    assert len(found) == len(rows)
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.n_links) for r in found
                  if r.vec_id is None or r.vec_id < 100) == links
    assert all(r.kept and not r.n_links for r in found if r.vec_id and r.vec_id >= 100)


def test_url_rules(spark):
    urls = {"http://A.Example.NET/en/1?x": "allow", "https://b.example.net/de/": "block",
            "http://example.com/de/9#t": "block", "http://q.org/fr/": "allow", "mailto:x": "allow",
            None: "allow", "http://free.info/a": "allow", "http://net": "allow"}
    pages = spark.createDataFrame(
        [(k, u, '<a href="//b.example.net/x">' if k % 2 else None) for k, u in enumerate(urls)],
        "page_id long, url string, html string")
    found = {r.page_id: r for r in url_filter.judge(pages, url_filter.RULES).collect()}
    assert [found[k].verdict for k in range(len(urls))][:6] == list(urls.values())[:6]
    assert (found[0].host, found[0].path, found[0].rule) == ("a.example.net", "/en/1",
                                                            "example.net/en/")
    assert (found[5].host, found[5].path, found[5].rule) == ("", "", None)


def test_hosts_that_link_to_blocked_ones(spark):
    for n in (2, 100):
        bad = '<a href="http://bad.net/">'
        pages = [("http://bad.net/", '<a href="/x">' * 50 + '<a href="http://other.info/">' * 50),
                 ("http://fair.info/", '<a href="http://other.info/">' * 20 + bad)]
        pages += [(f"http://h{k}.info/", bad * 20) for k in range(n)]
        found = url_filter.judge(spark.createDataFrame(
            [(k, *page) for k, page in enumerate(pages)], "page_id long, url string, html string"),
            url_filter.RULES).collect()
        assert [r.verdict for r in sorted(found)] == ["block", "allow"] + ["block"] * n


def test_verdicts_do_not_depend_on_the_number_of_trusting_hosts(spark):
    for n in (5, 300):
        pages = [("http://bad.net/", ""), ("http://liked.info/", '<a href="http://bad.net/">' * 3),
                 ("http://alone.info/", '<a href="http://bad.net/">' * 3)]
        pages += [(f"http://h{k}.org/fr/", '<a href="http://liked.info/">') for k in range(n)]
        found = url_filter.judge(spark.createDataFrame(
            [(k, *page) for k, page in enumerate(pages)], "page_id long, url string, html string"),
            url_filter.RULES).collect()
        assert [r.verdict for r in sorted(found)][:3] == ["block", "allow", "block"]
        assert all(0 <= r.trust <= 1 and 0 <= r.distrust <= 1 for r in found)


def test_host_scores_equal_plain_iteration(spark):
    rng = np.random.default_rng(8)
    weight = rng.random((12, 12)) * (rng.random((12, 12)) < 0.3) + np.eye(12)
    seeds = rng.random((12, 2)) * (rng.random((12, 2)) < 0.3)
    share = weight / weight.sum(axis=1, keepdims=True)
    trust, most, distrust = seeds[:, 0], np.ones(12), seeds[:, 1]
    for _ in range(300):
        trust, most = (0.15 * x + 0.85 * share.T @ y for x, y in ((seeds[:, 0], trust), (1, most)))
        distrust = np.maximum(seeds[:, 1], 0.15 * seeds[:, 1] + 0.85 * share @ distrust)
    links = [(f"h{a}", f"h{b}", float(weight[a, b])) for a, b in zip(*np.nonzero(weight))]
    found = url_filter.propagate(
        spark.createDataFrame(links, "source string, target string, weight double"),
        spark.createDataFrame([(f"h{k}", *map(float, x)) for k, x in enumerate(seeds)],
                              "host string, trust double, distrust double"), tolerance=1e-4).collect()
    over = share * (1 - np.eye(12))
    with np.errstate(invalid="ignore"):
        linked = (over.T @ trust) / (over.T @ most)
    trust = 0.15 * seeds[:, 0] + 0.85 * np.where(np.isnan(linked), seeds[:, 0], linked)
    for r in found:
        k = int(r.host[1:])
        assert abs(r.trust - trust[k]) < 0.01 and abs(r.distrust - distrust[k]) < 0.01


def test_vector_links_are_found_at_any_length(spark):
    rng = np.random.default_rng(9)
    for size in (8, 16, 32):
        base = rng.normal(size=(400, size))
        base /= np.linalg.norm(base, axis=1, keepdims=True)
        aside = rng.normal(size=base.shape)
        aside -= (aside * base).sum(axis=1, keepdims=True) * base
        aside /= np.linalg.norm(aside, axis=1, keepdims=True)
        near = 0.905 * base + (1 - 0.905 ** 2) ** 0.5 * aside
        rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([base, near]))]
        found = {r.vec_id: r.component_id for r in lattice.link(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
        assert sum(found[k] == found[k + 400] for k in range(400)) >= 0.9 * 400


def test_components(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 99), (7, 7)]
    found = components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{k: 0 for k in range(41)}, 99: 99, 100: 99}


def test_components_across_groups_of_links(spark, monkeypatch):
    monkeypatch.setattr(graph, "GROUP_LINKS", 40)
    links = [(k + 1, k) for k in range(100, 160)] + [(5, k) for k in range(200, 260)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {k: 100 for k in range(100, 161)} | {k: 5 for k in [5, *range(200, 260)]}
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


def test_few_links_take_few_jobs(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(50)], "a long, b long")
    spark.sparkContext.setJobGroup("few links", "components of a short chain")
    try:
        assert components(links).count() == 51
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few links")) <= 8
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
