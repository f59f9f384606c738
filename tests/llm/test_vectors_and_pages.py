"""Vector and web page operators against brute force, round trips and held-out addresses."""

from __future__ import annotations

import numpy as np

from price_warehouse.llm import near_vectors, url_filter, warc


def test_links_and_groups_of_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(2)
    centres = pick.standard_normal((30, 16))
    vectors = np.concatenate([c + 0.12 * pick.standard_normal((9, 16)) for c in centres])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == (linked.sum(1) - 1).tolist()
    label = np.arange(len(vectors))
    for _ in label:
        label = np.minimum(label, np.where(linked, label, len(label)).min(1))
    assert [found[i].component_id for i in range(len(vectors))] == label.tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_pairs_in_a_dense_crowd_are_found(spark):
    # Any two vectors have a cosine near 0.8, and each of the last 2000 one near 0.92 with its own partner.
    pick = np.random.default_rng(8)
    noise = pick.standard_normal((6000, 256)) / 16
    noise[4000:] = 0.6 * noise[:2000] + 0.8 * noise[4000:]
    vectors = 2 * np.eye(256)[0] + noise
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_vectors.near_duplicates(rows).collect()}
    assert (links > 0).sum() > 3000 and [found[i] for i in range(len(vectors))] == links.tolist()


def test_archives_give_back_every_page(spark, tmp_path):
    long = "é" * 90_000
    pages = [(1, "short"), (2, long), (3, long), (4, None), (5, "a\r\n\r\nWARC/1.1\r\n" * 20), (6, "short"), (None, long)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, html string"), str(tmp_path / "warc"))
    found = {r.uri: r for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    for key, html in pages:
        row = found[f"urn:page:{'' if key is None else key}"]
        assert row.size == len((html or "").encode())
        assert (row.record_type, row.refers_to) == (("revisit", "2") if html == long and key != 2 else ("response", None))
        assert row.payload is None or bytes(row.payload) == (html or "").encode()


def test_archives_keep_addresses_and_keys_of_any_text(spark, tmp_path):
    pages = [("a b", "http://a.net/é?q=1 2", "x" * 100), ("c\r\nd", "http://a.net/\r\nx: y", "x" * 100), ("%20", None, None), ("", "", "")]
    table = spark.createDataFrame(pages, "page_id string, html_url string, html string")
    warc.write_archives(table, str(tmp_path / "warc"), url="html_url")
    found = {r.key: (r.uri, r.refers_to) for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert found == {"a b": ("http://a.net/%C3%A9?q=1%202", None), "c\r\nd": ("http://a.net/%0D%0Ax:%20y", "a b"),
                     "%20": ("urn:page:%2520", None), "": ("urn:page:", None)}
    warc.write_archives(table.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_archives_are_read_in_small_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BATCH_BYTES", 1000)
    warc.write_archives(spark.range(300).selectExpr("id AS page_id", "repeat(id, 50) AS html").coalesce(1), str(tmp_path / "warc"))
    assert {int(r.key) for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()} == set(range(300))


def test_copies_of_a_vector_count_as_links(spark):
    rows = [(i, [1.0, 0.0]) for i in range(2500)] + [(9000, [1.0, 0.1]), (9001, [0.0, 1.0]), (None, [1.0, 0.0]), (9002, None), (9003, None)]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    by_key = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert all(by_key[i] == (2501, 0, i == 0) for i in range(2500))
    assert by_key[9000] == (2501, 0, False) and by_key[None] == (2501, 0, False)
    assert [by_key[i] for i in (9001, 9002, 9003)] == [(0, i, True) for i in (9001, 9002, 9003)]
    assert near_vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_address_parts_and_rules(spark):
    rules = {"net/": "block", "a.net/en/": "allow"}
    urls = ["http://X.A.net/en/1?q#f", "http://a.net/de", "https://b.org?x", "no scheme", None, "http://anet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rule, verdict = url_filter.matched_rule(rules)
    rows = url_filter.with_address_parts(pages).select("page_id", "host", "path", rule, verdict).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("x.a.net", "/en/1", "a.net/en/", "allow"), ("a.net", "/de", "net/", "block"), ("b.org", "", None, None),
        ("", "", None, None), ("", "", None, None), ("anet", "/", None, None)]


def test_words_of_addresses_predict_held_out_verdicts(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet")
    segmenter = url_filter.Segmenter({"cheap": 0.01, "pills": 0.01, "c": 0.001})
    assert segmenter.split("cheappills") == ("cheap", "pills")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    known = url_filter.with_address_parts(pages).withColumn("verdict", url_filter.matched_rule(rules)[1]).filter("verdict IS NOT NULL")
    guessed = url_filter.classify(known.filter("page_id % 2 = 0"), known.filter("page_id % 2 = 1"), segmenter)
    right = guessed.filter("verdict = guess").count() / guessed.count()
    assert right > 0.8


def test_addresses_are_judged_by_counts_of_every_word(spark):
    known = [("shop.net", f"/w{i}", "block" if i % 2 else "allow") for i in range(300)] * 2
    labelled = spark.createDataFrame(known, "host string, path string, verdict string")
    asked = spark.createDataFrame([(i, "shop.net", f"/w{i}") for i in range(300)] + [(None, "", ""), (None, "", "")],
                                  "guesses long, host string, path string")
    segmenter = url_filter.Segmenter({f"w{i}": 0.003 for i in range(300)})
    rows = url_filter.classify(labelled, asked, segmenter).collect()
    assert len(rows) == 302
    assert all(r.guess == ("block" if r.guesses is not None and r.guesses % 2 else "allow") for r in rows)
    assert {r.guess for r in url_filter.classify(labelled.limit(0), asked, segmenter).collect()} == {"allow"}


def test_judged_pages_follow_rules_and_keep_odd_rows(spark):
    urls = ["http://a.net/x", "http://a.net/x", None, "no scheme", "http://b.org/", "http://c.org/fr/"]
    pages = spark.createDataFrame([(i, u, "<p>words", "x") for i, u in enumerate(urls)] + [(None, None, None, None)],
                                  "page_id long, url string, html string, verdict string")
    rules = {"net/": "block", "org/fr/": "allow"}
    rows = {r.page_id: r for r in url_filter.judge(pages, rules).collect()}
    assert len(rows) == 7 and all(r.verdict in ("allow", "block") for r in rows.values())
    assert [(rows[i].rule, rows[i].verdict) for i in (0, 1, 5)] == [("net/", "block"), ("net/", "block"), ("org/fr/", "allow")]
    assert all(rows[i].host == rows[i].path == "" and rows[i].rule is None for i in (2, 3, None))
    assert url_filter.judge(pages.limit(0), rules).count() == 0
