"""Operators that compare or order documents, pages and vectors, against plain versions."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from flightlake.llm import mixing, near_dedup, page_text, passage_dedup, vector_dedup
from flightlake.llm.components import components


def _roots(ids, linked) -> dict:
    root = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and root[a] != root[b] and linked(a, b):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (200, 200)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 120)}


def test_components_hold_when_links_differ_each_time_they_are_made(spark):
    def star(batches):
        for batch in batches:
            nodes = batch.column(0).to_pylist()
            hub = random.SystemRandom().choice(nodes)
            yield pa.RecordBatch.from_pydict({"a": [hub] * len(nodes), "b": nodes})

    links = spark.range(1000, numPartitions=1).mapInArrow(star, "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == dict.fromkeys(range(1000), 0)


def test_documents_with_many_common_bands_are_tied_by_few_links(spark):
    rows = [(k, k) for k in range(36)] + [(k, band) for k in range(36, 100) for band in range(36)]
    ties = near_dedup._ties(spark.createDataFrame(rows, "first long, band long")).where("a != b")
    assert ties.count() == 99
    assert {r.node: r.root for r in components(ties).collect()} == dict.fromkeys(range(100), 0)


def test_near_duplicates_equal_comparing_all_pairs(spark, odd_docs, words):
    rng = random.Random(4)
    texts = {}
    for group in range(12):
        base = rng.choices(words, k=rng.choice([3, 30, 120]))
        for _ in range(8):
            text = [rng.choice(words) if rng.random() < 0.04 else word for word in base]
            texts[len(texts)] = " ".join(text)
    sets = {k: frozenset(zip(t.split(), t.split()[1:])) for k, t in texts.items()}
    expected = _roots(list(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, size=2).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(own) for k, own in sets.items()}
    assert near_dedup.drop_near_duplicates(docs, size=2).count() == len(set(expected.values()))
    odd = near_dedup.drop_near_duplicates(odd_docs)
    assert odd.columns == odd_docs.columns and odd.count() == odd_docs.count()
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_an_id_do_not_part_equal_or_similar_texts(spark, words):
    text = " ".join(words[:100])
    rows = [(None, text), (3, text), (4, text), (5, text + " more"), (None, "a text of its own"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_dedup.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (0, 3, False), (3, 3, True), (4, 3, False), (5, 3, False)
    ]
    left = near_dedup.drop_near_duplicates(docs).collect()
    assert {tuple(r) for r in left} == {(3, text), (None, "a text of its own"), (None, None)} and len(left) == 3


def test_linked_rows_span_each_component():
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 5, 10, 15, 500, 505, 900)]
    links = near_dedup.linked_rows(sets, 80)
    root = _roots(range(7), lambda a, b: (a, b) in links or (b, a) in links)
    assert root == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 4, 6: 6} and len(links) == 4


def test_shared_passages_are_cut_from_all_but_the_first(spark, odd_docs, words):
    rng = random.Random(6)
    passages = [" ".join(rng.choices(words, k=80)) for _ in range(5)]
    own = lambda: " ".join(rng.choices(words, k=rng.randint(30, 120)))
    rows = [(k, f"{own()} {passages[k % 5]} {own()}") for k in range(50)] + [(k, own()) for k in range(50, 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passage_dedup.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == set(range(50))
    assert {r.doc_id for r in found if r.is_first} == set(range(5))
    before, after = dict(rows), {r.doc_id: r.text for r in passage_dedup.drop_repeated_passages(docs).collect()}
    for k, text in after.items():
        lost = len(before[k].split()) - len(text.split())
        assert lost == 0 if k < 5 or k >= 50 else 50 <= lost <= 80
    kept = passage_dedup.drop_repeated_passages(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, odd_docs.collect()))


def test_first_holders_of_passages_made_of_common_words_are_found(spark, words):
    rng = random.Random(9)
    common = words[:12]
    text = lambda n: " ".join(rng.choices(common, k=n))
    passages = [text(60) for _ in range(10)]
    rows = [(k, text(400)) for k in range(40)] + [(40 + k, f"{text(50)} {passages[k % 10]} {text(50)}") for k in range(30)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert {r.doc_id for r in found if r.is_first} == set(range(40, 50))
    assert {r.doc_id for r in found if not r.is_first} == set(range(50, 70))
    for r in found:
        own = texts[r.doc_id][r.start : r.start + r.n_chars].split()
        others = [text for id_, text in rows if id_ >= 40 and id_ % 10 == r.doc_id % 10 and id_ != r.doc_id]
        assert r.n_words >= 40 and all(
            any(" ".join(own[k : k + 20]) in text for text in others) for k in range(len(own) - 19)
        )


def test_passages_equal_those_of_a_search_by_every_word(spark, words):
    rng = random.Random(12)
    text = lambda n: " ".join(rng.choices(words, k=n))
    least, sure = passage_dedup.MIN_WORDS, passage_dedup.MIN_WORDS + passage_dedup.MARGIN
    passages = [text(n) for n in (*range(least - 5, sure), *range(sure, sure + 60))]
    rows = [(k, f"{text(rng.randrange(40))} {passages[k % len(passages)]} {text(40)}") for k in range(3 * len(passages))]
    holders = {}
    for id_, own in rows:
        own = own.split()
        for at in range(len(own) - least + 1):
            holders.setdefault(tuple(own[at : at + least]), set()).add(id_)
    found = {}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for r in passage_dedup.repeated_passages(docs).collect():
        assert r.doc_id not in found
        found[r.doc_id] = rows[r.doc_id][1][r.start : r.start + r.n_chars].split()
        assert len(found[r.doc_id]) == r.n_words
        if len(passages[r.doc_id % len(passages)].split()) >= sure:
            assert r.is_first == (r.doc_id < len(passages))
    for id_, own in rows:
        own = own.split()
        shared = {at + k for at in range(len(own) - least + 1) if len(holders[tuple(own[at : at + least])]) > 1 for k in range(least)}
        if len(shared) >= sure:
            assert len(shared) - 9 <= len(found[id_])
        assert len(found.get(id_, ())) <= len(shared)


def test_columns_may_have_any_name(spark, words):
    text = " ".join(words[:60])
    rows = [(k, text, k, k, k, k, k, k) for k in range(3)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, id long, mark long, gone long, row long, repeats long, _id long"
    )
    assert [tuple(r) for r in near_dedup.drop_near_duplicates(docs).collect()] == rows[:1]
    cut = [rows[0], *((k, "", *row[2:]) for k, row in enumerate(rows) if k)]
    assert sorted(tuple(r) for r in passage_dedup.drop_repeated_passages(docs).collect()) == cut


def test_texts_made_of_common_words_are_not_cut(spark, words):
    rng = random.Random(10)
    rows = [(k, " ".join(rng.choices(words[:12], k=400))) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in passage_dedup.drop_repeated_passages(docs).collect()} == set(rows)


def test_sources_stay_within_one_block_of_their_share(spark):
    shares = {"a": 7, "b": 2, "c": 1, None: 3}
    table = spark.createDataFrame(list(shares.items()), "source string, share int")
    order = [r.source for r in mixing.period_schedule(table).orderBy("slot").collect()]
    assert len(order) == 13
    for t in range(1, 14):
        assert all(abs(order[:t].count(s) - share * t / 13) < 1 for s, share in shares.items())
    docs = spark.createDataFrame(
        [(k, "x", source) for k, source in enumerate((["a"] * 5 + ["b", "c", None, "unlisted"]) * 40)],
        "doc_id long, text string, source string",
    )
    rows = mixing.mixing_order(docs, table, block_rows=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(360)) and len({(r.slot, r.place, r.source) for r in rows}) == 360
    assert all(r.slot >= 2**62 for r in rows if r.source == "unlisted")
    mixed = mixing.mixed(docs, table)
    assert mixed.columns == docs.columns and mixed.count() == 360


def test_encoded_texts_keep_the_mixed_order_of_a_stored_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "token_ranks", lambda: {bytes([b]): b for b in range(256)} | {b"xx": 256})
    docs = spark.createDataFrame([(k, "x" * (k % 50), "ab"[k % 3 == 0]) for k in range(3000)], "doc_id long, text string, source string")
    order = [r.doc_id for r in mixing.mixing_order(docs).sort("slot", "place").collect()]
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    for start, stop in [(0, 100), (100, 900), (900, 3000)]:  # the largest file is read first
        part = mixed.where(F.col("doc_id").isin(order[start:stop])).coalesce(1)
        part.write.mode("append").parquet(str(tmp_path / "mixed"))
    stored = spark.read.parquet(str(tmp_path / "mixed"))
    assert [r.doc_id for r in stored.collect()] != order
    encoded = corpus_pipeline.encode(spark, stored, "")
    assert [r.doc_id for r in encoded.collect()] == order
    assert [r.doc_id for r in encoded.sort("slot", "place").collect()] == order


def test_mixing_odd_rows(odd_docs):
    assert mixing.mixed(odd_docs).count() == odd_docs.count()
    assert mixing.mixing_order(odd_docs.limit(0)).count() == 0


def _page(k: int, body: str) -> str:
    """A made-up page with a varying menu and a fixed notice inside the article."""
    return (
        f"<html><head><title>t{k}</title><script>var a='</p>';</script></head><body><nav><ul><li>menu {k}</ul></nav>"
        f"<div class='ad-box'>buy {k}</div><main><article><h1>Title {k}</h1>{body}<section>Printed by us</section></article>"
        f"<div id=comments><p>reader {k}</div></main><footer>&copy; {k}</footer></body></html>"
    )


def test_page_text_leaves_template_out(spark):
    pages = [(k, f"https://One.example/{k}", _page(k, f"<p>A &amp; <b>b</b>\n {k}<br>end<p>Second")) for k in range(12)]
    pages += [(50 + k, f"https://two.example/{k}", _page(0, "<p>Same")) for k in range(12)]  # one page again and again
    pages += [(90, None, "<p>bare &lt;text"), (91, "nohost", None), (92, "https://one.example", ""), (93, "x", "no markup")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumnRenamed("none", "text")
    found = {r.page_id: r.text for r in page_text.page_texts(table).collect()}
    assert all(found[k] == f"Title {k}\nA & b {k} end\nSecond" for k in range(12))
    assert all(found[50 + k] == "Title 0\nSame\nPrinted by us" for k in range(12))
    assert [found[k] for k in (90, 91, 92, 93)] == ["bare <text", "", "", "no markup"]


def test_text_after_a_marked_image_is_kept():
    body = "<img class='header-image' src=a><p>One<br class=ad>two</p><input id=share><p>Three</p>"
    assert [text for _, text in page_text.parse(_page(1, body))[1]] == ["Title 1", "One two", "Three", "Printed by us"]


def test_tree_matching_aligns_by_order_and_label():
    a = page_text.read_tree("(body(nav()div()p()))")
    b = page_text.read_tree("(body(div()h1()p()))")
    size, pairs = page_text.tree_match(a, b)
    assert size == 4 and [x[0] for x, _ in sorted(pairs, key=lambda pair: pair[0][1])] == ["", "body", "div", "p"]


def _blocks(page: str) -> list[str]:
    return [text for _, text in page_text.parse(page)[1]]


def test_only_whole_names_put_a_part_outside():
    assert _blocks('<body class="post no-sidebar"><p>Art') == ["Art"]
    assert _blocks('<article class="post category-social tag-ads"><h2 id="related-work">Work</h2><p>Art') == ["Work", "Art"]
    assert _blocks('<p>See <a class="related-link">this story</a> for more') == ["See this story for more"]
    assert _blocks('<div class="big siteHeader">a</div><div id=comments><p>b</div><p class="ad_box">c<p>Art') == ["Art"]


def test_unusual_markup_loses_no_text():
    assert _blocks("<svg-icon></svg-icon><p>One</p><select-menu></select-menu><p>Two</p><svg><text>x</text></svg>") == ["One", "Two"]
    assert _blocks("<p data-a=it's>One</p><p title='a > b'>it's</p><p>cut<div class=") == ["One", "it's", "cut"]
    deep = 3000
    assert _blocks("<div>" * deep + "deep" + "</div>" * deep + "<p>after") == ["deep", "after"]


def test_a_notice_on_a_few_pages_is_template(spark):
    pages = [(k, "http://small.example/", _page(k, f"<p>Text {k}")) for k in (0, 1, 2, 2, 2)]
    pages += [(k, "http://two.example/", _page(k, f"<p>Text {k}")) for k in (5, 6, 6)]  # copies say nothing
    found = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[k] for k in (0, 1, 2)] == [f"Title {k}\nText {k}" for k in range(3)]
    assert [found[k] for k in (5, 6)] == [f"Title {k}\nText {k}\nPrinted by us" for k in (5, 6)]


def _largest_match(a: list, b: list) -> int:
    """Tries all ways to pair the children in order."""
    if a[0] != b[0]:
        return 0
    most = 0
    for n in range(min(len(a[2]), len(b[2])) + 1):
        for left in itertools.combinations(a[2], n):
            for right in itertools.combinations(b[2], n):
                most = max(most, sum(_largest_match(x, y) for x, y in zip(left, right)))
    return 1 + most


def test_tree_matching_finds_the_largest_match():
    rng = random.Random(5)

    def tree(depth: int) -> str:
        return rng.choice("ab") + "(" + "".join(tree(depth - 1) for _ in range(rng.randint(0, 3) if depth else 0)) + ")"

    for _ in range(60):
        a, b = (page_text.read_tree(f"({tree(2)}{tree(2)})") for _ in "ab")
        size, pairs = page_text.tree_match(a, b)
        assert size == len(pairs) == _largest_match(a, b) and all(x[0] == y[0] for x, y in pairs)


def test_vector_duplicates_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((40, 16))
    rows = np.concatenate([rng.standard_normal((600, 16)), np.repeat(centres, 10, 0) + 0.15 * rng.standard_normal((400, 16))])
    rows = np.concatenate([rows, rows[:5], 3 * rows[5:8]])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    root = np.arange(len(rows))
    while (new := np.array([root[own].min() for own in near])).tolist() != root.tolist():
        root = new
    table = [(k, row.tolist()) for k, row in enumerate(rows)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [float("nan")] * 16), (2004, [None] + [1.0] * 15), (None, table[0][1])]
    found = vector_dedup.vector_duplicates(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")).collect()
    links = {r.vec_id: r.n_links for r in found}
    assert len(found) == len(table) + 6
    true = near.sum() - len(rows)
    assert 0.98 * true <= sum(links[k] for k in range(len(rows))) <= true
    assert np.mean([r.component_id == root[r.vec_id] for r in found if r.vec_id is not None and r.vec_id < 2000]) >= 0.98
    assert all(links[k] == 0 for k in range(2000, 2005))


def test_vectors_are_compared_within_each_length(spark):
    rng = np.random.default_rng(5)
    many, few = rng.standard_normal((300, 16)), np.eye(3)[:2]
    vectors = [*many, *(2 * many), rng.standard_normal(17), *few, *(2 * few), np.ones(1)]
    table = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    found = vector_dedup.vector_duplicates(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()
    kept = {r.vec_id: (r.component_id, r.kept) for r in found}
    assert all(kept[k] == (k % 300, k < 300) for k in range(600))
    assert kept[600] == (600, True) and kept[603] == (601, False) and kept[604] == (602, False) and kept[605] == (605, True)
