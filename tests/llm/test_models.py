import numpy as np
import pytest

from monthcast.llm import html_text, toxicity, vector_search
from monthcast.llm.lexicon_fingerprint import fingerprints, lexicon, likeness


def made_up_corpus(rng, n):
    """Random words; a third of the texts get an insult, in one of several endings."""
    rows = []
    for i in range(n):
        words = ["w%d" % w for w in rng.integers(0, 400, rng.integers(5, 60))]
        toxic = i % 3 == 0
        if toxic:
            words.insert(int(rng.integers(0, len(words))), "Nitwit" + str(rng.choice(["", "s", "ty!", "ish"])))
        rows.append((i, " ".join(words), "en" if i % 2 else "de", int(toxic)))
    return rows


def test_toxicity_on_held_out_texts(spark):
    rows = made_up_corpus(np.random.default_rng(1), 900)
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    net = toxicity.fit(df.where("doc_id < 600"), df.select("doc_id", "toxic"))
    scored = toxicity.score(df.where("doc_id >= 600"), net).collect()
    right = [(r["score"] >= 0.3) == (r["doc_id"] % 3 == 0) for r in scored]
    assert np.mean(right) > 0.97
    odd = spark.createDataFrame([(1, None, 0.0), (1, "", 0.0), (None, " ", 0.0), (2, "x" * 9999, 0.0)], "doc_id long, text string, score double")
    values = [r["score"] for r in toxicity.score(odd, net).collect()]
    assert len(values) == 4 and all(0 <= v <= 1 for v in values) and values[0] == values[1] == values[2]


def test_a_language_with_few_toxic_rows_in_the_sample_gets_its_own_threshold(spark):
    rows = [(i, text, "fr" if i % 3 == 0 and i % 10 == 0 or i % 7 == 1 else "en", toxic) for i, text, _, toxic in made_up_corpus(np.random.default_rng(6), 1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    assert {*toxicity.fit(df, df.select("doc_id", "toxic"), sample=150).thresholds} == {"en", "fr"}


def test_training_needs_both_classes(spark):
    df = spark.createDataFrame([(1, "a", "en", 0)], "doc_id long, text string, lang string, toxic int")
    with pytest.raises(ValueError):
        toxicity.fit(df, df)


def test_nearest_vectors_by_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 12)) + 3 * rng.normal(size=(8, 12))[rng.integers(0, 8, 600)]
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [None] + [1.0] * 11), (1003, [float("nan")] * 12), (1004, [float("inf")] * 12), (None, [1.0] * 12), (3, rows[3][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.nearest(df, df.where("vec_id % 50 = 0"), k=5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 600, 50):
        scores = unit @ unit[q]
        scores[q] = -9
        want = np.lexsort((np.arange(600), -scores.round(14)))[:5].tolist()
        own = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-12 for r in own)
        hits += len({r["vec_id"] for r in own} & {*want})
        if q == 50:
            assert [r["vec_id"] for r in own] == [51, 52, 53, 54, 55]
    assert len({r["query_id"] for r in got}) == 12 and hits / 60 >= 0.9
    assert vector_search.nearest(df.limit(0), df, k=5).collect() == []


def test_cells_come_in_order_of_summed_distance():
    rng = np.random.default_rng(3)
    one, two = rng.random(7), rng.random(5)
    sums = [one[i] + two[j] for i, j in vector_search.cells_nearest_first(one, two)]
    assert len(sums) == 35 and sums == sorted(sums)


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = np.random.default_rng(4)
    text = lambda: " ".join("w%d" % w for w in rng.integers(0, 30000, 200))
    texts = [text() for _ in range(200)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows += [(500, texts[0].upper(), "x"), (501, " ".join(texts[0].split()[::-1]), "x"), (502, " ".join(texts[0].split()[:150] + texts[1].split()[:50]), "x")]
    rows += [(503, None, "x"), (504, "", "x"), (505, "unseen", "x"), (506, "unheard", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, term string")
    prints = fingerprints(df, lexicon(df), ["doc_id"])
    own = prints.where("doc_id = 0").select(prints["fingerprint"].alias("own"))
    near = {r["doc_id"]: r["near"] for r in prints.join(own).select("doc_id", likeness(prints["fingerprint"], own["own"]).alias("near")).collect()}
    assert near[0] == near[500] == near[501] == 1.0
    assert near[502] > max(near[i] for i in range(1, 200))
    values = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    assert len(values) == len(rows) and values[503] == values[504]


def test_near_copies_stay_alike_in_a_large_group_and_without_known_terms(spark):
    rng = np.random.default_rng(5)
    text = lambda n: ["w%d" % w for w in rng.integers(0, 30000, n)]
    base, strange = text(200), ["q%d" % i for i in range(200)]
    rows = [(i, " ".join(text(200))) for i in range(200)] + [(1000 + i, " ".join([*base[: 2 * i], f"new{i}", *base[2 * i + 1 :]])) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    others = spark.createDataFrame([(1, " ".join(strange)), (2, " ".join(["changed", *strange[1:]]))], "doc_id long, text string")
    prints = {r["doc_id"]: r["fingerprint"] for r in fingerprints(df.where("doc_id >= 1000").unionByName(others), lexicon(df), ["doc_id"]).collect()}
    for one, other in [(1000, 1059), (1010, 1020), (1, 2)]:
        pair = spark.createDataFrame([(prints[one], prints[other])], "a array<long>, b array<long>")
        assert pair.select(likeness(pair["a"], pair["b"])).first()[0] > 0.5


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<article><h1>Tom &amp; Ann</h1><p><b>One
  two<br><p>three&nbsp;four<!-- no --></p><script>var t="</p>";</script><ul><li>five</ul></article>
<div class="comments"><p>No!</p></div><footer>&copy; us</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (2, None, ""), (3, "v", "<<a<b>< p"), (4, "w", "<div>" * 3000 + "deep")]
    got = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {(r["page_id"], r["url"]): r["text"] for r in got}
    assert len(got) == 5 and texts[1, "u"] == "Tom & Ann\nOne two\nthree four\nfive" and texts[2, None] == ""


def test_pages_with_elements_left_open_keep_their_article():
    article = "<article><h1>Tom</h1><p>One two three</p></article>"
    for before in ("<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>", '<svg class="x"/>', "<svg />"):
        assert html_text.main_text(f"<html>{before}{article}") == "Tom\nOne two three"
    assert html_text.main_text(f"{article}<script>var a = 1; <p>no</p>") == "Tom\nOne two three"


# Layouts that no training page has, made up for the test. Lines of the article begin with +.
NEW_LAYOUTS = [
    """<body class="node-type-story sidebar-second"><div id="skip-link"><a href="#m">Skip to content</a></div><div id="page-wrapper"><div id="header"><div class="section"><a href="/">Harbour</a></div></div>
    <div id="main-wrapper"><div id="content" class="column"><h1 class="title">+Boats</h1><div class="region region-content"><div class="node node-story"><div class="content"><div class="field field-name-body"><p>+The fleet is back.</p><p>+All <a href="/c">crews</a> are well.</p></div></div>
    <ul class="links inline"><li><a href="/l">Log in to comment</a></li></ul></div></div></div><div id="sidebar-second" class="column sidebar"><div class="block block-poll"><h2>Poll</h2><p>Do you sail?</p></div></div></div><div id="footer"><p>Run by the port</p></div></div></body>""",
    """<body><div class="header-outer"><div class="header-inner"><a href="/">My boat</a></div></div><div class="main-outer"><div class="post-outer"><h3 class="post-title">+Boats</h3><div class="post-body entry-content"><p>+The fleet is back.</p><p>+All crews are well and rest at home.</p><div class="ad-box"><p>Cheap sails</p></div><p>+Tomorrow they paint.</p></div></div>
    <div class="comments" id="comments"><h4>1 comment</h4><p>Great news</p></div></div><div class="footer-outer"><p>Powered by wind</p></div></body>""",
    """<body><header class="md-header"><nav><a href="/">Sails</a></nav></header><div class="md-container"><main class="md-main"><div class="md-sidebar"><nav><ul><li><a href="/k">Knots</a></li></ul></nav></div><div class="md-content"><article class="md-content__inner"><h1>+Knots</h1><p>+Take the rope.</p><pre>+over, under</pre><ol><li>+Pull.</li></ol></article></div></main>
    <footer class="md-footer"><div>Made with care</div></footer></div></body>""",
    """<body class="home-2 with-banner"><div class="topnav"><a href="/1">One</a><a href="/2">Two</a></div><div class="story-page"><h1>+Boats</h1><h2>+The fleet is back</h2><div><p>+All crews are well.</p><form action="/s"><p>Send a tip</p></form><p>+They rest at home.</p></div></div><aside><p>Weather: mild</p></aside><div class="cookie-consent"><p>Accept cookies?</p></div></body>""",
    """<div id="container"><div id="nav"><ul><li><a href="/">Start</a></li></ul></div><div id="article"><h1>+Boats</h1>+The fleet is back.<br>All crews are well.<p>+They rest at home.</p></div><div id="ads"><p>Cheap sails</p></div><div id="footer">2020</div></div>""",
]


def test_layouts_kept_out_of_training():
    model, right, total = html_text.train(), 0, 0
    for layout in NEW_LAYOUTS:
        page = html_text.parse(layout)
        for (node, block), belief in ((b, model.marginals(page)[b[0]]) for b in page.blocks):
            total += 1
            right += (belief[html_text.ARTICLE] > 0.5) == block.startswith("+")
    assert right / total >= 0.9


def test_a_layout_s_names_never_cost_the_article():
    article = "<article><h1>Tom</h1><p>One two three.</p></article>"
    for names in ("single single-post comments-open", "page header-fixed", "has-sidebar footer-dark ads-on"):
        assert html_text.main_text(f'<body class="{names}">{article}</body>') == "Tom\nOne two three."
    assert html_text.main_text('<main class="page-with-sidebar"><p>One two three.</p></main>') == "One two three."


def test_forms_and_quoted_brackets():
    assert html_text.main_text("<article><p>Body.</p><form><p>Your name</p></form></article>") == "Body."
    assert html_text.main_text("<h1 title='a > b'>x</h1><p title=\"<b>\" class=c>y</p>") == "x\ny"
    assert "z" in html_text.main_text("<p title='a>z</p>")


@pytest.mark.parametrize("block", ["<div class=ad>Buy</div>", "<p>Buy</p>", "<div class=comment><p>No</p></div>"])
def test_thousands_of_similar_blocks(block):
    text = html_text.main_text("<body><article><h1>Tom</h1><p>One two three.</p></article>" + block * 5000)
    assert text.startswith("Tom\nOne two three.") and (text.count("\n") == 1) == ("class" in block)


def test_marginals_equal_the_sum_over_all_labellings():
    import itertools

    model = html_text.train()
    page = html_text.parse("<div class=nav><p>a</p></div><article><p>b</p></article>")
    total, article = 0.0, [0.0] * len(page.tags)
    for states in itertools.product(html_text.STATES, repeat=len(page.tags)):
        weight = float(states[0] == html_text.ARTICLE)
        for node, state in list(enumerate(states))[1:]:
            odds, inside = map(np.exp, model.evidence(page, node))
            in_article = [1 / (1 + odds), odds / (1 + odds), 0]
            weight *= (in_article if states[page.parents[node]] == html_text.ARTICLE else [0, 0, inside])[state]
        total += weight
        article = [a + weight * (s == html_text.ARTICLE) for a, s in zip(article, states)]
    assert 0 < min(article) < total and np.allclose([b[html_text.ARTICLE] for b in model.marginals(page)], [a / total for a in article])
