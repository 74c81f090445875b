"""Vector search, vector deduplication and page text on small made-up tables."""

import numpy as np

from demandflow.llm import neighbours
from demandflow.llm.components import connected_components
from demandflow.llm.neighbours import nearest_neighbours
from demandflow.llm.pagetext import extract_text, infer_wrapper, folded_stream, page_texts, wrapper_pattern, tokens_of
from demandflow.llm.vectordup import near_duplicate_vectors

VECTOR = "vec_id long, embedding array<float>, label int, id string, list int"
NAN = float("nan")
ODD = [(901, None, 1), (902, [0.0] * 16, 1), (903, [NAN] * 16, 1), (904, [None] + [1.0] * 15, 1), (905, [float("inf")] * 16, 1)]


def _table(spark, rows):
    return spark.createDataFrame([(int(k), None if v is None else [None if x is None else float(x) for x in v], c, "i", 7) for k, v, c in rows], VECTOR)


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((600, 16)).astype(np.float32)
    vectors[1] = vectors[0]  # a tie
    rows = [(k, v, 1) for k, v in enumerate(vectors)]
    table = _table(spark, rows + rows[:5] + ODD)
    got = nearest_neighbours(table, table.where("vec_id % 20 = 0"), nearest=5).collect()
    wide, hits = vectors.astype(float), 0
    for query in range(0, 600, 20):
        scores = wide @ wide[query]
        want = [k for k in np.lexsort((np.arange(600), -scores)) if k != query][:5]
        mine = sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-9 for r in mine)
        hits += len({r["vec_id"] for r in mine} & set(want))
    assert hits >= 0.9 * 150


def test_neighbours_in_many_lists_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 100)
    monkeypatch.setattr(neighbours, "SAMPLE", 600)
    random = np.random.default_rng(4)
    centres = random.standard_normal((40, 16))
    vectors = (centres[np.arange(3000) % 40] + 0.5 * random.standard_normal((3000, 16))).astype(np.float32)
    lists = neighbours.fit_lists(vectors.astype(float), float(np.linalg.norm(vectors.astype(float), axis=1).max()), 3000, 10)
    assert lists.probes < len(lists.centroids) == 30  # some lists are left out
    table = _table(spark, [(k, v, 1) for k, v in enumerate(vectors)])
    found = nearest_neighbours(table, table.where("vec_id % 30 = 0"), nearest=10).collect()
    got = {(r["query_id"], r["vec_id"]) for r in found}
    assert len(found) == len(got) == 1000  # each query gets as many as it asks for
    scores = vectors[::30].astype(float) @ vectors.T.astype(float)
    scores[np.arange(100), np.arange(0, 3000, 30)] = -np.inf
    want = {(30 * q, int(k)) for q, row in enumerate(scores) for k in np.argsort(-row)[:10]}
    assert len(got & want) >= 0.9 * 1000


def test_most_candidates_are_given_up_before_the_last_column(monkeypatch):
    random = np.random.default_rng(6)
    centres = random.standard_normal((10, 64))
    points = centres[np.arange(2000) % 10] + random.standard_normal((2000, 64))
    finished, measure = [], neighbours.slice_distances

    def counted(*args):
        away = measure(*args)
        finished.append(np.isfinite(away).mean())
        return away

    monkeypatch.setattr(neighbours, "slice_distances", counted)
    query, found = neighbours.scan(points[::20], points, 10, neighbours.nearest_of(points[::20], points[1::4], 10)[1])
    away = neighbours.squared_distances(points[::20], points)
    want = {(q, p) for q, row in enumerate(away) for p in np.argsort(row)[:10]}
    assert np.mean(finished) < 0.1 and len(want & set(zip(query, found))) >= 0.98 * len(want)


def test_vectors_of_another_length_take_no_part(spark):
    table = _table(spark, [(1, [1, 0], 1), (2, [0, 1], 1), (3, [1, 1, 1], 1), (4, [1], 1)])
    assert [(r["query_id"], r["vec_id"]) for r in nearest_neighbours(table, table.where("vec_id in (1, 3)")).collect()] == [(1, 2)]


def test_few_or_no_candidates(spark):
    table = _table(spark, [(1, [1, 0], 1), (2, [0, 1], 1), (3, [1, 1], 1)])
    got = [(r["query_id"], r["rank"], r["vec_id"]) for r in nearest_neighbours(table, table.where("vec_id = 1")).orderBy("rank").collect()]
    assert got == [(1, 1, 3), (1, 2, 2)]
    assert nearest_neighbours(_table(spark, []), table).count() == 0


def test_near_vectors_match_brute_force(spark):
    random = np.random.default_rng(2)
    centre = random.standard_normal((6, 16))
    near = [(k, (centre[k % 6] + 0.03 * random.standard_normal(16)).astype(np.float32), k % 3) for k in range(300)]
    rows = near + [(300 + k, near[k][1], near[k][2]) for k in range(20)] + [(400, near[0][1], None)]
    got = {r["vec_id"]: r for r in near_duplicate_vectors(_table(spark, rows + ODD)).collect()}
    ids, labels = np.array([r[0] for r in rows[:-1]]), np.array([r[2] for r in rows[:-1]])
    unit = np.array([r[1] for r in rows[:-1]], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    root = ids.copy()
    for _ in ids:
        root = np.minimum(root, np.where(links, root, 10**9).min(1))
    assert [got[k]["n_links"] for k in ids] == links.sum(1).tolist()
    assert [got[k]["component_id"] for k in ids] == root.tolist()
    assert all(got[k]["n_links"] == 0 and got[k]["component_id"] == k for k in (400, 901, 902, 903, 904, 905))
    assert near_duplicate_vectors(_table(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(100, k) for k in range(101, 150)]
    links = spark.createDataFrame(chain[::-1] + star + [(7, 7), (3, 4)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 150)}
    assert connected_components(links.where("false")).count() == 0


def _page(paragraphs, more=""):
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (f"<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
            f"<article><h1>Head &amp; line</h1>{body}{more}</article><div id=comments><p>First!</p></div><footer>Foot</footer></body></html>")


def test_wrapper_matches_every_page_it_was_inferred_from():
    pages = [_page(["a"]), _page(["a", "b", "c"]), _page(["a"], "<ul><li>x</li><li>y</li></ul>"), _page([]), _page(["a"])[:-14]]
    pattern = wrapper_pattern(infer_wrapper([folded_stream(p) for p in pages]))
    assert all(pattern.fullmatch("".join(t for t, _ in tokens_of(p))) for p in pages)


def test_page_text(spark):
    rows = [(1, "http://a.example/1", _page([" one\n <b>bold</b> ", "two"])), (2, "http://a.example/2", _page(["three"], "<aside>side</aside>")),
            (3, "http://A.example/3", None), (4, None, "<p>plain &lt;text&gt;"), (5, "http://b.example", ""), (1, "http://a.example/1", _page(["again"]))]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").selectExpr("*", "'x' as host", "'y' as wrapper")
    got = sorted((r["page_id"], r["main_text"]) for r in page_texts(pages).collect())
    assert got == [(1, "Head & line\nagain"), (1, "Head & line\none bold\ntwo"), (2, "Head & line\nthree"), (3, ""), (4, "plain <text>"), (5, "")]
    assert page_texts(pages.where("false")).count() == 0
    assert extract_text("<p>a<br>b", None) == "a b"


def test_article_of_plain_elements_is_what_differs_between_pages(spark):
    page = "<body><div>Home | About</div><div>{0} May</div><div>All topics</div><div><p>Story {0}</p><p>told {0} times</p></div><div>Imprint</div></body>"
    rows = [(k, "http://a.example/", page.format(k)) for k in range(5)] + [(9, "http://b.example/", page.format(9))] * 2
    got = {r["page_id"]: r["main_text"] for r in page_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert all(got[k] == f"{k} May\nStory {k}\ntold {k} times" for k in range(5))
    assert "Story 9\ntold 9 times" in got[9]  # copies of one page do not make its text a template


def test_furniture_words_within_class_names_leave_the_article():
    for names in ("post has-sidebar", "content no-sidebar", "post comments-open", "sidebar"):
        assert extract_text(f"<body class='{names}'><article class='{names}'><p>text</p></article></body>", None) == "text"
    assert extract_text("<body><div class='post has-sidebar'><p>text</p><div class='sidebar'>side</div></div></body>", None) == "text"


def test_unclosed_furniture_ends_as_in_html():
    assert extract_text("<article><p class='notice'>Note<p>one</p><p>two</p></article>", None) == "one\ntwo"
    assert extract_text("<article><ul><li class='share'>Share<li>one</li></ul><p>two</p></article>", None) == "one\ntwo"
    assert extract_text("<article><div><span class='share'>Share</div><p>two</p></article>", None) == "two"


def test_repeated_headings_stay_with_their_sections(spark):
    # Made-up recipe pages; all text but the menu, the footer and the follow-up line belongs to the recipe.
    def page(k, attributes):
        return (f"<html><body><div><a href='/'>Home</a> <a href='/all'>All recipes</a></div><div{attributes}><h1>Dish {k}</h1>"
                f"<h2>Ingredients</h2><ul><li>{k} eggs</li><li>flour {k}</li></ul><h2>Method</h2><p>Stir {k} times.</p></div>"
                "<div><h2>Follow us</h2><p>Imprint and contact</p></div></body></html>")

    for attributes in ("", " class='entry-content'"):
        pages = [(k, f"https://cook.example/{k}", page(k, attributes)) for k in range(12)]
        got = page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
        assert {r["page_id"]: r["main_text"] for r in got} == {
            k: f"Dish {k}\nIngredients\n{k} eggs\nflour {k}\nMethod\nStir {k} times." for k in range(12)}
