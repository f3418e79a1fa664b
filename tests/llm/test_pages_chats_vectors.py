"""Pages, chats and vectors, over rows made up for the tests."""

import hashlib
import time

import numpy as np
import pytest

from quoteloom.llm import curve_search, page_text

PAGE = (
    "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a href=/x>{0} menu</a></nav><div class='top ad'>Buy {0}</div>{1}"
    "<div class=comments><p>first!</p></div><footer>&copy; {0}</footer>"
)


def extract(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)], "page_id long, url string, html string, text string")
    return {r.page_id: r.text for r in page_text.extract(pages).collect()}


def test_article_text_stays_whole(spark):
    body = "<article><h1>A &amp; B</h1><p>one\n two<br>three<p>4 < 5<aside>see also</aside></article>"
    got = extract(spark, [("http://a.org/1", PAGE.format("k", body)), ("http://a.org/2", PAGE.format("l", body)), ("http://b.org/", PAGE.format("m", body)), (None, None), ("x", "")])
    assert got == {0: "A & B\n\none two three\n\n4 < 5"} | {1: "A & B\n\none two three\n\n4 < 5", 2: "A & B\n\none two three\n\n4 < 5", 3: "", 4: ""}


def test_lines_shared_with_the_nearest_page_go(spark):
    page = lambda own: PAGE.format(own, f"<div>Our shop since 1990</div><p>{own} is new</p><div>Call us</div>")
    got = extract(spark, [("http://a.org/n/1", page("tea")), ("http://a.org/n/2?x=1", page("jam")), ("http://a.org/n/3", page("rye"))])
    assert got == {0: "tea is new", 1: "jam is new", 2: "rye is new"}


def test_copies_of_a_page_keep_its_text(spark):
    story = "".join(f"<p>The {x} harvest was better than the one before</p>" for x in ("tea", "rye", "oat", "hop", "fig", "nut"))
    page = lambda own: PAGE.format("k", f"<div>Our shop since 1990</div>{own}<div>Call us</div>")
    more = "".join(f"<p>Reader {i} asks how the weather was in that year</p>" for i in range(9))
    pages = [("/a", story), ("/a", story), ("/a?ref=x", story + "<p>7 views</p>"), ("/a?show=all", story + more), ("/b", "<p>Jam is new</p>"), ("/c", ""), ("/d", "<p>Figs are sold out</p>")]
    got = extract(spark, [(f"http://a.org{path}", page(own)) for path, own in pages] + [("http://b.org/1", page(story)), ("http://b.org/2", page(story))])
    text = lambda own: "\n\n".join(own.replace("<p>", "").split("</p>")[:-1])
    assert [got[i] for i in range(len(pages))] == [text(own) for _, own in pages]
    assert got[7] == got[8] == f"Our shop since 1990\n\n{text(story)}\n\nCall us"


def test_common_subsequence_is_longest():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = rng.integers(0, 5, rng.integers(0, 12)).tolist(), rng.integers(0, 5, rng.integers(0, 12)).tolist()
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        on = page_text.common(a, b)
        rest = iter(b)
        assert on.sum() == best[-1][-1] and all(any(x == y for y in rest) for x, k in zip(a, on, strict=True) if k)


def events(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, seq long, kind string, turn long, role string, text string")


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    rank = curve_search.hilbert_rank(grid, 3)
    assert sorted(rank) == list(range(512)) and (np.abs(np.diff(grid[np.argsort(rank)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_recall_ties_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:160] = vectors[100]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, None] * 8), (9005, [1.0])]
    table = spark.createDataFrame([(i, v.tolist(), 0.5) for i, v in enumerate(vectors)] + [(*r, 0.5) for r in odd], "vec_id long, embedding array<double>, score double")
    got: dict = {}
    for r in curve_search.nearest(table, table.where("vec_id % 20 = 0 or vec_id > 9000"), 10, range_rows=200).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for q, found in got.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        hits += len({i for i, _ in found} & set(best))
        assert len(found) == 10 and np.allclose([s for _, s in found], scores[[i for i, _ in found]])
    assert hits / (10 * len(got)) >= 0.9
    assert curve_search.nearest(table.limit(0), table).count() == 0


@pytest.mark.parametrize("page", [
    '<article class="overflow-hidden"><p>Kept</p></article>', '<article style="overflow:hidden"><p title="hidden gems">Kept</p></article>',
    '<div class="has-sidebar"><article class="post no-comments"><p>Kept</p></article></div>', '<main class="content ad-free"><p>Kept</p></main>',
    "<form><article><header><h1>Kept</h1></header></article></form>", '<article><p>Kept</p><div class="ad">x</div><p hidden>x</p></article>',
    '<article><p>Kept</p><section class="comments"><article><p>x</p></article></section></article>', '<main><p>Kept</p><div style="display: none">x</div></main>',
    '<main><p>Kept</p><ul class="share-menu"><li>x</li></ul></main>', "<article><p>Kept</p></article><a href='x",
])
def test_marks_that_only_look_like_page_furniture(page):
    assert page_text.main_text(page_text.lines(f"<body><header>x</header>{page}"), []) == "Kept"


@pytest.mark.parametrize("piece", ["<a ", "<div><b>x</i>", '<p title="', "<!-", "<nav><div>x", "</a", "<a b='c' "])
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    page_text.lines(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 8
