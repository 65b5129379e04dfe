import random

from cairn.llm import page_text as pt


def page(title, *paragraphs, extra=""):
    """A made-up page with the usual parts around an article."""
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (
        f'<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-sidebar">'
        f'<header><a href="/">Site</a></header><nav><ul><li><a href="/{title}">{title}</a></li></ul></nav><!-- <p>no</p> -->'
        f'<div class="cookie-notice">We use cookies</div><div class="ad">Buy {title}</div>{extra}'
        f'<div class="content"><h1>{title}</h1>{body}<div class="tail">Read more on Site</div></div>'
        f'<section id="comments"><p>Nice one, {title}</p></section><form><p>Mail</p></form><footer>&copy; {title}</footer></body></html>'
    )


def test_article_is_cut_out(spark):
    rows = [(i, f"https://a.example/{i}", page(f"T{i}", f"One&nbsp;&amp; <b>{i}</b>\n two", f"Three {i} a<br>b"), "x") for i in range(40)]
    rows += [(90, None, None, "x"), (91, "https://b.example/", "", None), (92, "not a url", "plain &lt;text&gt;", "x"), (93, "https://b.example/x", "<p>" + "long " * 50_000, "x")]
    rows += [rows[0]]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = pt.extract(df).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    for i in range(40):
        assert texts[i] == f"T{i}\nOne & {i} two\nThree {i} a b"
    assert texts[90] == texts[91] == "" and texts[92] == "plain <text>" and texts[93] == ("long " * 50_000).strip()
    assert all(r.n_chars == len(r.text) for r in got)
    assert pt.extract(df.limit(0)).count() == 0


def test_broken_markup_is_read():
    text = pt.main_text('<article><h1>A &amp;amp; B</h1><p><b>bold<br><p>next <i>it</i>em</p><ul><li>x<li>y</ul>a < b</article><aside>no</aside><p title=">" class=\'q">end')
    assert text == "A &amp; B\nbold\nnext item\nx\ny\na < b"


def texts_of(spark, pages):
    rows = [(i, f"https://c.example/{i}", p) for i, p in enumerate(pages)]
    return {r.page_id: r.text for r in pt.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_slot_is_found_from_few_pages_and_without_article_tags(spark):
    made = lambda i: (
        f'<body class="post-{i}"><div class="top">Our site</div><div class="side"><p>Hot today: {i}</p></div>'
        f'<div class="text" id="t{i}"><h1>Title {i}</h1>' + f"<p>Sentence {i} of an article. </p>" * 2 + f"<p>{i} {'word ' * 60}</p></div><div>Bye</div></body>"
    )
    got = texts_of(spark, [made(i) for i in range(3)])
    assert got[1] == "Title 1\n" + "Sentence 1 of an article.\n" * 2 + "1 " + " ".join(["word"] * 60)


def test_copies_of_an_article_keep_their_text(spark):
    same = "".join(f"<p>Paragraph {k} that all copies have.</p>" for k in range(9))
    got = texts_of(spark, [f"<body><div>Seen {i} times</div><div class='text'><h1>News</h1>{same}<p>Copy {i}</p></div></body>" for i in range(12)])
    assert all(f"Paragraph {k} that all copies have." in got[i] for i in got for k in range(9))


def test_parts_of_names_and_other_attributes_leave_nothing_out():
    text = "<h1>Title</h1><p>All of the text.</p>"
    for page in (
        f'<div class="site-content no-sidebar">{text}</div>', f'<article class="post category-social">{text}</article>',
        f'<div class="social"><article class="related">{text}</article></div><p>x</p>', f'<div class="post social">{text}</div><p>x</p>',
    ):
        assert pt.main_text(page).startswith("Title\nAll of the text."), page
    assert pt.main_text('<p>See <a href="/the-hidden-valley" title="a class=ad">the valley</a> now</p>') == "See the valley now"
    assert pt.main_text('<p>Seen</p><p hidden>a</p><p style="display: none">b</p><div class="wide ad">c</div>') == "Seen"


def test_deeply_nested_pages_keep_their_text(spark):
    deep = "<div>" * 5000 + "<p>low</p>" + "</div>" * 5000 + "<p>after</p>"
    df = spark.createDataFrame([(1, "https://a.example/", deep), (2, "https://a.example/2", "<ul><li>" * 3000 + "x")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pt.extract(df).collect()} == {1: "low\nafter", 2: "x"}


def tree_weight(a, b):
    """Brute-force simple tree matching: tries every way to pair the parts in order."""
    if a[0].split(".")[0] != b[0].split(".")[0]:
        return 0

    def lists(x, y):
        if not x or not y:
            return 0
        return max(lists(x[1:], y), lists(x, y[1:]), tree_weight(x[0], y[0]) + lists(x[1:], y[1:]))

    return 1 + (a[0] == b[0]) + lists(a[1:], b[1:])


def test_trees_are_matched_as_by_brute_force():
    rng = random.Random(5)

    def tree(levels):
        return [rng.choice(["div", "div.a", "div.b", "section"]), *[tree(levels - 1) for _ in range(rng.randrange(4) if levels else 0)]]

    for _ in range(400):
        a, b = tree(3), tree(3)
        known = {}
        weight, pairs = pt.match(a, b, known)
        assert weight == tree_weight(a, b)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
        if weight:
            assert weight == 1 + (a[0] == b[0]) + sum(tree_weight(a[i], b[j]) for i, j in pairs)


def test_nameless_siblings_are_told_apart_by_alignment(spark):
    def made(i):
        ad = f"<div><span>Buy {i} now</span></div>" if i % 3 == 0 else ""
        return (
            f"<body>{ad}<div><ul><li>Seen {i} times today</li></ul></div>"
            f"<div><h1>Title {i}</h1><p>{f'Word{i} ' * 80}</p><p>End {i}</p></div><div><div><p>Reader {i} writes</p></div></div></body>"
        )

    got = texts_of(spark, [made(i) for i in range(20)])
    assert all(got[i] == f"Title {i}\n" + " ".join([f"Word{i}"] * 80) + f"\nEnd {i}" for i in range(20))


def test_slot_overrules_a_misleading_name(spark):
    def made(i):
        return (
            f"<body><div class='top'><p>Weather of day {i}: {f'sun{i} ' * 20}</p></div>"
            f"<div class='widget'><h1>Title {i}</h1><p>{f'word{i} ' * 40}</p></div><div class='related'><p>More {i}</p></div></body>"
        )

    assert "Title" not in pt.main_text(made(1))
    got = texts_of(spark, [made(i) for i in range(12)])
    assert all(got[i] == f"Title {i}\n" + " ".join([f"word{i}"] * 40) for i in range(12))
