import re
import textwrap

from pyspark.sql import functions as F

from clickwire.llm import chat, html_text, licenses, queries

# Made-up pages.
PAGE = ("<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/a'>Menu</a></li></ul></nav>"
        "<div class=\"ad\">Buy this now</div><article><h1>Title &amp; more</h1><p>First <b>par</b>t,\n two&nbsp;spaces<br>next line</p>"
        "<aside>see also</aside><p>{body}</p></article><div id=comments><p>nice one</p></div><footer>&copy; site words</footer></body></html>")


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(i, PAGE.format(body=f"body {i} " * 9)) for i in range(20)] + [(90, None), (91, ""), (92, "<p"), (93, "<div>")], "id long, html string")
    weights = html_text.fit_tag_weights(pages)
    found = {r["id"]: r["t"] for r in pages.select("id", html_text.extract_text(F.col("html"), weights).alias("t")).collect()}
    for i in range(20):
        assert found[i] == "Title & more\nFirst part, two spaces next line\n" + " ".join([f"body {i}"] * 9)
    assert [found[i] for i in (90, 91, 92, 93)] == [""] * 4
    assert html_text.fit_tag_weights(pages.limit(0)) == {}


def test_page_headers_and_comment_articles_are_left_out():
    # Made-up page: a header of the site and one of the article, and comments that are articles too.
    body = "word " * 40
    page = (f"<body><header><h1>Site name</h1></header><nav>menu<article><header>By me</header><p>{body}</p></article><section class='comments'>"
            f"<article class='comment'><p>{body * 3}</p></article><article><p>{body * 3}</p></article></section>")
    weights = {"header": -0.1, "/header": -0.1, "p": -0.1}
    assert html_text.main_text(page, weights) == "By me\n" + body.strip()


def test_articles_stay_whole_around_links_lists_and_adverts(spark):
    # Made-up pages: the learnt ones have links, lists and divisions in menus only.
    weights = html_text.fit_tag_weights(spark.createDataFrame([(PAGE.format(body=f"body {i}"),) for i in range(20)], "html string"))
    menu = "<div><ul>" + "<li><a href='/'>Some menu entry</a></li>" * 6 + "</ul></div>"
    first, second = "first " * 30 + "end.", "second " * 40 + "end."
    inner = (f"<p>{first}</p><div class='advert'><div><a href='/'>Buy</a></div></div><p>See <a href='/x'>this</a> too.</p><form><p>Your name</p></form>"
             f"<ul><li><a href='/y'>one</a></li><li>two</li></ul><div>{second} <a href='/z'>Source</a></div>")
    text = f"{first}\nSee this too.\none\ntwo\n{second} Source"
    for page in (f"<article>{inner}</article>", f"<div><div>{inner}</div></div>"):
        assert html_text.main_text(f"<body>{menu}{page}{menu}<div>All rights reserved</div></body>", weights) == text
    assert html_text.main_text(f"<body>{menu}<article><ul><li><a href='/'>only links</a></li></ul></article></body>", weights) == "only links"
    # What follows a page's only article is no part of it, and several articles are taken whole.
    assert html_text.main_text(f"<article>{inner}</article><div>{first}</div>", weights) == text
    assert html_text.main_text(f"<article>{inner}</article><article><p>{first}</p><ul><li>last</li></ul></article>", weights) == f"{text}\n{first}\nlast"


def test_names_of_noise_do_not_hide_the_page():
    # Made-up pages without an article element.
    inner = "<h1>Heading</h1>" + "<p>Some words of the text.</p>" * 9
    weights = dict.fromkeys(("h1", "/h1", "p", "/p"), -0.1)
    text = "Heading\n" + "\n".join(["Some words of the text."] * 9)
    for page in (f"<body class='with-sidebar'>{inner}</body>", f"<div class='page has-sidebar'>{inner}</div>", f"<div class='widget'>{inner}</div>",
                 f"<div id=menu><div class='social box'>{inner}</div></div>", f"<form id=page>{inner}</form>", f"<div class='content'>{inner}</div>"):
        noise = "<div class='site-footer'>All rights</div><div class='comment-list'>" + "<p>A reader says this.</p>" * 3 + "</div>"
        assert html_text.main_text(page + noise, weights) == text, page
    kept = "<article><p>First words of it.</p><p class='social-history'>More about that.</p></article>"
    assert html_text.main_text(kept, weights) == "First words of it.\nMore about that."


def test_long_broken_markup_takes_linear_time():
    assert html_text.main_text("<a title=\"" + "<p x='" * 50000, {}) is not None
    assert html_text.main_text("<p>" + "word " * 200000, {}).count("word") == 200000


def test_licences_in_another_dress(spark):
    known = licenses.known_licenses(spark)
    mit = known.where("license_id = 'MIT'").first()["license_text"]
    texts = [mit, mit.upper(), "/* (c) 1999 Somebody */\n" + mit.replace("license", "licence").replace(",", ""), mit + " extra", "", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, digest string")
    found = licenses.scan_licenses(docs, known).orderBy("doc_id").collect()
    assert [r["license_id"] for r in found] == ["MIT"] * 3 + [None] * 3
    assert licenses.scan_licenses(docs, known.limit(0)).where("license_id is null").count() == len(texts)


def test_common_licences_are_known_however_their_lines_break(spark):
    known = licenses.known_licenses(spark)
    texts = {r["license_id"]: r["license_text"] for r in known.collect()}
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"]
    assert set(names) <= set(texts)
    # Running text is broken anew; titles and paragraphs with a copyright line keep their lines.
    kept = re.compile(r"[^\n]*license\s*(\n|\Z)|(.*\n)*\W*copyright (\(c\)|[\[<\d])", re.I)
    wrapped = lambda text, width: "\n\n".join(
        part if kept.match(part) else textwrap.fill(part, width) for part in re.split(r"\n\s*\n", text.strip()))
    rows = [(name, wrapped(texts[name], width)) for name in names for width in (50, 65, 78, 10 ** 6)]
    mit = texts["MIT"].split("\n", 1)[1]
    rows += [("MIT", title + mit) for title in ("", "The MIT License (MIT)\n", "(The MIT License)\n")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "name string, text string"), known)
    assert found.where("not license_id <=> name").select("name", "license_id").collect() == []


def rendered(turns):
    return "".join(f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for role, text in turns or [])


def test_preferences_share_the_longest_prompt(spark):
    # Made-up chat turns.
    hello, answer, other, more = ("user", "hello"), ("assistant", "yes"), ("assistant", "no"), ("user", None)
    cases = [([hello, answer], [hello, other], 1), ([hello, answer, more], [hello, answer], 2), ([hello], [hello], 1), ([answer], [other], 0),
             ([], [hello], 0), (None, [hello], 0), ([more, answer, more, answer], [more, answer, more, other], 3)]
    kind = "array<struct<role: string, text: string>>"
    pairs = spark.createDataFrame([(i, a, b, "p") for i, (a, b, _) in enumerate(cases)], f"id int, chosen {kind}, rejected {kind}, prompt string")
    for row in chat.format_preferences(pairs).collect():
        chosen, rejected, shared = cases[row["id"]]
        assert row["prompt"] == rendered((chosen or [])[:shared])
        for turns, segments in ((chosen, row["chosen"]), (rejected, row["rejected"])):
            assert row["prompt"] + "".join(s["text"] for s in segments) == rendered(turns)
            assert [s["text"] for s in segments if s["trained"]] == [f"{t}<|im_end|>\n" for r, t in (turns or [])[shared:] if r == "assistant"]


def test_turns_are_put_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "x"), (2, None, None, None)]
    found = chat.conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found} == {1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}


def test_license_scan_reads_each_documents_own_text(spark, sf0001):
    docs = spark.read.parquet(sf0001 + "/documents.parquet")
    own = docs.select("doc_id", licenses.digest(docs["text"]).alias("digest"))
    found = queries.document_licenses(spark, sf0001).select("doc_id", "digest")
    assert found.exceptAll(own).count() == own.exceptAll(found).count() == 0
