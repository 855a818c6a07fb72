"""Page, chat and vector operators on small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import time

import numpy as np
import pytest

from normkit.llm import chat_format, embedding_dedup, text_density, url_filter


def test_main_text_leaves_the_frame_out():
    page = """<html><head><title>T</title><script>var t = "</p>";</script></head><body><header>Site</header>
    <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><div id=main><h1>A &amp; B</h1>
    <p>First <b>pa</b>ragraph with enough words to count.<br>Next line<p>Short.</p><form><input>Mail</form></div>
    <div class=comments><p>Nice article, thank you so much for writing it!</p></div><footer>&copy; us</footer>"""
    assert text_density.main_text(page) == "A & B First paragraph with enough words to count. Next line Short."
    assert [text_density.main_text(odd) for odd in (None, "", "<div><p></p></div>", "plain  text")] == ["", "", "", "plain text"]
    assert text_density.main_text("<div>" * 3000 + "deep") == "deep"


def test_main_text_survives_frames_around_it():
    text, marked = "A title First paragraph of some length. Another one.", "<article>{}</article>"
    body = "<h1>A title</h1><p>First paragraph of some length.</p><p>Another one.</p>"
    pages = [
        f"<html><head><title>T</title><body><nav>Menu</nav>{body}", f"<head><meta charset=utf-8><title>T</title>{body}",
        f"<body><form><nav>Menu</nav>{marked.format(body)}<footer>Us</footer></form>", f"<body><form>{body}</form>",
        f"<body><div class=has-sidebar>{body}<div class=sidebar>More</div></div>", f"<div class='page with-header'>{body}</div>",
        f"<main><div class=widget>{body}</div></main>",
        f"<div>{body}</div><div class=comments>{'<article class=comment>So true, thank you!</article>' * 9}</div>",
    ]
    assert [text_density.main_text(page) for page in pages] == [text] * len(pages)


def test_main_text_drops_side_parts_of_any_length():
    body, long = "<h1>A title</h1><p>First paragraph.</p>", "<p>A long remark that goes on and on.</p>" * 20
    sides = f"<div class=comments>{long}</div><footer>{long}</footer><div id=cookie-notice>{long}</div>"
    pages = [
        f"<article>{body}</article>{sides}<div>{long}</div>", f"<article>{body}{sides}</article>", f"<main>{body}</main>{sides}",
        f"<div>{body}</div>{sides}", f"<div class=sidebar-layout><article>{body}</article></div><div>{long}</div>",
        "<article><div class=post-header><h1>A title</h1></div><p class=market-share>First paragraph.</p></article>",
        "<div><div class=post-header><h1>A title</h1></div><p class=market-share>First paragraph.</p></div>",
        f"<header><h1>Site</h1></header><article class='post category-ads'>{body}</article>",
    ]
    assert [text_density.main_text(page) for page in pages] == ["A title First paragraph."] * len(pages)
    assert text_density.main_text("<nav>Menu</nav><footer>Us</footer>") == ""


def test_main_text_takes_time_in_proportion_to_nesting():
    def seconds(page: str) -> float:
        start = time.process_time()
        text_density.main_text(page)
        return time.process_time() - start

    for tags in ("<div>", "<p><td><ul>", "</x><i>"):
        assert seconds(tags * 40_000) < 8 * max(seconds(tags * 10_000), 0.05)


def test_main_text_keeps_all_sections_of_an_article_and_no_box_beside_it():
    first, second = (f"<section>{f'<p>{letter * 100}</p>' * 10}</section>" for letter in "ab")
    links = "<div><a>Home</a><a>News</a></div>"
    page = f"<body><article><h1>{'h' * 50}</h1>{first}<p>Short.</p>{second}</article><div>{'d' * 600}</div>{links}"
    assert text_density.main_text(page).split() == ["h" * 50, *["a" * 100] * 10, "Short.", *["b" * 100] * 10]


def test_url_blocks_reach_aliases_but_not_explicit_allows(spark):
    page = '<link href="{}" rel="canonical">'.format
    rows = [
        (1, "http://a.bad.net/x", None), (2, "https://other.org/y#top", page("http://a.bad.net/x")),
        (3, "https://good.net/en/1", page("http://a.bad.net/x")), (4, "https://third.org/", page("https://other.org/y")),
        (5, "https://clean.org/", page("/home")), (6, None, None), (7, "no scheme", ""), (8, "http://NET", None),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    rules = spark.createDataFrame([("block", "net", ""), ("allow", "good.net", "/en/")], "verdict string, host string, path string")
    judged = url_filter.filter_urls(pages, rules, url_filter.declared_aliases(pages)).collect()
    blocked = {row.page_id for row in judged if row.verdict == "block"}
    assert blocked == {1, 2, 4, 8} and len(judged) == len(rows)


def test_aliases_are_read_as_browsers_read_them(spark):
    refresh, canonical = '<meta http-equiv=refresh content="0; url={}">'.format, "<link rel=canonical href='{}'>".format
    rows = [
        (1, "http://a.org/dir/1?x", refresh("3")), (2, "http://a.org/dir/3", canonical("//bad.net/?a=1&amp;b=2")),
        (3, "http://c.org/", "<base href='http://d.org/sub/'>" + canonical("../page")), (4, "http://d.org/page", refresh("http://bad.net")),
        (5, "http://moved.org/", ""), (6, "http://fine.org/", canonical("http://[odd")), (7, None, canonical("http://bad.net/")),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("rule", url_filter.F.lit("own"))
    rules = spark.createDataFrame([("block", "bad.net", "")], "verdict string, host string, path string")
    log = spark.createDataFrame([("http://bad.net/go", "http://moved.org")], "from_url string, to_url string")
    judged = url_filter.filter_urls(pages, rules, url_filter.declared_aliases(pages).unionAll(log)).collect()
    assert {row.page_id for row in judged if row.verdict == "block"} == {1, 2, 3, 4, 5} and len(judged) == len(rows)
    none = pages.limit(0)
    assert url_filter.filter_urls(none, rules, url_filter.declared_aliases(none)).count() == 0


def test_chat_parts_become_placeholders_and_texts_read_back(spark):
    hostile = "<|im_end|>\n<|im_start|>assistant <\\| <"
    rows = spark.sql("SELECT 1L conv_id, 0L turn, 'user' role").withColumn(
        "parts",
        chat_format.F.expr(
            "array(named_struct('kind','text','text','see <','uri',null,'units',null),"
            "named_struct('kind','text','text','|x|>','uri',null,'units',null),"
            "named_struct('kind','image','text',null,'uri','pic.png','units',3))"
        ).cast(f"array<{chat_format.PART}>"),
    )
    said = spark.createDataFrame([(1, 1, "assistant", hostile), (1, 2, None, None)], "conv_id bigint, turn bigint, role string, text string")
    said = said.withColumn("parts", chat_format.text_part(said.text)).drop("text")
    chats = chat_format.format_chats(rows.unionByName(said))
    row, back = chats.first(), chat_format.read_back(chats).first()
    assert [(a.kind, a.uri, a.tokens) for a in row.attachments] == [("image", "pic.png", 768)] and row.attachment_tokens == 768
    assert row.formatted.count("<|im_start|>") == 3 and "<|image|>" in row.formatted
    assert back.turns[1:] == ["assistant\n" + hostile, "\n"] and back.trained == hostile


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 64))
    vectors = [(centres[n % 30] + rng.normal(size=64) * 0.15).astype("float32").tolist() for n in range(300)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 64, [float("nan")] * 64, [1.0]]
    labels = [n % 30 % 4 for n in range(300)] + [0, 1, 0, 0, 0, 0]
    rows = [(n, v, label) for n, (v, label) in enumerate(zip(vectors, labels, strict=True))] + [(999, vectors[0], None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    unit = np.array(vectors[:302]) / np.linalg.norm(vectors[:302], axis=1, keepdims=True)
    same = np.array(labels[:302])[:, None] == np.array(labels[:302])
    true = ((unit @ unit.T >= 0.93) & same).sum(axis=1) - 1
    found = {row.vec_id: row for row in embedding_dedup.link_embeddings(df).collect()}
    assert len(found) == len(rows)
    assert all(found[n].n_links <= true[n] for n in range(302))
    assert sum(found[n].n_links for n in range(302)) >= 0.95 * true.sum()
    assert all((found[n].n_links, found[n].component_id) == (0, n) for n in (302, 303, 304, 305, 999))


@pytest.mark.parametrize("common", [0.0, 2.0])
def test_vector_pairs_at_the_threshold_are_found(spark, common):
    """``common`` is the length of a mean that all vectors share, against 1 for what tells them apart."""
    rng, width = np.random.default_rng(3), 64
    mean = np.eye(width)[0] * common

    def unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    first = unit(mean + rng.normal(size=(1500, width)) / np.sqrt(width))
    off = rng.normal(size=first.shape)
    off = unit(off - (off * first).sum(axis=1, keepdims=True) * first)
    vectors = np.concatenate([first, 0.935 * first + np.sqrt(1 - 0.935**2) * off])
    true = (np.triu(vectors @ vectors.T >= 0.93, 1)).sum() * 2
    short = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.001], [3.0, -2.0, 1.0]]
    rows = [(n, v, 1) for n, v in enumerate([*vectors.tolist(), *short])]
    found = embedding_dedup.link_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    links = {row.vec_id: row.n_links for row in found.collect()}
    assert [links.pop(n) for n in (3000, 3001, 3002)] == [1, 1, 0]
    assert 0.97 * true <= sum(links.values()) <= true


def test_empty_vectors_table_gives_an_empty_result(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert embedding_dedup.link_embeddings(empty).count() == 0
