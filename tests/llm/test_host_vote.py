"""The vote of a host's pages on what surrounds their articles (pages made up for the test)."""

import time

import pytest

from tastegraph.llm import webtext

BANNER, MENU = "<div>Buy our hats today</div>", "<div><b><a href=/a>One page</a> <a href=/b>Another page</a></b></div>"


def page(i, start=BANNER):
    first = f"<div class='text n{i}'><h1>Story {i}</h1><p>{'word%d ' % i * 30}</p></div>"
    return f"<html><body>{start}{first}<section><p>More on {i} &amp; its end</p></section><div class=m>{MENU}</div></body></html>"


def wanted(i):
    return f"Story {i} {'word%d ' % i * 30}More on {i} & its end"


@pytest.mark.parametrize("hosts", [20_000, 0])
def test_repeated_banners_go_and_second_sections_stay(spark, monkeypatch, hosts):
    monkeypatch.setattr(webtext, "BROADCAST_HOSTS", hosts)
    rows = [(i, f"https://h.org/{i}", page(i)) for i in range(6)]
    # Many copies of one article with changing banners don't make the article a surrounding.
    rows += [(10 + i, f"https://copies.org/{i}", page(7, f"<div>Notice {i}</div>")) for i in range(5)]
    rows += [(20, "https://alone.org", page(20)), (21, None, None), (None, "https://h.org/x", "")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, lost string")
    found = {r.page_id: r.text for r in webtext.main_texts(pages).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == wanted(i) for i in range(6))
    assert all(found[10 + i] == f"Notice {i} {wanted(7)}" for i in range(5))
    assert found[20] == f"Buy our hats today {wanted(20)}" and found[21] == found[None] == ""
    assert webtext.main_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize("part", ["<a href=\"x' ", "<a \"'", "<a", "<a b='", "<", "<!--", "<p \">", "&amp", "</"])
def test_broken_markup_takes_linear_time(part):
    began = time.process_time()
    webtext.extract("<p>start</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - began < 20
