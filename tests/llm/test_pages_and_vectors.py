"""Web archives, main text and embeddings on small made-up tables."""

import base64
import hashlib
import os

import numpy as np
import pytest
from workforce.llm.main_text import main_text
from workforce.llm.warc import archived_pages, captures, read_records, write_archives

PAGES = "page_id long, url string, html string, file long"
BODY = "<article><h1>Title &amp; more</h1><p>First   text,\n with <b>bold</b>.<div class='comments'><p>Nice!</div></article>"


def test_archives_give_back_every_payload(spark, scratch):
    rows = [(1, "http://a/é x", "<p>ü</p>", 0), (2, None, "<p>ü</p>", 0), (3, "u", None, 0), (4, "u", "", 0), (5, "u", "\r\n\r\nx" * 50_000, 0)]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    files = write_archives(pages, f"file://{scratch}/warc")
    found = {int(r.metadata.fields["pageId"]): r for r in captures(read_records(spark, f"{scratch}/warc", files)).collect()}
    assert {k: r.response.kind for k, r in found.items()} == {1: "revisit", 2: "response", 3: "revisit", 4: "response", 5: "response"}
    assert found[1].response.refers_to == "<urn:capture:2:response>"
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        assert found[page].response.digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[page].response.kind == "revisit" or found[page].response.payload == payload
        assert found[page].request is not None


def test_every_page_is_described_by_its_stored_payload(spark, scratch):
    rows = [(k, f"u{k}", None if k % 9 == 0 else f"<p>{k % 40}</p>" * (k % 7), 0) for k in range(300)]
    spark.createDataFrame(rows, PAGES).repartition(3).write.parquet(f"{scratch}/pages.parquet")
    payloads = {k: (html or "").encode() for k, _, html, _ in rows}
    first = {p: k for k, p in sorted(payloads.items())}
    expected = {
        (k, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if first[p] == k else "revisit", None if first[p] == k else first[p])
        for k, p in payloads.items()
    }
    assert {tuple(r) for r in archived_pages(spark, scratch).collect()} == expected


def test_damaged_archives_are_errors(spark, scratch):
    pages = spark.createDataFrame([(k, "u", f"<p>{k}</p>" * 500, 0) for k in range(5)], PAGES).coalesce(1)
    name = write_archives(pages, f"file://{scratch}/warc").first().file
    with open(f"{scratch}/warc/{name}", "rb") as file:
        data = file.read()
    middle = len(data) // 2
    for k, damaged in enumerate((data[:-3], data[:middle] + bytes([data[middle] ^ 255]) + data[middle + 1 :])):
        os.makedirs(f"{scratch}/{k}")
        with open(f"{scratch}/{k}/a.warc.gz", "wb") as file:
            file.write(damaged)
        with pytest.raises(Exception):
            read_records(spark, f"{scratch}/{k}").collect()


def test_main_text_leaves_surroundings_out(spark):
    around = "<html><head><title>T</title><script>var t='</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>{}<footer>&copy; us</footer>"
    rows = [(k, f"u{k}", around.format(f"<article><h1>Head {k}</h1><p>Some words of text, number {k}.</p></article>"), 0) for k in range(40)]
    rows += [(100, "a", around.format(BODY), 0), (101, "b", None, 0), (102, "c", "", 0), (103, "d", "<p", 0)]
    found = {r.page_id: r for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[7].text == "Head 7\nSome words of text, number 7."
    assert found[100].text == "Title & more\nFirst text, with bold." and found[100].n_chars == len(found[100].text)
    assert [found[k].text for k in (101, 102, 103)] == ["", "", ""] or found[103].text == "<p"
    assert main_text(spark.createDataFrame([], PAGES)).collect() == []


def test_names_of_what_holds_the_article_do_not_count(spark):
    page = "<body class='has-sidebar'><div class='content-with-menu'>{}<h1>Head {}</h1><p>Some words of text, number {}.</p>{}<div class='sidebar'><p>Read this too.</p></div></div>"
    for start, end in (("<article>", "</article>"), ("", "")):
        rows = [(k, f"u{k}", page.format(start, k, k, end), 0) for k in range(20)]
        found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
        assert found == {k: f"Head {k}\nSome words of text, number {k}." for k in range(20)}
