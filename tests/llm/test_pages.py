"""Page rendering and the records derived from WARC responses."""

import gzip
import tempfile

from txnrisk.llm.html_text import html_to_text, render_pages
from txnrisk.llm.warc import derive, derive_records, field, parse_headers, sha1, write_warc


def test_layout():
    page = """<html><head><title>no</title></head><body><nav>menu</nav><h1>T &amp; x</h1><p>one <b>two</b>
      three<p>four<br>five<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul><div hidden>x</div><div style="display: none">x</div>
      <table><tr><th>Name<th>N<tr><td>long name<td>1</table><pre>x\n  y</pre>end"""
    assert html_to_text(page) == ("menu\n\nT & x\n\none two three\n\nfour\nfive\n\n- a\n- b\n  3. c\n  4. d\n\n"
                                  "Name       N\nlong name  1\n\nx\n  y\n\nend")


def test_odd_markup():
    # Made up for this test: markup that authors get wrong.
    pages = {"<!-->a<!-- b --!>c": "ac", "a<!-- never closed": "a", "x < y & z": "x < y & z", "<p title='a>b'>t": "t", "<p don't>q</p>r": "q\n\nr",
             "<script>if(a<b)'</p>'</script>t": "t", "<TEXTAREA>a<b>&amp;</TEXTAREA>z": "a<b>&z", "a</>b</ c>d": "abd", "cut<a href=": "cut",
             "<div HIDDEN>h</div>s": "s", "<![CDATA[x]]>y": "y"}
    assert {page: html_to_text(page) for page in pages} == pages


def test_tables_keep_their_columns():
    cell = "word " * 30
    page = f"<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table><table><tr><td>{cell}<td>x<tr><td>y<td>z</table>"
    lines = html_to_text(page).split("\n")
    assert lines[:3] == ["a  b  c", "   d  e", "f  g  h"]
    assert {line.rstrip()[-1]: len(line) for line in lines[4:] if line[-1] in "xz"} == {"x": 62, "z": 62} and " ".join(lines[4:]).count("word") == 30
    # Made up for the test: spans and lengths with far too many digits.
    assert html_to_text(f"<table><tr><td colspan={'9' * 5000} rowspan='{'9' * 5000}'>a</table>b") == "a\n\nb"
    assert derive(response(b"<p>a").replace(b"Content-Length: ", b"Content-Length: " + b"9" * 5000))[1]["record"].endswith("\r\n\r\na")


def test_closed_details_show_their_summary():
    assert html_to_text("<details><summary>more</summary>secret<p>x</details>z") == "more\nz"
    assert html_to_text("<details open><summary>more</summary>secret</details>z") == "more\nsecret\nz"


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "deep" + "</div>" * 9 + "<td>b</td></p></table>"
    pages = spark.createDataFrame([(1, None, ""), (2, "", ""), (2, "<", ""), (None, "a\0b", ""), (3, deep, ""), (4, "<p " + "x" * 200_000, "")], "page_id long, html string, text string")
    assert sorted(r.text for r in render_pages(pages).where("page_id is null or page_id < 4").collect()) == ["", "", "<", "ab", "deep\nb"]
    assert render_pages(pages.limit(0)).count() == 0


def response(body: bytes, http: str = "", kind: str = "response") -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\n{http}\r\n".encode() + body
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a/\r\nWARC-Date: 2025-01-01T00:00:00Z\r\n"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_derived_records(spark):
    page = "<p>h\u00e9llo<p>you".encode()
    rows = [(response(page),), (response(gzip.compress(page), "Content-Encoding: gzip\r\n"),), (response(b"5\r\n<p>hi\r\n0\r\n\r\n", "Transfer-Encoding: chunked\r\n"),),
            (response(page, kind="request"),), (b"junk",), (None,), (b"",)]
    got = derive_records(spark.createDataFrame(rows, "record binary")).collect()
    assert [r.warc_type for r in got] == ["metadata", "conversion"] * 3 and {r.refers_to for r in got} == {"<urn:uuid:1>"}
    texts = []
    for r in got:
        _, headers, content = parse_headers(r.record.encode())
        assert len(content) == r.content_length == int(field(headers, "Content-Length")) and sha1(content) == r.block_digest
        assert field(headers, "WARC-Refers-To") == "<urn:uuid:1>"
        texts.append(content.decode())
    assert texts[1::2] == ["h\u00e9llo\n\nyou", "h\u00e9llo\n\nyou", "hi"]
    assert "source-header-x-a: 1\r\n" in texts[0] and f"source-payload-digest: {sha1(page)}" in texts[0]


def test_written_files_hold_whole_records(spark):
    out = tempfile.mkdtemp() + "/warc"
    records = derive_records(spark.createDataFrame([(response(b"<p>a<p>b"),)], "record binary")).coalesce(1)
    write_warc(records, out)
    data = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(out).collect())
    assert gzip.decompress(data) == b"".join(r.record.encode() + b"\r\n\r\n" for r in records.collect())
