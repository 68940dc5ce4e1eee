from pagetree import parse_page


def by_tag(nodes, tag):
    return [n for n in nodes if n[1] == tag]


def test_tree_and_pointers():
    nodes = parse_page('<div class="a"><div>L</div><div>V</div></div>')
    outer, label, value = nodes
    assert outer[:5] == (1, "div", "a", 1, 0)
    assert list(label[5]) == [1] and list(value[5]) == [1]
    assert value[3] == 2 and outer[6] == 3  # div2 points at the value div
    assert (label[7], value[7]) == ("L", "V")


def test_text_stops_at_first_child_and_decodes_entities():
    nodes = parse_page("<div>x<i>y</i>z</div><div><i>y</i>z</div><div>a &amp; b&nbsp;</div><div></div>")
    divs = by_tag(nodes, "div")
    assert divs[0][7] == "x"
    assert divs[1][7] is None
    assert divs[2][7] == "a & b\u00a0"
    assert divs[3][7] is None


def test_scripts_and_comments_are_not_markup():
    html = (
        '<script>var s = "<div class=\'NameInKhmer\'>fake</div></p>";</script>'
        '<!-- <div class="NameInKhmer">fake</div> -->'
        '<style>.x{}</style><div class="real">ok</div>'
    )
    nodes = parse_page(html)
    assert [n[2] for n in by_tag(nodes, "div")] == ["real"]
    assert by_tag(nodes, "script")[0][7] is None


def test_untidy_markup():
    nodes = parse_page("<div><p>one<p>two</span><div>in</div></div><ul><li>a<li>b</ul><br><div>after</div>")
    ps = by_tag(nodes, "p")
    assert [p[4] for p in ps] == [1, 1]  # the second <p> closes the first
    lis = by_tag(nodes, "li")
    assert lis[1][4] == lis[0][4]  # siblings, not nested
    assert [n[3] for n in lis] == [1, 2]
    last = by_tag(nodes, "div")[-1]
    assert last[7] == "after" and last[4] == 0


def test_full_text_of_links():
    nodes = parse_page('<a class="r"><span>ALPHA <b>B</b> (7)</span></a>')
    assert by_tag(nodes, "a")[0][8] == "ALPHA B (7)"
    assert by_tag(nodes, "a")[0][7] is None


def test_broken_input_does_not_raise():
    assert parse_page(None) == []
    assert parse_page("<div class='x'") is not None
    assert parse_page("<<<>>></div></div>") is not None


def test_output_batches_are_sliced():
    import pyarrow as pa

    from regharvest.functions.html import nodes_batches

    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), pa.array(["<div>a</div>", None, "<p>b"])], names=["id", "html"])
    out = list(nodes_batches([batch], "html", ["id"], pages_per_batch=2))
    assert [b.num_rows for b in out] == [2, 1]
    assert out[0].column("nodes").to_pylist()[1] == []
    assert out[1].column("nodes").to_pylist()[0][0]["tag"] == "p"


def test_tokenizer_matches_stdlib_parser_on_sample_pages(data_root):
    """The library's tokenizer gives the same nodes as the standard library's
    html.parser driving the same tree rules, on every sample page."""
    import os

    import pyarrow.parquet as pq

    from htmloracle import parse_page as stdlib_parse

    for name in ("sf0.01", "odd"):
        table = pq.read_table(os.path.join(data_root, name, "captures.parquet"), columns=["html"])
        for html in table.column("html").to_pylist():
            assert parse_page(html) == stdlib_parse(html)


def test_tokenizer_matches_stdlib_parser_on_untidy_snippets():
    from htmloracle import parse_page as stdlib_parse

    snippets = [
        "<div>x<i>y</i>z</div><div><i>y</i>z</div><div>a &amp; b&nbsp;</div><div></div>",
        '<script>var s = "<div class=\'NameInKhmer\'>fake</div></p>";</script><!-- <div>c</div> --><div class="real">ok</div>',
        "<div><p>one<p>two</span><div>in</div></div><ul><li>a<li>b</ul><br><div>after</div>",
        '<A CLASS="Up" HREF=x>T</A><img src=a.png/><br/><div class=unquoted data-x=">">v</div>',
        "<style>p{}</style><p>a<!DOCTYPE x><?pi?>b</p> 1 < 2 & 3 &lt; 4",
        '<div class="a &amp; b">&#65;&#x42;</div>',
        '<div>a<!-- open <div class="x">b</div>',
        '<div>x</div ><div>y</ div><div>z</div foo="1">',
        "<div><![CDATA[ <b>x</b> ]]>y</div>",
        "</>a<div>b</>c</div>",
        '<div>a</div><script>var x = "<div>";',
        "<input disabled><div hidden class=x>v</div>" + "<div>" * 300 + "deep" + "</div>" * 300,
    ]
    for html in snippets:
        assert parse_page(html) == stdlib_parse(html), html


def test_tags_that_never_end_and_stray_quotes():
    import time

    from htmloracle import parse_page as stdlib_parse

    for html in ('<div class="a" id=x">v</div>', "<div title=it's class=\"a\">v</div><p>it's</p>", '<div a"b class="c">v</div>'):
        assert parse_page(html) == stdlib_parse(html), html
    start = time.perf_counter()
    for html in ("<div>a</div><div " + "x" * 20_000 + '"', "<div " + 'a="b" ' * 5_000 + ">v</div>", '<div class="cut off'):
        parse_page(html)
    assert time.perf_counter() - start < 1


def test_tokenizer_matches_stdlib_parser_on_random_markup():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from htmloracle import parse_page as stdlib_parse

    # Made-up markup fragments, glued at random: well-formed, broken and odd.
    fragments = [
        "<div>", "</div>", '<div class="a">', "<div class='b c'>", "<div class=x>", "<p>", "</p>", "<li>", "<ul>",
        "</ul>", "<span>", "</span>", "<a>", "</a>", "<br>", "<br/>", '<img src="x>y">', "<!--", "-->",
        "<!-- c -->", "<script>", "</script>", "<style>", "</style>", "<!DOCTYPE html>", "<?x?>", "<![CDATA[",
        "]]>", "&amp;", "&nbsp;", "&lt", "&#65;", "&", "<", ">", "/", '"', "'", "=", " ", "\n", "x", "ក",
        "</ div>", "</>", "< div>", "<DIV>", "</DIV>", "<a href=x?y=1&amp;z=2>", "<!---->", '<div\nclass="n">',
        "<br />", "<br/ >", "<x/ >", "<a href=x/>", "<div x='/'/>", "<input disabled >",
    ]

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.sampled_from(fragments), min_size=1, max_size=30))
    def check(parts):
        html = "".join(parts)
        assert parse_page(html) == stdlib_parse(html)

    check()


def test_nested_elements_take_linear_time_and_memory():
    """Made-up pages of tags that are never closed, with text, stray end tags and list items between them."""
    import time
    import tracemalloc

    from regharvest.functions.html import parse_page as parse_columns

    n = 100_000
    pages = {
        "div": "<div>" * n,
        "b": "<b>x" * n,
        "a and span": "<a>y<span>x" * (n // 2),
        "stray end": "<div>" * n + "</b>" * n,
        "items": "<div>" * n + "<li>a</li>" * n,
        "lists": "<ul><li>" * (n // 2),
        "p": "<b>" * n + "<p>" * n,
    }
    for name, html in pages.items():
        start = time.process_time()
        columns, text = parse_columns(html)
        assert time.process_time() - start < 5, name
        assert len(columns[0]) >= n and len(text) <= len(html)
    tracemalloc.start()
    parse_columns("<div>" * 200_000)
    assert tracemalloc.get_traced_memory()[1] < 300e6
    tracemalloc.stop()


def test_large_pages_are_parsed_in_smaller_output_batches():
    import pyarrow as pa

    from regharvest.functions.html import nodes_batches

    pages = ["<p>" + "x" * n for n in (300_000, 300_000, 700_000, 3_000_000, 5)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(pages)], names=["id", "html"])
    out = list(nodes_batches([batch], "html", ["id"]))
    assert [b.column("id").to_pylist() for b in out] == [[0, 1], [2], [3], [4, 5]]
    assert list(nodes_batches([batch.slice(0, 0)], "html", ["id"])) == []
