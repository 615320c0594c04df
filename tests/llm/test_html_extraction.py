"""Test main-text extraction with and without a template. All pages are synthetic."""

from collections import Counter

import pyarrow as pa

from deedlens.llm.html_extraction import extract_main_text
from deedlens.llm.html_templates import infer_templates
from tests.llm.corpus import collect_row_counts, prose, table

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
QUOTE = "A sentence that many articles quote."


def make_article(page_id):
    paragraphs = [prose(100 * page_id + i, 20) for i in range(1 + page_id % 3)]
    return [f"Title {page_id}", *paragraphs, *[QUOTE] * (page_id % 2)]


def make_unlabelled_page(page_id):
    """Build a page with no semantic markup, where comments can be longer than the article."""
    title, *paragraphs = make_article(page_id)
    comments = "".join(
        f"<div class=r><div class=w>reader {page_id}{i}</div><p>{prose(-9000 - 9 * page_id - i, 40)}"
        "</p><div class=k>Reply</div></div>"
        for i in range(page_id % 4)
    )
    return (
        "<div class=a><div>The Daily Example</div><ul><li>Home<li>World<li>Sport</ul></div>"
        f"<div class=b><div class=c><h1>{title}</h1><p>{'<p>'.join(paragraphs)}"
        "<p>Tell your friends about us.</p><div class=d>We store small files on your device.</div>"
        f"</div><div class=e>{comments}</div></div><div class=f>Offer {page_id} of the day</div>"
    )


def make_site_pages(num_pages):
    return [
        (i, f"https://News.example:80/{i}", make_unlabelled_page(i))
        for i in range(1, num_pages + 1)
    ]


def test_template_extracts_article_from_unlabelled_markup(spark, at_both_sizes):
    extracted_df = extract_main_text(table(spark, PAGE_SCHEMA, make_site_pages(12)))
    assert collect_row_counts(extracted_df, "page_id", "text") == {
        (i, "\n".join(make_article(i))): 1 for i in range(1, 13)
    }


def test_excludes_labelled_records_nested_in_article(spark):
    rows = [
        (i, url, html.replace("</div><div class=e>", "<div>"))
        for i, url, html in make_site_pages(12)
    ]
    rows = [
        (i, url, html.replace("<div class=f>", "</div><div>")) for i, url, html in rows
    ]
    extracted_df = extract_main_text(table(spark, PAGE_SCHEMA, rows))
    assert collect_row_counts(extracted_df, "page_id", "text") == {
        (i, "\n".join(make_article(i))): 1 for i in range(1, 13)
    }


def test_infers_nested_classes_and_excludes_unordered_tokens(spark):
    def make_reordered_page(i):
        return f"<div><p>{'<p>'.join(['left', 'right'][:: 1 if i % 2 else -1])}</div><h1>{i}</h1>"

    rows = make_site_pages(12) + [
        (i, "http://other.example", make_reordered_page(i)) for i in range(6)
    ]
    templates = dict(infer_templates(table(spark, PAGE_SCHEMA, rows)).collect())
    root, comments = sorted(
        templates["news.example"], key=lambda token_class: token_class.repeats
    )
    assert (root.nested_in, len(root.texts)) == (None, 6)
    assert (comments.nested_in, len(comments.elements), len(comments.texts)) == (
        root.anchor,
        4,
        1,
    )
    assert not any(token_class.texts for token_class in templates["other.example"])


def test_handles_markup_and_row_edge_cases(spark):
    boilerplate = (
        '<title>t</title><script>x="</p>"</script><style>p{}</style><nav>menu</nav><!-- <p>x -->'
        '<header>top</header><div class="cookie-notice">ok?</div><form>name</form>'
        "<aside>side</aside>"
    )
    cases = {
        None: "",
        "": "",
        boilerplate: "",
        f"{boilerplate}<ARTICLE><h1>A &amp; B</h1><p><b>one\n\t two<br><p>th<i>ree</i>&#33; &lt;p&gt;"
        "<span class=ad>buy <span>it</span> now</span><button>x</button><p hidden>no</p>"
        '<section id="comments"><article>mine</article></section></ARTICLE><footer>c': (
            "A & B\none two\nthree! <p>"
        ),
        '<p title="a > b">1 < 2 \U0001f600</div></p><ul><li><a href=x>link</a></ul><p x="': (
            "1 < 2 \U0001f600"
        ),
        "<form><div class=has-sidebar><main><p>wrapped</p></main></div></form>": "wrapped",
        "<div class=sidebar-left><nav>x</nav><article><h1>titled</h1></article></div>": "titled",
        f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\N{REPLACEMENT CHARACTER}",
        "<article>tie a</article><article>tie b</article>": "tie a",
        "<table><tr><td>cell one<td>cell two<tr><td>cell 3rd<td>cell 4th": (
            "cell one\ncell two\ncell 3rd\ncell 4th"
        ),
        "<div>" * 5000 + "deep": "deep",
        "<article>" + "<p>again" * 30_000: "\n".join(["again"] * 30_000),
    }
    rows = [
        (i, [None, "no url", f"http://h{i}/"][i % 3], html)
        for i, html in enumerate(cases)
    ]
    rows += [rows[3], (None, None, rows[3][2]), (3, "", "")]
    expected = [(i, url, cases[html], len(cases[html])) for i, url, html in rows]
    assert collect_row_counts(
        extract_main_text(table(spark, PAGE_SCHEMA, rows))
    ) == Counter(expected)


def test_keeps_article_repeated_on_every_page_of_a_host(spark):
    rows = [
        (i, "http://h/", f"<div class=ad>{i}</div><article><p>the story")
        for i in range(6)
    ]
    assert collect_row_counts(
        extract_main_text(table(spark, PAGE_SCHEMA, rows)), "text"
    ) == {("the story",): 6}


def test_empty_table(spark):
    assert extract_main_text(table(spark, PAGE_SCHEMA, [])).collect() == []
