import html
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwake.llm.decision_tree import Split
from fleetwake.llm.html_extraction import extract_main_text, train_block_classifier
from fleetwake.llm.kernels.markup import extract_text_blocks
from fleetwake.llm.queries import page_texts
from tests.llm.corpora import make_dataframe, random_text, collect_row_counts
from tests.support.session import get_physical_plan

MENU = '<a href="/a">One</a> <a href="/b">Two words</a> <a href="/c">Three</a>'
# Layouts held out from the training set. {a} is the article and {x} is boilerplate text.
LAYOUTS = [
    "<header>{x}</header><nav>{m}</nav><main>{a}</main><aside>{x}</aside><footer>{x}</footer>",
    "<div>{m}</div><div>{x}</div><article>{a}</article><section><p>{x}<p>{x}</section><p>{x}",
    '<div id="siteNav">{m}</div><div class="entry-body">{a}<div class="ad_slot">{x}</div></div>'
    '<ol class="comment-list"><li><article><p>{x}</article></ol><div class="z">{x}</div>',
    "<main><article>{a}<form><p>{x}<textarea>{x}</textarea></form></article>"
    '<div id="comments"><p>{x}<p>{x}</div></main><div role="dialog">{x}</div>',
    '<div class="layout with-sidebar"><div class="menu">{m}</div><article>{a}</article>'
    '<div class="sidebar">{x}</div></div>',
    '<div class="k1">{m}</div><div class="k2">{a}</div><div class="k3">{x}</div>',
    "<table><tr><td>{m}<td>{a}<td>{x}</table><center>{x}</center>",
    '<main class="content"><div>{x}</div><article>{a}</article><section><p>{x}</section></main>',
    "<div>{m}</div><div>{a}</div><div><article><h3>{x}</h3><p>{x}</article></div>",
    "<div><div>{m}</div><div>{a}</div><div><div><p>{x}</div><div><p>{x}</div></div><p>{x}</div>",
    '<article>{a}</article><ul><li><a href="/">Next</a></ul>',
    "<nav>{m}</nav><article>{a}",
]
PARAGRAPHS = ["<p>{}</p>", "<div>{}</div>", "{}<br>\n<br>"]


def extract_texts(spark, pages, tree=None):
    pages_df = make_dataframe(
        spark, [(page, 0) for page in pages], html=pa.string(), text=pa.int8()
    )
    return [row.text for row in extract_main_text(pages_df, tree).collect()]


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = Counter()
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page["page_id"], page["url"], text, len(text)] += 1
    result = page_texts(spark, sample_dir)
    assert collect_row_counts(result) == expected
    assert "Exchange" not in get_physical_plan(result)


def test_extracts_article_text_from_held_out_layouts(spark, rng):
    pages, expected = [], []
    for layout in LAYOUTS * 20:
        lengths = [*rng.choices([1, 3, 12, 40, 150], k=rng.randint(1, 6)), 60]
        title, *paragraphs = (
            random_text(rng, n) for n in [6, *rng.sample(lengths, len(lengths))]
        )
        article = f"<h1>{title}</h1>" + "".join(
            map(rng.choice(PARAGRAPHS).format, paragraphs)
        )
        pages.append(
            layout.format(a=article, m=MENU, x=random_text(rng, rng.randint(2, 40)))
        )
        expected.append("\n\n".join([title, *paragraphs]))
    assert extract_texts(spark, pages) == expected


def test_handles_edge_case_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "<article>" + "<div>" * 50_000 + "deep": "deep",
        "<article>" + "<p>word" * 30_000: "\n\n".join(["word"] * 30_000),
    }
    assert (
        extract_texts(spark, [*expected_by_page, *expected_by_page])
        == [*expected_by_page.values()] * 2
    )
    assert extract_texts(spark, []) == []


def test_classifier_learns_from_adjacent_block_features(spark):
    page = '<p>aa</p><p><a href="/">more</a></p><p>{}</p><p>zz</p>'
    rows = [(page.format(word), word) for word in ("bb", "cc", "dd")]
    rows += [(None, "x"), ("<p>x", None)]
    tree = train_block_classifier(
        make_dataframe(spark, rows, html=pa.string(), main_text=pa.string())
    )
    assert tree == Split("previous_link_density", 0.5, False, True)
    assert extract_texts(spark, [page.format("new")], tree) == ["new"]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x41;&#66;\n\t&eacute;", ["a &lt; b AB é"]),
        (
            "<P>in<B>line</B> te<!-- <p>no -->xt<br/>next<p>two",
            ["inline text next", "two"],
        ),
        ('<script>if (a<b) x="</p>"</SCRIPT >kept<style>p{}', ["kept"]),
        ("<p title='a>b' x=\"'\">1 < 2 <3", ["1 < 2 <3"]),
        ('<p hidden>no<p style="display: none">no<p>yes<svg/> too', ["yes too"]),
        ("<b><div>a</b>b</div>c<p cut", ["ab", "c"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(7),
)
def test_extracts_text_blocks(page, blocks):
    assert [block["text"] for block in extract_text_blocks(page)] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &#;!-x", "<a href=x>", "</a>", "<p>", "<h1>", "<nav>"]
        )
    )
)
def test_malformed_html_yields_valid_blocks(fragments):
    for block in extract_text_blocks("".join(fragments)):
        assert block["text"] == " ".join(block["text"].split()) != ""
        assert 0 <= block["link_density"] <= 1
