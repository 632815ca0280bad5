from html.parser import HTMLParser
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendsift.llm.html_tree import parse_pages
from spendsift.llm.main_text import (
    CONTENT,
    WRAPPER,
    extract_main_text,
    fit_content_model,
    sum_product,
)
from spendsift.sources.small import literal_table
from tests.llm.builders import (
    PAGES_SCHEMA,
    assert_extra_columns_preserved,
    prose,
    with_clashing_columns,
)

LABELLED_SCHEMA = "html string, text string"


def make_labelled_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page.

    Comments and article paragraphs can be distinguished only by their DOM ancestors.
    """
    rng = Random(seed)

    def random_paragraphs() -> list[str]:
        lengths = rng.choices([1, 8, 60], k=rng.choice([1, 2, 4, 30]))
        return [prose(rng.random(), length) for length in lengths]

    def to_html(texts: list[str]) -> str:
        return "".join(f"<p>{text}</p>" for text in texts)

    title, body = prose(seed, 4), random_paragraphs()
    advert = f'<div class="ad">{to_html(random_paragraphs())}</div>' * rng.randint(0, 1)
    template = rng.choice(["<article>{}</article>", '<div id="mainContent">{}</div>'])
    boilerplate = [
        '<nav><ul><li><a href="/">home</a><li><a href="/a">about</a></ul></nav>',
        f'<div class="comments">{to_html(random_paragraphs())}</div>',
        f"<aside>{to_html(random_paragraphs())}</aside>",
        f"<footer>{to_html(random_paragraphs())}</footer>",
    ]
    parts = [template.format(f"<h1>{title}</h1>{advert}{to_html(body)}")]
    parts += rng.sample(boilerplate, rng.randint(0, 4))
    return "".join(rng.sample(parts, len(parts))), "\n".join([title, *body])


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(make_labelled_page, range(200)), (None, "a"), ("<p>a", None), ("", "")]
    return fit_content_model(literal_table(spark, rows, LABELLED_SCHEMA))


def run_extraction(spark, model, htmls, **options):
    pages = literal_table(spark, [(None, None, html) for html in htmls], PAGES_SCHEMA)
    return extract_main_text(pages, model, **options).collect()


def blocks(html: str) -> list[str]:
    return [text for text in parse_pages([html]).texts if text]


def test_extracts_main_text_from_held_out_pages(spark, model):
    htmls, texts = zip(*map(make_labelled_page, range(1000, 1100)))
    assert (
        sum(
            row.text == text
            for row, text in zip(run_extraction(spark, model, htmls), texts)
        )
        >= 98
    )


def test_identical_blocks_are_classified_by_ancestors(spark, model):
    html = '<article><h1>t</h1><p>same</p></article><div class="comments"><p>same</p></div>'
    (row,) = run_extraction(spark, model, [html])
    _, article_prob, comment_prob = (block.probability for block in row.blocks)
    assert article_prob > 0.9 and comment_prob < 0.1
    assert (
        run_extraction(spark, model, [html], threshold=comment_prob)[0].text
        == "t\nsame"
    )


def test_edge_case_pages(spark, model):
    texts = [prose(n, 20) for n in range(5000)]
    long_page = "<article><h1>t</h1><p>" + "<p>".join(texts)
    deep_page = "<div>" * 20_000 + "<article><h1>t</h1><p>deep</p></article>"
    deep_page += "<nav>" + "<ul><li>x" * 2000
    htmls = [None, "", " ", "<script>x", long_page, deep_page, deep_page]
    expected = ["", "", "", "", "\n".join(["t", *texts]), "t\ndeep", "t\ndeep"]
    assert [row.text for row in run_extraction(spark, model, htmls)] == expected


def test_empty_tables(spark, model):
    assert run_extraction(spark, model, []) == []
    untrained_model = fit_content_model(literal_table(spark, [], LABELLED_SCHEMA))
    assert run_extraction(spark, untrained_model, ["<p>a"])[0].text == ""


def test_handles_column_name_collisions(spark, model):
    pages = literal_table(spark, [(1, None, "<article><h1>t</h1><p>a")], PAGES_SCHEMA)
    result = extract_main_text(with_clashing_columns(pages, "text", "blocks"), model)
    assert_extra_columns_preserved(result)
    assert result.first().text == "t\na"


def test_sum_product_matches_exhaustive_enumeration():
    parent = np.array([-1, 0, 1, 1, 0, -1, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(1).normal(scale=2, size=(3, 3, len(parent)))
    expected = np.zeros(potentials.shape)
    for states in map(np.array, product(range(3), repeat=len(parent))):
        edges = (
            np.where(parent < 0, WRAPPER, states[parent]),
            states,
            np.arange(len(parent)),
        )
        expected[edges] += np.exp(potentials[edges].sum())
    total = expected[:, :, 0].sum()
    marginals, log_partition = sum_product(potentials, parent, depth)
    assert marginals == pytest.approx(expected / total)
    assert log_partition == pytest.approx(np.log(total))


def test_extraction_matches_enumeration_for_node_with_nine_children(spark, model):
    html = "<article>" + "<br>".join(prose(n, 1 + n * n) for n in range(9))
    forest = parse_pages([html])
    states = np.array(list(product(range(3), repeat=len(forest.parent))))
    parent_states = np.where(forest.parent < 0, WRAPPER, states[:, forest.parent])
    edge_scores = model.log_potentials(forest)[
        parent_states, states, np.arange(states.shape[1])
    ]
    expected = np.average(
        states == CONTENT, axis=0, weights=np.exp(edge_scores.sum(axis=1))
    )
    (row,) = run_extraction(spark, model, [html])
    assert [block.probability for block in row.blocks] == pytest.approx(expected[2:])


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;</p>e<br>f", ["a bc d", "e", "f"]),
        ("&lt;p&gt; &amp;amp; &eacute;&#233;&#xE9;", ["<p> &amp; ééé"]),
        ("&nothing; 1 < 2", ["¬hing; 1 < 2"]),
        ("&#" + "9" * 5000 + "; &#000000000065;", ["\ufffd A"]),
        (
            '<title>t</title><SCRIPT>"</p>"</script >a<!-- <p>b -->c<style>p{}</style>',
            ["ac"],
        ),
        ("""<p title="a > b" data-x='>'>text<p title=it's>more""", ["text", "more"]),
        ("a<span hidden>b</span><button>c</button><svg/>d", ["ad"]),
        ('<p style="display: none">e<p>f', ["f"]),
        ("<b><p>a</b>b</p></div></p>c<p", ["ab", "c"]),
        (
            "<template><p>x</template><object><p>x</object><button><div>x</button>a",
            ["a"],
        ),
        ("<p>a<button><div>x</div></button>b<span hidden><br>x</span>c</p>", ["abc"]),
        ('<p>a <span class="ad">b</span> <i>c</i></p>', ["a ", "b ", " c"]),
    ],
)
def test_parses_text_blocks(html, expected):
    assert blocks(html) == expected


def test_omitted_end_tags_do_not_nest():
    forest = parse_pages(
        ["<ul><li><p><b>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><p>f<p>g"]
    )
    assert forest.depth[forest.is_a("text")].tolist() == [4, 3, 4, 4, 4, 2, 2]


FRAGMENTS = [
    *"<>/='\"& a",
    "<p>",
    "</p>",
    "<div",
    "</div>",
    "<li>",
    "<a href>",
    "</a>",
    "<!--",
    "<td>",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=3)
)
def test_arbitrary_markup_parses_to_well_formed_trees(pages):
    forest = parse_pages(pages)
    children = np.flatnonzero(forest.parent >= 0)
    parents = forest.parent[children]
    assert len(forest.page) - len(children) == len(pages)
    assert (forest.depth[children] == forest.depth[parents] + 1).all()
    assert (
        (parents < children) & (forest.stop[children] <= forest.stop[parents])
    ).all()


class ReferenceBlockParser(HTMLParser):
    """Extract text blocks from well-nested HTML using the standard library parser."""

    def __init__(self, html: str):
        super().__init__()
        self.text, self.hiding = "", []
        self.feed(html)
        self.close()
        self.blocks = [
            " ".join(block.split()) for block in self.text.split("|") if block.strip()
        ]

    def handle_starttag(self, tag, attributes):
        self.hiding.append(
            tag in (*UNSEEN_TAGS, "script") or ("hidden", None) in attributes
        )
        self.handle_data("|" * (tag in (*BLOCK_TAGS, "br")))

    def handle_endtag(self, tag):
        self.handle_data("|" * (tag in BLOCK_TAGS))
        self.hiding.pop()

    def handle_data(self, data):
        self.text += data * (not any(self.hiding))


BLOCK_TAGS = ("div", "h2", "ul", "article")
UNSEEN_TAGS = ("template", "object", "video")
LEAVES = [
    "a",
    " b ",
    "\n",
    "&amp;",
    "&#233;",
    "<br/>",
    "<!-- <p> -->",
    "<script>'<p>'</script>",
]
ELEMENTS = st.recursive(
    st.sampled_from(LEAVES),
    lambda children: st.builds(
        "<{0}{1}>{2}</{0}>".format,
        st.sampled_from([*BLOCK_TAGS, *UNSEEN_TAGS, "b", "span"]),
        st.sampled_from(["", "", " hidden", ' title="a > b"']),
        st.lists(children, max_size=4).map("".join),
    ),
)


@settings(max_examples=500, deadline=None)
@given(st.lists(ELEMENTS, max_size=4).map("".join))
def test_blocks_match_reference_parser(html):
    assert blocks(html) == ReferenceBlockParser(html).blocks
