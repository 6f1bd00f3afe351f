"""Text extraction tests. The synthetic pages share no markup with the training examples."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.support import prose, add_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows
from tillstar.llm import queries
from tillstar.llm.crf import ChainCrf, compute_marginals
from tillstar.llm.extraction import extract_main_text, train_extractor
from tillstar.llm.page_examples import generate_example_pages
from tillstar.operators.reshape import create_literal_df
from tillstar.sources import open_tables

FIRST, SECOND, OTHER = (f"{prose(seed, 45).capitalize()}." for seed in range(3))
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World news", "Sport")
)
ARTICLE_HTML = f"<h1>River rises</h1><p>{FIRST}<h2>Next day</h2><ul><li>Rain<li>Wind</ul><p>{SECOND}</p>"
ARTICLE_TEXT = f"River rises {FIRST} Next day Rain Wind {SECOND}"

PAGES = {
    f"""<header><h1>The Daily</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}
    <div class="ad-slot">{OTHER}</div></article><section id="comments"><article><p>{OTHER * 9}</p>
    </article></section></main><aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>""": ARTICLE_TEXT,
    f"""<body class="sidebar-left"><div id="cookieBanner"><p>{OTHER}</p></div>
    <div class="content-sidebar-wrap"><div class="post has-comments">{ARTICLE_HTML}</div>
    <div class="sidebar"><p>{OTHER}</div></div><div class="site-footer">{OTHER}</div>""": ARTICLE_TEXT,
    f"""<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<td><ul>{NAV_LINKS_HTML}</ul></table>
    <div>&copy; 2024 Example</div>""": ARTICLE_TEXT,
    f"""<form id="page"><div role="navigation">Start</div><div role="main">{ARTICLE_HTML}
    <p style="display: none">{OTHER}</p><button>Share</button></div></form>""": ARTICLE_TEXT,
    f"""<article>{ARTICLE_HTML}<form><p>{OTHER}</p><textarea>x</textarea></form></article>""": ARTICLE_TEXT,
    """<title>T</title><style>p{}</style><article><p>A&amp;B &#233;&#x1F600;\n\t<b>bo</b>ld<br>next
    <script>"</p><p>no"</script><!-- <p>no --> end<p><i>open<p>&lt;p&gt;""": (
        "A&B é\U0001f600 bold next end open <p>"
    ),
    "<article>" + f"<p>{FIRST}</p>" * 5000: " ".join([FIRST] * 5000),
    "<div>" * 20_000 + FIRST + "</span><![odd]>": FIRST,
    f"<article><p>&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
    FIRST: FIRST,
    f"<nav><ul>{NAV_LINKS_HTML}</ul></nav>": "",
    "<script>only": "",
    "": "",
    None: "",
}


def create_pages_df(spark, sources):
    rows = [(source, "an earlier text") for source in sources]
    return add_conflicting_columns(
        create_literal_df(spark, rows, "html string, text string")
    )


def test_extracts_articles_from_unseen_layouts_and_edge_case_pages(spark):
    model = train_extractor(generate_example_pages(spark))
    sources = [*PAGES, FIRST]
    actual = collect_rows(
        extract_main_text(create_pages_df(spark, sources), model).select("text")
    )
    assert [text for (text,) in actual] == [PAGES[source] for source in sources]
    assert extract_main_text(create_pages_df(spark, []), model).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, sample_shop):
    expected = []
    for page_id, url, source in collect_rows(open_tables(spark, sample_shop)["pages"]):
        article = re.search("<article>(.*)</article>", source, re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_shop), expected)


def test_training_labels_determine_extracted_text(spark):
    def make_page(seed: int) -> tuple[str, str]:
        main_text = prose(seed, 20)
        return (
            f"<article><p>{prose(-seed - 99, 20)}</article><aside><p>{main_text}</aside>",
            main_text,
        )

    labelled_pages = [*map(make_page, range(20)), (None, ""), ("<p>unlabelled", None)]
    model = train_extractor(
        create_literal_df(spark, labelled_pages, "html string, main_text string")
    )
    assert (
        extract_main_text(create_pages_df(spark, [make_page(50)[0]]), model)
        .first()
        .text
        == make_page(50)[1]
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in range(1, 8):
        emissions = rng.normal(size=length)
        transitions = rng.normal(size=(3, 2, 2))
        edge_types = rng.integers(0, 3, length)
        paths = np.array(list(product((0, 1), repeat=length)))
        scores = paths @ emissions + transitions[
            edge_types[1:], paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        model = ChainCrf(dict(zip("abcdefg", emissions.tolist())), transitions.tolist())
        assert (
            model.decode("abcdefg"[:length], edge_types)
            == paths[scores.argmax()].tolist()
        )
        marginals, _ = compute_marginals(
            emissions, transitions[edge_types], list(np.arange(1, length)[:, None])
        )
        assert marginals == pytest.approx(np.exp(scores) @ paths / np.exp(scores).sum())
