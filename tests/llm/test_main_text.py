"""Tests for main text extraction. The pages in this module are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from showtally.llm.chain_crf import Chain, ChainModel, train_chain_model
from showtally.llm.html_blocks import (
    extract_block_features,
    get_edge_types,
    extract_leaf_blocks,
)
from showtally.llm.main_text import extract_main_text, label_by_markup, train_extractor
from showtally.llm.tables import load
from tests.llm.corpus import text, with_conflicting_columns
from tests.support import make_df, tuples

LABELLED_PAGES_SCHEMA = "page_id bigint, html string, main_blocks array<string>"
PAGES_SCHEMA = "page_id bigint, url string, html string"
TAG_SOUP = [
    *(
        f"<{end}{tag}>"
        for tag in "a body h1 h2 li main nav p root td".split()
        for end in ("", "/")
    ),
    *(
        "<",
        ">",
        "<!",
        "<![",
        "<?",
        "<!--",
        "&",
        "&#x",
        "<div class",
        "<script>",
        "'",
        "text",
        " ",
    ),
]


def generate_page(seed: int) -> tuple[str, list[str]]:
    """Return a page's HTML and main blocks. Even seeds omit semantic tags and attributes."""
    rng = random.Random(seed)
    main_blocks = [
        text(rng, rng.randint(3, 8)),
        *(text(rng, rng.randint(2, 90)) for _ in range(5)),
    ]

    def render_section(tag: str, inner: str, probability: float = 0.7) -> str:
        tag = tag if seed % 2 else "div"
        return f"<{tag}>{inner}</{tag.split()[0]}>" * (rng.random() < probability)

    links = "".join(
        f"<li><a href='/'>{name}</a>"
        for name in (text(rng, 2), main_blocks[0], text(rng, 1))
    )
    sections = [
        render_section("nav", f"<ul>{links}</ul>"),
        render_section("div class='cookie-notice'", text(rng, 25)),
        render_section(
            "article", f"<h1>{main_blocks[0]}</h1><p>" + "<p>".join(main_blocks[1:]), 1
        ),
        render_section(
            "section id=comments",
            f"<div><b>{text(rng, 2)}</b><p>{text(rng, 40)}</p></div>" * 2,
        ),
        render_section("aside", f"<h3>{text(rng, 2)}</h3><ul>{links}</ul>"),
        render_section("footer", f"&copy; {text(rng, 12)}"),
    ]
    return (
        f"<html><head><title>{main_blocks[0]}</title></head><body>{''.join(sections)}</body></html>",
        main_blocks,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [*((seed, *generate_page(seed)) for seed in range(150)), (None, None, None)]
    return train_extractor(make_df(spark, LABELLED_PAGES_SCHEMA, rows), max_pages=120)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d\n\te<p>f", ["a bc d e", "f"]),
        ("&lt;f&gt; &amp;amp; &#233;&eacute;", ["<f> &amp; éé"]),
        ("<div>a<div>b</div>c</div>d</span></div>", ["a", "b", "c", "d"]),
        ("<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->a", ["a"]),
        ("<div hidden><div>a</div>b</div>c<span style='display: none'>d</span>", ["c"]),
        ("<ul><li hidden>a<li>b</ul><div><p hidden>c</div>d", ["b", "d"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("a<![odd section]>b < c<svg/><p>d", ["ab < c", "d"]),
        ("a&#" + "9" * 5000 + ";b", ["a\ufffdb"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(10),
)
def test_leaf_blocks_split_visible_text_on_block_tags(markup, blocks):
    assert [block.text for block in extract_leaf_blocks(markup)] == blocks


@given(st.lists(st.sampled_from(TAG_SOUP), max_size=30).map("".join))
@settings(deadline=None, max_examples=300)
def test_feature_extraction_handles_malformed_html(markup):
    blocks = extract_leaf_blocks(markup)
    assert (
        len(extract_block_features(blocks))
        == len(get_edge_types(blocks))
        == len(blocks)
    )


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(0)
    for _ in range(30):
        weights, transitions = dict(zip("abc", rng.normal(size=3))), rng.normal(
            size=(2, 2, 2)
        )
        features, edges = [[name] for name in rng.choice(list("abc"), 6)], rng.integers(
            2, size=6
        )

        def score_labels(labels):
            transition_score = transitions[edges[1:], labels[:-1], labels[1:]].sum()
            return transition_score + sum(
                weights[name] * label for (name,), label in zip(features, labels)
            )

        decoded = ChainModel(weights, transitions.tolist()).decode(features, edges)
        best_score = max(map(score_labels, product([0, 1], repeat=6)))
        assert score_labels(list(map(int, decoded))) == pytest.approx(best_score)


def test_crf_learns_to_label_ambiguous_positions_from_neighbours():
    chains = [
        Chain([[str(label)], ["?"], ["?"]], [0, 1, 1], [label] * 3)
        for label in (True, False)
    ] * 20
    trained_model = train_chain_model(chains)
    assert [
        trained_model.decode(chain.features, chain.edges) for chain in chains[:2]
    ] == [
        [True] * 3,
        [False] * 3,
    ]


def test_extracts_held_out_pages_with_and_without_semantic_markup(spark, model):
    held_out = {seed: generate_page(seed) for seed in range(1000, 1100)}
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(seed, None, markup) for seed, (markup, _) in held_out.items()],
    )
    actual = tuples(extract_main_text(pages_df, model), "page_id", "text")
    assert sum(body == " ".join(held_out[seed][1]) for seed, body in actual) >= 97


def test_returns_one_row_per_input_row_for_edge_cases(spark, model):
    long_html = (
        "<article><h1>T</h1>"
        + "<p>Some 😀 words stand here.</p>" * 20_000
        + "</article>"
    )
    rows = [
        (1, "u", None),
        (1, "u", None),
        (2, None, ""),
        (None, "v", "<"),
        (3, "w", long_html),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, rows), "text", "n_chars"
    )
    long_text = "T" + " Some 😀 words stand here." * 20_000
    actual = tuples(extract_main_text(pages_df, model))
    assert actual[1:] == [(1, "u", "", 0)] * 2 + [
        (2, None, "", 0),
        (3, "w", long_text, len(long_text)),
    ]
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, []), model).isEmpty()
    untrained_model = train_extractor(make_df(spark, LABELLED_PAGES_SCHEMA, []))
    assert set(tuples(extract_main_text(pages_df, untrained_model), "text")) == {("",)}


def test_model_trained_on_markup_labels_generalizes_to_held_out_pages(spark, datasets):
    pages_df = load(spark, datasets["sf0.01"], "pages")
    trained_model = train_extractor(label_by_markup(pages_df.where("page_id % 2 = 0")))
    held_out_df = pages_df.where("page_id % 2 = 1")

    def extract_article_text(markup: str) -> str:
        inner = re.search("(?s)<article>(.*)</article>", markup)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner)).split())

    expected = [
        (page_id, extract_article_text(markup))
        for page_id, markup in tuples(held_out_df, "page_id", "html")
    ]
    assert (
        tuples(extract_main_text(held_out_df, trained_model), "page_id", "text")
        == expected
    )
