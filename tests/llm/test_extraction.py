"""Tests for HTML leaf block parsing, the linear-chain CRF and text extraction from unseen pages."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from aerolake.llm import queries
from aerolake.llm.crf import LinearChainCRF, fit_crf, compute_marginals
from aerolake.llm.extraction import extract_main_text, fit_extractor, label_by_markup
from aerolake.llm.html_blocks import parse_page
from aerolake.sources.tables import create_local_df
from tests.llm.support import make_text, with_conflicting_columns
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (None, []),
        ("bare &amp;amp; text &#x41;&copy;&nbsp;&lt;p&gt;", ["bare &amp; text A© <p>"]),
        ("<p> a\n\t<b>b</b>c <p><b>d<br><p>e</b> f</p>g", ["a bc", "d", "e f", "g"]),
        ("<div>a<br>b<br> <br/>c<hr>d</div>", ["a b", "c", "d"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<p>a<span hidden>b</span> c<button>d</button><div style='display: none'>e",
            ["a c"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul></div></b>e", ["a", "b", "c", "d", "e"]),
        ("<table><tr><td>a<td><p>b<tr><th>c</table><![odd]>d", ["a", "b", "c", "d"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parse_page_returns_visible_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    for length in (1, 2, 7):
        emissions, transitions = rng.normal(size=length), 2 * rng.normal(size=(2, 2))
        label_sequences = np.array(list(product((0, 1), repeat=length)))
        transition_counts = np.zeros((len(label_sequences), 2, 2))
        for counts, labels in zip(transition_counts, label_sequences, strict=True):
            for transition in pairwise(labels):
                counts[transition] += 1
        potentials = np.exp(
            label_sequences @ emissions
            + (transition_counts * transitions).sum(axis=(1, 2))
        )

        weights = {str(n): emission for n, emission in enumerate(emissions.tolist())}
        model = LinearChainCRF(weights, transitions.tolist())
        assert model.decode([[str(n)] for n in range(length)]) == list(
            label_sequences[potentials.argmax()]
        )
        padded_emissions = np.pad(emissions, (0, 2))[None]
        mask = np.arange(length + 2)[None] < length
        marginals, expected_counts = compute_marginals(
            padded_emissions, mask, transitions
        )
        assert marginals[0] == pytest.approx(
            [*np.average(label_sequences, 0, potentials), 0, 0]
        )
        assert expected_counts == pytest.approx(
            np.average(transition_counts, 0, potentials)
        )


def test_crf_resolves_ambiguous_features_from_neighbouring_labels():
    sequences = [
        [(["a"], True), (["unclear"], True)],
        [(["b"], False), (["unclear"], False)],
    ]
    model = fit_crf(sequences * 10)
    assert model.decode([["a"], ["unclear"], ["a"]]) == [True] * 3
    assert model.decode([["b"], ["unclear"], ["b"]]) == [False] * 3


def made_up_page(seed):
    """Generate a synthetic page with no ``<article>`` tag, along with its expected main text."""
    rng = random.Random(seed)

    def random_text(max_words):
        return make_text(rng.randint(1, max_words), rng.random())

    main_lines = [
        random_text(8),
        *(random_text(rng.choice((3, 80))) for _ in range(rng.randint(1, 9))),
    ]
    body = [f"<h1>{main_lines[0]}</h1>", *(f"<p>{line}</p>" for line in main_lines[1:])]
    body.insert(rng.randint(1, len(body)), f'<div class="ad">{random_text(30)}</div>')
    menu = "".join(
        f'<li><a href="/">{random_text(2)}</a>' for _ in range(rng.randint(2, 6))
    )
    comments = "".join(
        f"<div><p>{random_text(90)}</p></div>" for _ in range(rng.randint(0, 4))
    )
    html = (
        f'<ul>{menu}</ul><div>{"".join(body)}</div><div id="comments">{comments}</div>'
    )
    return {
        "html": f"{html}<div>&copy; {random_text(5)}</div>",
        "main_text": "\n".join(main_lines),
    }


def make_pages(spark, rows):
    return create_local_df(spark, rows, {"html": "string", "main_text": "string"})


def test_extractor_generalises_to_unseen_pages(spark):
    edge_cases = [
        {"html": None, "main_text": ""},
        {"html": "<p>unlabelled", "main_text": None},
    ]
    model = fit_extractor(
        make_pages(spark, [*map(made_up_page, range(150)), *edge_cases])
    )
    result = extract_main_text(
        make_pages(spark, map(made_up_page, range(200, 400))), model
    )
    assert result.filter("text = main_text").count() >= 198


def test_extractor_trained_on_markup_labels_extracts_corpus_text(spark, data_dir):
    pages = queries.read_corpus_table(spark, data_dir, "pages")
    model = fit_extractor(label_by_markup(pages.filter("page_id < 100")))
    result = label_by_markup(extract_main_text(pages.filter("page_id >= 100"), model))
    assert (
        result.filter("text = main_text AND NOT contains(text, '©')").count()
        == result.count()
    )


def test_handles_edge_case_rows(spark):
    lines = [make_text(9, seed) for seed in range(20_000)]
    htmls = [None, "", "<p> </p>", "<p>x", "<p>x", "<p>".join(lines)]
    pages = with_conflicting_columns(
        make_pages(spark, ({"html": html} for html in htmls))
    )
    untrained_model = fit_extractor(pages)
    result = extract_main_text(
        pages.selectExpr("*", "'theirs' AS text"), untrained_model
    )
    assert collect_sorted_rows(result, "text") == sorted(
        [("",)] * 3 + [("x",)] * 2 + [("\n".join(lines),)]
    )
    assert extract_main_text(pages.limit(0), untrained_model).collect() == []
