"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.html_tokens import tokenize
from shelfrank.llm.main_text import TokenWeights, find_max_subarray, extract_main_text
from shelfrank.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.samples import make_prose, with_clashing_columns


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def make_news_page(seed, container="article"):
    """Return a page's HTML and main text. Only labelled pages identify class "zq" as boilerplate."""
    rng = random.Random(seed)
    title, *paragraphs = (
        make_prose(seed * 9 + n, rng.randint(4, 60)) for n in range(5)
    )
    first, *others = (f"<p>{paragraph}" for paragraph in paragraphs)
    html = f"""<!DOCTYPE html><html><head><title>{title}</title><script>a="</p>"</script></head>
        <body class="has-sidebar"><header><h1>The Site</h1></header>
        <ul><li><a href="/a>b">Home</a><li><a href=/news>News</a></ul>
        <div class="cookie-bar"><p>{make_prose(1, 80)}</p></div>
        <{container}><h1>{title}</h1>{first}<div class="ad">Buy now</div>{"".join(others)}
        </{container}><div class="zq"><p>{make_prose(seed + 1, 40)}</p></div>
        <section id="comments"><article><p>{make_prose(seed + 2, 300)}</p></article></section>
        <form><p>Sign up</p></form><footer>&copy; The Site"""
    return html, " ".join([title, *paragraphs])


@given(st.lists(st.integers(-5, 5)))
@settings(database=None, deadline=None)
def test_max_subarray_matches_brute_force(scores):
    subarray_sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max(subarray_sums)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<P>in<B>line</b><br/>next</p>after", "inline next after"),
        (
            "1 < 2 &amp;&lt;b&gt; &#233;&#x41; &nosuch; a&b",
            "1 < 2 &<b> éA &nosuch; a&b",
        ),
        ("a<!-- <p>no --><STYLE>p{}</STYLE >b<script>never closed", "ab"),
        ("<nav><div>no</nav>yes<p hidden>no<p>too</div>", "yes too"),
        ("<svg/>kept <form><main>whole</main></form>", "kept whole"),
        ("&#" + "9" * 5_000 + ";", "�"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a b='" * 20_000, "deep"),
    ],
    ids=[
        "blocks",
        "entities",
        "hidden",
        "implied ends",
        "wrappers",
        "long number",
        "deep",
    ],
)
def test_tokenizer_extracts_visible_text(html, text):
    assert "".join(token.text for token in tokenize(html)).split() == text.split()


def test_learned_weights_generalize_to_unlabelled_pages(spark):
    weights = TokenWeights.fit(
        make_pages_df(spark, [(n, "", make_news_page(n)[0]) for n in range(60)])
    )
    assert (
        weights.weight("words", "p", "") > 10 * weights.weight("words", "p", "zq") > 0
    )
    assert weights.weight("tag", "li", "") < weights.weight("tag", "p", "") < 0

    held_out = {n: make_news_page(n, container="div") for n in range(100, 140)}
    unlabelled_df = make_pages_df(
        spark, [(n, "", html) for n, (html, _) in held_out.items()]
    )
    expected = [(n, "", text) for n, (_, text) in held_out.items()]
    assert_same_rows(extract_main_text(unlabelled_df, weights), expected)
    assert not set(
        map(tuple, extract_main_text(unlabelled_df, TokenWeights()).collect())
    ) & {*expected}


@pytest.mark.parametrize("container", ["article", "div"])
def test_extracts_article_nested_in_boilerplate(spark, container):
    opening_tags = f"<{container}><h1>"
    layouts = [
        lambda html: html.replace(
            opening_tags, f'<{container} class="post category-social"><h1>'
        ),
        lambda html: html.replace(
            opening_tags, f'<div class="content-sidebar-wrap">{opening_tags}'
        ),
        lambda html: html.replace("<header>", "<form><header>"),
    ]
    cases = [(n, *make_news_page(n)) for n in range(60)]
    for n in range(100, 130):
        html, text = make_news_page(n, container)
        cases.append((n, layouts[n % 3](html), text))
    result_df = extract_main_text(
        make_pages_df(spark, [(n, "", html) for n, html, _ in cases])
    )
    assert_same_rows(result_df, [(n, "", text) for n, _, text in cases])


def test_handles_edge_case_pages(spark):
    html, text = make_news_page(1)
    paragraphs = [make_prose(n, 10) for n in range(5_000)]
    cases = [
        (1, "u", html, text),
        (1, "u", html, text),
        (None, None, "only\n text", "only text"),
        (2, "u", None, ""),
        (3, "u", "", ""),
        (4, "u", "<nav>menu</nav><article> </article><footer>foot</footer>", ""),
        (5, "u", f"<main><p>{'<p>'.join(paragraphs)}</main>", " ".join(paragraphs)),
    ]
    result_df = extract_main_text(make_pages_df(spark, [case[:3] for case in cases]))
    assert_same_rows(result_df, [(*case[:2], case[3]) for case in cases])
    assert find_max_subarray([2, -5, 2]) == slice(0, 1)
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
