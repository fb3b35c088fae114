import random
import re

import numpy as np
import pytest

from feedgauge.llm import extraction, lstm
from feedgauge.llm.html_blocks import parse_text_blocks
from feedgauge.llm.tables import PAGES
from tests.llm import plain
from tests.llm.corpus import make_docs_df, generate_text, read_table_rows

SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, OTHER = (generate_text(seed, 40).capitalize() + "." for seed in range(3))
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/shop>Our shop</a></ul>"
LAYOUTS = {
    f"""<body class="has-sidebar"><header><h1>Site</h1>{MENU}</header><div id="cookie-notice">{OTHER}</div>
    <main><article class="post tag-social"><header><h1>Title</h1></header><p>{FIRST}<div class="ad">{OTHER}</div>
    <h2>More</h2><ul><li>one<li>two</ul><blockquote>{SECOND}</blockquote><footer>Tags</footer></article>
    <section id="comments"><article><p>{OTHER}</p></article><form><label>Name</label></form></section></main>
    <aside><p>{OTHER}</aside><footer>&copy; us</footer>""": f"Title {FIRST} More one two {SECOND}",
    f"""<div id="topMenu">{MENU}</div><div class="wrap"><div class="entry-content"><p>{FIRST}</p><p>{SECOND}</p>
    </div><div class="sidebar"><p>{OTHER}</p></div></div><div class="site_footer">{OTHER}</div>""": f"{FIRST} {SECOND}",
    f"<div>{MENU}</div><div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></div><div>{MENU}</div>": (
        f"Title {FIRST} {SECOND}"
    ),
    f"<nav>{MENU}</nav><article>{'<p>Word.' * 20_000}</article><footer>End</footer>": " ".join(
        ["Word."] * 20_000
    ),
    f"""<div class=x1>{MENU}</div><div class=x2>We use cookies.</div><div class=x3><h1>Title</h1><p>{FIRST}
    <ul><li>one<li>two</ul><p>{SECOND}</div><div class=x4><h3>Replies</h3><div><div>ann</div><p>So true.</div>
    <div><div>bob</div><p>{OTHER}</div></div><div class=x5>&copy; us</div>""": f"Title {FIRST} one two {SECOND}",
    f"<form><nav>{MENU}</nav><article><p>{FIRST}</article></form>": FIRST,
    FIRST: FIRST,
    f"<p>{FIRST}</p>": FIRST,
    f"<nav>{MENU}</nav><footer>{OTHER}</footer>": "",
}


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>&lt;e&gt; &amp;amp; &#x1F600;&nbsp;f",
            ["ab c d", "<e> &amp; 😀 f"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>c -->x<![if y]>z',
            ["xz"],
        ),
        (
            '<div title="a > b">one<div hidden>secret</div>two</span></div>three<a href="',
            ["one", "two", "three"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>1 < 2 &amp",
            ["a", "b", "c", "1 < 2 &"],
        ),
        ("<p>a<svg><path></path><text>b</text></svg>c", ["ac"]),
        ("<div><b>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "unseen", "broken", "implied ends", "icon", "deep"],
)
def test_parses_html_into_visible_text_blocks(html, texts):
    assert [block.text for block in parse_text_blocks(html)] == texts


def test_malformed_html_yields_finite_features():
    fragments = [
        "<",
        ">",
        "</",
        "<!",
        "<![",
        "<?",
        "--",
        "p",
        "div",
        "svg",
        " ",
        "=",
        '"',
        "&#",
        "9" * 5000,
        "\x00",
    ]
    for seed in range(2000):
        blocks = parse_text_blocks(
            "".join(random.Random(seed).choices(fragments, k=seed % 40))
        )
        assert all(
            np.isfinite(features).all()
            for features in extraction.iter_block_features([blocks])
        )


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return extraction.train_labeller(
        PAGES.read(spark, sample_dir).filter("page_id % 2 = 0")
    )


def extract_texts(spark, labeller, html_pages):
    pages = make_docs_df(
        spark,
        [(page_id, None, html) for page_id, html in enumerate(html_pages)],
        SCHEMA,
    )
    return [
        row.text
        for row in sorted(extraction.extract_main_text(pages, labeller).collect())
    ]


def test_extracts_main_text_from_unseen_layouts(spark, labeller):
    assert extract_texts(spark, labeller, LAYOUTS) == list(LAYOUTS.values())


def test_extracts_main_text_with_empty_training_set(spark):
    baseline_labeller = extraction.train_labeller(make_docs_df(spark, [], SCHEMA))
    assert extract_texts(spark, baseline_labeller, LAYOUTS) == list(LAYOUTS.values())


@pytest.mark.parametrize(
    "telling", ["article|nav", 'article|nav|footer|div class="ad"']
)
def test_extracts_held_out_pages_without_semantic_tags(
    spark, labeller, sample_dir, telling
):
    pages = [
        html
        for page_id, html in read_table_rows(sample_dir, "pages", "page_id", "html")
        if page_id % 2
    ]
    extracted = extract_texts(
        spark,
        labeller,
        [re.sub(f"(</?)({telling})>", r"\1div>", html) for html in pages],
    )
    assert (
        np.mean(
            [
                text == plain.extract_article_text(html)
                for text, html in zip(extracted, pages)
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    "bounds, targets",
    [
        ({}, [0] + [1] * 50 + [0] + [1] * 50),
        ({"max_page_blocks": 102}, [0] + [1] * 50 + [0] + [1] * 50),
        ({"max_page_blocks": 5}, [0, 1, 1, 1, 1]),
        ({"max_page_blocks": 1}, [0]),
    ],
    ids=["unbounded", "within the bound", "odd bound", "one block"],
)
def test_training_uses_all_page_blocks_unless_capped(monkeypatch, bounds, targets):
    captured_examples = []
    paragraphs = "<p>Word.</p>" * 50
    monkeypatch.setattr(
        lstm, "train", lambda examples, *_: captured_examples.extend(examples)
    )
    html = f"<nav>Home</nav><article>{paragraphs}<aside>{OTHER}</aside>{paragraphs}</article>"
    extraction.train_from_html([html], extraction.TrainingConfig(layouts=0, **bounds))
    assert [list(labels) for _, labels in captured_examples] == [targets]


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    weights = {
        name: 5 * values.astype(float)
        for name, values in lstm.init_weights(3, 2, rng).items()
    }
    return weights, rng.normal(size=(8, 3)), np.array([2, 0, 5, 1])


def test_gradients_equal_finite_differences(network):
    weights, features, lengths = network
    targets = np.arange(8) % 2

    def compute_loss():
        logits = lstm.compute_logits(weights, lstm.project(weights, features), lengths)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in lstm.compute_gradients(
        weights, features, lengths, targets
    ).items():
        for index in np.ndindex(gradient.shape):
            loss_before = compute_loss()
            weights[name][index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_block_affects_logits_bidirectionally_within_its_page_only(network):
    weights, features, lengths = network
    perturbed = features + (np.arange(8) == 4)[:, None]
    before, after = (
        lstm.compute_logits(weights, lstm.project(weights, inputs), lengths)
        for inputs in (features, perturbed)
    )
    assert list(np.flatnonzero(before != after)) == [2, 3, 4, 5, 6]
