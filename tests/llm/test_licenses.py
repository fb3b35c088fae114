import random
import textwrap

from feedgauge.llm.license_templates import TEMPLATES, Template
from feedgauge.llm.licenses import find_licenses
from tests.llm import plain
from tests.llm.corpus import make_docs_df, replace_words, generate_text

BSD, LESSER = (
    next(t.text for t in TEMPLATES if t.label == label) for label in ("bsd", "lgpl")
)


def matches(spark, texts, **options):
    licenses_df = find_licenses(make_docs_df(spark, list(enumerate(texts))), **options)
    return [row.matches for row in licenses_df.orderBy("doc_id").collect()]


def test_detects_notices_regardless_of_offset_and_line_wrapping(spark):
    expected_labels = {
        replace_words(BSD, 10): {"bsd"},
        replace_words(BSD, 4, 10, 16): set(),
        " ".join(sorted(BSD.split())): set(),
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "// SPDX-License-Identifier: MPL-2.0": {"mpl"},
        LESSER: {"lgpl"},
    }
    offsets = range(0, 260, 7)
    wrapped_texts = [
        f"{generate_text(offset, offset)}\n * " + "\n * ".join(textwrap.wrap(BSD, 30))
        for offset in offsets
    ]
    actual = matches(spark, [*expected_labels, *wrapped_texts])
    for text, doc_matches in zip(expected_labels, actual):
        assert {
            match.label for match in doc_matches if not match.verbatim
        } == expected_labels[text]
    assert actual[len(expected_labels) :] == [
        [(offset, "bsd", False, 1.0)] for offset in offsets
    ]


def test_candidate_filtering_matches_all_pairs_comparison(spark):
    def make_random_text(seed, length):
        return " ".join(
            random.Random(seed).choices("abcdef", [8, 5, 3, 2, 1, 1], k=length)
        )

    def get_bigrams(text):
        return set(plain.make_ngrams(text.split(), 2))

    templates = [
        Template(str(n), make_random_text(f"template {n}", 3 + n % 12))
        for n in range(30)
    ]
    texts = [make_random_text(n, n % 60) for n in range(150)]
    for doc_text, doc_matches in zip(
        texts, matches(spark, texts, templates=templates, containment=0.75)
    ):
        scores = {
            t.label: len(get_bigrams(doc_text) & get_bigrams(t.text))
            / len(get_bigrams(t.text))
            for t in templates
        }
        assert {m.label: m.containment for m in doc_matches} == {
            label: s for label, s in scores.items() if s >= 0.75
        }
