import pytest

from feedgauge.llm.line_dedup import (
    BoilerplateConfig,
    find_boilerplate,
    strip_boilerplate,
)
from feedgauge.operators import joins
from tests.llm.corpus import make_docs_df, collect_tuples

SCHEMA = "doc_id long, text string, source string"
ROWS = [
    (1, "Accept cookies\nfirst\n\nOur shop", "a"),
    (2, "second\n  Accept cookies\r\n\nOur shop\nAccept cookies", ""),
    (2, "other text\nOur shop", "a"),
    (3, "Accept cookies", None),
    (3, "Accept cookies", None),
    (None, "Accept cookies\n", "a"),
    (4, None, "b"),
]


@pytest.mark.parametrize("keep_first, broadcast_rows", [(True, 1000), (False, -1)])
def test_removes_only_lines_meeting_min_sites(
    spark, monkeypatch, keep_first, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs_df = make_docs_df(spark, ROWS, SCHEMA)
    stripped_df = strip_boilerplate(
        docs_df, BoilerplateConfig(min_sites=3, keep_first=keep_first)
    )
    first_text = ROWS[0][1] if keep_first else "first\n\nOur shop"
    expected = [
        (1, first_text),
        (2, "second\n\nOur shop"),
        ROWS[2][:2],
        (3, ""),
        (3, ""),
        (None, ""),
        (4, None),
    ]
    assert stripped_df.dtypes == docs_df.dtypes and collect_tuples(
        stripped_df, 2
    ) == collect_tuples(expected)


def test_site_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = range(280, 321)
    rows = [
        (site, "\n".join(f"on {n} sites" for n in site_counts if site < n), f"s{site}")
        for site in range(320)
    ]
    config = BoilerplateConfig(min_sites=300, keep_first=False, sketch_bits=6)
    first_row = (
        find_boilerplate(make_docs_df(spark, rows, SCHEMA), config)
        .filter("doc_id = 0")
        .first()
    )
    assert first_row.removed_lines == [
        i for i, site_count in enumerate(site_counts) if site_count >= 300
    ]
