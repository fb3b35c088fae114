"""Helpers for building small corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from feedgauge.llm import tables

TABLES = (tables.DOCUMENTS, tables.PAGES, tables.BENCHMARK, tables.LABELS)
# Column names and aliases that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc found row text_key words position n_words node label root site line line_no removed_lines first wins "
    "count digest ids kept score spans measures sketch grade window shingle token"
).split()


def generate_text(seed, n_words):
    """Generate random words with no repeated shingles."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(4, 8))) for _ in range(n_words)
    )


def replace_words(text, *positions, mark="edit"):
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def make_docs_df(spark, rows, schema="doc_id long, text string"):
    """Build a DataFrame with extra columns whose names collide with internal ones or need quoting."""
    extra_cols = dict.fromkeys([*CONFLICTING_COLUMNS, "a.b c"], lit("extra"))
    return spark.createDataFrame(rows, schema).coalesce(2).withColumns(extra_cols)


def collect_tuples(result, width=None):
    """Collect rows, or their first ``width`` columns, into a multiset for order-independent comparison."""
    rows = result.collect() if hasattr(result, "collect") else result
    return Counter(tuple(row)[:width] for row in rows)


def read_table_rows(data_dir, name, *columns):
    table = pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def write_tables(folder, **rows_by_table):
    """Write the given rows as Parquet tables, write all other tables empty, and return the folder path."""
    for table in TABLES:
        records = [
            dict(zip(table.schema.names, row))
            for row in rows_by_table.get(table.name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(table.schema)),
            table.location(folder),
        )
    return str(folder)


def make_edge_case_tables():
    """Build tables with nulls in every column, empty and very long texts, duplicate rows and duplicate ids."""
    article = generate_text("article", 300)
    benchmark_text = generate_text("quoted", 25)
    texts = [
        None,
        "",
        " \t\n\n\r ",
        "12 34",
        "Été ÉTÉ été İ 😀 x\x00y",
        "One",
        "ONE\n",
        article,
        article.upper(),
        replace_words(article, 150),
        f"{generate_text('giant', 30_000)} {benchmark_text} MIT\n\nlicense: ann@example.org {generate_text('tail', 50)}",
        "x" * 70_000,
        "again and again " * 40,
        f"{generate_text('short', 60)}. Tiny, ITEM! General public General Public License",
    ]
    documents = [
        (doc_id, text, "en", "home", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    documents += [
        (
            20 + n,
            f"Share this!\n{generate_text(n, 70)}\n\n Share this! ",
            "de",
            f"site{n}",
            None,
        )
        for n in range(9)
    ]
    documents += [
        (30, "Share this!", None, None, None),
        documents[7],
        documents[10],
        (8, benchmark_text, "fr", "", 1),
    ]
    documents += [
        (None, article, "en", "home", 1),
        (None, generate_text("nameless", 60), None, None, None),
        (None,) * 5,
    ]
    page = f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{article}</p></article>"
    return {
        "documents": documents,
        "benchmark": [
            (1, benchmark_text),
            (1, benchmark_text),
            (10, benchmark_text),
            (2, "tiny item"),
            (3, None),
            (4, "?"),
            (None, "one"),
        ],
        "labels": [
            (7, 1, 0),
            (7, 1, 0),
            (12, 0, 0),
            (9, 1, 1),
            (0, 1, 0),
            (20, None, 0),
            (21, 1, None),
            (None, 0, 1),
        ],
        "pages": [
            (1, "a", page),
            (1, "a", page),
            (None, None, page),
            (2, "b", None),
            (3, "c", ""),
            (4, "d", "<p"),
        ],
    }
