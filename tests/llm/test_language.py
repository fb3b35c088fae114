from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from feedgauge.llm import language, queries
from feedgauge.llm.tables import DOCUMENTS
from tests.llm.corpus import make_docs_df

LABELLED_SCHEMA = "text string, lang string"
SENTENCES = [
    ("The weather was fine and the children played in the garden", "en"),
    ("Das Wetter war schön und die Kinder spielten im Garten", "de"),
    ("Погода была хорошая, и дети играли в саду", "ru"),
    ("天气很好，孩子们在花园里玩", "zh"),
    ("12345", "digits"),
    (None, "nothing"),
    ("No label", None),
]


def predictions(spark, prototypes, texts):
    predictions_df = language.identify_languages(
        make_docs_df(spark, list(enumerate(texts))), prototypes
    )
    return predictions_df.orderBy("doc_id").collect()


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        DOCUMENTS.read(spark, sample_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg(expr("int(lang = lang_pred)")))
        .first()[0]
        >= 0.99
    )


def test_supports_multiple_scripts_and_marks_texts_without_letters_undetermined(spark):
    prototypes = language.fit_prototypes(
        make_docs_df(spark, SENTENCES, LABELLED_SCHEMA)
    )
    assert prototypes.languages == ("de", "en", "ru", "zh")
    cases = {
        "THE CHILDREN!": "en",
        "die Kinder": "de",
        "1 " * 200_000 + "дети": "ru",
        "孩子们": "zh",
    }
    cases |= dict.fromkeys([None, "", "12 ² 😀"], "und")
    assert [row.lang_pred for row in predictions(spark, prototypes, cases)] == list(
        cases.values()
    )


def test_score_is_cosine_similarity_of_bundled_trigram_vectors(spark):
    def compute_profile(text):
        padded = f" {text} "
        counts = Counter(
            padded[i - 1 : i + 2] for i in range(len(padded)) if padded[i] != " "
        )
        codes = np.array([ord(a) << 42 | ord(b) << 21 | ord(c) for a, b, c in counts])
        vector = np.sqrt(list(counts.values())) @ (
            1 - 2.0 * language.trigram_bits(codes, 2048)
        )
        return vector / np.linalg.norm(vector)

    prototypes = language.fit_prototypes(
        make_docs_df(
            spark, [("banana band", "b"), ("banana band", "a")], LABELLED_SCHEMA
        )
    )
    similar_row, reversed_row = predictions(spark, prototypes, ["bandana", "dnab"])
    assert similar_row.lang_pred == "a"
    assert similar_row.score == pytest.approx(
        compute_profile("banana band") @ compute_profile("bandana"), abs=1e-3
    )
    assert reversed_row.score < 0.1


def test_empty_training_set_predicts_undetermined(spark):
    prototypes = language.fit_prototypes(make_docs_df(spark, [], LABELLED_SCHEMA))
    assert predictions(spark, prototypes, ["words"]) == [(0, "und", 0.0)]
