import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, concat, expr, lit

from feedgauge.llm import quality_model, quality_rules
from feedgauge.llm.quality_model import (
    TrainingConfig,
    fit_quality_model,
    grade_documents,
)
from feedgauge.llm.tables import DOCUMENTS, LABELS
from tests.llm import plain
from tests.llm.corpus import make_docs_df, generate_text, collect_tuples

REFRAIN = generate_text("refrain", 22)
LINE = generate_text("line", 2)
QUALITY_CASES = {
    generate_text(1, 50): [],
    f"{generate_text('heading', 12)}\n{generate_text(5, 27)}\n{generate_text('heading', 12)}": [],
    generate_text(1, 49): ["too_short"],
    None: ["too_short"],
    f"{REFRAIN} {generate_text(2, 50)} {REFRAIN}": [
        "repeated_5grams",
        "repeated_7grams",
        "repeated_10grams",
    ],
    "\n".join(f"{LINE}\n{generate_text(n, 4)}" for n in range(30)): ["repeated_lines"],
    generate_text(3, 60).replace(" ", " | "): ["symbols"],
    generate_text(4, 60).upper(): ["capitals"],
}


def test_each_rule_rejects_violating_text(spark):
    docs_df = make_docs_df(spark, list(enumerate(QUALITY_CASES)) * 2)
    evaluated_rows = quality_rules.evaluate_quality(docs_df).orderBy("doc_id").collect()
    assert [row.broken_rules for row in evaluated_rows[::2]] == list(
        QUALITY_CASES.values()
    )
    filtered_df = quality_rules.drop_low_quality(docs_df)
    assert filtered_df.schema == docs_df.schema and collect_tuples(filtered_df, 1) == {
        (0,): 2,
        (1,): 2,
    }


def test_ngram_coverage_matches_brute_force(spark):
    texts = [
        " ".join(random.Random(n).choices(["a", "bé", "ccc"][: 2 + n % 2], k=n))
        for n in range(150)
    ]
    thresholds = quality_rules.QualityThresholds(
        max_ngram_coverage=dict.fromkeys((2, 5, 10), 1.0)
    )
    for row in quality_rules.evaluate_quality(
        make_docs_df(spark, list(enumerate(texts))), thresholds
    ).collect():
        words = texts[row.doc_id].split()
        for length in thresholds.max_ngram_coverage:
            assert row[f"dup_{length}gram_chars"] == sum(
                len(words[i])
                for i in plain.find_repeated_ngram_positions(words, length)
            )


def test_rules_keep_high_quality_and_reject_low_quality_documents(spark, sample_dir):
    evaluated_df = quality_rules.evaluate_quality(
        DOCUMENTS.read(spark, sample_dir)
    ).join(LABELS.read(spark, sample_dir), "doc_id")
    keep_rates = dict(
        evaluated_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] == 1 and keep_rates[0] < 0.05


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    design = rng.normal(size=(20_000, 3))
    weights = [1.5, -0.5, 0]
    thresholds = [-2, 0.3, 1]
    levels = np.searchsorted(
        thresholds, design @ weights + rng.logistic(size=len(design))
    )
    fitted = quality_model.fit_cumulative_link(design, levels, ridge=0.01)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.06)


def test_fit_satisfies_optimality_conditions_for_every_feature():
    rng = np.random.default_rng(0)
    design = (rng.random((2000, 600)) < 0.02).astype(float)
    levels = np.searchsorted(
        [-1, 1], design @ rng.normal(size=600) + rng.logistic(size=len(design))
    )
    weights, thresholds = quality_model.fit_cumulative_link(
        design, levels, ridge=0.05, lasso=2.0
    )
    cdf = 1 / (1 + np.exp((design @ weights)[:, None] - [-np.inf, *thresholds, np.inf]))
    row_indices = np.arange(len(design))
    is_nonzero = weights != 0
    gradient = (
        design.T @ (1 - cdf[row_indices, levels] - cdf[row_indices, levels + 1])
        + 0.05 * weights
    )
    assert gradient[is_nonzero] == pytest.approx(
        -2 * np.sign(weights[is_nonzero]), abs=0.002
    )
    assert np.abs(gradient[~is_nonzero]).max() <= 2.002


def test_held_out_grades_agree_with_labels(request, spark, each_sample_dir):
    docs_df = DOCUMENTS.read(spark, each_sample_dir)
    ratings_df = LABELS.read(spark, each_sample_dir).withColumn(
        "grade", (1 - col("toxic")) * (1 + col("quality"))
    )
    is_held_out = col("doc_id") % 4 == 0
    model = fit_quality_model(docs_df, ratings_df.filter(~is_held_out))
    by_grade = (
        grade_documents(docs_df.filter(is_held_out), model, min_grade=2)
        .join(ratings_df, "doc_id")
        .groupBy("grade")
    )
    means_df = by_grade.agg(
        avg(col("kept").cast("int")).alias("kept"),
        avg("expected_grade").alias("expected"),
    )
    toxic, poor, good = means_df.orderBy("grade").collect()
    assert poor.kept <= 0.1 and good.kept >= 0.97
    assert toxic.expected < poor.expected < good.expected
    xfail_reason = (
        "With 300 ratings, most insults outside English have been seen once or never."
    )
    request.applymarker(
        pytest.mark.xfail(each_sample_dir.endswith("sf0.01"), reason=xfail_reason)
    )
    assert toxic.kept <= 0.1


@pytest.mark.parametrize("share", [0.02, 1 / 3], ids=["a fiftieth", "a third"])
@pytest.mark.parametrize("ending", ["''", "concat(' edit', id)"], ids=["exact", "near"])
def test_drops_toxic_documents_despite_duplicates_in_training_data(
    spark, large_sample_dir, share, ending
):
    ratings_df = LABELS.read(spark, large_sample_dir).withColumn(
        "grade", (1 - col("toxic")) * (1 + col("quality"))
    )
    rated_df = (
        DOCUMENTS.read(spark, large_sample_dir)
        .join(ratings_df, "doc_id")
        .select("doc_id", "text", "grade")
    )
    train_df = rated_df.filter("doc_id % 4 != 0")
    held_out_df = rated_df.filter("doc_id % 4 = 0")
    original = (
        train_df.filter("grade = 1 and length(text) >= 4000").orderBy("doc_id").first()
    )
    ids_df = spark.range(round(train_df.count() * share / (1 - share)))
    duplicate_text = concat(lit(original.text), expr(ending))
    skewed_df = train_df.union(
        ids_df.select(-1 - col("id"), duplicate_text, lit(original.grade))
    )
    graded_df = grade_documents(
        held_out_df, fit_quality_model(skewed_df, skewed_df), min_grade=2
    ).join(ratings_df, "doc_id")
    keep_rates = dict(
        graded_df.groupBy("grade").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[0] <= 0.05 and keep_rates[1] <= 0.05 and keep_rates[2] >= 0.97


def test_model_learns_large_toxic_vocabulary(spark):
    # The insults are synthetic placeholders.
    words = [f"{['insult', 'praise'][n % 2]}{n}" for n in range(1200)]
    docs_df = make_docs_df(
        spark,
        [(n, f"{generate_text(n, 8)} {word}") for n, word in enumerate(words * 4)],
    )
    model = fit_quality_model(
        docs_df, docs_df.select("doc_id", (col("doc_id") % 2).alias("grade"))
    )
    held_out_df = make_docs_df(
        spark,
        [(n, f"{generate_text('unseen', 8)} {word}") for n, word in enumerate(words)],
    )
    graded_rows = grade_documents(held_out_df, model, min_grade=1).collect()
    assert sorted(row.doc_id for row in graded_rows if row.kept) == list(
        range(1, 1200, 2)
    )


def test_training_deduplicates_texts_keeping_lowest_grade(spark):
    rows = [
        (n, f"{generate_text(n, 20)} {['awful', 'fine'][n % 2]}", n % 2)
        for n in range(60)
    ]
    duplicates = [(100 + n, rows[0][1], n % 2) for n in range(500)]
    rated_dfs = (
        spark.createDataFrame(records, "doc_id long, text string, grade int")
        for records in (rows, rows + duplicates)
    )
    baseline, model = (
        fit_quality_model(rated_df, rated_df, TrainingConfig(max_rows=60))
        for rated_df in rated_dfs
    )
    assert list(baseline.weights) == list(model.weights) and list(
        baseline.thresholds
    ) == list(model.thresholds)


def test_training_on_only_blank_texts_predicts_class_priors(spark):
    rated_df = spark.createDataFrame(
        [(1, "", 0), (2, " ", 1)], "doc_id long, text string, grade int"
    )
    graded_df = grade_documents(
        make_docs_df(spark, [(3, "text")]),
        fit_quality_model(rated_df, rated_df),
        min_grade=1,
    )
    assert collect_tuples(graded_df) == {(3, 0.5, 0.5, True): 1}


def test_sampling_respects_max_rows_and_is_independent_of_partitioning(spark):
    docs_df = make_docs_df(
        spark,
        [(n, f"{generate_text(n, 20)} {['awful', 'fine'][n % 2]}") for n in range(200)]
        + [(200, " ")],
    )
    ratings_df = docs_df.select("doc_id", (col("doc_id") % 2 * 5).alias("grade"))
    config = TrainingConfig(max_rows=80)
    baseline, model = (
        fit_quality_model(df, ratings_df, config)
        for df in (docs_df, docs_df.repartition(7))
    )
    assert (
        quality_model._sample_rated_texts(docs_df, ratings_df, config.max_rows).count()
        == 80
    )
    assert list(baseline.features) == list(model.features) and list(
        baseline.weights
    ) == list(model.weights)
    graded_by_id = {
        row.doc_id: row
        for row in grade_documents(docs_df, baseline, min_grade=3).collect()
    }
    assert [
        doc_id for doc_id in sorted(graded_by_id) if graded_by_id[doc_id].kept
    ] == list(range(1, 200, 2))
    assert graded_by_id[200].expected_grade == 0


def test_model_handles_single_grade_or_no_grades(spark):
    docs_df = make_docs_df(spark, [(1, "text"), (1, "text")])
    for grade, expected in ((3, (1, 3.0, 1.0, True)), (None, (1, None, None, False))):
        model = fit_quality_model(
            docs_df, spark.createDataFrame([(1, grade)], "doc_id long, grade int")
        )
        assert collect_tuples(grade_documents(docs_df, model, min_grade=2)) == {
            expected: 2
        }
