"""Junk texts and insults in this file are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from dewline.bounded import create_local_dataframe
from dewline.llm import queries
from dewline.llm.quality import (
    ABSTAIN,
    GOOD,
    JUNK,
    LabelModel,
    fit_quality_model,
    score_quality,
)
from dewline.llm.toxicity import IdentitySwapper, fit_toxicity_model, score_toxicity
from tests.llm import corpus
from tests.llm.corpus import to_row_counter, create_documents_df


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


def test_em_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.linspace(0.85, 0.99, 8)
    accuracy_on_junk = np.linspace(0.58, 0.3, 8)
    is_good = rng.random((60_000, 1)) < 0.7
    is_correct = rng.random((60_000, 8)) < np.where(
        is_good, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, JUNK),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose(model.accuracy_on_good, accuracy_on_good, atol=0.02)
    np.testing.assert_allclose(model.accuracy_on_junk, accuracy_on_junk, atol=0.02)


def test_quality_scoring_handles_junk_and_edge_cases(spark):
    rng = random.Random(0)
    corruptions = [
        "{}###".format,
        "{} |".format,
        ("{0} " * 9).format,
        lambda w: w.upper() + "!!",
    ]
    good = [corpus.generate_text(rng, rng.randint(1, 20)) for _ in range(150)] + [
        corpus.generate_text(rng, 20_000)
    ]
    junk = [
        " ".join(map(corrupt, corpus.words(rng, 60)))
        for corrupt in corruptions
        for _ in range(8)
    ]
    junk += [None, "", " \n", corpus.generate_text(rng, 100) + " spam###" * 100_000]
    rows = [*enumerate(good + junk), (None, good[0]), (0, good[0]), (0, junk[0])]
    docs_df = corpus.with_colliding_columns(create_documents_df(spark, rows))
    scored = score_quality(
        docs_df, fit_quality_model(docs_df, max_examples=150)
    ).toArrow()
    assert scored.num_rows == len(rows)
    assert all(
        is_kept == (text in good)
        for text, is_kept in to_row_counter(scored, "text", "kept")
    )
    assert len(to_row_counter(scored, "text", "quality")) == len(good + junk)
    corpus.assert_colliding_columns_preserved(scored)


def test_quality_scoring_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(1)
    docs_df = create_documents_df(
        spark,
        [(n, corpus.generate_text(rng, 1 + n % 9)) for n in range(60)] + [(99, "Hi.")],
    )
    assert (
        score_quality(docs_df, fit_quality_model(docs_df)).filter("not kept").isEmpty()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_classifiers_handle_empty_input_and_empty_text(spark, rows):
    docs_df = create_documents_df(spark, rows)
    scored_df = score_quality(docs_df, fit_quality_model(docs_df))
    assert [row.quality for row in scored_df.collect()] == [0] * len(rows)
    model = fit_toxicity_model(docs_df, create_labels_df(spark, [(1, 0)]))
    assert [row.toxicity for row in score_toxicity(docs_df, model).collect()] == [
        0
    ] * len(rows)


def test_quality_query_matches_unseen_manual_labels(spark, medium_dir):
    predictions = dict(
        to_row_counter(
            queries.quality_scores(spark, medium_dir), "doc_id", "kept"
        ).elements()
    )
    labels = corpus.read_rows(medium_dir, "labels", "doc_id", "quality")
    assert np.mean([predictions[doc_id] == label for doc_id, label in labels]) > 0.99


def test_identity_swapper_swaps_whole_words_within_groups():
    swapper = IdentitySwapper([("cat", "dog", "fox"), ("red", "blue")])
    assert list(swapper.pairs("No catalogue. A RED cat, yes! ")) == [
        (" a red cat, yes", "a blue dog yes"),
        (" a red cat, yes", "a red fox yes"),
    ]


def test_counterfactual_penalty_reduces_false_positives_on_neutral_mentions(spark):
    """One identity term appears only in toxic training examples, some of which have no insult."""
    rng = random.Random(0)

    def make_sentence(*injected_words):
        return (
            " ".join([*corpus.words(rng, 4), *injected_words, *corpus.words(rng, 4)])
            + "."
        )

    insults = ["idiot", "moron", "scum"]
    toxic = [
        make_sentence("muslim", *rng.sample(insults, n % 6 > 0)) for n in range(120)
    ]
    clean = [make_sentence(*rng.choice([(), ("christian",)])) for _ in range(600)]
    docs_df = create_documents_df(spark, enumerate(toxic + clean))
    labels_df = create_labels_df(spark, [(n, int(n < len(toxic))) for n in range(720)])
    baseline_model, fair_model = (
        fit_toxicity_model(docs_df, labels_df, fairness=weight) for weight in (0, 10)
    )
    neutral = pa.array([make_sentence("Muslim") for _ in range(100)])
    abusive = pa.array(
        [make_sentence(rng.choice(["muslim", "hindu"]), word) for word in insults * 30]
    )
    assert (baseline_model.probabilities(neutral) >= 0.3).mean() > 0.9
    assert (fair_model.probabilities(neutral) >= 0.3).mean() < 0.1
    assert (fair_model.probabilities(abusive) >= 0.3).all()


def test_toxicity_model_distinguishes_distinct_stem_forms_from_repeats(spark):
    """A single form of the stem also occurs in harmless texts; only multiple forms are toxic."""
    rng = random.Random(0)
    forms = [f"blorgish{suffix}" for suffix in "abcdefghijklmnopqrstuvwxyz"]

    def make_text(injected_words):
        return " ".join([*corpus.words(rng, 30), *injected_words])

    docs_df = create_documents_df(
        spark,
        [(n, make_text(rng.sample(forms, (5, 1, 0, 0)[n % 4]))) for n in range(400)],
    )
    model = fit_toxicity_model(
        docs_df, create_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    unseen = [f"blorgish{number}" for number in range(5)]
    repeated = ["blorgish0", "Blorgish0,", "BLORGISH0!", "(blorgish0)", "blorgish0."]
    abusive_score, harmless_score = model.probabilities(
        pa.array([make_text(unseen), make_text(repeated)])
    )
    assert abusive_score > 0.5 and harmless_score < 0.1


def test_toxicity_scoring_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(0)
    rows = [
        (n, corpus.generate_text(rng, 3) + " You IDIOT!" * (n < 20)) for n in range(100)
    ]
    labels = [(n, int(n < 20)) for n in range(100)]
    labels += [(0, 0), (1, 1), (None, 1), (50, None), (51, 7), (100, 0)]
    rows += [(100, None), (101, ""), (None, "«idiot»"), rows[0]]
    rows += [(102, corpus.generate_text(rng, 9_000) + "idiot")]
    docs_df = corpus.with_colliding_columns(create_documents_df(spark, rows))
    model = fit_toxicity_model(
        docs_df,
        corpus.with_colliding_columns(create_labels_df(spark, labels)),
        max_examples=90,
    )
    scored = score_toxicity(docs_df, model).toArrow()
    assert scored.num_rows == len(rows)
    for text, score, is_toxic in to_row_counter(scored, "text", "toxicity", "toxic"):
        assert 0 <= score <= 1 and is_toxic == ("idiot" in (text or "").lower())
    corpus.assert_colliding_columns_preserved(scored)


def test_toxicity_training_scans_corpus_once_and_ignores_duplicates(spark):
    rng = random.Random(0)
    rows = [
        (n, corpus.generate_text(rng, 3) + " You idiot!" * (n < 20)) for n in range(100)
    ]
    labels_df = create_labels_df(spark, [(n, int(n < 20)) for n in range(100)])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    duplicated_df = create_documents_df(spark, rows + [rows[0]] * 50)
    model = fit_toxicity_model(
        duplicated_df.mapInArrow(count_rows, duplicated_df.schema), labels_df
    )
    assert rows_read.value == 150
    baseline_model = fit_toxicity_model(create_documents_df(spark, rows), labels_df)
    np.testing.assert_array_equal(model.weights, baseline_model.weights)


def test_toxicity_query_precision_and_recall_on_held_out_documents(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labels_df = queries.read_table(spark, large_dir, "labels")
    confusion_matrix = to_row_counter(
        scored_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
