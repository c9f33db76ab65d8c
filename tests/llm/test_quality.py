import numpy as np
import pytest

from rollbook.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpus import (
    to_multiset,
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality boolean, civility boolean, rare boolean"


def page(number):
    """Build a synthetic page. Every fourth is uppercase spam; "blorf" is a placeholder insult.

    Only unlabelled spam (number 400 onwards) contains the word "casino".
    """
    text = generate_text(30 + number % 50, number) + " blorf" * (number % 7 == 0)
    if number % 4 == 0:
        text = f"{text} {'casino' if number >= 400 else 'pills'}".upper()
    return make_document(number, text, source=f"site{number % 5}")


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(
        spark, [*map(page, range(1200)), *make_edge_case_documents()], clashing=True
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, i % 4 != 0, i % 7 != 0, i > 0) for i in range(400)]
    edge_cases = [
        (None, True, True, True),
        (0, True, None, None),
        (5000, False, False, False),
        rows[1],
    ]
    return spark.createDataFrame(rows + edge_cases, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_quality_model(docs, labels, exchanges=2)


def test_unlabelled_documents_are_classified_correctly_with_calibrated_scores(
    docs, model
):
    scored = score_quality(docs, model).filter("doc_id BETWEEN 400 AND 1199").collect()
    assert all(
        row.kept == (row.doc_id % 4 != 0 and row.doc_id % 7 != 0) for row in scored
    )
    assert (
        np.mean([(row.quality_score - (row.doc_id % 4 != 0)) ** 2 for row in scored])
        < 0.01
    )
    assert np.mean([row.civility_score for row in scored]) == pytest.approx(
        6 / 7, abs=0.03
    )


def test_content_view_learns_new_word_from_page_view_pseudo_labels(
    spark, docs, labels, model
):
    eval_df = create_documents_df(
        spark,
        [
            make_document(1, generate_text(40, "a")),
            make_document(2, generate_text(40, "a") + " casino"),
        ],
    )

    def compute_spam_probability_ratio(fitted_model):
        clean_row, spam_row = (
            score_quality(eval_df, fitted_model).orderBy("doc_id").collect()
        )
        return (1 - spam_row.quality_score) / (1 - clean_row.quality_score)

    assert model["quality"].n_pseudo_labels > 0
    assert (
        compute_spam_probability_ratio(fit_quality_model(docs, labels, exchanges=0)) < 2
    )
    assert compute_spam_probability_ratio(model) > 20


def test_handles_edge_case_documents_and_criterion_with_too_few_examples(docs, model):
    scored = score_quality(docs, model).collect()
    assert model["rare"] is None and len(scored) == docs.count()
    for row in scored:
        assert row.rare_score == bool((row.text or "").strip())
        assert (
            0
            <= row.score
            == min(row.quality_score, row.civility_score, row.rare_score)
            <= 1
        )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df, "doc_id", "score") == to_multiset(
        (row.doc_id, "mine") for row in scored if row.kept
    )
