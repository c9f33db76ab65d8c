import numpy as np
import pytest

from rollbook.llm.languages import fit_language_model, identify_languages
from rollbook.llm.recurrent import PADDING, ByteNetwork
from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)


def make_labelled_documents(ids):
    languages = list(SYLLABLES)
    return [
        make_document(
            i, generate_text(5 + i % 40, i, languages[i % 3]), languages[i % 3]
        )
        for i in ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        make_document(1, "words", None),
        make_document(2, "123", "xx"),
        make_document(3, None, "yy"),
    ]
    docs_df = create_documents_df(
        spark, make_labelled_documents(range(300)) + invalid_rows, clashing=True
    )
    return fit_language_model(docs_df, steps=80)


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(param.astype(float) for param in ByteNetwork.random(3, 4, rng))
    )
    windows = rng.integers(0, 5, (7, 2))
    labels = np.array([2, 0])
    windows[4:, 1] = PADDING

    def compute_loss(weights):
        label_probs = weights.probabilities(windows)[labels, :, [0, 1]].T
        return -np.log(label_probs[windows != PADDING]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        perturbation = 1e-6 * rng.standard_normal(gradient.shape) * (gradient != 0)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + sign * perturbation})
            for sign in (1, -1)
        )
        assert gradient.any()
        assert (
            compute_loss(network_plus) - compute_loss(network_minus)
        ) / 2 == pytest.approx((gradient * perturbation).sum(), 1e-4, 1e-15)


def test_classifies_unseen_documents_from_text_only(spark, model):
    rows = make_labelled_documents(range(1000, 1300))
    predictions_df = identify_languages(
        create_documents_df(spark, [row | {"lang": "de"} for row in rows]), model
    )
    true_labels = {row["doc_id"]: row["lang"] for row in rows}
    assert model.languages == ("de", "en", "ru")
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions_df.collect()
            ]
        )
        >= 0.98
    )


def test_prediction_uses_full_text_and_spans_cover_every_byte(spark, model):
    english_text = generate_text(2000, 1, "en")
    german_text = generate_text(4000, 2, "de")
    docs_df = create_documents_df(
        spark,
        [make_document(1, f"{english_text} {german_text}"), make_document(2, None)],
    )
    mixed_row, empty_row = (
        identify_languages(docs_df, model, spans=True).orderBy("doc_id").collect()
    )
    labels = np.array(
        [
            span.lang
            for span in mixed_row.lang_spans
            for _ in range(span.start, span.end)
        ]
    )
    assert len(labels) == len(mixed_row.text.encode())
    assert (
        np.mean(labels[: len(english_text)] == "en")
        > 0.9
        < np.mean(labels[len(english_text) :] == "de")
    )
    assert (mixed_row.lang_pred, sum(mixed_row.lang_scores.values())) == (
        "de",
        pytest.approx(1),
    )
    assert (empty_row.lang_spans, empty_row.lang_scores) == ([], {})


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = make_edge_case_documents() + [
        make_document(1, "€ 😀 ×"),
        make_document(2, "字"),
    ]
    predictions = identify_languages(
        create_documents_df(spark, rows, clashing=True), model
    ).collect()
    passthrough_values = to_multiset((row.doc_id, row.label) for row in predictions)
    assert passthrough_values == to_multiset((row["doc_id"], "mine") for row in rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_model_is_independent_of_row_order_and_partitioning(spark):
    rows = make_labelled_documents(range(200))
    input_dfs = create_documents_df(spark, rows, partitions=1), create_documents_df(
        spark, rows[::-1], partitions=5
    )
    first_model, second_model = (
        fit_language_model(docs_df, sample_size=50, steps=3) for docs_df in input_dfs
    )
    assert all(map(np.array_equal, first_model.network, second_model.network))
