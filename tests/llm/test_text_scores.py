import math
import random
from collections import Counter

import pytest

from rollbook.llm.phrase_counts import phrase_counts
from rollbook.llm.text_scores import fit_text_model, score_texts
from rollbook.storage.scratch import staged
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    lower,
    make_edge_case_documents,
    spaced_words,
)

START, END = "<start >", "<end >"


def tokens(row):
    return [START, *spaced_words(lower(row["text"])), END]


class ReferenceTreeModel:
    """Reference implementation of the context tree model using dictionaries and recursion."""

    def __init__(self, rows, max_context):
        self.counts = Counter(
            tuple(doc_tokens[i : i + length])
            for doc_tokens in map(tokens, rows)
            for length in range(1, max_context + 2)
            for i in range(len(doc_tokens) - length + 1)
        )
        self.n_tokens = sum(len(tokens(row)) - 1 for row in rows)
        self.vocabulary = {token for row in rows for token in tokens(row)[1:]}
        self.followers = {}
        self.backoffs = {}
        self.states = set()
        for phrase, count in self.counts.items():
            if len(phrase) > 1 and count >= 3:
                prob = (count - 0.75) / self.counts[phrase[:-1]]
                self.followers.setdefault(phrase[:-1], {})[phrase[-1]] = prob
        for context, probs in self.followers.items():
            parent_probs = self.followers.get(context[1:]) or {
                next_token: self.root(next_token) for next_token in probs
            }
            backoff_mass = 1 - sum(probs.values())
            self.backoffs[context] = backoff_mass / (
                1 - sum(parent_probs[token] for token in probs)
            )
            divergence = sum(
                p * math.log(p / parent_probs[token]) for token, p in probs.items()
            )
            divergence += backoff_mass * math.log(self.backoffs[context])
            if self.counts[context] * divergence > len(probs) * math.log(self.n_tokens):
                self.states.update(context[i:] for i in range(len(context)))

    def root(self, token):
        return (self.counts[token,] + 1) / (self.n_tokens + len(self.vocabulary) + 1)

    def chance(self, context, token):
        if not context:
            return self.root(token)
        parent_prob = self.chance(context[1:], token)
        if context not in self.states:
            return parent_prob
        return (
            self.followers[context].get(token) or self.backoffs[context] * parent_prob
        )


def generate_sentences(seed):
    """Generate synthetic text in which the word after "the" depends on the word before it."""
    rng = random.Random(seed)
    phrases = [
        "Feed the cat",
        "walk the dog",
        "read the book",
        "and",
        "then",
        f"rare{seed % 200}",
    ]
    return " ".join(rng.choices(phrases, [9, 9, 9, 9, 9, 1], k=20))


@pytest.fixture(scope="module")
def training():
    return [
        make_document(i, generate_sentences(i)) for i in range(300)
    ] + make_edge_case_documents()[:6]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_text_model(
        create_documents_df(spark, training, clashing=True), max_context=3
    )


def assert_scores_match_reference(spark, model, training, rows, max_context):
    reference = ReferenceTreeModel(training, max_context)
    expected = []
    for row in rows:
        doc_tokens = tokens(row)
        ngrams = [
            (tuple(doc_tokens[max(i - max_context, 0) : i]), doc_tokens[i])
            for i in range(1, len(doc_tokens))
        ]
        n_known = sum(token in reference.vocabulary for _, token in ngrams)
        base_score = math.fsum(math.log10(reference.root(token)) for _, token in ngrams)
        score = math.fsum(math.log10(reference.chance(*ngram)) for ngram in ngrams)
        expected.append((row["doc_id"], len(ngrams), n_known, base_score, score))

    def sort_key(row):
        return str(row[0]), row[1], row[2]

    scored = score_texts(
        create_documents_df(spark, rows, clashing=True), model
    ).collect()
    for actual_row, expected_row in zip(
        sorted(scored, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert (actual_row[:3], actual_row[3:]) == (
            expected_row[:3],
            pytest.approx(expected_row[3:], rel=1e-9),
        )


def test_scores_match_reference_model(spark, training, model):
    rows = [
        make_document(i, generate_sentences(i)) for i in range(280, 320)
    ] + make_edge_case_documents()
    assert_scores_match_reference(spark, model, training, rows, max_context=3)


@pytest.mark.parametrize("head_size", [0, 20])
def test_small_head_and_saturated_filters_do_not_change_scores(
    spark, training, like_a_cluster, monkeypatch, head_size
):
    monkeypatch.setattr("rollbook.llm.phrases._MOST_SLOTS", 1)
    model = fit_text_model(
        create_documents_df(spark, training), max_context=3, head_size=head_size
    )
    assert (
        len(model.head.frequent) <= head_size and model.tail.filter("gain <> 0").count()
    )
    rows = [
        make_document(i, generate_sentences(i)) for i in range(280, 320)
    ] + make_edge_case_documents()
    assert_scores_match_reference(spark, model, training, rows, max_context=3)


def test_phrase_seen_three_times_is_learned_among_millions_of_tokens(spark):
    text_expr = "IF(id < 3, 'open sesame', repeat('a ', 1000)) AS text"
    model = fit_text_model(spark.range(4003).selectExpr(text_expr), max_context=1)
    rows = [make_document(1, "unseen open sesame")]
    (scored,) = score_texts(create_documents_df(spark, rows), model).collect()
    unseen_prob = 1 / (4000 * 1001 + 3 * 3 + 4 + 1)
    probs = [
        unseen_prob,
        (3 + 1) * unseen_prob,
        (3 - 0.75) / 3,
        (4003 + 1) * unseen_prob,
    ]
    assert scored.score == pytest.approx(math.log10(math.prod(probs)))


def test_uses_four_words_of_context_by_default(spark):
    texts = ["north of the old bridge", "south of the old mill"]
    training = [make_document(i, texts[i % 2]) for i in range(200)]
    model = fit_text_model(create_documents_df(spark, training))
    assert ("north", "of", "the", "old") in ReferenceTreeModel(
        training, max_context=4
    ).states
    rows = [*training[:2], make_document(2, "north of the old mill")]
    assert_scores_match_reference(spark, model, training, rows, max_context=4)


def test_model_fitted_on_empty_corpus_scores_zero(spark):
    docs = create_documents_df(spark, [make_document(1, "feed the cat")])
    (scored,) = score_texts(docs, fit_text_model(docs.filter("doc_id < 0"))).collect()
    assert scored == (1, 4, 0, 0, 0)


def test_only_informative_contexts_are_states_and_probabilities_sum_to_one(
    training, model
):
    reference = ReferenceTreeModel(training, max_context=3)
    assert model.tree.filter("is_state").count() == len(reference.states)
    assert ("feed", "the") in reference.states and (
        "and",
        "feed",
        "the",
    ) not in reference.states
    for context in reference.states:
        probs = (
            reference.chance(context, token)
            for token in [*reference.vocabulary, "unseen"]
        )
        assert sum(probs) == pytest.approx(1)


def test_model_beats_unigram_baseline_on_held_out_text_and_depends_on_word_order(
    spark, model
):
    text = generate_sentences(1000)
    rows = [make_document(1, text), make_document(2, " ".join(reversed(text.split())))]
    original_row, reversed_row = (
        score_texts(create_documents_df(spark, rows), model).orderBy("doc_id").collect()
    )
    assert reversed_row.score < original_row.base_score < original_row.score
    assert reversed_row.base_score == pytest.approx(original_row.base_score)


def test_tail_phrases_are_scored_without_joining_on_phrase(
    spark, training, set_conf, monkeypatch, capsys
):
    model = fit_text_model(
        create_documents_df(spark, training), max_context=1, head_size=0
    )
    monkeypatch.setattr("rollbook.llm.phrase_lookup._PHRASES_PER_PACK", 2)
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [make_document(i, generate_sentences(i)) for i in range(280, 320)] + [
        make_document(1, None)
    ]
    assert_scores_match_reference(spark, model, training, rows, max_context=1)
    score_texts(create_documents_df(spark, rows), model).explain()
    assert "Join [phrase" not in capsys.readouterr().out


def test_phrases_are_counted_without_shuffling_by_context(
    spark, training, monkeypatch, capsys
):
    def explain_and_stage(rows):
        rows.explain()
        return staged(rows)

    monkeypatch.setattr("rollbook.llm.text_scores.staged", explain_and_stage)
    model = fit_text_model(create_documents_df(spark, training), max_context=1)
    plans = capsys.readouterr().out
    assert "context#" in plans and "hashpartitioning(context" not in plans
    assert_scores_match_reference(spark, model, training, training[:20], max_context=1)


def test_context_continuations_are_staged_only_once(spark, training, monkeypatch):
    staged_columns = []

    def spy_on_staged(rows):
        staged_columns.append(rows.columns)
        return staged(rows)

    monkeypatch.setattr("rollbook.llm.context_tree.staged", spy_on_staged)
    model = fit_text_model(create_documents_df(spark, training), max_context=2)
    assert sum("phrase" in columns for columns in staged_columns) == 1
    assert_scores_match_reference(spark, model, training, training[:20], max_context=2)


@pytest.mark.parametrize(
    ("most_slots", "passes"), [(1 << 22, [2, 3]), (1, [2, 3, 4, 5])]
)
def test_long_phrases_are_counted_in_one_pass_unless_filter_is_saturated(
    spark, like_a_cluster, monkeypatch, most_slots, passes
):
    lengths = []

    def spy_on_phrase_counts(texts, n_tokens, length, *args):
        lengths.append(length)
        return phrase_counts(texts, n_tokens, length, *args)

    monkeypatch.setattr("rollbook.llm.text_scores.phrase_counts", spy_on_phrase_counts)
    monkeypatch.setattr("rollbook.llm.phrases._MOST_SLOTS", most_slots)
    rng = random.Random(0)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(200)) for _ in range(60)]
    training = [
        make_document(i, text)
        for i, text in enumerate(texts + texts[:1] * 7 + ["", "w1"])
    ]
    model = fit_text_model(create_documents_df(spark, training))
    assert lengths == passes and model.head.depth == 4
    assert_scores_match_reference(spark, model, training, training[55:], max_context=4)
