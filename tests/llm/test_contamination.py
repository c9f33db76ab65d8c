import pytest

from rollbook.llm.contamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    to_multiset,
    bare_words,
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

# Synthetic benchmark questions and answers.
BENCHMARK_ITEMS = [
    (2, generate_text(30, "question"), "Forty-two, naturally!"),
    (10, generate_text(12, "question"), None),
    (10, "Où est l'été?", ""),
    (None, "a nameless item", "..."),
    (7, "one", "la " * 12),
    (7, "one", "la " * 12),
]
TEXTS = [
    f"{generate_text(5, 1)} {generate_text(30, 'question').upper()}",
    generate_text(10, "question").replace(" ", " --\n"),
    generate_text(9, "question"),
    "x" + generate_text(10, "question"),
    "😀 été: OÙ est l'été, Où EST l’été, où_est (l)été. Forty two naturally",
    "someone has A NAMELESS item, one",
    "la " * 9,
    "la " * 500,
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        BENCHMARK_ITEMS, "item_id long, question string, answer string"
    )


def brute_force(row):
    words = bare_words(row["text"])
    hit_positions = set()
    matched_ids = set()
    for item_id, *fields in BENCHMARK_ITEMS:
        for field_words in filter(None, map(bare_words, fields)):
            ngram_size = min(len(field_words), 10)
            ngrams = {
                tuple(field_words[i : i + ngram_size])
                for i in range(len(field_words) - ngram_size + 1)
            }
            for start in range(len(words)):
                if tuple(words[start : start + ngram_size]) in ngrams:
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids.add(item_id)
    return (
        row["doc_id"],
        len(words),
        len(hit_positions),
        bool(hit_positions),
        *sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("automaton_bytes", [10_000, 200])
def test_hits_match_brute_force_with_one_or_multiple_automata(
    spark, benchmark, automaton_bytes
):
    rows = [
        make_document(i, text) for i, text in enumerate(TEXTS)
    ] + make_edge_case_documents()
    docs_df = create_documents_df(spark, rows, clashing=True)
    fields = ["question", "answer"]
    result_rows = find_contamination(
        docs_df, benchmark, fields, automaton_bytes=automaton_bytes
    ).collect()
    actual = (
        (r.doc_id, r.n_words, r.n_hit, r.contaminated, *r.item_ids) for r in result_rows
    )
    assert to_multiset(actual) == to_multiset(map(brute_force, rows))

    (accented_row,) = (row for row in result_rows if row.doc_id == 4)
    matched_texts = [
        accented_row.text[span.start : span.end] for span in accented_row.hit_spans
    ]
    assert matched_texts == ["où_est (l)été. Forty two naturally"]


def test_drops_only_contaminated_documents_without_extra_shuffle(spark, benchmark):
    docs_df = create_documents_df(
        spark, [make_document(i, text) for i, text in enumerate(TEXTS)], clashing=True
    )
    clean_df = drop_contaminated(docs_df, benchmark, fields=["question"])
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df, "doc_id") == to_multiset([(2,), (3,), (6,), (7,)])
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (1, 1)
    assert drop_contaminated(
        docs_df, benchmark.limit(0), fields=["question"]
    ).count() == len(TEXTS)
