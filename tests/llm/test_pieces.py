import random
from itertools import pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from rollbook.llm.pieces import PieceVocabulary, decode_pieces, encode_pieces
from rollbook.llm.words import combine_hashes
from tests.llm.corpus import (
    to_multiset,
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

FRAGMENTS = [
    *"ae 9\n\t.-é字😀\x00ﬁ",
    "    ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "====",
    "про",
]
TEXTS = ["".join(random.Random(i).choices(FRAGMENTS, k=i % 30)) for i in range(150)]
TEXTS += [generate_text(80, 0), "a" * 300, " " * 270 + "x", "tion" * 63, "tion" * 70]


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


def encode_texts(processor, dropout):
    keys = np.arange(len(TEXTS)) << 32
    offsets, ids = PieceVocabulary(processor).encode(
        [text.encode() for text in TEXTS], keys, dropout
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def encode_brute_force(processor, text, key, dropout):
    """Encode with BPE-dropout, rescanning the whole text for merge candidates at each step."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁") if text else ""))
    skipped = set()
    while candidates := [
        (-processor.get_score(piece), offset, index, piece)
        for index, ((offset, left), (_, right)) in enumerate(pairwise(symbols))
        if (piece := processor[left + right]) > 258
        and (offset, left, right) not in skipped
    ]:
        _, offset, index, piece = min(candidates)
        (_, left), (_, right) = symbols[index : index + 2]
        if (
            combine_hashes(*np.array([[piece], [key + offset]], np.uint64))[0] / 2**64
            < dropout
        ):
            skipped.add((offset, left, right))
        else:
            symbols[index : index + 2] = [(offset, left + right)]
    symbol_pieces = [
        [s] if processor[s] else [f"<0x{b:02X}>" for b in s.encode()]
        for _, s in symbols
    ]
    return [processor[piece] for pieces in symbol_pieces for piece in pieces]


def test_ids_match_sentencepiece_without_dropout(library):
    assert encode_texts(library, 0.0) == library.encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.3, 1.0])
def test_dropout_matches_brute_force_and_decodes_with_sentencepiece(library, dropout):
    encoded = encode_texts(library, dropout)
    assert encoded == [
        encode_brute_force(library, text, i << 32, dropout)
        for i, text in enumerate(TEXTS)
    ]
    assert [library.decode(ids) for ids in encoded] == TEXTS


def test_edge_case_documents_round_trip(spark, piece_model):
    rows = make_edge_case_documents()
    encoded_df = encode_pieces(
        create_documents_df(spark, rows, clashing=True), piece_model
    ).drop("text")
    decoded = to_multiset(
        decode_pieces(encoded_df, piece_model), "doc_id", "text", "lossless", "label"
    )
    assert decoded == to_multiset(
        (row["doc_id"], row["text"] or "", True, "mine") for row in rows
    )


def test_decode_ignores_null_control_and_out_of_range_ids(spark, piece_model, library):
    sequences = [(None,), ([],), ([1, None, library["▁the"], -5, 10**6, 2],)]
    decoded_df = decode_pieces(
        spark.createDataFrame(sequences, "token_ids array<int>"), piece_model
    )
    assert to_multiset(decoded_df, "text") == to_multiset([("",), ("",), ("the",)])


def test_segmentations_vary_with_seed_and_document_but_not_with_partitions(
    spark, piece_model
):
    def collect_segmentations(seed, partitions):
        docs = create_documents_df(
            spark,
            [make_document(i, generate_text(200, 0)) for i in range(20)],
            partitions=partitions,
        )
        rows = encode_pieces(docs, piece_model, seed=seed).collect()
        return {row.doc_id: tuple(row.token_ids) for row in rows}

    baseline = collect_segmentations(0, 1)
    assert baseline == collect_segmentations(0, 4)
    assert len({*baseline.values(), *collect_segmentations(1, 1).values()}) == 40
