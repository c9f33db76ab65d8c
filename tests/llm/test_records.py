import io
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rollbook.llm.record_format import CorruptRecordError, encode_frame, read_frame
from rollbook.llm.records import read_records, write_records
from rollbook.llm.token_ids import TextEncoder, get_tokenizer_path
from tests.llm import corpus

FRAGMENTS = [*"aZ9 \n\t.,!'é×ßж字😀\x00\x85\xa0 ", "  ", "'s", "the", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    encoder = TextEncoder(tokenizer)

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
        )
    )
    def assert_ids_match(texts):
        offsets, ids = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match()


@pytest.mark.parametrize(
    "doc_id, ids", [(None, [2]), (0, [65_535, 0]), (-7, [65_536, 2**31])]
)
def test_frame_round_trips_and_corruption_is_detected(doc_id, ids):
    frame = encode_frame(doc_id, np.array(ids))
    decoded_doc_id, decoded_ids = read_frame(io.BytesIO(frame))
    assert (decoded_doc_id, decoded_ids.tolist()) == (doc_id, ids)
    for offset, byte in enumerate(frame):
        for corrupted in (
            frame[:offset],
            frame[:offset] + bytes([byte ^ 1]) + frame[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_frame(io.BytesIO(corrupted))


def test_corpus_round_trips_in_order_or_shuffled(
    spark, byte_tokenizer, tmp_path, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        corpus.make_document(i * 7 % 101, corpus.generate_text(i, i))
        for i in range(101)
    ]
    rows += corpus.make_edge_case_documents()
    docs = corpus.create_documents_df(spark, rows, clashing=True)
    output_dir = tmp_path / "my records"
    write_records(docs, output_dir, byte_tokenizer, end_id=2)

    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = []
    token_offset = 0
    for row in sorted(
        rows, key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "")
    ):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        expected.append((row["doc_id"], token_offset, len(ids), ids))
        token_offset += len(ids)
    assert list(map(tuple, read_records(spark, output_dir).collect())) == expected
    shuffled = list(
        map(tuple, read_records(spark, output_dir, shuffle_seed=1).collect())
    )
    assert shuffled != expected == sorted(shuffled, key=lambda record: record[1])

    with pytest.raises(FileExistsError):
        write_records(docs, output_dir, byte_tokenizer, end_id=2)
    shard, *other_shards = output_dir.glob("*.records")
    assert other_shards
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="fails its checksum"):
        read_records(spark, output_dir).collect()
