"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er ing on an ed wh ly sh ea".split(),
    "de": "sch ung keit ge ü ch ein tz ver ä".split(),
    "ru": "по ст ра ни ов ко ль ен ть ый".split(),
}
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept n_words n_tokens token_ids item_ids label node count text_key document "
    "_result0 _key0 _scan0 _group0 _found0 _document0 a.b"
).split()


def generate_text(n_words, seed, lang="en"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_words(text, *positions, word="changed"):
    words = text.split()
    for position in positions:
        words[position] = f"{word}{position}"
    return " ".join(words)


def make_document(doc_id, text, lang="en", source="web"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_documents():
    """Return documents with nulls, blanks, unusual characters, long texts and words, and duplicate rows and IDs."""
    return [
        make_document(9001, None, None, None),
        make_document(9002, ""),
        make_document(9003, " \t\r\n\v\f "),
        make_document(9004, "12 345 !?"),
        make_document(9005, "one"),
        make_document(
            9006, "İK ǅ\x00 a b c \x1c\x85 😀 漢字 é  ▁x\r\n<s> <|endoftext|> it's"
        ),
        make_document(9007, generate_text(120_000, "long")),
        make_document(9008, "x" * 3000 + " " + "ab" * 400),
        make_document(9009, generate_text(50, "twice")),
        make_document(9009, generate_text(50, "twice")),
        make_document(9010, generate_text(45, "same id")),
        make_document(9010, generate_text(45, "other text")),
        make_document(None, generate_text(40, "no id")),
        make_document(None, None, None, None),
        make_document(-(2**63), generate_text(8, "lowest id")),
    ]


def create_documents_df(spark, rows, clashing=False, partitions=3):
    table = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else []:
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def to_multiset(rows, *columns):
    """Convert rows, or selected DataFrame columns, to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.select(*columns).collect() if columns else rows))


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bare_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def compute_component_ids(ids, edges):
    """Return the minimum non-null ID in each node's connected component. Edges index into `ids`."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in components[dst]:
                components[member] = components[src]
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
