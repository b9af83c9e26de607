import hashlib
from random import Random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from silthouse.llm import queries
from silthouse.llm.bpe import BytePairCodec
from silthouse.llm.chunks import (
    TOKEN_IDS_TYPE,
    SPLIT_PATTERN,
    ChunkEncoder,
    find_chunk_boundaries,
)
from silthouse.llm.prefix_table import PrefixTable, Vocabulary
from silthouse.llm.texts import TextBuffer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_tiktoken_encoding,
    generate_text,
    get_tokenizer_path,
)
from tests.support import assert_rows, to_multiset, create_df

RANKS = queries.ENCODING_RANKS
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
EDGE_CASE_CHARS = "ast e'1.,\n\t\x1c\x85\xa0\u2003\u2028\u3000éàß漢🎵"


@pytest.fixture(scope="module")
def library():
    return load_tiktoken_encoding(RANKS)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.parse(get_tokenizer_path(RANKS).read_bytes())


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(st.text(EDGE_CASE_CHARS, max_size=25), min_size=1, max_size=3))
def test_chunk_boundaries_preserve_pretokenization(texts):
    buffer = TextBuffer.of(pa.array(texts))
    chunks = (
        TextBuffer(buffer.data, find_chunk_boundaries(buffer)).to_arrow().to_pylist()
    )
    pieces = [
        piece
        for chunk in chunks
        for piece in regex.findall(SPLIT_PATTERN, chunk.decode())
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@HYPOTHESIS_SETTINGS
@given(parts=st.lists(st.text("aeinrsté漢", max_size=30), max_size=4))
def test_append_matches_tiktoken_for_every_prefix(library, vocabulary, parts):
    table = PrefixTable(vocabulary)
    text = "".join(parts)
    for part in parts:
        table.append(part.encode())
    for prefix in (text[:end] for end in range(len(text) + 1)):
        assert table.tokens(len(prefix.encode())) == library.encode_ordinary(prefix)


def test_replace_recomputes_only_nearby_entries(library, vocabulary):
    rng = Random(1)
    table = PrefixTable(vocabulary, bytes(rng.choices(b"aeinrst", k=3000)))
    for _ in range(50):
        start = rng.randrange(len(table.data) + 1)
        end = min(start + rng.randrange(4), len(table.data))
        assert (
            table.replace(start, end, bytes(rng.choices(b"aet", k=rng.randrange(4))))
            < 150
        )
        assert table.tokens() == library.encode_ordinary(table.data.decode())
    assert table.last == PrefixTable(vocabulary, table.data).last


def test_chunk_cache_eviction_does_not_change_results():
    encoder = ChunkEncoder(
        lambda chunks: pa.array(map(list, chunks), TOKEN_IDS_TYPE), max_known=20
    )
    for text in (generate_text(seed % 3, 100) for seed in range(7)):
        assert encoder.encode(pa.array([text, None])).to_pylist() == [
            [*text.encode()],
            [],
        ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "a" * 5001,
        " " * 3000 + "x",
        generate_text(1, 100_000),
    ]
    codec = BytePairCodec(spark, RANKS)
    docs_df = create_documents_df(spark, [(None, text) for text in texts])
    encoded_df = docs_df.select("text", codec.encode("text").alias("ids"))
    rows = encoded_df.select("*", codec.decode("ids")).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert (ids, decoded) == (
            library.encode_ordinary(text or ""),
            (text or "").encode(),
        )
    round_trip_rows = [
        (doc_id, tuple(ids), data)
        for doc_id, ids, data in codec.round_trip(docs_df).collect()
    ]
    assert to_multiset(round_trip_rows) == to_multiset(
        (None, tuple(ids), decoded) for _, ids, decoded in rows
    )
    assert codec.round_trip(docs_df.limit(0)).isEmpty()


def test_invalid_utf8_round_trips_and_invalid_ids_decode_to_null(spark):
    codec = BytePairCodec(spark, RANKS)
    # The invalid UTF-8 input is synthetic test data.
    invalid_utf8_df = create_df(spark, "text BINARY", (b"a\xff \xc3",))
    assert_rows(
        invalid_utf8_df.select(codec.decode(codec.encode("text"))), (b"a\xff \xc3",)
    )
    ids_df = create_df(
        spark, "ids ARRAY<INT>", (None,), ([1, None],), ([-1],), ([10**6],), ([],)
    )
    assert_rows(ids_df.select(codec.decode("ids")), *[(None,)] * 4, (b"",))


def test_splice_matches_encoding_of_edited_text(spark, library):
    rng = Random(4)
    edits = [(None, 0, 9, "new", "new"), ([64], None, None, "b", "ab")]
    for _ in range(500):
        sizes = rng.choices(range(6), k=4)
        prefix, old, new, suffix = (
            "".join(rng.choices(EDGE_CASE_CHARS, k=size)) for size in sizes
        )
        ids = library.encode_ordinary(prefix + old + suffix)
        start = len(prefix.encode())
        edits.append(
            (ids, start, start + len(old.encode()), new, prefix + new + suffix)
        )
    edits_df = create_df(
        spark, "ids ARRAY<INT>, start INT, end INT, new STRING, edited STRING", *edits
    )
    spliced = BytePairCodec(spark, RANKS).splice(
        "ids", *map(F.col, ("start", "end", "new"))
    )
    for edited, ids in edits_df.select("edited", spliced).collect():
        assert ids == library.encode_ordinary(edited)


def test_report_hashes_match_tiktoken_ids(spark, library, corpus_data, corpus_texts):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        hash_inputs = (",".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs],
        )

    report_df = queries.token_round_trip(spark, corpus_data)
    assert to_multiset(report_df) == to_multiset(
        build_expected_row(*document) for document in corpus_texts.items()
    )
