import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from silthouse.llm import queries
from silthouse.llm.packing import (
    Packer,
    PackingConfig,
    Piece,
    pack_documents,
    explode_pieces,
)
from silthouse.llm.stages import PACKING_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    get_tokenizer_path,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(PACKING_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def get_checked_lengths(pieces, key_col, offset_col):
    """Assert that each key's pieces are contiguous and return the total length per key."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == lengths[piece[key_col]] and piece.length > 0
        lengths[piece[key_col]] += piece.length
    return dict(lengths)


def assert_tightly_packed(pieces, packing):
    sequence_lengths = get_checked_lengths(pieces, "sequence_id", "offset")
    assert sorted(sequence_lengths) == [*range(len(sequence_lengths))]
    _, *other_lengths = sorted(sequence_lengths.values())
    assert (
        packing.length - packing.max_padding
        <= other_lengths[0]
        <= other_lengths[-1]
        <= packing.length
    )


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = Packer(PackingConfig(length=10, open_windows=2, max_padding=1))

    def place(size):
        closed = packer.place(Piece(size, 0, size, np.zeros(size)))
        return [
            [(piece.doc_id, len(piece.ids)) for piece in window.pieces]
            for window in closed
        ]

    assert [place(size) for size in (5, 7, 2)] == [[], [], []]
    assert place(6) == [[(7, 7), (2, 2)]]
    assert place(8) == [[(6, 6), (8, 4)]]
    assert place(21) == [[(21, 10)], [(21, 10)], [(5, 5), (8, 4), (21, 1)]]


def test_multilevel_merge_preserves_all_tokens_of_edge_case_texts(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed, seed % 23) for seed in range(150)),
    ]
    packing = PackingConfig(64, 4, 2)
    docs_df = create_documents_df(spark, list(enumerate(texts)), partitions=5)
    pieces = explode_pieces(
        pack_documents(docs_df, PACKING_TOKENIZER, packing, fan_in=2)
    ).collect()
    assert_tightly_packed(pieces, packing)
    expected = [*map(ids_of, texts)]
    assert get_checked_lengths(pieces, "doc_id", "start") == dict(
        enumerate(map(len, expected))
    )
    for piece in pieces:
        expected_ids = expected[piece.doc_id][piece.start : piece.start + piece.length]
        assert np.frombuffer(piece.ids, "<u4").tolist() == expected_ids


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs_df = create_documents_df(spark, [(None, "a"), (1, None), (1, None)])
    packed_df = explode_pieces(pack_documents(docs_df, PACKING_TOKENIZER))
    assert_rows(
        packed_df.select("doc_id", "length", "sequence_id"),
        (None, 2, 0),
        *[(1, 1, 0)] * 2,
    )
    assert pack_documents(docs_df.limit(0), PACKING_TOKENIZER).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(docs_df, "word_bpe_49k.json")


def test_report_covers_every_token_once(spark, ids_of, corpus_data, corpus_texts):
    pieces = queries.packed_pieces(spark, corpus_data).collect()
    expected = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in corpus_texts.items()
    }
    assert_tightly_packed(pieces, PackingConfig())
    assert get_checked_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
