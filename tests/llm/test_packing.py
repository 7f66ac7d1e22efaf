import random
from itertools import chain, combinations, groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapflow.llm.bins import best_fit, pack_sizes
from snapflow.llm.packing import assemble_sequences, pack_pieces
from snapflow.llm.queries import TOKENIZER, packed_sequences, training_pieces
from snapflow.llm.tokenizing import build_encoder, resolve_tokenizer_path
from tests.builders import in_order, values
from tests.llm import by_hand
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, table

PIECE_COLUMNS = ("doc_id", "piece", "start", "length")
FRAGMENTS = [
    *"  \n\t\r\x1c\x85\u00a0\u2003\u3000aZé1'.€漢😀",
    "'s",
    "the",
    "<|endoftext|>",
]


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    placements = values(packed_df, "sequence_id", "offset", "length")
    for _, pieces in groupby(placements, lambda placement: placement[0]):
        total_length = 0
        for _, offset, length in pieces:
            assert offset == total_length
            total_length += length
        assert total_length <= capacity
    return len({placement[0] for placement in placements})


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return build_encoder(tokenizer_json), tokenizer


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encode, tokenizer = encoders
    sliced = pa.array(["skip me", *texts, " and me"], pa.large_string())[1:-1]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode(sliced).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 30)))
def test_local_search_preserves_items_and_uses_no_more_bins_than_best_fit(sizes):
    bins = pack_sizes(sizes, 30)
    assert sorted(chain(*bins)) == sorted(sizes)
    assert all(0 < sum(bin_items) <= 30 for bin_items in bins) and len(bins) <= len(
        best_fit(sizes, 30)
    )


def test_swaps_reduce_bin_count_below_best_fit():
    sizes = [4, 4, 3, 3, 3, 3]
    assert (len(best_fit(sizes, 10)), len(pack_sizes(sizes, 10))) == (3, 2)
    sizes = random.Random(1).choices(range(250, 450), k=3_000)
    assert len(pack_sizes(sizes, 1024)) < len(best_fit(sizes, 1024))


@settings(deadline=None)
@given(st.lists(st.integers(5, 40), min_size=20))
def test_packing_is_locally_optimal_under_moves_and_swaps(sizes):
    for emptier_bin, fuller_bin in combinations(
        sorted(pack_sizes(sizes, 60), key=sum), 2
    ):
        for num_removed, num_added in [(0, 1), (1, 1), (1, 2), (2, 1)]:
            swaps = product(
                combinations(fuller_bin, num_removed),
                combinations(emptier_bin, num_added),
            )
            assert not any(
                0 < sum(added) - sum(removed) <= 60 - sum(fuller_bin)
                for removed, added in swaps
            )


def test_packs_corpus_with_little_unused_capacity(spark, corpus, corpus_texts):
    packed_df = packed_sequences(spark, corpus)
    expected = by_hand.pieces(corpus_texts)
    assert values(packed_df, *PIECE_COLUMNS, "ids_crc32") == in_order(expected)
    assert (
        validate_and_count_sequences(packed_df, 1024)
        <= 1.005 * sum(row[3] for row in expected) / 1024
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, " a" * n) for n in (1022, 1023, 1024, 2047, 2048)),
    ]
    packed_df = pack_pieces(training_pieces(documents(spark, rows)), 1024, shard_size=8)
    assert values(packed_df, *PIECE_COLUMNS, "crc32(ids)") == in_order(
        by_hand.pieces(rows)
    )
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert len(sequences) == validate_and_count_sequences(packed_df, 1024)
    for sequence_id, offset, token_ids in values(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert (
            np.frombuffer(sequences[sequence_id], "<u4")[offset:]
            .tobytes()
            .startswith(token_ids)
        )


def test_distributes_equal_length_pieces_across_shards(spark):
    packed_df = pack_pieces(
        table(spark, [(5,)] * 1_000, "length INT"), 10, shard_size=100
    )
    assert (
        500 <= validate_and_count_sequences(packed_df, 10) <= 511
        and packed_df.count() == 1_000
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="from 1 to 10"):
        pack_pieces(table(spark, [(11,)], "length INT"), 10)


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(training_pieces(documents(spark, [])), 1024).isEmpty()
