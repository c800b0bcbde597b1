import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.arrays import ByteBuffer
from playmart.llm.repeats import BatchSizes
from playmart.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from tests.llm.corpora import (
    make_df,
    repetitive_documents,
    texts_by_id,
    with_clashing_columns,
)

TINY_SIZES = BatchSizes(
    block_bytes=30_000, shard_keys=3_000, comparison_bytes=1_500, crowd=4
)


def brute_force(rows, min_length):
    """Compute the expected size, removed spans and kept bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in texts_by_id(rows).items():
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            kept_bytes,
        )
    return results


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"abababababab"]), max_size=40),
    st.integers(1, 30),
)
def test_radix_sort_orders_and_groups_suffixes_by_prefix(parts, depth):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - depth + 1, 0))
    suffixes, is_group_start = sort_suffixes(
        ByteBuffer(np.frombuffer(data, np.uint8)), starts, depth
    )
    prefixes = [data[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(starts) and prefixes == sorted(prefixes)
    assert list(is_group_start) == [
        i == 0 or prefix != prefixes[i - 1] for i, prefix in enumerate(prefixes)
    ]


@pytest.mark.parametrize(
    "min_length, sizes", [(100, BatchSizes()), (100, TINY_SIZES), (17, TINY_SIZES)]
)
def test_edge_cases_match_brute_force_across_batch_sizes(spark, min_length, sizes):
    rows = repetitive_documents(min_length)
    result = remove_repeated_bytes(
        with_clashing_columns(make_df(spark, rows)), min_length, sizes
    ).collect()
    expected = brute_force(rows, min_length)
    assert len(result) == len(expected)
    for row in result:
        assert (row.n_bytes, row.spans, row.kept_bytes) == expected[row.doc_id]
        assert row.n_removed == row.n_bytes - len(row.kept_bytes)
        assert row.block == "extra"


def test_drops_partially_removed_multibyte_character_from_text(spark):
    rows = [(1, "wxyé"), (2, "-wxyè!"), (3, None), (4, "aaaaa")]
    result = (
        remove_repeated_bytes(make_df(spark, rows), min_length=4)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["wxyé", "-!", None, "a"]
    assert result[1].kept_bytes == b"-\xa8!"


def test_empty_input(spark):
    assert remove_repeated_bytes(make_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(queries.repeated_byte_removal(spark, small_dir).collect()) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force(rows, 100).items()
    ]
