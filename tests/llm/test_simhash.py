"""Tests for SimHash fingerprints and near-duplicate groups against all-pairs comparison."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    prose,
)
from tests.samples import make_df
from tests.site_model import components
from tillhouse.llm import simhash
from tillhouse.llm.queries import simhash_groups


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def groups(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return {
        node: component for node, component, _ in components(list(fingerprints), edges)
    }


@given(st.integers(5, 9), st.sets(st.integers(0, 63), max_size=4))
def test_fingerprints_within_hamming_threshold_match_under_some_mask(
    blocks, flipped_bits
):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(mask & difference == 0 for mask in simhash.block_masks(blocks, 4))


@pytest.mark.parametrize(("tile_size", "blocks"), [(1024, None), (32, 6), (12, 5)])
def test_fingerprint_connected_components_match_brute_force(spark, tile_size, blocks):
    rng = random.Random(3)

    def flip_bits(value: int, n_bits: int, width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(width), n_bits))

    chain = [rng.getrandbits(64)]
    centre = rng.getrandbits(64)
    for _ in range(150):
        chain.append(flip_bits(chain[-1], rng.choice([4, 4, 4, 5])))
    cluster = [flip_bits(centre, rng.randrange(9), width=50) for _ in range(400)]
    fingerprints = dict(enumerate(sorted({*chain, *cluster})))
    df = make_df(
        spark,
        [(n, to_signed_int64(fp)) for n, fp in fingerprints.items()],
        "doc long, fingerprint long",
    )
    edges_df = simhash.link_fingerprints(df, 4, tile_size, blocks).select(
        "src.doc", "dst.doc"
    )
    actual = components(list(fingerprints), edges_df.collect())
    assert {node: component for node, component, _ in actual} == groups(fingerprints)


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    originals = [prose(rng, 600) for _ in range(10)]
    texts = [
        *originals,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c",
        "a  b\nc",
        *[originals[0].upper()] * 40,
    ]
    texts += [f"{text} {prose(rng, rng.randrange(12))}" for text in originals * 4]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    expected = groups(fingerprints)
    assert len(set(expected.values())) < len(set(fingerprints.values()))

    docs = make_documents(spark, texts)
    groups_df = simhash.near_duplicate_groups(docs)
    assert_rows(
        groups_df,
        [(n, to_signed_int64(fingerprints[n]), group) for n, group in expected.items()],
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert_rows(deduped_df, [(group, texts[group]) for group in set(expected.values())])


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    docs = make_edge_case_documents(spark)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df.select("doc_id"), zip([0, 3, 3, 4, 5, 6, 7, None]))
    groups_df = simhash.near_duplicate_groups(docs)
    assert groups_df.count() == docs.count()
    assert_rows(
        groups_df.filter("doc_id IS NULL").select("component_id"), [(0,), (None,)]
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_groups_every_document(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: fingerprint(doc["text"]) for doc in docs}
    expected = [
        (n, f"{fingerprints[n]:016x}", group)
        for n, group in groups(fingerprints).items()
    ]
    assert_rows(simhash_groups(spark, sample_dir), expected)
