"""Tests for patience diff and block deduplication against a brute-force search of earlier documents."""

import random
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows, rows
from tests.llm.corpus import (
    DOCUMENT_DDL,
    make_edge_case_documents,
    make_documents,
    prose,
)
from tests.samples import make_df
from tillhouse.llm import line_dedup
from tillhouse.llm.line_dedup import remove_common_blocks
from tillhouse.llm.patience import Alignment
from tillhouse.llm.queries import deduplicated_lines

A, B, C, D = (letter * 100 for letter in "abcd")

lines = st.lists(st.integers(0, 5), max_size=20)


def find_candidate_matches(texts: list[str]) -> list[set[int]]:
    """For each text, return the ids of earlier texts where each line's rarest anchor first appeared."""
    anchors = []
    anchor_counts = Counter()
    first_doc_id = {}
    for doc_id, text in enumerate(texts):
        non_blank_lines = [line.strip() for line in text.split("\n") if line.strip()]
        line_lengths = [len(line) + 1 for line in non_blank_lines]
        min_chars = min(100, sum(line_lengths))
        for i in range(len(non_blank_lines)):
            forward_spans = (
                (i, stop) for stop in range(i + 1, len(non_blank_lines) + 1)
            )
            backward_spans = ((start, i + 1) for start in range(i, -1, -1))
            shortest_spans = {
                next(
                    ((a, b) for a, b in spans if sum(line_lengths[a:b]) >= min_chars),
                    None,
                )
                for spans in (forward_spans, backward_spans)
            }
            for start, stop in shortest_spans - {None}:
                anchor = tuple(non_blank_lines[start:stop])
                anchor_counts[anchor] += 1
                first_doc_id.setdefault(anchor, doc_id)
                anchors += [
                    (doc_id, line_idx, anchor) for line_idx in range(start, stop)
                ]
    match_by_line = {}
    candidates = [set() for _ in texts]
    for doc_id, line_idx, anchor in sorted(
        anchors, key=lambda entry: (anchor_counts[entry[2]], first_doc_id[entry[2]])
    ):
        if first_doc_id[anchor] < doc_id:
            candidates[doc_id].add(
                match_by_line.setdefault((doc_id, line_idx), first_doc_id[anchor])
            )
    return candidates


def remove_earlier_blocks(texts: list[str]) -> list[str]:
    seen_blocks = set()
    blocks_by_doc = []
    results = []
    for text, candidate_ids in zip(texts, find_candidate_matches(texts)):
        all_lines = text.split("\n")
        non_blank_lines = [
            (line_idx, line.strip())
            for line_idx, line in enumerate(all_lines)
            if line.strip()
        ]
        blocks, removed_indices = set(), set()
        for start in range(len(non_blank_lines)):
            for stop in range(start + 1, len(non_blank_lines) + 1):
                block = tuple(line for _, line in non_blank_lines[start:stop])
                blocks.add(block)
                in_candidate = any(
                    block in blocks_by_doc[doc_id] for doc_id in candidate_ids
                )
                if (
                    in_candidate
                    or block in seen_blocks
                    and sum(map(len, block)) + len(block) >= 100
                ):
                    removed_indices.update(
                        range(
                            non_blank_lines[start][0], non_blank_lines[stop - 1][0] + 1
                        )
                    )
        seen_blocks |= blocks
        blocks_by_doc.append(blocks)
        results.append(
            "\n".join(
                line
                for line_idx, line in enumerate(all_lines)
                if line_idx not in removed_indices
            )
        )
    return results


def run_line_dedup(spark, texts: list[str | None]) -> list[str | None]:
    return [
        text for _, text, _ in rows(remove_common_blocks(make_documents(spark, texts)))
    ]


def test_alignment_matches_unique_lines_first():
    later = [1, 0, 0, 0, 2, 3]
    earlier = [0, 0, 0, 1, 2, 3]
    assert Alignment(later, earlier).matches(0, 6) == [(0, 3), (4, 4), (5, 5)]


@given(lines, lines)
def test_alignment_matches_equal_lines_in_order(later, earlier):
    alignment = Alignment(later, earlier)
    matches = alignment.matches(0, len(later))
    assert bool(matches) == bool(set(later) & set(earlier))
    assert all(
        later[later_idx] == earlier[earlier_idx] for later_idx, earlier_idx in matches
    )
    assert all(list(indices) == sorted(set(indices)) for indices in zip(*matches))
    for start, stop, earlier_start in alignment.common_blocks(0, len(later)):
        assert (
            later[start:stop] == earlier[earlier_start : earlier_start + stop - start]
        )


def test_removes_moved_and_repeated_blocks_but_keeps_short_boilerplate(spark):
    two_line_block = f"{'x' * 49}\n{'y' * 49}"
    cases = {
        f"{A}\n{B}\n{C}\nfooter\n{two_line_block}": None,
        f"{C}\nown\n{B}\n{A}\nown\n{A}": "own\nown",
        f"{D}\nfooter\n{D}": None,
        f"mine\n\n  {B}\r\n\n{C}\nfooter\n": "mine\n\n",
        f"own\n{two_line_block}": "own",
        f"{'x' * 49}\nown\n{'y' * 49}": None,
    }
    assert run_line_dedup(spark, list(cases)) == [
        deduped or text for text, deduped in cases.items()
    ]


def test_removes_short_shared_lines_from_near_duplicates(spark):
    cases = {
        f"title\nold 1\n{A}\nold 2\nshort\nold 3\n{B}\nold 4\nend": None,
        f"title\nnew 1\n{A}\nnew 2\nshort\nnew 3\n{B}\nnew 4\nend": "new 1\nnew 2\nnew 3\nnew 4",
        f"end\nown\n{B}\nown\ntitle": "own\nown",
        f"title\n{C}\nshort\nend": None,
        "a brief\nnote": None,
        " a brief\nnote": "",
        "a brief\nreply": None,
    }
    expected = [text if deduped is None else deduped for text, deduped in cases.items()]
    assert run_line_dedup(spark, list(cases)) == expected


def test_removes_frequent_passage_from_all_later_documents(spark):
    rng = random.Random(5)
    short_lines = [prose(rng, 6) for _ in range(10)]
    passage = "\n".join(short_lines)
    texts = [*short_lines, *[f"own {n}\n{passage}" for n in range(3000)]]
    assert run_line_dedup(spark, texts) == [
        *texts[:11],
        *[f"own {n}" for n in range(1, 3000)],
    ]


def test_random_overlapping_documents_match_brute_force(spark):
    rng, texts = random.Random(6), []
    for _ in range(150):
        doc_lines = []
        for _ in range(rng.randrange(1, 5)):
            source_lines = (
                rng.choice(texts).split("\n") if texts and rng.random() < 0.5 else None
            )
            start = rng.randrange(len(source_lines)) if source_lines else 0
            new_lines = [prose(rng, rng.choice([3, 8, 30])) for _ in range(3)]
            doc_lines += (source_lines or new_lines)[
                start : start + rng.randrange(1, 6)
            ]
        texts.append("\n".join(dict.fromkeys(doc_lines)))
    assert run_line_dedup(spark, texts) == remove_earlier_blocks(texts) != texts


def test_very_long_documents(spark):
    original_lines = [f"line {n}" for n in range(20_000)]
    edited_lines = [*original_lines[:9000], "own", *original_lines[9001:]]
    texts = [
        "\n".join(original_lines),
        "\n".join(edited_lines),
        "same\n" * 20_000,
        "same\n" * 20_000 + "own",
    ]
    assert run_line_dedup(spark, texts) == [texts[0], "own", texts[2], "own"]


def test_aligns_only_overlapping_regions_of_long_documents(spark, monkeypatch):
    lines_compared = spark.sparkContext.accumulator(0)

    def alignment_spy(later: list[int], earlier: list[int]) -> Alignment:
        lines_compared.add(len(later) + len(earlier))
        return Alignment(later, earlier)

    monkeypatch.setattr(line_dedup, "Alignment", alignment_spy)
    first_doc_lines, last_doc_lines = (
        [f"{letter}{n:0100}" for n in range(1000)] for letter in "ab"
    )
    texts = [
        "\n".join(first_doc_lines),
        *first_doc_lines,
        *last_doc_lines,
        "\n".join(last_doc_lines),
    ]
    assert run_line_dedup(spark, texts) == [texts[0], *[""] * 1000, *last_doc_lines, ""]
    assert lines_compared.value == 4000


def test_equal_ids_do_not_deduplicate_each_other_and_null_ids_sort_last(spark):
    input_rows = [
        (1, A),
        (1, A),
        (1, f"{A}\n{B}"),
        (2, B),
        (2, B),
        (None, f"{C}\n{A}"),
        (3, None),
    ]
    result_df = remove_common_blocks(make_df(spark, input_rows, DOCUMENT_DDL))
    unchanged_rows = [(*row, []) for row in [*input_rows[:3], (3, None)]]
    assert_rows(
        result_df, [*unchanged_rows, (2, "", [0]), (2, "", [0]), (None, C, [1])]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert_rows(remove_common_blocks(docs).drop("removed_lines"), rows(docs))
    assert run_line_dedup(spark, []) == []


def test_query_matches_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    expected_texts = remove_earlier_blocks(docs["text"].to_pylist())
    result_df = deduplicated_lines(spark, sample_dir).select(
        "doc_id", "text", "n_chars"
    )
    assert_rows(
        result_df,
        zip(docs["doc_id"].to_pylist(), expected_texts, map(len, expected_texts)),
    )
