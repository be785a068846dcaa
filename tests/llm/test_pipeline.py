"""End-to-end pipeline tests using documents with injected defects and edge-case inputs."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.llm.test_packing import count_sequences, expected_pieces
from tests.samples import make_df, write_datasets
from tillhouse.scratch import materialize

DATASETS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}


def test_each_stage_removes_injected_defects(spark, tmp_path):
    rng = random.Random(18)
    passage = prose(rng, 60)
    texts = {doc_id: prose(rng, 400) for doc_id in range(300)}
    # "grubnik" is a made-up word that stands in for a toxic term.
    toxic = {
        n: " ".join(f"{prose(rng, 40)} grubnik" for _ in range(8))
        for n in range(300, 360)
    }
    overlapping = {
        doc_id: f"{texts[doc_id]}\n{passage}" for doc_id in range(0, 300, 10)
    }
    duplicates = {
        400: texts[1],
        401: texts[2].upper(),
        402: texts[3].replace(" ", "\n", 200)[:-1],
    }
    corpus = texts | toxic | overlapping | duplicates
    data = {
        "documents": [
            (n, text, "xx", "hot" if n % 2 else f"s{n % 8}", len(text))
            for n, text in corpus.items()
        ],
        "labels": [(doc_id, 1, int(doc_id in toxic)) for doc_id in range(100, 350)],
    }
    data_dir = write_datasets(tmp_path, DATASETS, data)

    docs, stage_outputs = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.schema.toDDL().lower() == DATASETS["documents"].replace(", ", ",")
        assert docs.filter(F.length("text") != F.col("n_chars")).isEmpty()
        stage_outputs.append({row.doc_id: row.text for row in docs.collect()})

    non_toxic, passage_deduped, doc_deduped, mixed = stage_outputs
    assert non_toxic == texts | overlapping | duplicates
    assert passage_deduped == texts | duplicates | {0: overlapping[0], 400: ""}
    assert set(passage_deduped) - set(doc_deduped) == {401, 402}
    assert {doc_id for doc_id in doc_deduped if doc_id % 2 == 0} <= set(mixed)
    assert 55 <= sum(doc_id % 2 for doc_id in mixed) <= 65

    packed_df = corpus_pipeline.run(spark, data_dir)
    pieces_df = packed_df.select("doc_id", "piece", "start", "length", "ids")
    assert_rows(pieces_df, expected_pieces(list(mixed.items()), 2048))
    assert count_sequences(packed_df, 2048) < len(mixed)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_each_stage_handles_edge_case_inputs(spark, tmp_path, texts):
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    rows += [*rows, *[(None, text, None, "s", -1) for text in texts]]
    data_dir = write_datasets(tmp_path, DATASETS, {"documents": rows})
    docs = with_conflicting_columns(make_df(spark, rows, DATASETS["documents"]))
    counts = [
        stage(spark, docs, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:3] == ([24, 24, 6] if texts else [0, 0, 0])
    assert all(counts) == any(counts) != corpus_pipeline.run(spark, data_dir).isEmpty()
