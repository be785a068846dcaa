"""Tests for the toxicity and quality classifiers. All insults and low-quality text are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, rows
from tests.llm.corpus import make_edge_case_documents, make_documents, prose
from tests.samples import make_df
from tillhouse.llm import byte_network, quality, toxicity
from tillhouse.llm.byte_network import TrainingConfig, split_into_chunks
from tillhouse.llm.labels import in_fold, labelled_texts, get_valid_labels
from tillhouse.llm.queries import quality_scores, toxicity_scores

EXAMPLE_DDL = "text string, label int"
SHORT_TRAINING = TrainingConfig(steps=60)


def make_docs_and_labels(spark, examples: list[tuple[str, int]]) -> tuple:
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    texts = [text for text, _ in examples]
    return make_documents(spark, texts), make_df(spark, labels, "id bigint, label int")


def make_text_with_phrases(rng: random.Random, phrases: list[str]) -> str:
    return " ".join(f"{prose(rng, 25)} {rng.choice(phrases)}" for _ in range(3))


@pytest.fixture(scope="module")
def toxicity_model(spark) -> toxicity.ToxicityModel:
    rng = random.Random(14)
    non_toxic = [
        (make_text_with_phrases(rng, ["go", "away", "away go"]), 0) for _ in range(400)
    ]
    toxic = [
        (make_text_with_phrases(rng, ["Grübnik!", "go away"]), 1) for _ in range(80)
    ]
    return toxicity.fit_toxicity(
        make_df(spark, [*non_toxic, *toxic, ("ka " * 9999, 1)], EXAMPLE_DDL)
    )


def test_both_language_models_are_valid_distributions(toxicity_model):
    vocab_size = len(toxicity_model.words) + 1
    assert len(toxicity_model.bigrams)
    for context in [0, vocab_size - 1, *toxicity_model.bigrams // vocab_size]:
        probabilities = toxicity_model.probability(
            np.full(vocab_size, context), np.arange(vocab_size)
        )
        assert probabilities.min() > 0 and np.allclose(probabilities.sum(axis=1), 1)


def test_unpruned_models_match_kneser_ney_formula(spark):
    examples = [
        ("a b 1", 0),
        ("a b 2", 0),
        ("c b", 0),
        ("a c", 0),
        ("a b", 1),
        ("a b 3", 1),
    ]
    smoothing = toxicity.Smoothing(discount=0.5, common_texts=0)
    model = toxicity.fit_toxicity(make_df(spark, examples, EXAMPLE_DDL), smoothing)
    assert model.words.to_pylist() == [toxicity.START, "a", "b", "c"]
    # Non-toxic continuation counts are 1 for a, 2 each for b and c, and 2 for rare words. The shared
    # counts are 1 for START, 2 for a, 2 for b, 1 for c and 3 for rare words.
    p_b = (2 - 0.5) / 7 + (3 * 0.5 + 2) / 7 * 2 / 9
    p_b_given_a = (2 - 0.5) / 3 + (0.5 + 1) / 3 * p_b
    actual = model.probability(np.array([1, 3]), np.array([2, 2]))[toxicity.ORDINARY]
    assert np.allclose(actual, [p_b_given_a, p_b])


def test_detects_toxic_words_and_phrases_at_any_position(spark, toxicity_model):
    rng = random.Random(15)
    expected_by_text = {
        make_text_with_phrases(rng, ["“GRÜBNIK”"]): 1,
        make_text_with_phrases(rng, ["go, away"]): 1,
        " grübnik ".join([prose(rng, 50_000), *prose(rng, 20).split()]): 1,
        prose(rng, 50_000): 0,
        make_text_with_phrases(rng, ["away go"]): 0,
        "ka " * 5000: 0,
        "words that were never seen": 0,
        "": 0,
        None: 0,
    }
    docs = make_documents(spark, list(expected_by_text))
    scored_df = toxicity.score_toxicity(docs, toxicity_model)
    assert_rows(scored_df.select("text", "predicted"), expected_by_text.items())
    assert_rows(toxicity.drop_toxic(docs, toxicity_model), rows(docs)[3:])


def test_detects_rare_insult_despite_many_unrelated_toxic_examples(spark):
    # The insults and surrounding text are synthetic.
    rng = random.Random(19)
    filler_words = sorted(set(prose(rng, 1000).split()))

    def make_filler(num_words: int) -> str:
        singleton_words = [f"w{rng.getrandbits(40)}" for _ in range(num_words // 50)]
        return " ".join([*rng.choices(filler_words, k=num_words), *singleton_words])

    def make_toxic_text(insult: str) -> str:
        return " ".join(f"{make_filler(20)} {insult}" for _ in range(8))

    rare_toxic = [(f"{make_filler(20)} zorblat {make_filler(20)}", 1) for _ in range(9)]
    unrelated_toxic = [
        (f"{make_toxic_text('grubnik')} {make_filler(2500)}", 1) for _ in range(1100)
    ]
    non_toxic = [(make_filler(2600), 0) for _ in range(2500)]
    model = toxicity.fit_toxicity(
        make_df(spark, [*rare_toxic, *unrelated_toxic, *non_toxic], EXAMPLE_DDL)
    )
    text = " zorblat ".join(make_filler(20).split())
    docs = make_documents(
        spark, [text, text.replace("zorblat", "unknown"), make_filler(40)]
    )
    toxic_row, unknown_row, clean_row = (
        toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    )
    assert toxic_row.margin > unknown_row.margin
    assert (toxic_row.predicted, unknown_row.predicted, clean_row.predicted) == (
        1,
        0,
        0,
    )


@pytest.mark.parametrize("max_local", [0, 6])
def test_spilled_model_matches_in_memory_model(spark, max_local):
    # The insults are synthetic.
    rng = random.Random(20)
    non_toxic = [
        (make_text_with_phrases(rng, ["go", "away", "away go"]), 0) for _ in range(200)
    ]
    toxic = [
        (make_text_with_phrases(rng, ["Grübnik!", "go away"]), 1) for _ in range(60)
    ]
    examples = make_df(spark, [*non_toxic, *toxic], EXAMPLE_DDL)
    smoothing = toxicity.Smoothing(common_texts=2)
    in_memory_model = toxicity.fit_toxicity(examples, smoothing)
    spilled_model = toxicity.fit_toxicity(examples, smoothing, max_local=max_local)
    assert (
        in_memory_model.stored is None
        and len(spilled_model.words) + len(spilled_model.bigrams) <= max_local
    )
    for docs in (examples, make_edge_case_documents(spark), examples.limit(0)):
        for transform in (toxicity.score_toxicity, toxicity.drop_toxic):
            assert Counter(transform(docs, spilled_model).collect()) == Counter(
                transform(docs, in_memory_model).collect()
            )


def test_detects_very_long_toxic_word(spark):
    # The insult is synthetic.
    rng, insult = random.Random(21), "grubnik" * 30
    non_toxic = [(prose(rng, 80), 0) for _ in range(100)]
    toxic = [(make_text_with_phrases(rng, [insult]), 1) for _ in range(30)]
    model = toxicity.fit_toxicity(make_df(spark, [*non_toxic, *toxic], EXAMPLE_DDL))
    docs = make_documents(
        spark, [make_text_with_phrases(rng, [word]) for word in (insult, insult[1:])]
    )
    scored_df = toxicity.score_toxicity(docs, model)
    assert_rows(scored_df.select("doc_id", "predicted"), [(0, 1), (1, 0)])


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(16)
    labels = np.array([1, 0, 1])
    chunks = split_into_chunks(
        pa.array([prose(random.Random(16), 150), "short ###", ""])
    )
    initial_network = byte_network.init_network(
        TrainingConfig(filters=4, hidden=3), labels
    )
    network = byte_network.Network(
        *[rng.normal(0, 0.3, weights.shape) for weights in initial_network]
    )

    def compute_loss(weights: list[np.ndarray]) -> float:
        probabilities = byte_network.Network(*weights).probabilities(chunks)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for layer, gradient in enumerate(network.gradient(chunks, labels)):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = [
            weights + delta if i == layer else weights
            for i, weights in enumerate(network)
        ]
        assert gradient.any()
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            np.sum(gradient * delta), rel=1e-3
        )


@pytest.mark.parametrize("length", [4, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_sliding_window(length):
    text = "".join(
        random.Random(length).choices("abcdefghijklmnopqrstuvwxyz", k=length)
    )
    chunks = split_into_chunks(pa.array(["BEFORE", text, "AFTER"]))
    decoded_chunks = [
        "".join(chr(value) for value in row if value < 256)
        for row in chunks.values[1:-1]
    ]
    assert all(chunk in text for chunk in decoded_chunks)
    assert all(
        any(text[i : i + 4] in chunk for chunk in decoded_chunks)
        for i in range(length - 3)
    )


def test_detects_low_quality_text_at_end_of_long_document(spark):
    rng = random.Random(17)
    lengths = range(50, 2050, 40)
    examples = [(prose(rng, num_words), 1) for num_words in lengths]
    examples += [(f"{prose(rng, num_words)} {'$$$ ' * 20}", 0) for num_words in lengths]
    network = quality.fit_quality(
        *make_docs_and_labels(spark, examples), training=SHORT_TRAINING
    )
    clean_text = prose(rng, 50_000)
    scored_df = quality.score_quality(
        make_documents(spark, [clean_text, clean_text + " $$$" * 20]), network
    )
    assert_rows(scored_df.select("doc_id", "predicted"), [(0, 1), (1, 0)])


@pytest.mark.parametrize(
    ("max_texts", "max_bytes", "expected"), [(7, 999, 7), (99, 35, 3)]
)
def test_training_sample_respects_size_limits(
    spark, monkeypatch, max_texts, max_bytes, expected
):
    monkeypatch.setattr(quality, "train", lambda texts, labels, training: texts)
    examples = make_docs_and_labels(spark, [(f"{n:010}", n % 2) for n in range(50)])
    assert len(quality.fit_quality(*examples, max_texts, max_bytes)) == expected


def test_ignores_invalid_and_conflicting_labels(spark):
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (4, 0),
        (9, 0),
    ]
    labels = get_valid_labels(
        make_df(spark, label_rows, "doc_id bigint, toxic int"), "toxic"
    )
    examples = labelled_texts(make_documents(spark, [*"abcd", None]), labels)
    assert_rows(examples, [(0, "a", 1), (4, "", 0)])


@pytest.mark.parametrize("examples", [[], [("a", 0)], [("a", 1)], [("", 0), ("", 1)]])
def test_scores_edge_case_rows_with_insufficient_training_data(spark, examples):
    docs = make_edge_case_documents(spark)
    train_df = make_df(spark, examples, EXAMPLE_DDL)
    network = quality.fit_quality(
        *make_docs_and_labels(spark, examples), training=SHORT_TRAINING
    )
    for scored_df in (
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(train_df)),
        quality.score_quality(docs, network),
    ):
        assert (
            scored_df.filter("score BETWEEN 0 AND 1 AND row = 'mine'").count()
            == docs.count()
        )


@pytest.mark.parametrize(
    ("query", "label", "fold", "accuracy"),
    [
        (toxicity_scores, "toxic", (2, 4), 0.92),
        (quality_scores, "quality", (0, 5), 0.95),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, out, query, label, fold, accuracy
):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores = query(spark, sample_dir)
    is_correct = (F.col("predicted") == F.col(label)).cast("int")
    assert (
        scores.filter("held_out")
        .join(labels, "doc_id")
        .agg(F.avg(is_correct))
        .first()[0]
        > accuracy
    )

    flipped_label = F.when(in_fold(*fold), 1 - F.col(label)).otherwise(F.col(label))
    labels.withColumn(label, flipped_label).write.parquet(f"{out}/labels.parquet")
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs.repartition(3).write.parquet(f"{out}/documents.parquet")
    assert_rows(query(spark, out), rows(scores))
