"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and on ordinary text.

Each model interpolates three levels: bigram counts, unigram continuation counts, and backoff
counts shared by both models. An n-gram keeps class-specific counts only if it is common in both
classes or significantly more frequent in one. All other counts move to the next lower level, as in
Kneser pruning (Siivola, Hirsimäki and Virpioja, 2007), so a rare word is equally likely under both
models instead of adding noise. Platt scaling converts the per-bigram log-likelihood ratio into a
probability. A long text is scored by its most toxic passage, so that surrounding ordinary prose
cannot dilute the score.

Spark counts n-grams over all labelled texts and stores the model as a table of unbounded size.
Tasks hold the most frequent entries in memory and look up the rest for each text with a join.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import (
    BloomFilter,
    DistributedNgrams,
    bigram_hashes,
    decode_bigrams,
    split_by_frequency,
    word_hashes,
)
from tillhouse.llm.frames import (
    per_text,
    unused_column_name,
    sanitize_text,
    with_struct_fields,
)
from tillhouse.llm.texts import (
    byte_lookup_table,
    run_offsets,
    run_indices,
    positions_in_runs,
    slice_by_bytes,
    split_words,
)
from tillhouse.scratch import ScratchTable, materialize, scratch_scope

ORDINARY, TOXIC = CLASSES = (0, 1)

# Start-of-text marker, used as the first word's context. Real words are never empty.
START = ""

_WORD_BYTES = byte_lookup_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_WIDE_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

# Pseudocount added to every passage length, so one word cannot dominate a very short text.
_NEUTRAL_BIGRAMS = 10

_SLICE_BYTES = 1 << 21
_GAIN_UNIT = 2.0**-30

# The words at these offsets from a bigram are hashed to one bit of a 64-bit mask ("settings").
_NEIGHBOURS = (-3, -2, 1, 2)
_CONTEXT_BUCKETS = 64


@dataclass(frozen=True)
class Smoothing:
    """The discount, and the thresholds at which an n-gram keeps class-specific counts.

    An n-gram must occur at least twice in a class. It must also occur in ``common_texts`` texts of
    each class, or differ between classes with a G statistic of at least ``min_evidence``; 15.1
    corresponds to p = 0.0001.
    """

    discount: float = 0.75
    common_texts: int = 2000
    min_evidence: float = 15.1


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, with one array row per class.

    The last column of each per-word array covers out-of-vocabulary words. Entries that are not
    held in memory are ``stored`` in a scratch table.
    """

    words: pa.Array
    word_probability: np.ndarray
    backoff_weight: np.ndarray
    bigrams: np.ndarray
    bigram_probability: np.ndarray
    passage_bigrams: int = 256
    slope: float = 1.0
    intercept: float = 0.0
    stored: DistributedNgrams | None = None

    def with_entries(self, entries: pa.Table) -> "ToxicityModel":
        """Return a copy with ``entries`` added. Both words of each bigram must have an entry."""
        is_bigram = pc.match_substring(entries["expression"], " ")
        unigrams = entries.filter(pc.invert(is_bigram))
        bigrams = entries.filter(is_bigram)
        words = pa.concat_arrays(
            [self.words, *unigrams["expression"].cast(pa.string()).chunks]
        )

        def insert_columns(
            existing: np.ndarray, index: int, table: pa.Table, measure: str
        ) -> np.ndarray:
            new_columns = np.array(
                [table[f"{measure}_{label}"].to_numpy() for label in CLASSES]
            )
            return np.hstack([existing[:, :index], new_columns, existing[:, index:]])

        vocab_size = len(self.words)
        bigram_words = pc.split_pattern(
            bigrams["expression"].combine_chunks(), " "
        ).flatten()
        existing_pairs = np.column_stack(np.divmod(self.bigrams, vocab_size + 1))
        pairs = np.vstack(
            [existing_pairs, _lookup_word_ids(bigram_words, words).reshape(-1, 2)]
        )
        keys = pairs[:, 0] * (len(words) + 1) + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        bigram_probability = insert_columns(
            self.bigram_probability, len(existing_pairs), bigrams, "probability"
        )
        return replace(
            self,
            words=words,
            word_probability=insert_columns(
                self.word_probability, vocab_size, unigrams, "probability"
            ),
            backoff_weight=insert_columns(
                self.backoff_weight, vocab_size, unigrams, "backoff"
            ),
            bigrams=keys[order],
            bigram_probability=bigram_probability[:, order],
        )

    def probability(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return P(word | context) under each class. Both arguments are arrays of word ids."""
        keys = contexts * (len(self.words) + 1) + words
        probability = self.backoff_weight.take(
            contexts, 1
        ) * self.word_probability.take(words, 1)
        if len(self.bigrams):
            positions = np.searchsorted(self.bigrams, keys).clip(
                max=len(self.bigrams) - 1
            )
            matched = np.flatnonzero(self.bigrams[positions] == keys)
            probability[:, matched] += self.bigram_probability[:, positions[matched]]
        return probability

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's margin (toxic minus ordinary log-likelihood per bigram) and score."""
        bigrams = _extract_bigrams(texts).once_per_text()
        word_ids = _lookup_word_ids(bigrams.distinct, self.words)
        log_probs = np.log(
            self.probability(word_ids[bigrams.contexts], word_ids[bigrams.words])
        )
        # Sum log-likelihood ratios exactly in fixed point, so other texts cannot affect a score.
        cumulative_llr = run_offsets(
            np.rint((log_probs[TOXIC] - log_probs[ORDINARY]) / _GAIN_UNIT)
        )
        bigram_counts = np.bincount(bigrams.texts, minlength=len(texts))
        passage_lengths = np.minimum(bigram_counts, self.passage_bigrams)
        num_passages = bigram_counts - passage_lengths + 1
        starts = np.repeat(
            run_offsets(bigram_counts)[:-1], num_passages
        ) + positions_in_runs(num_passages)
        passage_llr = (
            cumulative_llr[starts + np.repeat(passage_lengths, num_passages)]
            - cumulative_llr[starts]
        )
        max_llr = np.maximum.reduceat(passage_llr, run_offsets(num_passages)[:-1])
        margin = max_llr * _GAIN_UNIT / (passage_lengths + _NEUTRAL_BIGRAMS)
        score = _logistic(self.slope * margin + self.intercept)
        return pa.StructArray.from_arrays([margin, score], ["margin", "score"])


def fit_toxicity(
    examples: DataFrame,
    smoothing: Smoothing = Smoothing(),
    passage_bigrams: int = 256,
    max_local: int = 500_000,
) -> ToxicityModel:
    """Fit both language models and the Platt scaling on all rows of ``labelled_texts``.

    Words are lowercased runs of letters and digits. Texts are deduplicated, and each bigram counts
    once per text, so a highly repetitive text does not skew its class.
    Passages are sliding windows of ``passage_bigrams`` bigrams; a shorter text is one passage.
    If a class has no words, every text scores the fraction of toxic examples (0 if there are none).

    Each task holds up to ``max_local`` entries in memory, which affects speed but not scores. The
    model is valid until the application or the enclosing ``scratch_scope`` ends.
    """
    table = ScratchTable(examples.sparkSession)
    with scratch_scope():
        texts = materialize(examples.select("text", "label").distinct())
        model = _fit_language_models(texts, smoothing, max_local, table)
        model = replace(model, passage_bigrams=passage_bigrams)
        margin_counts = (
            score_toxicity(texts, model).groupBy(F.round("margin", 3), "label").count()
        )
        # Margins are logarithmic in the counts, so rounding bounds the number of rows collected.
        slope, intercept = _fit_platt_scaling(
            *np.array(sorted(margin_counts.collect())).reshape(-1, 3).T
        )
        return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add the log-likelihood ``margin``, the ``score`` from 0 to 1 and the ``predicted`` label.

    Each full text is scored independently, so duplicates get the same score. A null or empty text
    has a zero margin. Scores at or above the threshold are predicted toxic. There is no shuffle
    unless the model has stored entries; ``docs`` is then read twice and must be deterministic.
    """
    df, result, temp_columns = _prepare_scoring(docs, model, text)
    predicted = (F.col("score") >= threshold).cast("int")
    return (
        with_struct_fields(df, result)
        .drop(*temp_columns)
        .withColumn("predicted", predicted)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts as toxic, leaving the columns unchanged."""
    df, result, temp_columns = _prepare_scoring(docs, model, text)
    return df.filter(result["score"] < threshold).drop(*temp_columns)


def _prepare_scoring(
    docs: DataFrame, model: ToxicityModel, text: str
) -> tuple[DataFrame, Column, list[str]]:
    """Return the DataFrame to score, the scoring expression and the temporary column names."""
    return_type = "margin double, score double"
    if model.stored is None:
        return docs, per_text(model.judge, return_type, text, _SLICE_BYTES), []
    local_model = replace(model, stored=None)

    def score_slice(texts: pa.Array, text_entries: pa.Array) -> pa.Array:
        entries = pa.Table.from_struct_array(text_entries.flatten())
        ngrams = entries["expression"].combine_chunks()
        return local_model.with_entries(
            entries.take(pc.index_in(ngrams.unique(), ngrams))
        ).judge(texts)

    def score_batch(texts: pa.Array, text_entries: pa.Array) -> pa.Array:
        slices = slice_by_bytes(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [
                score_slice(texts[row_slice], text_entries[row_slice])
                for row_slice in slices
            ]
        )

    # Hash collisions are harmless: colliding texts get extra entries, which do not affect scores.
    clean_text = sanitize_text(text)
    join_key = unused_column_name(docs, "digest")
    entries_column = unused_column_name(docs, "used")
    texts = docs.select(
        F.xxhash64(clean_text).alias("digest"), clean_text.alias("text")
    )
    entries_df = materialize(_lookup_model_entries(texts, model.stored))
    df = docs.withColumn(join_key, F.xxhash64(clean_text)).join(
        entries_df.toDF(join_key, entries_column), join_key, "left"
    )
    return (
        df,
        F.arrow_udf(score_batch, return_type)(clean_text, entries_column),
        [join_key, entries_column],
    )


def _lookup_model_entries(texts: DataFrame, stored: DistributedNgrams) -> DataFrame:
    """Look up the stored entries for each text, deduplicating n-grams per slice before the join."""
    bloom_filter = stored.sieve

    def emit_lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                ngrams, text_indices = _find_candidate_ngrams(
                    batch["text"][row_slice], bloom_filter
                )
                occurrences = pa.table(
                    [ngrams, batch["digest"][row_slice].take(text_indices)],
                    ["key", "digest"],
                )
                lookups = occurrences.group_by("key", use_threads=False).aggregate(
                    [("digest", "distinct")]
                )
                yield from lookups.rename_columns(
                    ["expression", "digests"]
                ).to_batches()

    return (
        texts.mapInArrow(emit_lookup_keys, "expression string, digests array<bigint>")
        .join(stored.rows, "expression")
        .withColumn("digest", F.explode("digests"))
        .groupBy("digest")
        .agg(F.collect_set(F.struct(*stored.rows.columns)).alias("entries"))
    )


def _fit_language_models(
    texts: DataFrame, smoothing: Smoothing, max_local: int, table: ScratchTable
) -> ToxicityModel:
    """Count words, then the bigrams that may survive pruning, and store the model in ``table``."""
    word_counts = materialize(
        _aggregate_counts(texts, _count_words, "string", ["texts", "uses", "followers"])
    )
    totals = np.array(
        [
            count or 0
            for count in word_counts.agg(*map(F.sum, _class_columns("uses"))).first()
        ]
    )
    label_counts = dict(texts.groupBy("label").count().collect())
    texts_per_class = np.array([label_counts.get(label, 0) for label in CLASSES])
    min_counts = _min_text_counts(totals, smoothing)

    def meets_min_count(measure: str) -> Column:
        ordinary, toxic = _class_columns(measure)
        return (ordinary >= min_counts[ORDINARY]) | (toxic >= min_counts[TOXIC])

    has_own_counts = _has_own_counts(texts_per_class, totals, smoothing)
    # By this measure no bigram outranks its words, so an in-memory bigram has both in memory too.
    frequency = F.greatest(
        sum(_class_columns("uses")), sum(_class_columns("followers"))
    )
    vocabulary = word_counts.filter(
        meets_min_count("uses") | meets_min_count("followers")
    )
    vocabulary = vocabulary.withColumns({"own": has_own_counts, "frequency": frequency})
    bigrams = materialize(
        _count_retained_bigrams(
            texts, vocabulary, meets_min_count("texts") & has_own_counts, max_local
        )
    )
    entries, oov_probability = _kneser_ney(
        vocabulary, bigrams, totals, smoothing.discount
    )
    local_entries, stored = split_by_frequency(table.add(entries), max_local)
    return ToxicityModel(
        words=pa.array([], pa.string()),
        word_probability=oov_probability[:, None],
        backoff_weight=np.ones((len(CLASSES), 1)),
        bigrams=np.zeros(0, np.int64),
        bigram_probability=np.zeros((len(CLASSES), 0)),
        stored=stored,
    ).with_entries(local_entries)


def _min_text_counts(totals: np.ndarray, smoothing: Smoothing) -> list[int]:
    """Return per-class minimum document frequencies. Every retained n-gram meets at least one.

    For an n-gram in n texts of the class it favours, G is at most -2n log(that class's share).
    """
    if not totals.all():
        return [2 for _ in CLASSES]
    min_significant_counts = smoothing.min_evidence / (
        -2 * np.log(totals / totals.sum())
    )
    return [
        max(2, int(min(count, smoothing.common_texts)))
        for count in min_significant_counts
    ]


def _count_retained_bigrams(
    texts: DataFrame, vocabulary: DataFrame, condition: Column, max_local: int
) -> DataFrame:
    """Count bigrams and filter by ``condition``. Pairs of frequent words shuffle as integers."""
    local_entries, stored = split_by_frequency(
        vocabulary.select("expression", "frequency"), max_local
    )
    words = local_entries["expression"].combine_chunks().cast(pa.string())

    def decode_keys(keys: pa.Array) -> pa.Array:
        return decode_bigrams(words, *np.divmod(keys.to_numpy(), len(words) + 1))

    retained_df = _aggregate_counts(
        texts, partial(_count_bigrams, words=words), "bigint", ["texts"]
    ).filter(condition)
    retained_df = retained_df.withColumn(
        "expression", F.arrow_udf(decode_keys, "string")("expression")
    )
    if stored is None:
        return retained_df
    count_others = partial(_count_other_bigrams, words=words, others=stored.sieve)
    return retained_df.unionByName(
        _aggregate_counts(texts, count_others, "string", ["texts"]).filter(condition)
    )


def _aggregate_counts(
    texts: DataFrame,
    count_fn: Callable[[pa.Array], list],
    key_type: str,
    measures: list[str],
) -> DataFrame:
    """Apply ``count_fn`` to each slice and aggregate into one column per measure and class."""
    agg_fns = dict.fromkeys(measures, F.sum) | {"settings": F.bit_or}

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in CLASSES:
                class_texts = batch["text"].filter(pc.equal(batch["label"], label))
                for row_slice in slice_by_bytes(class_texts, _SLICE_BYTES):
                    columns = count_fn(class_texts[row_slice])
                    labels = np.full(len(columns[0]), label, np.int32)
                    yield pa.record_batch(
                        [labels, *columns], ["label", "expression", *agg_fns]
                    )

    agg_exprs = [
        agg_fn(F.when(F.col("label") == label, F.col(name)).otherwise(0)).alias(
            f"{name}_{label}"
        )
        for name, agg_fn in agg_fns.items()
        for label in CLASSES
    ]
    schema = f"label int, expression {key_type}, " + ", ".join(
        f"{name} bigint" for name in agg_fns
    )
    return texts.mapInArrow(count_batches, schema).groupBy("expression").agg(*agg_exprs)


def _class_columns(measure: str) -> list[Column]:
    return [F.col(f"{measure}_{label}") for label in CLASSES]


def _has_own_counts(
    texts_per_class: np.ndarray, totals: np.ndarray, smoothing: Smoothing
) -> Column:
    """Build a predicate for n-grams that are common in both classes or discriminate between them.

    Common n-grams scale with the number of texts and rare ones with text length, so the G-test
    must pass against both baselines. Near-duplicates and quotations are not independent evidence,
    so document frequency is capped at the estimated number of distinct surrounding contexts.
    """
    if not totals.all():
        return F.lit(False)
    unset_shares = [
        1 - F.bit_count(mask) / _CONTEXT_BUCKETS for mask in _class_columns("settings")
    ]
    estimates = zip(
        _class_columns("texts"),
        [-_CONTEXT_BUCKETS * F.log(share) for share in unset_shares],
    )
    # The linear counting estimate gets more tolerance as the mask fills, and is null once full.
    observed = [
        F.least(doc_freq, n * (1 + n / (2 * _CONTEXT_BUCKETS)))
        for doc_freq, n in estimates
    ]

    def g_statistic(class_sizes: np.ndarray) -> Column:
        shares = (class_sizes / class_sizes.sum()).tolist()
        terms = [
            n * F.log(F.try_divide(n, sum(observed) * share))
            for n, share in zip(observed, shares)
        ]
        return 2 * sum(F.coalesce(term, F.lit(0.0)) for term in terms)

    is_significant = (
        F.least(g_statistic(texts_per_class), g_statistic(totals))
        >= smoothing.min_evidence
    )
    return is_significant | (F.least(*observed) >= smoothing.common_texts)


def _kneser_ney(
    vocabulary: DataFrame, bigrams: DataFrame, totals: np.ndarray, discount: float
) -> tuple[DataFrame, np.ndarray]:
    """Return the smoothed entries of both models and each one's out-of-vocabulary probability.

    A retained n-gram contributes one count to the lower level; a pruned one contributes all.
    A word with no class-specific counts and no retained bigram needs no entry, because its
    likelihood ratio equals that of out-of-vocabulary words.
    """

    def alias_by_class(measure: str, values: Iterable[Column]) -> list[Column]:
        return [
            value.alias(f"{measure}_{label}") for label, value in zip(CLASSES, values)
        ]

    def apply_discount(count: Column) -> Column:
        return F.greatest(count - discount, F.lit(0.0))

    def sum_discounted(count: Column) -> Column:
        # Sum integers only, so the result does not depend on row order.
        exceeds_discount = count > discount
        return F.sum(
            F.when(exceeds_discount, count).otherwise(0)
        ) - discount * F.count_if(exceeds_discount)

    def normalize_by_context(counts: Iterable[Column]) -> list[Column]:
        return [
            n / F.greatest(total, F.lit(1))
            for n, total in zip(counts, _class_columns("followers"))
        ]

    context, word = (F.substring_index("expression", " ", side) for side in (1, -1))
    bigram_counts = _class_columns("texts")
    has_own_counts = F.col("own")
    context_stats = bigrams.groupBy(context.alias("expression")).agg(
        *alias_by_class("kept", map(sum_discounted, bigram_counts))
    )
    word_stats = bigrams.groupBy(word.alias("expression")).agg(
        *alias_by_class(
            "repeats",
            [F.sum(F.greatest(count - 1, F.lit(0))) for count in bigram_counts],
        )
    )
    words = materialize(
        vocabulary.join(context_stats, "expression", "left")
        .join(word_stats, "expression", "left")
        .filter(
            has_own_counts
            | F.coalesce(
                *_class_columns("kept"), *_class_columns("repeats")
            ).isNotNull()
        )
        .fillna(0)
    )

    continuations = [
        n - repeats
        for n, repeats in zip(_class_columns("uses"), _class_columns("repeats"))
    ]
    retained_counts = [F.when(has_own_counts, n).otherwise(0) for n in continuations]
    backoff_counts = [
        F.when(has_own_counts, F.least(n, F.lit(1))).otherwise(n) for n in continuations
    ]
    shared_count = F.greatest(sum(backoff_counts), F.lit(1))
    sums_df = words.agg(
        *map(F.sum, [*_class_columns("uses"), *_class_columns("repeats")]),
        *map(sum_discounted, retained_counts),
        F.sum(shared_count),
    )
    *class_sums, total_shared = [value or 0 for value in sums_df.first()]
    total_uses, total_repeats, total_retained = np.reshape(
        class_sums, (-1, len(CLASSES))
    )
    total_continuations = (totals - total_repeats).clip(min=1)
    oov_count = max((totals - total_uses).sum(), 1)
    shared_weights = (1 - total_retained / total_continuations) / (
        total_shared + oov_count
    )
    word_probability = [
        apply_discount(count) / float(total) + shared_count * float(weight)
        for count, total, weight in zip(
            retained_counts, total_continuations, shared_weights
        )
    ]

    word_entries = words.select(
        "expression",
        "frequency",
        *alias_by_class("probability", word_probability),
        *alias_by_class(
            "backoff",
            [1 - share for share in normalize_by_context(_class_columns("kept"))],
        ),
    )
    contexts = words.select(
        F.col("expression").alias("context"), *_class_columns("followers")
    )
    bigram_entries = bigrams.join(contexts, context == F.col("context")).select(
        "expression",
        sum(bigram_counts).alias("frequency"),
        *alias_by_class(
            "probability", normalize_by_context(map(apply_discount, bigram_counts))
        ),
    )
    entries = word_entries.unionByName(bigram_entries, allowMissingColumns=True)
    return entries, shared_weights * oov_count


class _Bigrams(NamedTuple):
    """Bigrams in text order, dictionary-encoded against ``distinct``, whose last word is START."""

    texts: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    distinct: pa.Array

    def once_per_text(self) -> "_Bigrams":
        vocab_size = len(self.distinct)
        indices = _first_occurrence_indices(
            (self.texts * vocab_size + self.words) * vocab_size + self.contexts
        )
        return _Bigrams(
            self.texts[indices],
            self.contexts[indices],
            self.words[indices],
            self.distinct,
        )

    def settings(self) -> np.ndarray:
        """Return a one-bit context mask per bigram, hashed from the lengths of nearby words."""
        lengths = (
            pc.binary_length(self.distinct).to_numpy().astype(np.uint32)[self.words]
        )
        hashes = np.zeros(len(lengths), np.uint32)
        for offset in _NEIGHBOURS:
            is_same_text = np.roll(self.texts, -offset) == self.texts
            hashes = (hashes + np.roll(lengths, -offset) * is_same_text) * np.uint32(
                0x9E3779B1
            )
        return np.int64(1) << (hashes // (2**32 // _CONTEXT_BUCKETS))


def _extract_bigrams(texts: pa.Array) -> _Bigrams:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "
    )
    words = split_words(normalized, _WORD_BYTES)
    contexts = np.roll(words.codes, 1)
    contexts[run_offsets(words.per_text)[:-1][words.per_text > 0]] = len(words.distinct)
    vocabulary = pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([START])])
    return _Bigrams(run_indices(words.per_text), contexts, words.codes, vocabulary)


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each distinct key's first occurrence, in ascending order."""
    order = np.argsort(keys)
    return np.sort(
        np.minimum.reduceat(order, np.flatnonzero(np.diff(keys[order], prepend=-1)))
    )


def _lookup_word_ids(query_words: pa.Array, words: pa.Array) -> np.ndarray:
    return (
        pc.index_in(query_words, words)
        .fill_null(len(words))
        .to_numpy()
        .astype(np.int64)
    )


def _count_words(texts: pa.Array) -> list:
    """Return words, document frequencies, counts of bigrams ended and started, and context masks."""
    all_bigrams = _extract_bigrams(texts)
    bigrams = all_bigrams.once_per_text()
    vocab_size = len(all_bigrams.distinct)
    first_indices = _first_occurrence_indices(
        bigrams.texts * vocab_size + bigrams.words
    )
    code_arrays = (bigrams.words[first_indices], bigrams.words, bigrams.contexts)
    context_masks = np.zeros(vocab_size, np.int64)
    np.bitwise_or.at(context_masks, all_bigrams.words, all_bigrams.settings())
    return [
        bigrams.distinct,
        *[np.bincount(codes, minlength=vocab_size) for codes in code_arrays],
        context_masks,
    ]


def _count_bigrams(texts: pa.Array, words: pa.Array) -> list:
    """Return the key, document frequency and context mask of each bigram made of ``words``."""
    bigrams = _extract_bigrams(texts)
    word_ids = _lookup_word_ids(bigrams.distinct, words)
    first = word_ids[bigrams.contexts]
    second = word_ids[bigrams.words]
    keys = first * (len(words) + 1) + second
    return _count_keys(
        bigrams, keys, np.flatnonzero(np.maximum(first, second) < len(words))
    )


def _count_other_bigrams(texts: pa.Array, words: pa.Array, others: BloomFilter) -> list:
    """Like ``_count_bigrams``, but with string keys, for bigrams with any word in ``others``."""
    bigrams = _extract_bigrams(texts)
    vocab_size = len(bigrams.distinct)
    first = bigrams.contexts
    second = bigrams.words
    is_local = _lookup_word_ids(bigrams.distinct, words) < len(words)
    in_vocab = is_local | others.admits(word_hashes(bigrams.distinct))
    is_candidate = (
        in_vocab[first] & in_vocab[second] & ~(is_local[first] & is_local[second])
    )
    keys, *measures = _count_keys(
        bigrams, first * vocab_size + second, np.flatnonzero(is_candidate)
    )
    return [decode_bigrams(bigrams.distinct, *np.divmod(keys, vocab_size)), *measures]


def _count_keys(bigrams: _Bigrams, keys: np.ndarray, indices: np.ndarray) -> list:
    """Return the distinct keys at ``indices`` with their document frequencies and context masks."""
    composite_keys = (
        keys[indices] * (bigrams.texts.max(initial=0) + 1) + bigrams.texts[indices]
    )
    order = np.argsort(composite_keys)
    indices = indices[order]
    starts = np.flatnonzero(np.diff(keys[indices], prepend=-1))
    counts = np.add.reduceat(
        np.diff(composite_keys[order], prepend=-1) != 0, starts, dtype=np.int64
    )
    return [
        keys[indices[starts]],
        counts,
        np.bitwise_or.reduceat(bigrams.settings()[indices], starts),
    ]


def _find_candidate_ngrams(
    texts: pa.Array, bloom_filter: BloomFilter
) -> tuple[pa.Array, np.ndarray]:
    """Return the words and bigrams that pass the Bloom filter, and the text index of each."""
    bigrams = _extract_bigrams(texts)
    hashes = word_hashes(bigrams.distinct)
    # Add START for each text; every other context already appears as a word.
    codes = np.append(bigrams.words, np.full(len(texts), len(hashes) - 1))
    text_indices = np.append(bigrams.texts, np.arange(len(texts)))
    unigram_mask = bloom_filter.admits(hashes)[codes]
    bigram_mask = bloom_filter.admits(
        bigram_hashes(hashes[bigrams.contexts], hashes[bigrams.words])
    )
    bigram_strings = decode_bigrams(
        bigrams.distinct, bigrams.contexts[bigram_mask], bigrams.words[bigram_mask]
    )
    ngrams = pa.concat_arrays(
        [bigrams.distinct.take(codes[unigram_mask]), bigram_strings]
    )
    return ngrams, np.append(text_indices[unigram_mask], bigrams.texts[bigram_mask])


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Label smoothing keeps the fit from diverging."""
    num_toxic = counts[labels == TOXIC].sum()
    num_ordinary = counts[labels == ORDINARY].sum()
    if not num_toxic:
        return 0.0, -np.inf
    targets = np.where(
        labels == TOXIC, (num_toxic + 1) / (num_toxic + 2), 1 / (num_ordinary + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        logits = features @ params
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    params = np.array([0.0, np.log((num_toxic + 1) / (num_ordinary + 1))])
    while True:
        scores = _logistic(features @ params)
        hessian = features.T * (counts * scores * (1 - scores)) @ features
        step = np.linalg.pinv(hessian) @ features.T @ (counts * (targets - scores))
        next_params = min(
            (params + step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(next_params) > loss(params) * (1 - 1e-10):
            return float(params[0]), float(params[1])
        params = next_params


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
