"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the subsequence kernel over their word pairs. A
Nystrom approximation maps each sentence to a short feature vector, on which the SVM is trained.
The trained model reduces to one weight per landmark, so scoring needs one kernel row per distinct
word and no shuffle. A text's score is the maximum of its sentence scores.

Labels may apply to sentences or whole documents. Every sentence in a clean document is treated as
clean. In a toxic document, the sentences containing cues (the words that best explain its label)
are treated as toxic.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import compress, islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    length,
    lit,
    log1p,
    pmod,
    struct,
    xxhash64,
)

from housemill.llm.arrays import (
    TextBuffer,
    WordTokens,
    iter_blocks,
    to_fixed_bytes,
    to_list_column,
    mix64,
    append_columns,
)
from housemill.llm.corpus import select_bodies, configure_arrow_batch_size, encode_utf8
from housemill.llm.memo import WordCache, WordTable, build_word_table, worker_memo
from housemill.llm.sentences import SplitWordMatcher, Sentences
from housemill.llm.string_kernel import Jitter, Landmarks
from housemill.llm.sums import sum_arrays
from housemill.operators.joins import union_by_name
from housemill.runtime import ScratchScope, spread, stage

THRESHOLD = 0.5

_BLOCK_BYTES = 1 << 20
_NEAR_DUPLICATE_BUCKETS = 16
_SENTENCE_SCHEMA = "toxic boolean, kernel binary"

# Beyond this precision, a word's value depends on the other words in its batch.
_DECIMALS = 9

# Stop fitting when the predicted relative improvement in the objective falls below this value.
_CONVERGENCE_TOLERANCE = 1e-3

# Precision and log-likelihood ratio required for a word to qualify as a toxicity cue.
_MIN_CUE_PRECISION = 0.95
_MIN_CUE_EVIDENCE = 4.5

# Weight of a toxic text already covered by a selected cue when ranking the remaining candidates.
_EXPLAINED_WEIGHT = 0.6

# Number of MinHash values, computed over a toxic text's sentences, used to detect near-duplicates.
_SKETCH_SIZE = 8

# Inserting a character into a cue this short too often produces an unrelated word. Longer cues
# allow one insertion per additional byte.
_MAX_UNJITTERED_LENGTH = 3

# Slope of the logistic function that maps a margin to a score.
_STEEPNESS = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Training samples at most ``examples_per_class`` texts from each class. Each toxic text
    contributes up to ``toxic_sentences`` sentences with the most cues. The initial fit and each of
    the ``mining_rounds`` add up to ``mined_sentences`` hard negatives per clean text. ``cost`` is
    the SVM penalty for margin violations.

    ``landmarks`` caps the Nystrom rank. Cues use up to half of the landmarks and share them if
    there are more cues than that. The rest hold similar benign words. Cue matching tolerates up to
    ``insertions`` inserted characters, or fewer if that would match a benign word.

    Values for the sample's ``tabulated_words`` most frequent words are precomputed once per model
    and serialised with it at 16 bytes each. Tasks compute all other word values on demand, so this
    limit does not affect scores.
    """

    examples_per_class: int = 10_000
    toxic_sentences: int = 3
    mined_sentences: int = 1
    mining_rounds: int = 2
    landmarks: int = 512
    insertions: int = 2
    cost: float = 10.0
    tabulated_words: int = 1_000_000

    def __post_init__(self) -> None:
        if self.landmarks < 2:
            raise ValueError("Cues and harmless words need a landmark each.")


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM whose sentence margin is ``bias`` plus the summed word kernel rows times ``weights``.

    ``jitter`` restores cues obfuscated by inserted characters, so they keep their full value. If
    ``gaps`` finds a split cue, the text is scored again with the cue rejoined and the higher score
    is used. ``common`` holds precomputed :meth:`word_values` so tasks need not recompute them.
    """

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    jitter: Jitter = Jitter()
    gaps: SplitWordMatcher = SplitWordMatcher()
    common: WordTable = WordTable()

    @cached_property
    def _support(self) -> tuple[Landmarks, np.ndarray]:
        """The landmark words with non-zero weights, and their weights."""
        weights = self.landmarks.per_word(self.weights)
        return (
            Landmarks(list(compress(self.landmarks.words, weights))),
            weights[weights != 0],
        )

    def word_values(self, words: Sequence[bytes]) -> np.ndarray:
        """Compute each word's contribution to a sentence's margin."""
        (support, weights), values = self._support, np.zeros(len(words))
        if len(weights) and len(words):
            # Batching words of equal length minimises the number of kernel steps.
            order = np.argsort(np.fromiter(map(len, words), np.int64), kind="stable")
            chunks = support.kernel_rows(
                self.jitter.undo([words[i] for i in order.tolist()])
            )
            values[order] = np.concatenate([rows @ weights for rows in chunks])
        return values.round(_DECIMALS)

    def with_common(self, words: DataFrame) -> ToxicityModel:
        """Return a copy of the model with values precomputed for a bounded set of ``words``."""
        base_model = replace(self, common=WordTable())
        return replace(self, common=build_word_table(words, base_model.word_values))

    def recall(self, words: Sequence[bytes], cache: WordCache) -> np.ndarray:
        """Return :meth:`word_values`, computing only those missing from ``common`` and ``cache``."""
        return self.common.values(
            words, partial(cache.values, compute=self.word_values)
        )

    def score(self, text: Column | str) -> Column:
        """Return a score column from 0 to 1 that reaches :data:`THRESHOLD` if any sentence is toxic.

        Text that is null, empty or has no words scores 0. Long text is not truncated.
        """
        cache_key = uuid.uuid4().hex

        def score_block(texts: list[bytes]) -> np.ndarray:
            rejoined = self.gaps.close(texts)
            source_idx = np.array([*range(len(texts)), *rejoined])
            sentences = Sentences([*texts, *rejoined.values()])
            values = self.recall(sentences.vocabulary, worker_memo(cache_key))
            margins = sentences.sums(values) + self.bias
            max_margins = np.full(len(texts), -np.inf)
            np.maximum.at(max_margins, source_idx[sentences.text], margins)
            return 0.5 + 0.5 * np.tanh(_STEEPNESS * max_margins / 2)

        @arrow_udf("double")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            body_batches = (pa.record_batch({"body": batch}) for batch in batches)
            return (
                pa.array(score_block(texts))
                for _, texts in iter_blocks(body_batches, _BLOCK_BYTES)
            )

        return score_texts(encode_utf8(text))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` documents per class, deduplicated on ``body`` and ``toxic``."""
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("boolean")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = union_by_name(
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (True, False)
    )
    unique_docs = (
        select_bodies(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.max(struct("body", "toxic")).alias("example"))
    )
    examples = unique_docs.select("doc_id", "example.*")
    # Pre-aggregate on a salted key to avoid skew from heavily duplicated texts.
    salt = pmod(xxhash64("doc_id"), lit(_NEAR_DUPLICATE_BUCKETS))
    preaggregated = examples.groupBy("body", "toxic", salt).agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated = preaggregated.groupBy("body", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    # Partition and sort by content to make cue selection deterministic.
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return deduplicated.repartition(num_partitions, "body").sortWithinPartitions(
        "body", "toxic"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_blocks(batches, 4 * _BLOCK_BYTES):
        sentences = Sentences(texts)
        text_idx, word_idx = sentences.text_words()
        is_toxic = np.asarray(rows["toxic"])[text_idx]
        vocab_size = len(sentences.vocabulary)
        yield pa.record_batch(
            {
                "word": pa.array(sentences.vocabulary, pa.binary()),
                "toxic": np.bincount(word_idx[is_toxic], minlength=vocab_size),
                "clean": np.bincount(word_idx[~is_toxic], minlength=vocab_size),
            }
        )


def _list_candidates(
    numbers: dict[bytes, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_blocks(batches, _BLOCK_BYTES):
        sentences = Sentences(texts)
        text_idx, word_idx = sentences.text_words()
        candidate_ids = np.array(
            [numbers.get(word, -1) for word in sentences.vocabulary], np.int32
        )[word_idx]
        counts = np.bincount(text_idx[candidate_ids >= 0], minlength=len(texts))
        hashes = sentences.sums(WordTokens(TextBuffer(sentences.vocabulary)).hashes)
        sketches = np.zeros((len(texts), _SKETCH_SIZE), np.uint64)
        seeded_hashes = mix64(
            hashes[:, None] + np.arange(_SKETCH_SIZE, dtype=np.uint64)
        )
        np.maximum.at(sketches, sentences.text, seeded_hashes)
        yield pa.record_batch(
            {
                "candidates": to_list_column(candidate_ids[candidate_ids >= 0], counts),
                "sketch": to_list_column(
                    sketches.view(np.int64).ravel(), [_SKETCH_SIZE] * len(texts)
                ),
            }
        )


def _estimate_near_duplicates(sketches: np.ndarray) -> np.ndarray:
    """Estimate the size of each text's near-duplicate group from MinHash collisions.

    Uses the second-highest collision count, since a single shared hash may just be boilerplate.
    """
    hash_counts = (
        np.unique(slot, return_inverse=True, return_counts=True) for slot in sketches.T
    )
    return np.sort([counts[inverse] for _, inverse, counts in hash_counts], axis=0)[-2]


def _rank_by_gain(
    sample: DataFrame, candidates: DataFrame, toxic_llr: float, clean_llr: float
) -> Iterator[tuple[bytes, float]]:
    """Yield candidates in greedy order, each with its marginal gain in log-likelihood ratio (LLR).

    Near-duplicates are weighted to count as one text, so their incidental words do not become cues.
    """
    table = candidates.toArrow().sort_by(
        [("evidence", "descending"), ("word", "ascending")]
    )
    words = table["word"].to_pylist()
    penalties = table["clean"].to_numpy() * clean_llr
    if not words:
        return

    match_candidates = partial(
        _list_candidates, {word: i for i, word in enumerate(words)}
    )
    matches = sample.filter("toxic").mapInArrow(
        match_candidates, "candidates array<int>, sketch array<bigint>"
    )
    id_lists, sketches = (
        column.combine_chunks() for column in matches.toArrow().columns
    )
    text_idx = id_lists.value_parent_indices().to_numpy()
    word_idx = id_lists.flatten().to_numpy()
    duplicate_counts = _estimate_near_duplicates(
        sketches.flatten().to_numpy().reshape(-1, _SKETCH_SIZE)
    )
    is_covered = np.zeros(len(id_lists), bool)
    for _ in words:
        weights = np.where(is_covered, _EXPLAINED_WEIGHT, 1) / duplicate_counts
        gains = (
            np.bincount(word_idx, weights[text_idx], len(words)) * toxic_llr + penalties
        ).round(6)
        best_idx = int(gains.argmax())
        yield words[best_idx], gains[best_idx]
        penalties[best_idx] = -np.inf
        is_covered[text_idx[word_idx == best_idx]] = True


def _select_cues(
    sample: DataFrame, vocabulary: DataFrame, toxic_prior: float
) -> list[bytes]:
    """Select words whose gain meets the evidence threshold, falling back to the top-ranked word."""
    toxic_llr = math.log(_MIN_CUE_PRECISION / toxic_prior)
    clean_llr = math.log((1 - _MIN_CUE_PRECISION) / (1 - toxic_prior))
    evidence = col("toxic") * toxic_llr + col("clean") * clean_llr
    scored = vocabulary.filter("toxic > 0").withColumn("evidence", evidence)

    # A word's marginal gain never exceeds its standalone evidence, so this filter drops no cues.
    candidates = scored.filter(F.round("evidence", 6) >= _MIN_CUE_EVIDENCE)
    ranked = _rank_by_gain(sample, candidates, toxic_llr, clean_llr)
    selected = list(takewhile(lambda item: item[1] >= _MIN_CUE_EVIDENCE, ranked))
    return [
        word
        for word, _ in selected
        or islice(_rank_by_gain(sample, scored, toxic_llr, clean_llr), 1)
    ]


def _cue_affixes(cue: bytes) -> set[bytes]:
    """Return a cue's short prefix and suffix, each about as similar to it as an obfuscated form."""
    return {cue[:_MAX_UNJITTERED_LENGTH], cue[-_MAX_UNJITTERED_LENGTH:]}


def _find_hard_negatives(
    benign_words: DataFrame, cues: list[bytes], limit: int
) -> list[bytes]:
    """Return the benign words most easily confused with cues, weighted by document frequency."""
    landmarks = Landmarks(cues)

    def add_similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarities = [
                rows.max(1) for rows in landmarks.kernel_rows(batch["word"].to_pylist())
            ]
            yield append_columns(batch, likeness=np.concatenate([[], *similarities]))

    scored = spread(benign_words).mapInArrow(
        add_similarity, "word binary, clean bigint, likeness double"
    )
    hardness = col("likeness") * log1p("clean")
    return (
        scored.orderBy(hardness.desc(), "word")
        .limit(limit)
        .toArrow()["word"]
        .to_pylist()
    )


def _calibrate_jitter(
    benign_words: DataFrame, cues: list[bytes], max_insertions: int
) -> Jitter:
    """Build a :class:`Jitter` with per-cue insertion limits that exclude known benign words."""
    jitter = Jitter(
        {cue: min(max_insertions, len(cue) - _MAX_UNJITTERED_LENGTH) for cue in cues}
    )

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if hits := {
                hit
                for word in batch["word"].to_pylist()
                for hit in jitter.sources(word)
            }:
                yield pa.record_batch(
                    list(map(pa.array, zip(*hits))), ["cue", "inserted"]
                )

    false_positives = benign_words.select("word").mapInArrow(
        find_matches, "cue binary, inserted bigint"
    )
    safe_limits = (
        false_positives.groupBy("cue").agg(F.min("inserted") - 1).toArrow().to_pydict()
    )
    return Jitter(jitter.allowed | dict(zip(*safe_limits.values())))


def _calibrate_gaps(
    clean_docs: DataFrame, cues: list[bytes], repeats: int
) -> SplitWordMatcher:
    """Build a matcher for split cues, excluding spellings that occur in ``clean_docs``."""
    matcher = SplitWordMatcher(cues, repeats=repeats)

    def find_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_blocks(batches, _BLOCK_BYTES):
            yield pa.record_batch(
                {"spelling": pa.array(matcher.spellings(texts), pa.binary())}
            )

    allowlist = clean_docs.mapInArrow(find_spellings, "spelling binary").distinct()
    return SplitWordMatcher(cues, allowlist.toArrow()["spelling"].to_pylist(), repeats)


def _build_sentence_batch(is_toxic: np.ndarray, kernel: np.ndarray) -> pa.RecordBatch:
    rows = pa.array(map(bytes, kernel.astype(np.float32)), pa.binary())
    return pa.record_batch({"toxic": is_toxic, "kernel": rows})


def _label_sentences(
    model: ToxicityModel,
    cues: frozenset[bytes],
    training: TrainingConfig,
    fits_done: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield labelled kernel rows for this round's hard negatives and new positive sentences.

    Hard negatives are each clean text's highest-scoring sentences that violate the margin. For the
    first fit, positives are sentences of toxic texts that contain a cue or make up the whole text.
    Other toxic texts contribute their highest-scoring sentence before the last fit, once a model is
    available to rank them.
    """
    cache = WordCache()
    for rows, texts in iter_blocks(batches):
        sentences = Sentences(texts)
        is_toxic = np.asarray(rows["toxic"])[sentences.text]
        cue_counts = sentences.sums(
            np.array([word in cues for word in sentences.vocabulary], np.int64)
        )
        explains_label = (cue_counts > 0) | (
            np.bincount(sentences.text)[sentences.text] == 1
        )
        is_ambiguous = np.bincount(sentences.text, explains_label)[sentences.text] == 0

        # Sentences in unambiguous toxic texts are ranked by cue count, so they need no margins.
        word_idx = np.unique(
            sentences.members[np.repeat(~is_toxic | is_ambiguous, sentences.sizes)]
        )
        words = [sentences.vocabulary[i] for i in word_idx.tolist()]
        values = np.zeros(len(sentences.vocabulary))
        values[word_idx] = model.recall(words, cache)
        margins = sentences.sums(values) + model.bias

        candidates = [
            (
                ~is_toxic & (margins > -1),
                sentences.highest(margins, training.mined_sentences),
            )
        ]
        if not fits_done:
            candidates.append(
                (
                    is_toxic & explains_label,
                    sentences.highest(cue_counts, training.toxic_sentences),
                )
            )
        if fits_done == training.mining_rounds:
            candidates.append((is_toxic & is_ambiguous, sentences.highest(margins, 1)))
        selected = np.concatenate(
            [top_idx[eligible[top_idx]] for eligible, top_idx in candidates]
        )
        for chunk in (
            np.array_split(selected, range(256, len(selected), 256))
            if len(selected)
            else ()
        ):
            sizes = sentences.sizes[chunk]
            word_kernel = model.landmarks.kernel(sentences.words_of(chunk))
            yield _build_sentence_batch(
                is_toxic[chunk], np.add.reduceat(word_kernel, np.cumsum(sizes) - sizes)
            )


def _synthesize_sentences(
    landmarks: Landmarks, cue_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Generate synthetic positives (a cue with one inserted character) and balancing negatives.

    The positives make the model robust to obfuscation. A variant is skipped if a benign word is at
    least as similar to the cue. The negatives are empty sentences and cue affixes, which stop the
    model from learning that short sentences, unknown words or affixes are toxic. Each input ``id``
    is an index into ``landmarks.words``, whose first ``cue_count`` entries are the cues.
    """
    cues = set(landmarks.words[:cue_count])
    for cue_idx in (i for batch in batches for i in batch["id"].to_pylist()):
        cue = landmarks.words[cue_idx]
        affixes = sorted(_cue_affixes(cue) - cues)
        variants = [cue[:pos] + b"?" + cue[pos:] for pos in range(1, len(cue))]
        cue_row, *variant_rows = np.concatenate(
            list(landmarks.kernel_rows([cue, *variants]))
        )
        benign_similarity = cue_row[cue_count:].max(initial=0)
        positives = [
            word
            for word, row in zip(variants, variant_rows)
            if row[cue_idx] > benign_similarity
        ]
        empty_rows = np.zeros((len(positives) + (cue_idx == 0), landmarks.rank))
        kernel = np.concatenate([landmarks.kernel(positives + affixes), empty_rows])
        yield _build_sentence_batch(np.arange(len(kernel)) < len(positives), kernel)


def _fit_svm(
    initial_model: ToxicityModel, sentences: DataFrame, cost: float
) -> ToxicityModel:
    """Minimise the squared hinge loss on Nystrom features by Newton's method with step halving.

    The sentences stay on the executors. One aggregation over those that violate the margin gives
    the loss, gradient and Hessian (Keerthi and DeCoste, "A Modified Finite Newton Method for Linear
    SVMs", 2005). The aggregated matrix is symmetric, so tasks send only its lower triangle. The
    Nystrom map is linear, so it is applied once to the total.
    """
    landmarks = initial_model.landmarks
    nystrom = initial_model.landmarks.nystrom_map()
    rank = nystrom.shape[0]
    size = nystrom.shape[1] + 1
    feature_map = np.block(
        [[np.eye(2), np.zeros((2, size - 1))], [np.zeros((rank, 2)), nystrom]]
    )

    def build_quadratic(weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the matrix ``Q`` such that ``[-1, coef] Q [-1, coef]`` is the local objective."""

        def compute_gram_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for batch in batches:
                rows = (
                    to_fixed_bytes(batch["kernel"], 4 * rank)
                    .view(np.float32)
                    .reshape(-1, rank)
                )
                signs = np.where(batch["toxic"], 1.0, -1.0)
                is_active = signs * (rows @ weights + bias) < 1
                augmented = np.c_[
                    signs[is_active], np.ones(is_active.sum()), rows[is_active]
                ]
                yield (augmented.T @ augmented)[np.tri(rank + 2, dtype=bool)]

        lower = np.tri(rank + 2, dtype=bool)
        gram = np.empty((rank + 2, rank + 2))
        gram[lower] = gram.T[lower] = sum_arrays(
            sentences, compute_gram_terms, (lower.sum(),)
        )
        return feature_map.T @ gram @ feature_map + np.diag([0, *[1 / cost] * size])

    def objective(quadratic: np.ndarray, coef: np.ndarray) -> float:
        return np.r_[-1, coef] @ quadratic @ np.r_[-1, coef]

    def minimise(quadratic: np.ndarray) -> np.ndarray:
        return np.linalg.solve(quadratic[1:, 1:], quadratic[0, 1:])

    coef = minimise(build_quadratic(initial_model.weights, initial_model.bias))
    current_q = build_quadratic(nystrom @ coef[1:], coef[0])
    trial_coef = minimise(current_q)
    while objective(current_q, trial_coef) < objective(current_q, coef) * (
        1 - _CONVERGENCE_TOLERANCE
    ):
        trial_q = build_quadratic(nystrom @ trial_coef[1:], trial_coef[0])
        if objective(trial_q, trial_coef) < objective(current_q, coef):
            coef, current_q, trial_coef = trial_coef, trial_q, minimise(trial_q)
        else:
            trial_coef = (coef + trial_coef) / 2
    return ToxicityModel(landmarks, nystrom @ coef[1:], float(coef[0]))


def _group_into_sentences(words: list[bytes], max_sentences: int) -> list[bytes]:
    """Join words into at most ``max_sentences`` sentences, preserving their order."""
    step = max(1, math.ceil(len(words) / max_sentences))
    return [
        b" ".join(words[start : start + step]) for start in range(0, len(words), step)
    ]


def _most_common_words(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` words by document frequency.

    The result is repartitioned across all cores and sorted by word length within each partition.
    """
    num_partitions = vocabulary.sparkSession.sparkContext.defaultParallelism
    top_words = vocabulary.orderBy((col("toxic") + col("clean")).desc(), "word").limit(
        limit
    )
    return top_words.repartition(num_partitions, "word").sortWithinPartitions(
        length("word")
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` that appear in ``labels`` (``doc_id``, ``toxic``).

    Label rows containing nulls are ignored, and conflicting labels resolve to toxic. If several
    texts share an ID, the lexicographically greatest is used. Identical texts with the same label
    are deduplicated. If either class has no examples, the model classifies everything as clean.
    Other columns are ignored.
    """
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    with ScratchScope(docs.sparkSession):
        sample = stage(_sample_labelled_docs(docs, labels, training.examples_per_class))
        toxic_rate = sample.agg(avg(col("toxic").cast("double"))).first()[0] or 0
        word_counts = sample.mapInArrow(
            _count_words, "word binary, toxic bigint, clean bigint"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("toxic", "clean"))
        vocabulary = stage(word_counts.groupBy("word").agg(*sum_exprs))
        cues = (
            _select_cues(sample, vocabulary, min(toxic_rate, 0.5))
            if 0 < toxic_rate < 1
            else []
        )
        if not cues:
            return ToxicityModel(Landmarks([b"none"]), np.zeros(1), -1.0)

        benign_words = vocabulary.filter(
            (col("clean") > 0) & ~col("word").isin(cues)
        ).drop("toxic")
        affixes = sorted(set().union(*map(_cue_affixes, cues)).difference(cues))
        max_negatives = max(len(cues), training.landmarks - len(cues) - len(affixes))
        negatives = list(
            dict.fromkeys(
                [*_find_hard_negatives(benign_words, cues, max_negatives), *affixes]
            )
        )
        cue_groups = _group_into_sentences(cues, training.landmarks // 2)
        landmarks = Landmarks(
            cue_groups
            + _group_into_sentences(negatives, training.landmarks - len(cue_groups))
        )
        model = ToxicityModel(
            landmarks, 1.0 * (np.arange(landmarks.rank) < len(cue_groups)), 0.0
        )
        synthesize = partial(_synthesize_sentences, landmarks, len(cues))
        labelled_dfs = [
            stage(
                docs.sparkSession.range(len(cues)).mapInArrow(
                    synthesize, _SENTENCE_SCHEMA
                )
            )
        ]
        common_words = stage(_most_common_words(vocabulary, training.tabulated_words))
        for fits_done in range(training.mining_rounds + 1):
            texts = (
                sample.filter("not toxic")
                if 0 < fits_done < training.mining_rounds
                else sample
            )
            mining_model = model.with_common(common_words.filter("clean > 1"))
            label_batches = partial(
                _label_sentences, mining_model, frozenset(cues), training, fits_done
            )
            labelled_dfs.append(
                stage(texts.mapInArrow(label_batches, _SENTENCE_SCHEMA))
            )
            model = _fit_svm(
                model,
                union_by_name(labelled_dfs).coalesce(num_partitions),
                training.cost,
            )
        split_matcher = _calibrate_gaps(
            sample.filter("not toxic"), cues, training.insertions
        )
        jitter = _calibrate_jitter(benign_words, cues, training.insertions)
        return replace(model, jitter=jitter, gaps=split_matcher).with_common(
            common_words
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and :meth:`~ToxicityModel.score`, dropping other columns.

    Rows are scored independently, so null IDs and duplicate rows are preserved. Empty input
    produces empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    return spread(docs).select("doc_id", model.score("text").alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that contain a toxic sentence, preserving all columns."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.score("text") < THRESHOLD)
