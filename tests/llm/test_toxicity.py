"""The insults and sentences in this file are synthetic test data."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from housemill.llm.memo import WordCache, WordTable, build_word_table
from housemill.llm.sentences import Sentences
from housemill.llm.string_kernel import DECAY, DEGREE, Landmarks
from housemill.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    documents,
    collect_multiset,
    make_edge_case_rows,
    make_passage,
)

INSULTS = ["dimwit", "nincompoop", "scoundrel", "windbag"]
WORDS_STRATEGY = st.lists(
    st.text("abc", min_size=1, max_size=9).map(str.encode), min_size=1, max_size=5
)


def subsequence_weights(word):
    padded, weights = b"\n" + word + b"\n", Counter()
    for positions in combinations(range(len(padded)), 3):
        weights[bytes(padded[i] for i in positions)] += DECAY ** (
            positions[2] - positions[0] - 2
        )
    norm = math.hypot(*weights.values())
    return {subsequence: weight / norm for subsequence, weight in weights.items()}


@settings(deadline=None)
@given(WORDS_STRATEGY, WORDS_STRATEGY)
def test_kernel_matches_brute_force_reference(words, landmarks):
    expected = [
        [
            sum(x[shared] * y[shared] for shared in x.keys() & y.keys()) ** DEGREE
            for y in map(subsequence_weights, landmarks)
        ]
        for x in map(subsequence_weights, words)
    ]
    index = Landmarks(landmarks)
    assert np.allclose(index.kernel(words), expected)
    features, landmark_features = (
        index.kernel(batch) @ index.nystrom_map() for batch in (words, landmarks)
    )
    assert np.allclose(features @ landmark_features.T, expected, atol=1e-3)


def test_subsequences_allow_gaps_of_any_length():
    words = [b"axxxbyyyyczzz", "aééébñññcüü".encode(), b"q" * 48]
    landmark = b"abc"
    y = subsequence_weights(landmark)
    cosines = [
        sum(x.get(key, 0) * y[key] for key in y)
        for x in map(subsequence_weights, words)
    ]
    assert cosines[0] > 0 and cosines[1] > 0
    assert Landmarks([landmark]).kernel(words)[:, 0] ** (1 / DEGREE) == pytest.approx(
        cosines
    )


@given(st.lists(st.sets(st.binary(max_size=1)), max_size=8), st.sampled_from([2, 1000]))
def test_word_cache_returns_correct_values_and_computes_once_within_capacity(
    batches, capacity
):
    def compute(words):
        computed_words.extend(words)
        return np.array([sum(word) + len(word) for word in words])

    cache, computed_words = WordCache(capacity), []
    for words in map(list, batches):
        assert cache.values(words, compute).tolist() == [
            sum(word) + len(word) for word in words
        ]
    assert capacity == 2 or len(computed_words) == len(set(computed_words))


@pytest.mark.parametrize("held", [[], [b"a", b"bb", "é".encode()]])
def test_word_table_computes_only_missing_words(spark, held):
    def compute(words):
        computed_words.extend(words)
        return np.array([float(sum(word)) for word in words])

    computed_words = []
    words = [b"bb", b"c", "é".encode(), b"a", b"c"]
    table = build_word_table(
        spark.createDataFrame([(word,) for word in held], "word binary"), compute
    )
    assert table.values(words, compute).tolist() == list(map(sum, words))
    assert sorted(computed_words) == sorted(set(words) - set(held))
    assert len(table) == len(held)


def test_sentences_split_at_terminators_and_join_spelled_out_words():
    sentences = Sentences(
        [b"", "Oh, YOU you d.o.l.t! Éh\nw i n d ba*g".encode(), b"?!", b"x" * 50]
    )
    words = [
        sorted(sentences.words_of(np.array([i]))) for i in range(len(sentences.text))
    ]
    assert sentences.text.tolist() == [1, 1, 1, 3]
    assert words[:3] == [[b"dolt", b"oh", b"you"], ["éh".encode()], [b"bag", b"wind"]]
    assert words[3] == [b"xx", b"x" * 48]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def chat(seed, insult=""):
    sentences = [make_passage(f"{seed}-{n}", 8, 800) for n in range(6)]
    sentences[seed % 6] += f" {insult}"
    return ". ".join(sentences)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(n, chat(n, rng.choice(INSULTS) if n % 5 == 0 else "")) for n in range(400)]
    # Near-duplicates of one toxic text that also contains a rare benign word.
    rows += [(400 + n, f"{chat(1, 'dimwit')}. Marmalade {n}") for n in range(30)]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n, _ in rows]
    labels += [(None, 1), (1, None), (0, 0), (0, 1), (901, 1), (905, 0), (5000, 1)]
    docs = documents(spark, rows + make_edge_case_rows())
    return train_toxicity(
        docs, make_labels_df(spark, labels), TrainingConfig(landmarks=64)
    )


def test_detects_plain_and_obfuscated_insults_at_any_position(spark, model):
    toxic = [
        *INSULTS,
        "DIMWIT",
        "d i m w i t",
        "wind*bag",
        "scounndrel",
        "nincxompoop",
        "dimmwit",
    ]
    texts = [chat(1000 + i, word) for i, word in enumerate(toxic)]
    texts += [f"{make_passage('long', 50_000)} windbag"]
    clean = [
        *map(chat, range(2000, 2100)),
        "marmalade",
        "the window is dim",
        "bako " * 5000,
    ]
    scores = dict(
        score_toxicity(
            documents(spark, list(enumerate(texts + clean))), model
        ).collect()
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == set(
        range(len(texts))
    )
    assert all(0 <= score <= 1 for score in scores.values())


def test_scores_match_per_sentence_kernel_reference(spark, model):
    def margin(sentence):
        vectors = [subsequence_weights(word) for word in set(sentence.encode().split())]
        return model.bias + sum(
            weight
            * sum(x[shared] * y[shared] for shared in x.keys() & y.keys()) ** DEGREE
            for weight, y in zip(
                weights, map(subsequence_weights, model.landmarks.words)
            )
            for x in vectors
        )

    weights = model.landmarks.per_word(model.weights)
    texts = [
        chat(3000 + i, word)
        for i, word in enumerate(["", "dimwit", "windbags", "poop"])
    ]
    expected = [
        1 / (1 + math.exp(-3 * max(map(margin, text.split("."))))) for text in texts
    ]
    scores = score_toxicity(documents(spark, list(enumerate(texts))), model)
    assert [score for _, score in sorted(scores.collect())] == pytest.approx(expected)


def test_common_word_table_does_not_change_scores(spark, model):
    words = ["", "dimwit", "dixmwit", "wind bag", "unheard"]
    docs = documents(spark, [(i, chat(6000 + i, word)) for i, word in enumerate(words)])
    expected = dict(score_toxicity(docs, replace(model, common=WordTable())).collect())
    assert len(model.common) > 100
    assert dict(score_toxicity(docs, model).collect()) == pytest.approx(expected)


def test_detects_insults_with_two_inserted_characters(spark, model):
    words = ["diiimwit", "dixmwxit", "wi7ndbäag", "sscoundrell"]
    docs = documents(spark, [(i, chat(4000 + i, word)) for i, word in enumerate(words)])
    assert drop_toxic(docs, model).collect() == []


def test_detects_short_insults_with_an_insertion_unless_it_forms_a_benign_word(spark):
    short_insults = ["twit", "dolt", "dunce", "scum"]
    rows = [
        (n, chat(n, short_insults[n // 5 % 4] if n % 5 == 0 else ""))
        for n in range(200)
    ]
    rows += [(201, chat(201, "scrum")), (202, chat(202, "ounce"))]
    labels_df = make_labels_df(spark, [(n, int(n % 5 == 0)) for n, _ in rows])
    trained_model = train_toxicity(
        documents(spark, rows), labels_df, TrainingConfig(landmarks=64)
    )

    splits = [
        (word[:i], word[i:]) for word in short_insults[:3] for i in range(1, len(word))
    ]
    obfuscated = [char.join(parts) for parts in splits for char in "x7ä"]
    words = ["scrum", "ounce", "wit", "doll", *obfuscated]
    docs = documents(spark, [(i, chat(1000 + i, word)) for i, word in enumerate(words)])
    assert {
        words[row.doc_id] for row in drop_toxic(docs, trained_model).collect()
    } == set(words[:4])


def test_split_insults_get_full_score_unless_the_split_occurs_in_clean_texts(spark):
    insults = ["stupid", "idiot", "moron", "hell"]
    rows = [(n, chat(n, insults[n // 5 % 4] if n % 5 == 0 else "")) for n in range(200)]
    rows += [(201, chat(201, "he'll"))]
    labels_df = make_labels_df(spark, [(n, int(n % 5 == 0)) for n, _ in rows])
    trained_model = train_toxicity(
        documents(spark, rows), labels_df, TrainingConfig(landmarks=64)
    )

    split_insults = [
        "stu pid",
        "id.iot",
        "mo#ron",
        "h ell",
        "ST u, pid",
        "mor\non",
        "a s tupid",
    ]
    split_insults += ["stuu pid", "iid.iott", "mooo ron", "hel ll"]
    clean = ["he'll", "my id. Iot", "stu", "pid", "stu bako pid", "h el", "stuu", ""]
    texts = [*insults, *split_insults, *clean]
    docs = documents(spark, list(enumerate(texts)), partitions=1)
    scores = dict(docs.select("text", trained_model.score("text")).collect())
    assert {text for text in texts if scores[text] >= 0.5} == {*insults, *split_insults}
    assert [scores[text] for text in split_insults[:4]] == [
        scores[text] for text in insults
    ]


def test_learns_all_insults_with_fewer_landmarks_than_insults(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices("cdghijlmnpqrsvwxy", k=7)) for _ in range(80)]
    rows = [
        (n, chat(n, insults[n // 5 % 80] if n % 5 == 0 else "")) for n in range(2000)
    ]
    labels_df = make_labels_df(spark, [(n, int(n % 5 == 0)) for n, _ in rows])
    trained_model = train_toxicity(
        documents(spark, rows), labels_df, TrainingConfig(landmarks=4)
    )
    assert trained_model.landmarks.rank == len(trained_model.weights) == 4

    unseen = [(i, chat(5000 + i, word)) for i, word in enumerate(insults + [""] * 20)]
    clean_df = drop_toxic(documents(spark, unseen), trained_model)
    assert {row.doc_id for row in clean_df.collect()} == set(range(80, 100))


def test_preserves_clean_rows_including_duplicates(spark, model):
    docs = documents(
        spark, [*make_edge_case_rows(), (905, "what a windbag"), (None, "Scoundrel!")]
    )
    assert collect_multiset(drop_toxic(docs, model), "*") == collect_multiset(
        documents(spark, make_edge_case_rows()), "*"
    )
    assert collect_multiset(
        score_toxicity(documents(spark, make_edge_case_rows()[:3]), model), "score"
    ) == {(0,): 3}
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)], [(1, 1)], [(2, 0), (3, 1)]])
def test_drops_nothing_without_training_words_from_both_classes(spark, marks):
    docs = documents(spark, [(1, "you windbag"), (2, "good day"), (3, None)])
    assert (
        drop_toxic(docs, train_toxicity(docs, make_labels_df(spark, marks))).count()
        == 3
    )


def test_trains_on_two_labelled_sentences(spark):
    docs = documents(spark, [(1, "you windbag"), (2, "thank you")])
    trained_model = train_toxicity(
        docs, make_labels_df(spark, [(1, 1), (2, 0)]), TrainingConfig(mining_rounds=0)
    )
    assert collect_multiset(drop_toxic(docs, trained_model), "doc_id") == {(2,): 1}
