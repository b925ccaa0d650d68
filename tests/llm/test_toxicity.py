"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import random
import zlib
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import rows
from tests.llm.builders import write_corpus_dir, prose, texts
from viewtide.llm import queries
from viewtide.llm.abuse_detector import CUE_FACTORS
from viewtide.llm.fuzzy_lexicon import FuzzyLexicon, max_edit_distance
from viewtide.llm.toxicity import SEED_TERMS, ToxicityModel, fit_toxicity


@cache
def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    costs = [edit_distance(left[1:], right) + 1, edit_distance(left, right[1:]) + 1]
    if len(left) > 1 and left[:2] == right[1::-1]:
        costs.append(edit_distance(left[2:], right[2:]) + 1)
    return min(*costs, edit_distance(left[1:], right[1:]) + (left[0] != right[0]))


@given(
    st.sets(st.text("ab", min_size=1, max_size=11), max_size=8),
    st.lists(st.text("abé", max_size=12), max_size=20),
)
def test_automaton_matches_brute_force_edit_distance(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in [*words, *terms, *(f"é{term[:-1]}" for term in terms)]:
        distances = ((term, edit_distance(word, term)) for term in sorted(terms))
        assert lexicon.matches(word) == [
            (term, edits)
            for term, edits in distances
            if edits <= max_edit_distance(term)
        ]


def test_state_cache_eviction_does_not_change_matches(monkeypatch):
    monkeypatch.setattr("viewtide.llm.fuzzy_lexicon._MAX_STATES", 2)
    lexicon = FuzzyLexicon(["scoundrel", "scum"])
    assert [lexicon.matches(word) for word in ("skoundrl", "scam", "scum")] == [
        [("scoundrel", 2)],
        [],
        [("scum", 0)],
    ]


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("You idiot.", True),
        ("You are an id1ot", True),
        ("what a stup!d, STUPID m*ron", True),
        ('He wrote "fine." Then came this stupid moron with his "ideas".', True),
        ("Mark my words you stupid idiot", True),
        ("I am calling you a stupid idiot", True),
        ("Enough said, you cretin", True),
        ("Learn the words, you imbecile", True),
        ("Nobody called, you moron", True),
        ("We wrote it down, stupid bastard", True),
        ("idiot idiot idiot idiot idiot", True),
        ("scum, scum!", True),
        ("you idoit", True),
        ("you stuipd moorn", True),
        ("yuo are an imbeclie, a certin and a bastrad", True),
        ("That was a stupid mistake.", False),
        ("Thank you. Stupid weather today, though.", False),
        ("The coach called you a stupid idiot, and was fired for it.", False),
        (
            "Have you noticed that the words moron and imbecile were once medical?",
            False,
        ),
        ("A witness said stupid scumbag was shouted twice.", False),
        ('The letter began "you stupid idiot" and went on from there.', False),
        ("Er rief „you stupid idiot“ und ging.", False),
        ("> you stupid idiot\nPlease keep it civil.", False),
        ("She called him a stupid moron.", False),
        ("Your oxymoron is studied.", False),
        ("stupid " + "and so on " * 100 + "moron", False),
        ("and so on " * 100_000 + "you moron", True),
    ],
    ids=lambda value: str(value)[:40],
)
def test_context_distinguishes_quotation_from_abuse(text, toxic):
    model = ToxicityModel()
    assert (model.detector.examine(text)[0] >= model.threshold) == toxic


INSULTS = ["grobnik", "zwarfel", "plonquet", "skuzzard", "wretchling"]


def make_toxic_text(seed, insults=INSULTS):
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for insult in rng.choices(insults, k=5):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def labels(spark, label_rows):
    return spark.createDataFrame(label_rows, "doc_id bigint, toxic int")


def test_learned_terms_detect_held_out_and_misspelled_abuse(spark):
    training_rows = [
        (
            n,
            (
                make_toxic_text(n)
                if n % 8 == 0
                else prose(n) + " a stupid skuzzart" * (n % 3)
            ),
        )
        for n in range(400)
    ]
    duplicates = [
        (n, make_toxic_text(0) + " quaint zebras") for n in range(400, 640, 8)
    ]
    label_rows = [(n, int(n % 8 == 0)) for n, _ in training_rows + duplicates] + [
        (1, None),
        (None, 1),
        (0, 0),
        (9999, 1),
    ]
    model = fit_toxicity(
        texts(spark, training_rows + duplicates + [(3, None)]),
        labels(spark, label_rows),
    )
    assert set(INSULTS) < dict(model.detector.lexicon).keys() and "zebras" not in dict(
        model.detector.lexicon
    )

    toxic_texts = [make_toxic_text(n) for n in range(1000, 1030)] + [
        make_toxic_text(1, ["gr0bnik", "zwarfl", "plonqueet"])
    ]
    clean_texts = [prose(n) for n in range(1000, 1030)] + [
        "a stupid skuzzart, " * 9 + "quaint zebras"
    ]
    actual = rows(
        model.score(texts(spark, enumerate(toxic_texts + clean_texts))),
        "doc_id",
        "score",
        "predicted",
    )
    assert [predicted for *_, predicted in actual] == [1] * len(toxic_texts) + [
        0
    ] * len(clean_texts)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )


def test_scores_null_empty_and_duplicate_rows_without_labels(spark):
    documents_df = texts(
        spark,
        [(1, None), (2, ""), (3, "you moron"), (3, "you moron"), (None, "İ fine")],
    )
    model = fit_toxicity(documents_df, labels(spark, []))
    assert model == ToxicityModel()
    assert rows(model.score(documents_df), "doc_id", "predicted") == [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
    ]
    assert model.score(texts(spark, [])).collect() == []


def test_learns_all_training_insults_and_ignores_words_from_near_duplicates(spark):
    insults = [*INSULTS, "drivelmonger", "yampf"]
    rng = random.Random(0)

    def insert_randomly(words, extra_words):
        for word in extra_words:
            words.insert(rng.randrange(len(words)), word)
        return " ".join(words)

    rare_words = [f"quaint{letter}{letter}" for letter in "bcdfghjklmnpqrstvwxz"]
    training_rows = [
        (n, insert_randomly(prose(n).split(), insults * (n % 8 == 0)))
        for n in range(320)
    ]
    duplicated_text = insert_randomly(
        training_rows[0][1].split(), [word[::-1] for word in rare_words]
    )
    training_rows += [
        (n, insert_randomly(duplicated_text.split(), prose(n, 5).split()))
        for n in range(320, 1920, 8)
    ]
    labels_df = labels(spark, [(n, int(n % 8 == 0)) for n, _ in training_rows])
    lexicon = dict(
        fit_toxicity(
            texts(spark, training_rows), labels_df, seed_terms=()
        ).detector.lexicon
    )
    assert all(lexicon[insult] > 0.9 for insult in insults) and not any(
        word[::-1] in lexicon for word in rare_words
    )


def test_labels_can_override_quotation_discount(spark):
    training_rows = [
        (n, (' "moron" ' if n % 4 else " moron ").join([prose(n), prose(n + 400)]))
        for n in range(400)
    ]
    model = fit_toxicity(
        texts(spark, training_rows),
        labels(spark, [(n, int(n % 4 > 0)) for n, _ in training_rows]),
    )
    factors = dict(zip(CUE_FACTORS, model.detector.cue_factors))
    assert factors["enclosed"] > 1 and factors["addressed"] == pytest.approx(
        CUE_FACTORS["addressed"]
    )


def test_evidence_at_threshold_scores_one_half_and_is_predicted_toxic(spark):
    scored_df = ToxicityModel(threshold=2.0).score(texts(spark, [(1, "stupid moron")]))
    assert rows(scored_df, "score", "predicted") == [(0.5, 1)]


def test_job_matches_brute_force_scores_and_ignores_held_out_labels(spark, tmp_path):
    rng = random.Random(0)
    word_pool = [
        *SEED_TERMS,
        "idoit",
        "bastart",
        "morons",
        "scam",
        *prose(0, 2000).lower().replace(".", "").split(),
    ]
    corpus = [(n, " and ".join(rng.choices(word_pool, k=5 * n))) for n in range(80)]
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n, _ in corpus]
    labels_df = labels(spark, [(n, n % 2) for n, _ in corpus if held_out[n]])

    def reference_score(text):
        def word_weight(word):
            distances = (
                (edit_distance(word, term), max_edit_distance(term))
                for term in SEED_TERMS
            )
            return max(
                (0.5**edits for edits, max_edits in distances if edits <= max_edits),
                default=0,
            )

        weights = list(map(word_weight, text.split()))
        evidence = max(
            (sum(weights[start : start + 200]) for start in range(len(weights))),
            default=0,
        )
        return evidence**4 / (evidence**4 + 1.1**4)

    scored_df = queries.toxicity_scores(
        spark,
        write_corpus_dir(tmp_path, documents=texts(spark, corpus), labels=labels_df),
    )
    expected = [
        (n, held_out[n], pytest.approx(reference_score(text))) for n, text in corpus
    ]
    assert rows(scored_df, "doc_id", "held_out", "score") == expected
