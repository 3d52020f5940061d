from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import documents, random_text, with_conflicting_columns
from tests.support import make_df, collect_sorted
from tripledger.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    with_language,
)
from tripledger.llm.text_cnn import NetworkSettings, train_network
from tripledger.llm.toxicity import (
    ToxicitySettings,
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity_model,
    with_toxicity,
)
from tripledger.llm.training import SampleLimits, collect_balanced_sample

# Synthetic languages with mostly overlapping alphabets.
ALPHABETS = {"aa": "aeinrstlkä", "bb": "aeinrstlqé", "cc": "aeinrstljñ"}

# Nonsense words used as placeholders for insults.
TOXIC_WORDS = ["zorblax", "quibnit", "fnarg"]
VOCABULARY = random_text(Random(0), 400).split()


def make_language_samples(
    rng: Random, num_samples: int, length_range: tuple[int, int]
) -> list[tuple]:
    languages = rng.choices(list(ALPHABETS), weights=[6, 3, 1], k=num_samples)
    return [
        (i, random_text(rng, rng.randint(*length_range), ALPHABETS[lang]), lang)
        for i, lang in enumerate(languages)
    ]


def make_comment(rng: Random, is_toxic: bool) -> str:
    words = rng.choices(VOCABULARY, k=rng.randint(5, 80))
    words += rng.choices(TOXIC_WORDS, k=2 * is_toxic)
    return " ".join(rng.sample(words, len(words)))


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [(f"text {i}", "rare" if i < 12 else "usual") for i in range(900)]
    rows += [(None, "rare"), ("unlabelled", None), ("x" * 5000, "rare"), *rows]
    examples = make_df(spark, {"text": "string", "label": "string"}, rows)
    sample = collect_balanced_sample(
        examples, SampleLimits(texts=60, characters=1000), seed=0
    )
    assert len(set(sample)) == len(sample) == 59
    assert Counter(label for _, label in sample)["rare"] == 12
    assert (
        collect_balanced_sample(examples.repartition(3), SampleLimits(60, 1000), seed=0)
        == sample
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = make_language_samples(Random(1), 1200, (1, 6))
    rows += [(-1, None, "aa"), (-2, "123", "dd"), (-3, "abc", None)]
    return fit_language_model(with_conflicting_columns(documents(spark, rows)))


def test_language_model_classifies_held_out_texts_with_sparse_weights(language_model):
    held_out = make_language_samples(Random(2), 300, (15, 40))
    assert all(language_model.predict(text)[0] == lang for _, text, lang in held_out)
    assert language_model.languages == tuple(ALPHABETS)
    seen_mask = language_model.idf < language_model.idf.max()
    assert not language_model.weights[~seen_mask].any()
    assert (language_model.weights[seen_mask] == 0).mean() > 0.3


def test_confidence_matches_accuracy_on_short_texts(language_model):
    held_out = make_language_samples(Random(3), 1500, (1, 6))
    predictions, scores = zip(
        *(language_model.predict(text) for _, text, _ in held_out)
    )
    accuracy = np.mean([lang == row[2] for lang, row in zip(predictions, held_out)])
    assert 0.8 < accuracy < 1 and np.mean(scores) == pytest.approx(accuracy, abs=0.03)


def test_language_id_handles_edge_case_rows(spark, language_model):
    long_text = f"{random_text(Random(4), 500, ALPHABETS['aa'])} {random_text(Random(4), 100_000, ALPHABETS['bb'])}"
    rows = [(0, None), (1, ""), (2, "12 ?! 🚕"), (2, "12 ?! 🚕"), (None, long_text)]
    corpus = with_conflicting_columns(documents(spark, rows))
    actual = collect_sorted(
        with_language(corpus, language_model), "lang_pred", "lang_score"
    )
    assert actual == [("bb", pytest.approx(1, abs=0.1)), *[("und", 0)] * 4]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(0, "a", "aa")], ("aa", 1))]
)
def test_language_model_handles_minimal_training_data(spark, rows, expected):
    model = fit_language_model(
        documents(spark, rows), LanguageSettings(feature_bits=10)
    )
    assert model.predict("anything") == expected
    assert with_language(documents(spark, []), model).collect() == []


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = Random(5)
    rows = [
        (i, make_comment(rng, i % 5 == 0), "aa" if i < 280 else None)
        for i in range(300)
    ]
    label_rows = [(i, int(i % 5 == 0)) for i in range(302)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 0),
    ]
    labels = make_df(spark, {"doc_id": "bigint", "toxic": "int"}, label_rows)
    corpus = documents(spark, rows + [(300, None, "aa"), (None, "x", "aa")])
    return fit_toxicity_model(
        with_conflicting_columns(corpus), with_conflicting_columns(labels)
    )


def test_toxicity_model_classifies_held_out_texts(spark, toxicity_model):
    rng = Random(6)
    corpus = documents(
        spark, [(i, make_comment(rng, i < 50), "aa") for i in range(300)]
    )
    predictions = collect_sorted(
        with_toxicity(corpus, toxicity_model), "doc_id", "rejected", "toxicity"
    )
    assert all(
        rejected == (doc_id < 50) and 0 <= score <= 1
        for doc_id, rejected, score in predictions
    )
    assert set(toxicity_model.thresholds) == {"aa"}


def test_wide_conv_filters_learn_toxic_phrase_of_benign_words():
    def make_text(rng: Random, label: int) -> str:
        parts = rng.choices(VOCABULARY[:30], k=8) + (
            ["get lost"] if label else ["lost get"]
        )
        return " ".join(rng.sample(parts, len(parts)))

    rng = Random(7)
    network = train_network(
        [(make_text(rng, i % 2), i % 2) for i in range(400)], NetworkSettings()
    )
    assert all(
        (network.score(make_text(rng, i % 2)) > 0.5) == i % 2 for i in range(100)
    )


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    scores = {
        "mild": (0.105, 0.405),
        "harsh": (0.855, 0.95),
        "plain": (0.1, 0.9),
        None: (0.9, 1.0),
    }
    rows = [
        (lang, label, pair[label]) for lang, pair in scores.items() for label in (0, 1)
    ] * 20
    schema = {"lang": "string", "label": "int", "toxicity": "double"}
    scored_df = make_df(spark, schema, rows + [("rare", 0, 0.9), ("rare", 1, 0.99)])
    assert calibrate_thresholds(scored_df, ToxicitySettings()) == {
        "mild": 0.4,
        "harsh": 0.86,
        "plain": 0.7,
    }


def test_drop_toxic_handles_edge_case_rows(spark, toxicity_model):
    long_text = " ".join(Random(8).choices(VOCABULARY, k=100_000))
    clean_rows = [
        (0, None),
        (1, "", "zz"),
        (2, long_text),
        (None, "fine"),
        (None, "fine"),
    ]
    toxic_rows = [
        (2, f"{long_text} {' '.join(TOXIC_WORDS)}"),
        (None, "Zorblax, FNARG!"),
    ]
    result_df = drop_toxic(
        with_conflicting_columns(documents(spark, clean_rows + toxic_rows)),
        toxicity_model,
    )
    assert collect_sorted(result_df) == collect_sorted(
        with_conflicting_columns(documents(spark, clean_rows))
    )


def test_toxicity_model_without_labels_rejects_nothing(spark):
    corpus = documents(spark, ["zorblax"])
    model = fit_toxicity_model(
        corpus, make_df(spark, {"doc_id": "bigint", "toxic": "int"}, [])
    )
    assert collect_sorted(with_toxicity(corpus, model), "toxicity", "rejected") == [
        (0, False)
    ]
    assert drop_toxic(documents(spark, []), model).collect() == []
