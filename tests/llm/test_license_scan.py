import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from tests.llm.corpora import (
    documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from tripledger.llm.license_scan import scan_licenses
from tripledger.llm.license_templates import TEMPLATES, LICENSE_TEXTS


def count_bigrams(text: str) -> Counter:
    return Counter(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def reference_scan(texts: list[str], threshold: float) -> dict[tuple, float]:
    """Find license matches by scoring every passage against every template, without pruning."""
    templates = [
        (name, count_bigrams(text)) for name in TEMPLATES for text in TEMPLATES[name]
    ]
    best_scores = {}
    for doc_id, text in enumerate(texts):
        splits = (
            re.split(delimiter, text) for delimiter in (r"\n\n", r"\n", r"\n|[.!?] ")
        )
        for bigrams in map(count_bigrams, {text}.union(*splits)):
            neg_dice, name = min(
                (
                    -2
                    * (bigrams & template).total()
                    / (bigrams.total() + template.total()),
                    name,
                )
                for name, template in templates
            )
            if name and -neg_dice >= threshold:
                best_scores[doc_id, name] = max(
                    -neg_dice, best_scores.get((doc_id, name), 0)
                )
    return best_scores


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng = Random(6)
    texts = []
    for template in rng.sample(
        [text for variants in TEMPLATES.values() for text in variants], 50
    ):
        words = [word for word in template.split(" ") if rng.random() > 0.06]
        texts.append(" ".join(words + [random_text(rng, rng.randint(0, len(words)))]))
    result_df = scan_licenses(documents(spark, texts), threshold=threshold)
    actual = {
        (doc_id, name): dice
        for doc_id, name, dice in collect_sorted(result_df, "doc_id", "license", "dice")
    }
    assert len(actual) > 10 and actual == pytest.approx(
        reference_scan(texts, threshold)
    )
    assert not uses_python_udf(result_df)


def test_detects_licenses_at_file_paragraph_line_and_sentence_level(spark):
    filler = random_text(Random(7), 400)
    expected = {
        f"Copyright (c) 2020 Somebody\n{LICENSE_TEXTS['BSD-3-Clause']}": "BSD-3-Clause",
        f"{filler}\n{LICENSE_TEXTS['MIT'].upper()}\n{filler}": "MIT",
        f"{filler}\nLicensed under CC BY-NC 4.0.\n{filler}": "CC-BY-NC-4.0",
        f"{filler}. Released under the MIT licence. {filler}": "MIT",
        f"{filler}\nMy driving license is under the seat.": None,
    }
    actual = collect_sorted(
        scan_licenses(documents(spark, expected)), "doc_id", "license"
    )
    assert actual == [
        (doc_id, name) for doc_id, name in enumerate(expected.values()) if name
    ]


def test_handles_edge_case_rows_and_ties(spark):
    notice = "use it as you like"
    long_text = f"{random_text(Random(1), 100_000)}\n{notice}"
    rows = [(0, None), (1, ""), (2, "use"), (3, notice), (3, notice), (None, long_text)]
    templates = {"b": [notice], "a": [notice], "empty": [""]}
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), templates
    )
    assert collect_sorted(result_df, "doc_id", "license", "dice") == [
        (3, "a", 1),
        (None, "a", 1),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0
