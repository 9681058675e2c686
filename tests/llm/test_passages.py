"""Benchmark passages against a plain edit-distance search. All texts are made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import pytest

from bidlens.llm import decontamination
from bidlens.llm.textarrays import text_blocks


def matches(documents, passages):
    index = decontamination.index_passages(list(range(len(passages))), passages)
    blocks = text_blocks(pa.array(documents, pa.large_string()))
    return {(row, item): edits for texts in blocks for row, item, edits in decontamination.find_passages(texts, index)}


def least_edits(passage: str, text: str) -> int:
    """Fewest edits between the passage and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (letter != other), last[j] + 1, row[-1] + 1))
    return min(row)


def test_edits_match_a_plain_search():
    random = np.random.default_rng(8)
    letters = list("abcdefgh ")
    passages = [" ".join("".join(random.choice(letters, n)).split()) for n in (30, 60, 60, 90)]
    documents = []
    for i in range(60):
        text = list(passages[i % 4])
        for _ in range(random.integers(0, 7)):
            at = random.integers(0, len(text))
            text[at : at + random.integers(0, 2)] = random.choice(letters, random.integers(0, 2))
        documents.append(" ".join(f"{''.join(random.choice(letters, 20))}{''.join(text)}{''.join(random.choice(letters, 9))}".split()))
    found = {pair: edits for pair, edits in matches(documents, passages).items() if edits is not None}
    expected = {}
    for row, text in enumerate(documents):
        edits = least_edits(passages[row % 4], text)
        if edits <= len(passages[row % 4]) * decontamination.EDIT_RATE:
            expected[row, row % 4] = edits
    assert found == expected and len(set(expected.values())) > 2


def test_whitespace_around_a_passage_and_short_passages():
    passages = ["the quick fox\n", " \tfox ", "fox", "ox", "", " ", "füchse", "quick fo"]
    documents = ["so the quick fox", "so the quick  fox.", "Füchse, foxes".lower(), "", "fox"]
    assert matches(documents, passages) == {
        (0, 0): 0, (1, 0): 0, (0, 1): 0, (0, 2): 0, (1, 1): 0, (1, 2): 0, (2, 6): 0, (4, 1): 0, (4, 2): 0,
    }


@pytest.mark.parametrize("unit", ["-", "=-", "| --- | ----- "])
def test_ruled_lines_cost_little_and_tell_nothing(unit):
    prose = "which of these rivers flows through the largest number of countries"
    passage = f"{prose}\n{unit * 300}\nanswer with one name only"
    documents = [unit * 20_000, f"before {passage} after", f"{unit * 9_000} {prose} {unit * 9_000}"]
    began = time.monotonic()
    found = matches(documents, [passage])
    assert found.pop((1, 0)) == 0
    assert (0, 0) not in found
    assert time.monotonic() - began < 20
