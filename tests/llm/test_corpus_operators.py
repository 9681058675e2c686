"""Corpus operators on small rows made up for the tests, against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bidlens.llm import (
    decontamination,
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    personal_data,
    quality,
    token_counts,
    toxicity,
)
from bidlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, words string"
WORDS = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


#: Null, empty and blank texts, repeated rows, a null id, and a long text.
ODD = [
    (1, None, "en", "a", None, "x", "y"),
    (2, "", None, None, 0, None, None),
    (3, " \n\t ", "en", "a", 4, "x", "y"),
    (4, prose(1, 60), "en", "a", 1, "x", "y"),
    (4, prose(1, 60), "en", "a", 1, "x", "y"),
    (None, prose(2, 40), "en", "b", 1, "x", "y"),
    (6, prose(3, 30_000), "en", "b", 1, "x", "y"),
]


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def texts(spark, *values):
    return documents(spark, [(i, t, "en", "s", None, None, None) for i, t in enumerate(values)])


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_every_operator_takes_odd_rows_and_clashing_columns(spark, rows):
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(4, 1, 0), (6, 0, 1)] if rows else [], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, None), (2, "short"), (3, prose(3, 30))], "item_id long, text string")
    n = len(rows)
    assert quality.score(docs, quality.fit_voters(docs, labels)).count() == n
    assert toxicity.score(docs, toxicity.fit_machine(docs, labels)).count() == n
    assert exact_dedup.duplicate_groups(docs, slots=64).count() == n
    assert near_dedup.near_duplicate_classes(docs).count() == n
    assert personal_data.find_personal_data(docs).count() == n
    assert [r["doc_id"] for r in decontamination.passage_matches(docs, benchmark).collect()] == [6][:n]
    for changed in (
        line_dedup.drop_shared_lines(docs),
        near_dedup.drop_near_duplicates(docs),
        decontamination.drop_contaminated(docs, benchmark),
        mixing.mix_sources(docs),
    ):
        assert changed.columns == docs.columns
        assert changed.count() <= 3 * n


def test_lines_stay_in_the_largest_document_only(spark):
    shared = "A line that many documents share"
    docs = texts(spark, f"one\n {shared} ", f"{shared.upper()}\ntwo\n{shared}", f"{shared}\n{shared}", "short\nshort")
    kept = {r["doc_id"]: r["text"] for r in line_dedup.drop_shared_lines(docs).collect()}
    assert kept == {0: "one", 1: "two", 2: f"{shared}\n{shared}", 3: "short\nshort"}


@pytest.mark.parametrize("slots", [1, 1 << 20])
def test_exact_duplicates_do_not_depend_on_the_filter_size(spark, slots):
    docs = texts(spark, "a b", "ab", "a  b", "c", None, " ")
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.duplicate_groups(docs, slots).collect()}
    assert found == {
        0: (2, 3, False), 1: (2, 3, False), 2: (2, 3, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True),
    }


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "w " * int(rng.integers(1, 60)), "en", "abcd"[min(3, i % 9)], None, None, None) for i in range(3000)]
    copies = mixing.mix_copies(documents(spark, rows)).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in copies:
        taken[r["source"]] += r["copies"] * r["size"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 60 for s in size)
    assert sorted(map(tuple, copies)) == sorted(map(tuple, mixing.mix_copies(documents(spark, rows)).collect()))


@pytest.mark.parametrize("block", [4, 256])
def test_near_duplicate_classes_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = np.random.default_rng(3)
    base = [prose(s, 120).split() for s in range(12)]
    rows = []
    for i in range(150):
        words = list(base[i % 12])
        for place in rng.integers(0, len(words), int(rng.integers(0, 7))):
            words[place] = "changed"
        rows.append(" ".join(words))
    runs = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(texts(spark, *rows)).collect()}
    assert [found[i] for i in range(len(rows))] == root


def test_near_duplicates_can_repeat_a_part(spark):
    rows = []
    for seed in range(12):
        part, rest = prose(seed, 24), prose(seed + 100, 80)
        rows += [f"{part} {rest}", f"{part} " * 10 + rest]
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(texts(spark, *rows)).collect()}
    assert found == {i: i - i % 2 for i in range(24)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_passages_are_found_with_few_edits_only(spark):
    passage = prose(1, 40)
    few = passage.replace("w", "W", 9)[:50] + "x" + passage[51:90] + passage[92:]
    half = passage[: len(passage) // 2] + prose(9, 20)
    docs = texts(spark, f"{prose(2, 50)} {passage}", f"{few}\n{prose(3, 9)}", half, prose(4, 300))
    benchmark = spark.createDataFrame([(7, passage), (8, prose(5, 40))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.passage_matches(docs, benchmark).collect()}
    assert found == {(0, 7): 0, (1, 7): 3}


def test_passages_are_found_with_lines_cut_out(spark):
    lines = [prose(s, 12) for s in range(1, 8)]
    passage = "\n".join(lines)
    cut = "\n".join([prose(20, 30), *lines[:3], *lines[4:], prose(21, 30)])
    short = "\n".join([prose(22, 30), lines[2], prose(23, 30)])
    ends = f"{passage[:70]} {prose(26, 20)} {passage[-70:]}"
    docs = texts(spark, cut, short, f"{prose(24, 9)} {passage}", "\n".join(lines[4:]), ends)
    benchmark = spark.createDataFrame([(7, passage), (8, prose(25, 40))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.passage_matches(docs, benchmark).collect()}
    assert found == {(0, 7): None, (2, 7): 0, (3, 7): None, (4, 7): None}
    assert [r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [1]


@pytest.mark.parametrize("block_tokens", [3, 7, 1000])
def test_token_counts_do_not_depend_on_the_block_size(spark, block_tokens):
    vocabulary = {bytes([b]): b for b in range(256)}
    values = ["abc", None, "", "a longer text than any block", "x" * 14, "é"]
    blocks = token_counts.write_token_blocks(texts(spark, *values), vocabulary, block_tokens)
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(blocks, 256).collect()}
    assert found == {i: len((t or "").encode()) for i, t in enumerate(values)}


def test_personal_data_spans(spark):
    # Addresses, numbers and the password are made up for the test.
    text = "é a.b@x.org_c@y.org 1.2.3.4 300.1.1.1 and 4111 1111 1111 1111 +1 (555) 010-9999 password=7602ad27cf5550de1c"
    plain = [f"ordinary-word{i} version-2024-release" for i in range(30)]
    secret = [f"password={i:018x}" for i in range(10**18, 10**18 + 30)]
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(texts(spark, text, *plain, *secret)).collect()}
    base = [(s["kind"], text[s["start"] : s["end"]]) for s in rows[0]["base"]]
    assert base == [
        ("email", "a.b@x.org"), ("email", "_c@y.org"), ("ip", "1.2.3.4"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert [text[s["start"] : s["end"]] for s in rows[0]["secrets"]] == ["password=7602ad27cf5550de1c"]
    assert not any(rows[i]["secrets"] for i in range(1, 31))


@pytest.mark.parametrize("cached", [3, 65_535])
def test_language_model_chances_sum_to_one_whatever_is_cached(spark, cached):
    docs = [(i, prose(i, 60) + " of the", i % 5 > 0) for i in range(30)]
    docs += [(30, "of neverseen", False), (31, "neverseen of", False), (32, None, False), (33, "the of", False)]
    pairs, words = defaultdict(int), defaultdict(int)
    for _, text, training in docs:
        for before, token in pairs_in(text) if training else []:
            pairs[before, token] += 1
            words[token] += 1
    found = defaultdict(int)
    for n in pairs.values():
        found[n] += 1
    factors = language_model.good_turing(found)
    places = sum(words.values()) + len(words) + 1

    def chance(before: str, token: str) -> float:
        kept = {t: n * (factors[n] if n <= 5 else 1) / (words.get(before, 0) + 1) for (b, t), n in pairs.items() if b == before}
        rest = places - sum(words[t] + 1 for t in kept)
        return kept.get(token) or (1 - sum(kept.values())) * (words.get(token, 0) + 1) / rest

    words = dict(words)
    for before in ("", "of", "the", "neverseen", *WORDS[:9]):
        assert abs(sum(chance(before, t) for t in [*words, "neverseen"]) - 1) < 1e-9
    frame = spark.createDataFrame(docs, "doc_id long, text string, training boolean")
    scores, tokens = language_model.score(frame, cached)
    assert tokens == sum(words.values())
    scores = {r["doc_id"]: r for r in scores.collect()}
    assert len(scores) == len(docs)
    for i, text, _ in docs:
        asked = pairs_in(text)
        assert abs(scores[i]["score"] - sum(np.log10(chance(*p)) for p in asked)) < 1e-8
        assert abs(scores[i]["base_score"] - sum(np.log10((words.get(t, 0) + 1) / places) for _, t in asked)) < 1e-8
        assert (scores[i]["n_tokens"], scores[i]["n_known"]) == (len(asked), sum(words.get(t, 0) > 0 for _, t in asked))


def pairs_in(text: str | None) -> list[tuple[str, str]]:
    """The pairs of a text, with "" for the end."""
    tokens = [*(text or "").split(), ""]
    return list(zip(["", *tokens], tokens))


def test_rows_of_one_document_stay_or_go_together(spark):
    text = prose(40, 50)
    rows = [(7, text), (7, text), (3, text), (3, text), (5, prose(41, 50)), (5, prose(41, 50)), (9, None)]
    docs = documents(spark, [(i, t, "en", "s", None, None, None) for i, t in rows])
    kept = near_dedup.drop_near_duplicates(docs).select("doc_id").collect()
    assert sorted(r["doc_id"] for r in kept) == [3, 3, 5, 5, 9]


def test_toxicity_tolerates_changed_and_inserted_letters():
    # The insults are made up for the test.
    insults = ["grobnik", "flarpwit"]
    toxic = [f"{prose(i, 30)} {insults[i % 2]} {prose(i + 500, 9)}" for i in range(60)]
    clean = [prose(i + 1000, 40) for i in range(60)]
    machine = toxicity.fit(toxic + clean, np.arange(120) < 60)
    probe = ["you grobnik", "you g-r-o-b-n-i-k", "you g r o b n i k", "such flarpwits", prose(7777, 50), "", None]
    (block,) = toxicity.text_blocks(pa.array(probe))
    assert ((machine.scores(block) >= 0.7) == [True, True, True, True, False, False, False]).all()


def test_quality_vote_on_unseen_texts():
    good = [prose(i, 60) for i in range(80)]
    junk = [re.sub(" ", "$$$ ", prose(i + 500, 60)).upper() for i in range(80)]
    voters = quality.fit(good[:50] + junk[:50], np.arange(100) < 50, 0.5)
    (block,) = quality.text_blocks(pa.array(good[50:] + junk[50:]))
    assert ((voters.scores(block) >= 0.5) == (np.arange(60) < 30)).all()
