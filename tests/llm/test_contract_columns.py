"""Results of the corpus jobs against plain Python. The texts, and the addresses and
numbers in them, are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from bidlens.llm import queries, tables

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def write_documents(spark, folder, texts):
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def is_card(match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()][::-1]
    total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
    return 13 <= len(digits) <= 19 and total % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m) <= 15),
}


def base_spans(text: str) -> list[str]:
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, (pattern, check) in KINDS.items()
        for m in re.finditer(pattern, text)
        if check(m[0])
    ]


def test_personal_data_matches_plain_patterns_also_in_long_logs(spark, tmp_path):
    random = np.random.default_rng(4)
    parts = ["10.0.0.1", "a.b@c.de", "é@x.y", "4111 1111 1111 1111", "+49 (30) 1234567", "300.1.1.1", "7", ".", "@", "-", " ", "\n", "é", "😀"]
    texts = [None, "", *["".join(random.choice(parts, n)) for n in random.integers(1, 40, 300)]]
    texts += ["é 10.1.2.3 a@b.cd\n" * n for n in (255, 256, 257, 50_000)]
    folder = write_documents(spark, tmp_path, texts)
    rows = queries.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = base_spans(texts[r["doc_id"]] or "")
        assert r["base_sha256"] == sha256(",".join(spans))
        assert r["spans"].split(",")[: len(spans)] == (spans or r["spans"].split(",")[:0])
        assert [r[f"n_{kind}"] for kind in KINDS] == [sum(s.startswith(kind) for s in spans) for kind in KINDS]
        assert r["n_secret"] == r["spans"].count("secret:")


@pytest.mark.parametrize("hot", [1, 1000], ids=["no hot key", "all keys hot"])
def test_shared_lines_and_equal_texts(spark, tmp_path, monkeypatch, hot):
    monkeypatch.setattr(tables, "HOT", hot)
    random = np.random.default_rng(6)
    lines = ["", "short", "A line that is long enough", " a LINE that is long enough\t", "Another line of some length", "É" * 20]
    texts = [None, "", *["\n".join(random.choice(lines, n)) for n in random.integers(1, 5, 60)]]
    texts += ["a  b", "a b", "ab", " a b", "\n"]
    folder = write_documents(spark, tmp_path, texts)

    keys = [[x.strip(SPACE).translate(LOWER) for x in (t or "").split("\n")] for t in texts]
    holders = {k: [i for i, own in enumerate(keys) if k in own] for own in keys for k in own}
    for r in queries.drop_shared_lines(spark, folder).collect():
        i = r["doc_id"]
        stays = [len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == i for k in keys[i]]
        kept = "\n".join(line for line, stay in zip((texts[i] or "").split("\n"), stays) if stay)
        assert tuple(r) == (i, len(stays), stays.count(False), sha256(kept))

    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    rows = queries.exact_duplicates(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        i = r["doc_id"]
        group = [j for j, p in enumerate(plain) if p == plain[i]]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert tuple(r) == (i, keep, len(group), i == keep, sha256(plain[i]))


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares by weight, where what lies above three times a source's size is
    shared again among the others until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        free = sum(w for s, w in weights.items() if s not in full)
        targets = {s: 3.0 * sizes[s] if s in full else rest * w / free for s, w in weights.items()}
        above = {s for s, t in targets.items() if s not in full and t > 3 * sizes[s]}
        if not above:
            return targets
        full |= above


def test_mix_takes_each_source_to_its_target(spark, tmp_path):
    random = np.random.default_rng(8)
    sources = random.choice(["a", "B", "é", "c", ""], 400, p=[0.02, 0.5, 0.03, 0.4, 0.05])
    rows = [(i, "w x \t" * int(random.integers(0, 30)), str(s)) for i, s in enumerate(sources)]
    rows += [(400, None, "a"), (401, "one two", None), (402, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, _ in rows}
    sizes = {s: sum(words[i] for i, _, own in rows if own == s) for s in {s for _, _, s in rows}}
    targets = plain_targets(sizes)

    result = queries.mix_sources(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in result) == list(range(len(rows)))
    taken = dict.fromkeys(sizes, 0)
    for r in result:
        source = rows[r["doc_id"]][2]
        assert (r["size"], r["source_size"]) == (words[r["doc_id"]], sizes[source])
        assert r["target"] == pytest.approx(targets[source])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    largest = max(words.values())
    assert all(abs(taken[s] - targets[s]) <= largest for s in sizes)
    again = queries.mix_sources(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {r["doc_id"]: r["taken"] for r in result}


def test_language_model_counts_and_base_scores(spark, tmp_path):
    random = np.random.default_rng(9)
    texts = [None, "", *[" ".join(random.choice(["The", "the", "Ä", "cat", "sat", f"w{i}"], 12)) for i in range(60)]]
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), "<end>"] for t in texts]
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(token for own, out in zip(tokens, held_out) if not out for token in own)
    total = sum(counts.values())

    rows = queries.language_model_scores(spark, write_documents(spark, tmp_path, texts)).collect()
    assert len(rows) == len(texts) and any(held_out)
    for r in rows:
        own = tokens[r["doc_id"]]
        known = sum(counts[t] > 0 for t in own)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[r["doc_id"]], len(own), known, total)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert r["score"] < 0


@pytest.mark.parametrize("job, label, threshold", [("quality_scores", "quality", 0.5), ("toxicity_scores", "toxic", 0.7)])
def test_scores_never_learn_from_held_out_labels(spark, tmp_path, job, label, threshold):
    random = np.random.default_rng(10)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    marked = [i % 2 for i in range(120)]
    texts = [" ".join([*random.choice(words, 20), *["grobnik"] * (3 * m), *random.choice(words, 5)]) for m in marked]
    held_out = [zlib.crc32(str(i).encode()) % 3 == 1 for i in range(len(texts))]
    scores = []
    for name, flip in (("plain", 0), ("flipped", 1)):
        folder = write_documents(spark, tmp_path / name, [*texts, None, ""])
        labels = [(i, m ^ (flip & held_out[i]), m ^ (flip & held_out[i])) for i, m in enumerate(marked)]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        rows = {r["doc_id"]: r for r in getattr(queries, job)(spark, folder).collect()}
        assert len(rows) == len(texts) + 2
        for i, r in rows.items():
            assert r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1)
            assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= threshold)
        scores.append({i: r["score"] for i, r in rows.items()})
    assert scores[0] == pytest.approx(scores[1])
    assert np.mean([(scores[0][i] >= threshold) == marked[i] for i in range(len(texts)) if held_out[i]]) > 0.9
