"""Vector codes, lexical search and repeated passages against brute force, on small rows
made up for the tests, and on the tables of the corpus jobs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from bidlens.llm import lexical_search, queries, repeated_passages, vector_codes
from bidlens.llm.repeated_passages import Automaton
from bidlens.llm.tables import join_totals

DOCS = "doc_id long, text string, row string, words string, id string"
SPACE = "\t\n\x0b\x0c\r "
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def documents(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], DOCS)


def prose(seed, n, kinds=400):
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, kinds, n)]


# ------------------------------------------------------------ vector codes


def plain_codes(vectors, rounds=vector_codes.ROUNDS):
    whole = np.floor(np.array(vectors, float) * 1024).astype(np.int64)
    codes, error, books = [], 0, []
    for part in np.split(whole, 4, axis=1):
        book = part[:256].copy()
        for _ in range(rounds):
            near = ((part[:, None] - book[None]) ** 2).sum(-1).argmin(1)
            for k in set(near):
                book[k] = part[near == k].sum(0) // (near == k).sum()
        near = ((part[:, None] - book[None]) ** 2).sum(-1).argmin(1)
        codes.append(near)
        error = error + ((part - book[near]) ** 2).sum(1)
        books.append(book)
    return ["".join(f"{c[i]:02x}" for c in codes) for i in range(len(whole))], error.tolist(), np.stack(books)


def test_codes_equal_plain_k_means_with_ties_copies_and_unusable_vectors(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(0, 0.2, (700, 8)).astype(np.float32)
    vectors[300:400] = vectors[5]
    vectors[400:500] = np.round(vectors[400:500] * 4) / 4
    labels = [None if i % 3 == 0 else i % 2 for i in range(700)]
    rows = [(i, [float(x) for x in v], label, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(-3, None, 1, "x"), (-2, [float("nan")] + [0.0] * 7, 1, "x"), (-1, [None] + [0.0] * 7, 1, "x"), (900, [1.0] * 4, 1, "x")]
    df = spark.createDataFrame(rows + odd + [(901, [float("inf")] * 8, 1, "x")], "vec_id long, embedding array<float>, label int, code string")
    codes, books = vector_codes.encode(df.repartition(3))
    got = {r["vec_id"]: r for r in codes.collect()}
    expected, errors, plain = plain_codes(vectors)
    assert (books == plain).all() and len(got) == 700
    by_label = Counter()
    for label, error in zip(labels, errors):
        by_label[label] += error
    for i in range(700):
        assert (got[i]["code"], got[i]["error"], got[i]["label_error"]) == (expected[i], errors[i], by_label[labels[i]])


def test_codes_of_few_and_of_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int"
    codes, _ = vector_codes.encode(spark.createDataFrame([(2, [0.5] * 4, 1), (1, [0.25] * 4, 1)], schema))
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in codes.collect()) == [(1, "00000000", 0), (2, "01010101", 0)]
    assert vector_codes.encode(spark.createDataFrame([], schema))[0].count() == 0


# ------------------------------------------------------------ lexical search


def plain_search(docs, items, top):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counts = [(i, Counter(terms(text))) for i, text, *_ in docs if terms(text)]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item in sorted({i for i, _ in items}):
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n // length
            wanted = {t for i, text in items if i == item for t in terms(text)}
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in wanted & set(c)}
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items())
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return found


@pytest.mark.parametrize("top,batch", [(5, 7), (50, 10_000)])
def test_search_equals_scoring_every_document(spark, top, batch):
    docs = [(i, " ".join(prose(i, 5 + i % 40, 60))) for i in range(120)]
    docs += [(200 + i, "Same-words HERE, é1 é1") for i in range(8)]
    docs += [(300, None), (301, ""), (302, "?! ..."), (None, "w1 w2 w3"), (303, "w1 " * 30_000)]
    items = [(1, "W1, w2; w3 w4"), (2, "same é1 here"), (3, None), (4, "nowhere"), (5, "w7 w7 w8"), (5, "w9"), (6, "...")]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = lexical_search.search(documents(spark, docs).repartition(2), spark.createDataFrame(items, "item_id int, text string"), top)
        assert sorted(map(tuple, found.collect())) == plain_search(docs, items, top)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_search_of_empty_tables(spark):
    docs, items = documents(spark, [(1, "a b")]), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs.limit(0), items).count() == 0


# ------------------------------------------------------------ repeated passages


def plain_passages(rows, n=repeated_passages.WINDOW):
    last = repeated_passages.LAST_ID
    texts = [(last if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, words in texts:
        for at in range(len(words) - n + 1):
            window = tuple(words[at : at + n])
            first[window] = min(first.get(window, last), i)
    result = []
    for (i, _), (own, words) in zip(rows, texts):
        gone = {at + k for at in range(len(words) - n + 1) if first[tuple(words[at : at + n])] < own for k in range(n)}
        result.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return result


def passage_rows():
    shared, other = prose(1, 60), prose(2, 13)
    rows = [(i, " ".join(prose(100 + i, 30) + shared[i : i + 12 + i % 9] + prose(200 + i, 20))) for i in range(40)]
    rows += [(50, " \n".join(shared)), (51, "\t" + "  ".join(shared) + " "), (49, " ".join(shared + other + shared))]
    rows += [(60, " ".join(other)), (61, " ".join(other[:12])), (62, " ".join(other * 3)), (63, "a " * 40), (64, "a " * 13)]
    rows += [(70, None), (71, ""), (72, " \n"), (None, " ".join(shared[:20])), (None, " ".join(shared[:20] + other))]
    return rows + [(80, " ".join(other + prose(5, 9))), (80, " ".join(prose(6, 9) + other)), (81, " ".join(prose(7, 30_000) + other))]


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 1, 0])
def test_passages_equal_a_search_of_all_windows(spark, crowd):
    rows = passage_rows()
    report = repeated_passages.passage_report(documents(spark, rows).repartition(4), crowd)
    got = [tuple(r) for r in report.select("row.doc_id", "n_words", "n_removed", "kept").collect()]
    assert sorted(map(str, got)) == sorted(map(str, plain_passages(rows)))


def test_texts_without_repeats_stay_as_they_are(spark):
    rows = [(1, " a\n b "), (2, None), (3, " ".join(prose(1, 20))), (4, "x " + " ".join(prose(1, 20)))]
    docs = documents(spark, rows)
    left = repeated_passages.drop_repeated_passages(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == dict(rows[:3]) | {4: "x"}
    assert repeated_passages.drop_repeated_passages(docs.limit(0)).count() == 0


def test_automaton_gives_the_longest_match_at_every_word():
    random = np.random.default_rng(3)
    texts = [[str(x) for x in random.integers(0, 3, random.integers(1, 25))] for _ in range(40)]
    automaton = Automaton()
    for i, text in enumerate(texts):
        known = [" " + " ".join(t) + " " for t in texts[:i]]
        for end, matched in enumerate(automaton.matches(text), 1):
            held = [n for n in range(end + 1) if not n or any(f" {' '.join(text[end - n : end])} " in t for t in known)]
            assert matched == max(held)
        automaton.add(text)


# ------------------------------------------------------------ shared steps and jobs


def test_totals_join_hot_and_missing_keys(spark):
    rows = spark.createDataFrame([(None if i % 2 else i % 7000,) for i in range(14_000)], "key long")
    totals = rows.groupBy("key").count()
    got = join_totals(rows, totals, "key", "count").collect()
    assert Counter(r["key"] for r in got) == Counter({r["key"]: r["count"] for r in totals.collect()})
    assert all(r["count"] == (7000 if r["key"] is None else 2) for r in got)


def test_jobs_return_their_columns(spark, sf0001):
    passages = queries.drop_repeated_passages(spark, sf0001)
    texts = {r["doc_id"]: r["text"] for r in queries.table(spark, sf0001, "documents").collect()}
    expected = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain_passages(list(texts.items()))}
    assert {r[0]: tuple(r)[1:] for r in passages.collect()} == expected
    codes = queries.short_vector_codes(spark, sf0001)
    assert codes.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert codes.select("codebooks_sha256").distinct().count() == 1
    assert queries.ranked_documents(spark, sf0001).columns == ["item_id", "rank", "doc_id", "score"]
