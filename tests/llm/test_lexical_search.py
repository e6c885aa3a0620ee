"""Ranked search against scores worked out for every document."""

import math
import random
import re
from collections import Counter

from cuvee.llm import jobs, lexical_search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or ""))


def brute_force(docs, queries, k):
    """Sorted (query, rank, doc, score)."""
    counts = [(i, c) for i, c in ((i, terms_of(t)) for i, t in docs) if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for w, df in held.items()}
    out = []
    for q, text in queries:
        scored = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(r * weight[w] * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w, r in terms_of(text).items() if w in c)
            if score > 0:
                scored.append((-score, doc))
        out += [(q, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_ranking_equals_brute_force(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(400)] + ["The", "a1", "x"]

    def text(n):
        return " ".join(vocabulary[min(int(draw.paretovariate(0.5)), len(vocabulary)) - 1] for _ in range(n))

    docs = [(i, text(draw.choice([1, 5, 60, 400]))) for i in range(600)]
    docs += [(i, docs[7][1]) for i in range(600, 900)]  # copies tie, and the smallest ids win
    docs += [(900, None), (901, ""), (902, "?! \x00"), (903, text(9000))]
    queries = [(i, text(30)) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, "..."), (23, "absent"), (24, docs[903][1])]
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), gathered=3000)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    want = brute_force(docs, queries, 20)
    assert sorted(map(tuple, lexical_search.search(index, asked).collect())) == want
    # Small blocks of queries give the same answers.
    assert sorted(map(tuple, lexical_search.search(index, asked, block_chars=500).collect())) == want
    assert lexical_search.search(index, asked.limit(0)).count() == 0


def test_long_text_is_counted_in_pieces(monkeypatch):
    import pyarrow as pa

    text = " ".join(f"w{i % 50}" for i in range(3000))
    whole = lexical_search.term_counts(pa.array([text]))
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", 100)
    assert all((a == b).all() for a, b in zip(whole, lexical_search.term_counts(pa.array([text]))))


def test_no_documents(spark):
    index = lexical_search.build_index(spark.createDataFrame([(1, None), (None, "a")], "doc_id long, text string"))
    assert lexical_search.search(index, spark.createDataFrame([("q", "a")], "item_id string, text string")).count() == 0


def test_benchmark_items_over_all_documents(spark, small_dir):
    docs, items = (
        [tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(key, "text").collect()]
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert sorted(map(tuple, jobs.rank_documents(spark, small_dir).collect())) == brute_force(docs, items, 20)
