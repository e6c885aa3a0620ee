"""The pipeline and its stages on made-up tables with odd rows and clashing column names."""

import random

import pytest

import corpus_pipeline
from cuvee.llm import stages

WORDS = [a + b for a in "ka lo mi nu pe ra".split() for b in ("s", "t", "ring", "mo")]
CLASHING = ["perplexity", "variety", "_highest", "_lang", "_row", "_check", "n_words", "n_hit", "_spans", "_people", "_pattern", "_text", "piece_ids", "a.b"]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    item = prose(5000, 14)
    texts = [(i, "xx", prose(i, 80)) for i in range(120)]
    texts += [(200, "xx", prose(3, 80)), (201, None, prose(201, 40) + " " + item), (202, "xx", None), (203, "xx", ""), (204, "xx", "mint " * 90)]
    texts += [(205, "xx", prose(205, 900) + " x.y@mail.test.org"), (None, None, prose(206, 80)), (7, "xx", prose(7, 80))]  # a made-up address
    rows = [(*t, *[f"{name} {k}" for name in CLASHING]) for k, t in enumerate(texts)]
    columns = ", ".join(f"`{name}` string" for name in CLASHING)
    spark.createDataFrame(rows, f"doc_id long, lang string, text string, {columns}").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_all_columns_and_clean_rows(spark, base_dir):
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    before = {r["perplexity"]: r for r in docs.collect()}
    gone = {
        stages.drop_poor_text: {202, 203, 204},
        stages.drop_near_copies: None,
        stages.drop_contaminated: {201},
        stages.replace_personal_data: set(),
    }
    for stage, ids in gone.items():
        done = stage(spark, docs, base_dir)
        assert done.columns == docs.columns
        rows = done.collect()
        for r in rows:
            old = before[r["perplexity"]]
            assert all(r[c] == old[c] for c in docs.columns if c != "text" or r["doc_id"] != 205 or stage != stages.replace_personal_data)
        left = [r["doc_id"] for r in rows]
        if ids is None:  # one row each of a repeated row, of a copy and of the texts without words
            assert len(rows) == len(before) - 3 and left.count(7) == 1 and len({3, 200} & set(left)) == 1
        else:
            assert {r["doc_id"] for r in before.values()} - set(left) == ids and None in left
        assert stage(spark, docs.limit(0), base_dir).count() == 0


def test_pipeline_applies_every_decision(spark, base_dir):
    rows = corpus_pipeline.run(spark, base_dir).collect()
    left = [r["doc_id"] for r in rows]
    assert not {201, 202, 203, 204} & set(left) and left.count(7) == 1 and len(left) == 122
    assert all(r["piece_ids"].startswith("piece_ids ") and len(r["piece_ids_"]) > 80 for r in rows)


def test_poor_text_is_told_by_its_very_characters(spark, base_dir):
    # Made-up words in Greek letters; the last text has other letters in their places.
    def spelled(seed, first):
        return prose(seed, 80).translate({ord(c): first + k for k, c in enumerate("kalominuperstg")})

    rows = [(i, "xx", spelled(i, 0x3B1)) for i in range(120)] + [(300, "xx", spelled(300, 0x3B1 + 17))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    left = {r["doc_id"] for r in stages.drop_poor_text(spark, docs, base_dir).collect()}
    assert 300 not in left and len(left) > 110
