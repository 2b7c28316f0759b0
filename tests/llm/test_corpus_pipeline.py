"""All stages of the corpus pipeline on made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, n_lines string"
WORDS = {"en": "the house stood near a river and people walked along its bank every morning while birds sang above them".split(),
         "de": "das haus stand nahe am fluss und leute gingen jeden morgen am ufer entlang während vögel über ihnen sangen".split()}


def prose(draw, lang, words=80):
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", ",", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    draw, folder = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    rows, labels = [], []
    for k in range(160):
        lang, good = draw.choice(["en", "de"]), k % 4 > 0
        text = prose(draw, lang) if good else " ".join(draw.choice(["###", "|", "@@", "12", "$$"]) for _ in range(80))
        rows.append((k, "Shared notice\n" + text if k % 3 == 0 else text, lang, "web", len(text), "own"))
        labels.append((k, int(good), 0))
    copy = prose(draw, "en")
    # One id for a copy and for a text of its own; the same row twice; a very long text; texts that are null or empty.
    rows += [(500, copy, "en", "web", 1, "own"), (501, copy, "en", "web", 1, "own"), (501, prose(draw, "de"), "de", "web", 1, "own")]
    rows += [(502, rows[1][1], "en", "web", 1, "own")] + [(503, prose(draw, "en"), "en", "web", 1, "own")] * 2
    rows += [(504, prose(draw, "en", 30_000), "en", "web", 1, "own"), (505, None, None, None, None, None), (506, "", None, None, 0, None)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_keeps_the_columns_and_unique_texts(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    cleaned = corpus_pipeline.without_repeated_lines(spark, docs, root)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert cleaned.filter("text like 'Shared notice%'").count() == 0 and {r.n_lines for r in cleaned.select("n_lines").collect()} == {"own", None}

    kept = corpus_pipeline.without_near_duplicates(spark, docs, root)
    rows = [tuple(r) for r in kept.collect()]
    texts = [r[1] for r in rows if r[1]]
    assert kept.columns == docs.columns and len(texts) == len(set(texts)) == docs.filter("text != ''").select("text").distinct().count()
    assert sum(r[0] in (500, 501) for r in rows) == 2 and sum(r[0] == 503 for r in rows) == 1


def test_the_whole_pipeline(spark, root, tmp_path):
    packed = corpus_pipeline.run(spark, root)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert {501, 503, 504} <= kept and not kept & {k for k in range(160) if k % 4 == 0}
    spark.read.parquet(f"{root}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{root}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
