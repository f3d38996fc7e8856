"""The corpus pipeline on a small folder of made-up documents, stage by stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cellscope.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, id long"


def _text(seed: int, words: int = 60) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghijklmnoprstu", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark):
    near = _text(1, 200).split(" ")
    texts = {1: " ".join(near), 2: " ".join([*near[:-1], "changed"]), 3: _text(3), 4: _text(3), 5: None, 6: "", 7: "12 !!",
             8: _text(8), 9: _text(9, 20) + " " + _text(10, 15), 10: _text(11, 3000)}
    rows = [(k, text, "en", "s", k) for k, text in texts.items()]
    path = scratch_path(spark, "corpus")
    spark.createDataFrame(rows + rows[7:8], SCHEMA).write.parquet(f"{path}/documents.parquet")  # document 8 twice
    spark.createDataFrame([("q1", _text(10, 15)), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Letters; of equal texts the largest id; of near copies the smallest; benchmark passages.
    for (name, stage), dropped in zip(corpus_pipeline.STAGES, ({5, 6, 7}, {3}, {2}, {9})):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        before, after = ({x.doc_id for x in table.select("doc_id").collect()} for table in (docs, kept))
        assert before - after == dropped, name
        docs = kept


def test_all_kept_documents_are_packed(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {x.doc_id for x in pieces} == {1, 4, 8, 10}
    assert sum(x.doc_id == 10 for x in pieces) > 1
    for sequence in {x.sequence_id for x in pieces}:
        at = 0
        for piece in sorted((x for x in pieces if x.sequence_id == sequence), key=lambda x: x.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 2048


def test_only_chosen_languages_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.keep_known_languages(spark, docs, folder, ["fr"]).count() == 0
