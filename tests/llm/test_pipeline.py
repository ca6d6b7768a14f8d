"""All stages of the corpus pipeline in a row, over small made-up documents."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gustline.llm.tables import passing_tables, written
from gustline.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, found int, lead string"


def prose(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def tables(spark):
    root = checkpoint_root(spark).removeprefix("file:") + "/gustline"
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_only_the_result_is_left(spark, folder):
    """Made-up texts in two invented languages: 40 of each, an exact and a near copy, a shared line and odd rows."""
    rng = random.Random(3)
    texts = [(prose(rng, letters, 60) + "\n" + prose(rng, letters, 60), lang) for _ in range(40) for letters, lang in (("abcdefg", "aa"), ("qrstuvw", "bb"))]
    near = texts[0][0].split()
    near[50] = "changed"
    texts += [texts[1], (" ".join(near), "aa"), (None, "aa"), ("", None), ("12 34", "aa")]
    rows = [(i, text, lang, ["x", "y", None][i % 3], len(text or ""), i, "clash") for i, (text, lang) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    before = tables(spark)
    out = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    assert ids and not ids & {80, 82, 83, 84}
    assert not {0, 81} <= ids
    assert out.where("n_tokens < 3").count() == 0
    left = tables(spark) - before
    assert len(left) == 1 and left.pop().startswith("stage_encode")


def test_an_empty_table_passes_all_stages(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_stages_keep_clean_documents_and_their_columns(spark, folder):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, prose(rng, "abcdefg", 50), "aa", "x", 1, i, "clash") for i in range(30)], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert {r.doc_id for r in kept.collect()} == set(range(30)), name


def test_tables_pass_unless_kept(spark):
    before = tables(spark)
    with passing_tables(spark) as outer:
        with passing_tables(spark) as kept:
            written(spark.range(3), "first")
            second = kept(spark.range(4), "second")
        assert second.count() == 4
        third = outer(second.select(F.col("id") + 1), "third")
    assert third.count() == 4
    assert {x.split("-")[0] for x in tables(spark) - before} == {"third"}
