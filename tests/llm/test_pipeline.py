"""The stages together on a small collection."""

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
        assert docs.count() > 0 and (name == "mix" or docs.count() <= before)


def test_documents_without_languages_stay(spark):
    # Made-up texts.
    texts = ["Good morning, everyone", "Guten Morgen", "123 !", "", None]
    docs = spark.createDataFrame([(n, t, None) for n, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(0, None), (1, None)]


def test_missing_language_is_predicted(spark):
    # Made-up texts.
    rows = [(n, f"the cat and the dog number {n} went home", "en") for n in range(40)]
    rows += [(n, f"der Hund und die Katze {n} gehen nach Hause", "de") for n in range(40, 80)]
    rows += [(80, "die Katze und der Hund gehen", None), (81, "the dog and the cat went", None), (82, "?", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert found == {**{n: lang for n, _, lang in rows[:80]}, 80: "de", 81: "en"}


def test_stages_keep_columns_with_names_of_their_own(spark):
    rows = [(n, f"{n} some words of a text", "en", "web", 1, f"k{n}", n, "m", "c") for n in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "kept string, n_spans int, mix string, copies string")
    for stage in (corpus_pipeline.without_repeats, corpus_pipeline.weighted_mix):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert {(r.doc_id, r.text, r.kept, r.n_spans, r.mix, r.copies) for r in found.collect()} <= {(r[0], r[1], *r[5:]) for r in rows}


def test_stages_accept_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0, name


def test_near_duplicates_leave_no_copy_of_the_documents(spark):
    # Made-up texts; one row comes twice, and ids repeat.
    rows = [(n // 2, f"{n * 7919} " + " ".join(str(n * k) for k in range(3, 400)), None) for n in range(40)]
    docs = spark.createDataFrame([*rows, rows[3], (99, rows[5][1], "en")], "doc_id long, text string, lang string")
    folder = f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/outputs"

    def size():
        return sum(p.stat().st_size for p in Path(folder).rglob("*.parquet"))

    before = size()
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert sorted(kept.collect(), key=str) == sorted(docs.limit(40).collect(), key=str)
    assert size() - before < sum(len(r[1]) for r in rows) / 4


def test_a_step_keeps_one_python_process_per_task(spark):
    # Made-up texts.  Each Python node in a row of nodes holds a process, and its memory, of its own.
    docs = spark.createDataFrame([(n, f"the cat number {n} went home é", "en" if n else None) for n in range(20)],
                                 "doc_id long, text string, lang string").withColumn("n_chars", F.length("text").cast("long"))
    for stage in (corpus_pipeline.known_language, corpus_pipeline.without_repeats):
        with redirect_stdout(StringIO()) as plan:
            stage(spark, docs, "").explain()
        assert len(re.findall("EvalPython|MapInArrow", plan.getvalue())) == 1, stage.__name__


def test_characters_cut_in_half_go_with_the_repeat(spark):
    # Made-up texts: 401 bytes occur twice, and the second byte of two different characters is the same.
    shared = "".join(chr(0x4e00 + n) for n in range(140))
    rows = [(1, "a é" + shared, "en"), (2, "b ĩ" + shared, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n_chars", F.lit(0).cast("long"))
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert found == {1: ("a ", 2), 2: ("b ", 2)}
