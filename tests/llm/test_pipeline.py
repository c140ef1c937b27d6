"""The corpus stages on a small made-up table."""

from __future__ import annotations

from corpus_pipeline import STAGES, run, with_language, without_benchmark, without_repeated_lines
from tests.llm.helpers import documents, prose


def test_stages_take_effect_and_keep_clean_documents(spark, scratch_dir):
    item = prose(50, 30)
    copy = prose(1, 200)
    texts = [copy, copy + " end", None, "123 !", prose(2, 300), prose(3, 50) + " " + item, prose(4, 80),
             "Shared line of a site\n" + prose(5, 80), "Shared line of a site\n" + prose(6, 80), copy.upper()]
    docs = documents(spark, texts, sources=("a", None), langs=("en", "de", None))
    docs.union(docs.where("doc_id = 5")).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    table, left = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for k, (_, stage) in enumerate(STAGES):
        path = f"{scratch_dir}/stage{k}"
        stage(spark, table, scratch_dir).write.parquet(path)
        table = spark.read.parquet(path)
        left.append({r.doc_id for r in table.collect()})
        assert k == len(STAGES) - 1 or table.columns == docs.columns
    assert left[0] == {1, 2, 5, 6, 7, 8, 9, 10} and left[1] == {1, 5, 6, 7, 8, 9}
    assert left[2] == left[1] and left[3] == {1, 5, 7, 8, 9} and left[4] <= left[3]
    assert run(spark, scratch_dir).count() == table.count() > 0


def test_a_leak_takes_no_other_text_of_its_id_along(spark, scratch_dir):
    item = prose(50, 30)
    half = len(item) // 2
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = [(None, prose(2, 80)), (3, prose(3, 80)), (4, item[:half - 25]), (4, item[half + 25:])]
    docs = spark.createDataFrame([(None, item), (3, "So: " + item), *clean], "doc_id long, text string")
    left = without_benchmark(spark, docs, scratch_dir).collect()
    assert {tuple(r) for r in left} == set(clean) and len(left) == len(clean)


def test_the_network_decides_on_language(spark, scratch_dir):
    """Made-up languages of three letters each; the last text is in all of them."""
    words = {"aa": "abc bca cab ", "dd": "def efd fde ", "gg": "ghi hig igh ", "kk": "klm lmk mkl "}
    rows = [(10 * i + k, w * (8 + k), lang) for i, (lang, w) in enumerate(words.items()) for k in range(4)]
    rows += [(90, words["gg"] * 20, None), (91, "".join(w * 16 for w in words.values()), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = {r.doc_id: r.lang for r in with_language(spark, docs, scratch_dir).collect()}
    assert left == {i: lang for i, _, lang in rows[:-2]} | {90: "gg"}


def test_a_near_copy_leaves_no_stub(spark, scratch_dir):
    lines = [prose(k, 12) for k in range(10)]
    altered = lines[4].split()
    altered[2] = altered[9] = "altered"
    copy = [*lines[:4], " ".join(altered), *lines[5:]]
    own = "\n".join([*lines[:2], prose(70, 12)])
    docs = documents(spark, ["\n".join(lines), "\n".join(copy), own, "\n"])
    left = {r.doc_id: (r.text, r.n_chars) for r in without_repeated_lines(spark, docs, scratch_dir).collect()}
    assert set(left) == {1, 3, 4} and left[3] == (prose(70, 12), len(prose(70, 12)))


def test_further_columns_pass_unharmed_and_tables_may_be_empty(spark, scratch_dir):
    names = ["copy", "score", "lang_pred", "n_removed", "n_lines", "copies", "size", "text_id", "d", "gone", "keep", "window"]
    docs = documents(spark, [prose(k, 60) for k in range(6)] + [None, ""], sources=("a", None)).selectExpr(
        "*", *[f"doc_id * 100 + {k} as {c}" for k, c in enumerate(names)])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    for folder in (scratch_dir, f"{scratch_dir}/none"):
        spark.createDataFrame([(1, prose(90, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    corpus = run(spark, scratch_dir)
    rows = corpus.collect()
    assert corpus.columns == docs.columns and rows
    assert all(r[c] == r.doc_id * 100 + k for r in rows for k, c in enumerate(names))
    assert run(spark, f"{scratch_dir}/none").count() == 0
