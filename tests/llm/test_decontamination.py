from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, prose
from tillcast.llm import decontamination


def test_finds_passages_with_replaced_words_and_leaves_others(spark):
    items = [prose(100, 30), prose(101, 14), "only four words long", None, prose(100, 30)]
    benchmark = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(items)], "item_id long, text string, doc_id string")
    a = items[0].split()
    replaced = " ".join("zzz" if k % 7 == 3 else w for k, w in enumerate(a))
    heavily = " ".join("zzz" if k % 3 == 1 else w for k, w in enumerate(a))
    texts = ODD + [prose(1, 50) + " " + items[0].upper().replace(" ", ",\n"), items[1], replaced, heavily, " ".join(a[:6] + a[10:14]),
                   prose(2, 300) + " " + " ".join(a[10:24]) + " " + prose(3, 300), items[2]]
    got = {(r.doc_id - len(ODD), r.item_id, r.equal_words) for r in decontamination.leaks(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 0, 30), (0, 4, 30), (1, 1, 14), (2, 0, 26), (2, 4, 26), (5, 0, 14), (5, 4, 14), (6, 2, 4)}


def test_any_two_replacements_in_a_window_are_found(spark):
    item = prose(100, 12).split()
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    pairs = [{a, b} for a in range(12) for b in range(a + 1)]
    texts = [" ".join(["before", *("zzz" if k in gone else w for k, w in enumerate(item)), "after"]) for gone in pairs]
    got = {r.doc_id: r.equal_words for r in decontamination.leaks(documents(spark, texts), benchmark).collect()}
    assert got == {k: 12 - len(gone) for k, gone in enumerate(pairs)}


def test_short_items_are_found(spark):
    items = [prose(200 + n, n) for n in range(1, 12)] + ["\u4eca\u65e5\u306f\u826f\u3044\u5929\u6c17\u3067\u3059"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts, expected = [], set()
    for k, item in enumerate(items):
        own = item.split()
        for gone in range(-1, len(own)):
            if gone < 0 or len(own) >= 6:
                expected.add((len(texts), k, len(own) - (gone >= 0)))
            texts.append("\u3002".join(["before", *("zzz" if n == gone else w for n, w in enumerate(own)), "after", "before"] * 2))
    assert {(r.doc_id, r.item_id, r.equal_words) for r in decontamination.leaks(documents(spark, texts), benchmark).collect()} == expected


def test_runs_without_python_on_executors(spark, sf_small):
    plan = decontamination.leaked_documents(spark, sf_small)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_missing_ids_and_empty_tables(spark):
    docs = documents(spark, [prose(5, 20)]).withColumn("doc_id", F.lit(None).cast("long"))
    benchmark = documents(spark, [prose(5, 20)]).selectExpr("doc_id AS item_id", "text")
    assert [tuple(r) for r in decontamination.leaks(docs, benchmark).collect()] == [(None, 0, 20, 20)]
    assert decontamination.leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_items_without_id_are_found(spark):
    items = [(None, prose(5, 20)), (None, prose(6, 30)), (1, prose(7, 20)), (1, prose(7, 20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaks(documents(spark, [prose(k, 30) for k in (5, 6, 7, 8)]), benchmark).collect()
    whole = decontamination.leaks(documents(spark, [t for _, t in items[:3]]), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.equal_words) for r in whole} == {(0, None, 20), (1, None, 30), (2, 1, 20)} and (1, None) in {(r.doc_id, r.item_id) for r in found}
