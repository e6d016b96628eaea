import re

from tests.llm.rows import ODD, SCHEMA, documents, prose
from tests.oracle import assert_same, duck_frame, spark_frame
from tillcast.llm import exact_dedup


def test_groups_against_grouping_in_python(spark):
    texts = ODD + [prose(k % 7, 30) for k in range(60)] + [prose(3, 30).replace(" ", "\r\n ")]
    got = {r.doc_id: r for r in exact_dedup.exact_groups(documents(spark, texts), fan_in=2).collect()}
    plain = [re.sub(r"[ \t-\r]+", " ", t or "") for t in texts]
    for k, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        assert (got[k].keep_id, got[k].group_size, got[k].kept) == (same[0], len(same), k == same[0])


def test_one_row_stays_of_repeated_rows_and_missing_ids(spark):
    rows = [(5, "t"), (5, "t"), (None, "t"), (None, "u"), (None, "u")]
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    got = exact_dedup.exact_groups(df).collect()
    assert sorted(str(r.doc_id) for r in got if r.kept) == ["5", "None"]
    assert {r.keep_id for r in got if r.group_size == 3} == {5}


def test_empty_table(spark):
    assert exact_dedup.exact_groups(documents(spark, [])).count() == 0


def test_documents_match_sql(spark, sf_small):
    got = spark_frame(exact_dedup.document_copies(spark, sf_small))
    assert_same(got, duck_frame(exact_dedup.DOCUMENT_COPIES_SQL, sf_small))
