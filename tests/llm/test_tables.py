from showtally.llm.tables import prefilter_by_doc_ids, join_texts
from tests.llm.corpus import documents
from tests.support import make_df, tuples


def test_bitmap_prefilter_has_no_false_negatives_and_join_drops_false_positives(spark):
    target_ids = [-(2**63), -1, 0, 63, 64, 2**63 - 1]
    colliding_id = 63 + 2**26 - 5
    other_ids = [None, 1, 62, 65]
    docs_df = documents(
        spark, [(doc_id, "text") for doc_id in [*target_ids, colliding_id, *other_ids]]
    )
    ids_df = make_df(spark, "doc_id bigint", zip(target_ids))
    assert {
        doc_id for (doc_id,) in tuples(prefilter_by_doc_ids(docs_df, ids_df), "doc_id")
    } == {*target_ids, colliding_id}
    assert tuples(join_texts(ids_df, docs_df)) == [
        (doc_id, "text") for doc_id in target_ids
    ]
