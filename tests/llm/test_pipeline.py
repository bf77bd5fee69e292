"""The corpus pipeline from end to end."""

import os

from corpus_pipeline import STAGES, run

from gammamap.llm import mixing
from gammamap.llm.common import documents


def test_stages_keep_the_columns_and_most_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = start = documents(spark, root)
    for _, stage in STAGES[:3]:
        docs = stage(spark, docs, root)
        assert docs.columns == start.columns
    assert 0.6 * start.count() < docs.count() < start.count()


def test_run_digests_every_document_of_the_mix(spark):
    rows = run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).orderBy("start").collect()
    assert rows[0].start == 0
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    # Documents keep the random order of the mix: about every second one is followed by a smaller id.
    assert 0.3 < sum(a.doc_id > b.doc_id for a, b in zip(rows, rows[1:])) / len(rows) < 0.7


def test_token_files_follow_the_stored_mix(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    mixing.mixed(documents(spark, root)).write.parquet(f"{tmp_path}/mix")
    stored = spark.read.parquet(f"{tmp_path}/mix")
    digests = dict(STAGES)["token files"](spark, stored, root).orderBy("start").collect()
    assert [r.doc_id for r in digests] == [r.doc_id for r in stored.collect()]
