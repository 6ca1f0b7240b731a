"""The pipeline on a small table: every stage's decisions take effect. Personal data is made up."""

import os

import corpus_pipeline
from clickweave.llm.byte_pairs import BytePairs, read_ranks


def test_stages_on_odd_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == columns
        docs = docs.checkpoint()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 500


def test_whole_run(spark, tmp_path, sf001):
    good = "Some plain words make this text number {} long enough to be kept by every stage, mail {}@example.com now."
    passage = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(i, good.format("abcdefgh"[i] * 6, "abcdefgh"[i]), 0) for i in range(8)]
    rows += [(20, rows[0][1], 0), (21, f"Before {passage} after", 0), (22, None, 0)]
    frame = spark.createDataFrame
    frame(rows, "doc_id long, text string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    frame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    frame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    encoder = BytePairs(read_ranks())
    assert set(found) == {*range(8), 22} and found[22] == []
    assert all(b"[EMAIL]" in encoder.decode(found[i])[0].tobytes() for i in range(8))
