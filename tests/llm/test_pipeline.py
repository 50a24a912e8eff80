"""The stages in order, on documents made up for the test."""

import corpus_pipeline


def test_stages_on_made_up_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(60)
    leak = spark.read.parquet(f"{tables}/benchmark.parquet").orderBy("item_id").first().text
    # An invented address, a copy, a leak, junk, and rows without text.
    text = " ".join(f"word{i} and others of the same sort." for i in range(20)) + " Write to someone@mail.example today."
    more = [(9001, text), (9002, text), (9003, f"{text} {leak} Further text follows here."), (9004, "A## B$$ C%% " * 30), (9005, None), (9006, "")]
    docs = docs.unionByName(spark.createDataFrame([(i, t, "en", "made up", 1) for i, t in more],
                                                  "doc_id long, text string, lang string, source string, n_chars long"))
    left = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        left.append({r.doc_id: r for r in docs.where("doc_id > 9000").collect()})
    assert [sorted(x) for x in left] == [[9001, 9002, 9003], [9001, 9003], [9001], [9001], [9001]]
    assert "[EMAIL]" in left[3][9001].text and left[3][9001].n_chars == len(left[3][9001].text) and left[4][9001].pieces


def test_whole_run_keeps_other_columns(spark, data_root, tmp_path):
    # Columns named like those that the stages work with; the rows are made up.
    tables = f"{data_root}/sf0.001"
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    extra = docs.selectExpr("*", "doc_id * 2 as quality", "concat('k', doc_id) as text_key", "'s' as spans", "1 as `__spans_`")
    extra.write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    rows = out.collect()
    assert 0 < len(rows) < docs.count() and len({r.doc_id for r in rows}) == len(rows)
    assert all((r.quality, r.text_key, r.spans) == (2 * r.doc_id, f"k{r.doc_id}", "s") for r in rows)
    assert {r.doc_id for r in rows} == {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()}


def test_empty_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        assert docs.isEmpty()
