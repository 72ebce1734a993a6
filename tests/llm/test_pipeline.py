"""The corpus pipeline on made-up documents, some of which each of its stages must drop."""

import corpus_pipeline
from churnlens.session import scratch_path
from tests.llm.made_texts import prose
from tests.llm.test_toxicity import insulted

DOCUMENTS, LABELS, BENCHMARK = "doc_id long, text string, found string", "doc_id long, quality int, toxic int", "item_id string, text string"


def folder_of(spark, documents, labels, benchmark):
    folder = scratch_path(spark, "made-corpus")
    for name, rows, kinds in (("documents", documents, DOCUMENTS), ("labels", labels, LABELS), ("benchmark", benchmark, BENCHMARK)):
        spark.createDataFrame(rows, kinds).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_planted_documents_go_and_all_others_stay(spark):
    item = prose(9_001, 30)
    texts = [insulted(i) if i % 4 == 0 else prose(i, 60 + i % 150) for i in range(400)]
    clean = {i for i in range(400) if i % 4}
    texts += [texts[1], texts[1], texts[2], f"{prose(9_002, 80)} {item} {prose(9_003, 80)}", prose(9_004, 80), None]
    folder = folder_of(spark, [(i, t, "own") for i, t in enumerate(texts)], [(i, 1, int(i % 4 == 0)) for i in range(300)],
                       [("item", item), (None, None)])
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert kept == clean | {404, 405}  # the first of each group of copies stays


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, folder_of(spark, [], [], [])).collect() == []
