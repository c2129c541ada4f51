"""The whole corpus pipeline over generated documents and a few planted ones.

The planted texts and the credential are made up for the test.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline

KEY = "AKIA" + "Q7W2E9R4T1Y6U3I8"
FIRST = 10**9  # ids of the planted documents start here


def _story(name, words=120):
    return " ".join(f"{name}{n % 17} walked {n} steps along the river" for n in range(words // 6))


def test_pipeline_packs_each_kept_text_once(spark, small, tmp_path):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    texts = [
        _story("anna"), _story("anna"),  # exact copies
        _story("boris", 600), _story("boris", 600) + " again",  # near copies
        f"The old access key was {KEY} until spring.",
        None, "",
    ]
    planted = spark.createDataFrame([(FIRST + n, text, "en", "made-up", None) for n, text in enumerate(texts)], documents.schema)
    documents.unionByName(planted).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{small}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))

    parts = defaultdict(list)
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        parts[row.doc_id].append((row.part, row.text))
    packed = {doc_id: "".join(text for _, text in sorted(found)) for doc_id, found in parts.items()}

    assert len({FIRST, FIRST + 1} & packed.keys()) == 1
    assert len({FIRST + 2, FIRST + 3} & packed.keys()) == 1
    assert packed[FIRST + 4] == "The old access key was [secret] until spring."
    toxic = {r.doc_id for r in spark.read.parquet(f"{small}/labels.parquet").where("toxic = 1").collect()}
    originals = {r.doc_id: r.text for r in documents.where(F.col("text") != "").collect()}
    assert all(packed[d] == originals[d] or "[secret]" in packed[d] for d in packed if d in originals)
    clean_texts = {text for d, text in originals.items() if d not in toxic}
    assert len(packed.keys() & (originals.keys() - toxic)) >= 0.8 * len(clean_texts)
