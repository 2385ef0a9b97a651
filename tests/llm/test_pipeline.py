"""The pipeline on a folder that the test builds: every stage's decisions take effect."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run


def test_stages(spark, documents, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(80)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(40)]
    # Made-up secret.
    texts += [texts[3], None, "", "%%% $$$ ### " * 30, " ".join(rng.choices(words, k=300)) + " password=hunter2hunter2"]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        seen.append({r.doc_id: r for r in docs.collect()})
    assert 41 not in seen[0] and 42 not in seen[0] and 43 not in seen[0] and len(seen[0]) >= 38
    assert 3 in seen[1] and 40 not in seen[1]
    assert not any("hunter2" in r.text for r in seen[2].values()) and set(seen[2]) == set(seen[1])
    assert set(seen[3]) == set(seen[2])
    assert run(spark, str(tmp_path)).count() == docs.count()
