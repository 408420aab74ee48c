from __future__ import annotations

import random

import corpus_pipeline
from made_up import words


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    texts = {i: " ".join(words(rng, 80, "en" if i % 2 else "fr")) for i in range(60)}
    item, line = " ".join(words(rng, 30)), " ".join(words(rng, 12))
    rows = [(i, text, None if i == 7 else "en" if i % 2 else "fr") for i, text in texts.items()]
    rows += [(100, texts[3], "en"), (101, f"{texts[4]}x", "fr"), (102, "12 - 34", "en"), (103, None, "en")]
    rows += [(104, f"{' '.join(words(rng, 40))} {item} {' '.join(words(rng, 40))}", "en")]
    rows += [(i, f"{line}\n{' '.join(words(rng, 80))}", "en") for i in (105, 106)]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], "doc_id bigint, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(texts) | {105, 106} <= set(found) and not {102, 103, 104} & set(found)
    # copies lose their only line, and then one empty document stands for both
    assert [found[i]["text"] for i in (100, 101) if i in found] == [""]
    assert found[7]["lang"] == "en"  # named by the first stage
    assert found[105]["text"].startswith(line) and line not in found[106]["text"]
