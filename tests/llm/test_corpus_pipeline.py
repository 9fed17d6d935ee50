"""The corpus pipeline on made-up documents with missing, empty and repeated texts."""

import random

import corpus_pipeline

rnd = random.Random(3)


def prose(n):
    return " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 7))) for _ in range(n))


def run(spark, folder, documents):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, text, "en", "made up", len(text or "")) for i, text in documents], schema).write.parquet(
        f"{folder}/documents.parquet")
    # Whoever says "vile" is toxic here.
    spark.createDataFrame([(i, 1, int("vile" in (text or ""))) for i, text in documents if i is not None],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, LEAKED)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return [row.doc_id for row in corpus_pipeline.run(spark, folder).collect()]


LEAKED = prose(30)


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    clean = [(i, prose(60)) for i in range(60)]
    toxic = [(100 + i, " ".join(["vile", prose(3)] * 15)) for i in range(30)]
    copied = [(200, clean[5][1]), (201, clean[6][1] + " more")]
    leaking = [(300, f"{prose(20)} {LEAKED} {prose(20)}")]
    odd = [(400, None), (401, ""), (402, " \n"), (403, "one")]
    left = run(spark, str(tmp_path), clean + toxic + copied + leaking + odd)
    assert sorted(left) == [i for i, _ in clean + odd]


def test_no_documents(spark, tmp_path):
    assert run(spark, str(tmp_path), []) == []
