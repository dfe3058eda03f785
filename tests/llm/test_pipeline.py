"""The whole preparation of documents on a small made-up corpus with known survivors."""

import random

import corpus_pipeline

PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen"


def own_text(i):
    return " ".join(random.Random(i).choices("the quiet house by a river stands under old trees near some small field".split(), k=40))


def test_known_documents_survive(spark, tmp_path):
    rows = [(i, own_text(i), "ab"[i % 2]) for i in range(20)]
    rows += [(100, own_text(3), "a"), (101, own_text(3).upper(), "b")]  # copies
    rows += [(200, PASSAGE, "a"), (300, "#@ 0x9 %% ;; " * 40, "a")]  # a benchmark passage; no prose
    rows += [(400, own_text(400) + " mail a.b@c.example", "b"), (None, own_text(500), None)]  # address made up for the test
    docs = [(key, text, "en", source, len(text)) for key, text, source in rows]
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write("documents", docs, "doc_id long, text string, lang string, source string, n_chars long")
    write("benchmark", [(1, PASSAGE)], "item_id long, text string")
    write("labels", [(i, 1) for i in (*range(20), 200)] + [(300, 0)], "doc_id long, quality int")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == {*range(20), 400, None}
    assert kept[400].text.endswith("mail [EMAIL]") and kept[400].n_chars == len(kept[400].text)
    assert kept[3].text == own_text(3)
    words = sum(len(r.text.split()) for r in kept.values())
    assert abs(sum(r.taken for r in kept.values()) - 1.5 * words) <= 3
