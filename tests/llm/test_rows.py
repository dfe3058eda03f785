"""Stages that drop documents judge every row by its own text, also where ids are null or repeat."""

import pytest

from seatwise.llm import decontamination, mixing, near_copies, quality

PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen"
OWN = [" ".join(f"{name}{i}" for i in range(40)) for name in ("red", "green", "blue", "grey")]


@pytest.fixture(params=[None, 7])
def shared_id(request):
    return request.param


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def texts(docs):
    return sorted(r.text for r in docs.collect())


def test_near_copies_go_and_different_texts_stay(spark, shared_id):
    docs = table(spark, [(shared_id, t, "a") for t in OWN] + [(shared_id, OWN[0], "a"), (3, OWN[1], "b")])
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and texts(kept) == sorted(OWN)
    assert [r.doc_id for r in kept.where("source = 'b'").collect()] == [3]  # the smallest id, null last


def test_only_the_contaminated_text_goes(spark, shared_id):
    docs = table(spark, [(shared_id, t, "a") for t in [PASSAGE, *OWN]])
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and texts(kept) == sorted(OWN)


def test_only_the_text_unlike_good_ones_goes(spark, shared_id):
    good = [(i, "the quiet house by the river " * 20, "a") for i in range(100, 110)]
    docs = table(spark, good + [(shared_id, "the quiet house by the river " * 19, "a"), (shared_id, "#@ 0x9 %% ;; " * 40, "b")])
    labels = spark.createDataFrame([(i, 1) for i, _, _ in good], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert kept.where("source = 'b'").count() == 0 and kept.where("doc_id is null or doc_id = 7").count() == 1


def test_mix_takes_as_much_of_each_row_as_the_queue_does(spark, shared_id):
    docs = table(spark, [(shared_id, "w " * (i + 1), "ab"[i % 2]) for i in range(30)])
    queued = mixing.queue_documents(docs).where("taken > 0").toPandas()
    mixed = mixing.mix_sources(docs).toPandas()
    assert list(mixed.columns) == [*docs.columns, "taken", "finish"]
    assert sorted(mixed.taken) == sorted(queued.taken)
