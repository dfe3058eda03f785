"""Numbers that count as personal data only after a telling word. All numbers are made up for the test."""

from seatwise.llm import personal_data

NUMBERS = [f"555-{100 + i}-{4000 + i}" for i in range(30)]
CASES = [  # text, numbers found
    ("call 555-123-4567 or 555-765-4321", 2),
    ("ssn 123-45-6789, 123-45-6780", 2),
    ("phone: " + ", ".join(NUMBERS), 30),
    ("call 555-123-4567 (his home) 555-765-4321", 2),
    ("order 555-123-4567 or 555-765-4321", 0),
    ("555-123-4567, call 555-765-4321", 1),
    ("call 555-123-4567. The parts that were ordered last week are 555-765-4321, 555-765-4322", 1),
]


def test_a_word_announces_all_numbers_of_a_list(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "doc_id long, text string")
    found = {r.doc_id: len(r.pii) for r in personal_data.personal_data(docs).collect()}
    assert found == {i: n for i, (_, n) in enumerate(CASES)}
    clean = {r.doc_id: r.text for r in personal_data.redact_personal_data(docs).collect()}
    assert clean[0] == "call [PHONE] or [PHONE]" and clean[2].count("[PHONE]") == 30 and "555" not in clean[2]
