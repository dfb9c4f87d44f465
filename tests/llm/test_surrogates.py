"""Words near a person's name that aren't part of it, and texts of unusual shape."""

from barsmith.llm.surrogates import replace_entities


def test_days_after_a_name_stay(make_docs):
    # Persons made up for the test.
    texts = ["Mr Smith Monday was here. On Monday we met.", "Frau Schmidt Mai 2020, im Mai", "Ms April Jones called", "Mr John May-Smith left"]
    new = [row.text for row in replace_entities(make_docs(texts), "key").orderBy("doc_id").collect()]
    assert new[0].endswith(" Monday was here. On Monday we met.") and "Smith" not in new[0]
    assert new[1].endswith(" Mai 2020, im Mai") and "Schmidt" not in new[1]
    assert "April" not in new[2] and "Jones" not in new[2] and "Smith" not in new[3]


def test_empty_table_long_text_and_clashing_column(make_docs):
    # The address is made up for the test.
    assert replace_entities(make_docs([]), "key").count() == 0
    long = "some words and " * 50_000 + "a@b.example"
    docs = make_docs([long, long]).selectExpr("*", "'mine' as n_entities")
    rows = replace_entities(docs, "key").collect()
    assert len(rows) == 2 and rows[0].text == rows[1].text and all(row.n_entities == 1 and "a@b.example" not in row.text for row in rows)
    assert rows[0].text.startswith(long[:-11])
