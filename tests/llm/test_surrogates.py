from downline.llm.surrogates import replace_personal_data

# All entities are made up for this test.
TEXTS = [
    (1, "Write to ann.lee@mail.test or +1 (555) 010-9999, card 4111 1111 1111 1111."),
    (2, "ANN.LEE@MAIL.TEST paid with 4111111111111111 from 10.20.30.40!"),
    (3, "Mrs. Jane Doe met Mr John Roe; Dr. Jane Doe left. Version 2.0, 1999."),
    (4, None), (5, ""), (None, "nothing here"),
    (6, 'token = "0123456789abcdef0123456789abcdef01234567"'),
    (7, " ".join(f"user{i}@a.test" for i in range(500))),
]


def test_surrogates_are_consistent_distinct_and_in_format(spark):
    rows = replace_personal_data(spark.createDataFrame(TEXTS, "doc_id long, text string"), "key").collect()
    found = {r.doc_id: r.text for r in rows}
    assert {r.doc_id: r.replaced for r in rows} == {1: 3, 2: 3, 3: 3, 4: 0, 5: 0, None: 0, 6: 1, 7: 500}
    assert (found[4], found[5], found[None]) == (None, "", "nothing here")
    first, second = found[1].split(), found[2].split()
    assert first[2].upper() == second[0] and "@" in first[2] and "ann" not in first[2]
    assert "".join(first[-4:]).rstrip(".") == second[3] != "4111111111111111"
    assert second[-1].endswith("!") and second[-1].count(".") == 3
    names = found[3]
    assert "Doe" not in names and "Version 2.0, 1999." in names
    assert names.split(" met ")[0].removeprefix("Mrs. ") == names.split("Dr. ")[1].split(" left")[0]
    assert len(set(found[7].split())) == 500 and not set(found[7].split()) & set(TEXTS[-1][1].split())


def test_mentions_of_one_person_agree(spark):
    # Made up for this test.
    texts = ["Mrs. Jane Doe came. Later Jane Doe left, and Mrs. Doe wrote to Janet Doerr.", "Κυρία Νεφέλη Βάρδα ήρθε.", "Mrs. Doe stayed."]
    rows = replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()
    found = {r.doc_id: r.text for r in rows}
    name = found[0].removeprefix("Mrs. ").split(" came")[0]
    assert found[0] == f"Mrs. {name} came. Later {name} left, and Mrs. {name.split()[1]} wrote to Janet Doerr."
    assert name != "Jane Doe" and len(name.split()) == 2
    greek = found[1].removeprefix("Κυρία ").removesuffix(" ήρθε.")
    assert greek != "Νεφέλη Βάρδα" and all("\u0370" <= c <= "\u03ff" for c in greek.replace(" ", ""))
    assert found[2].startswith("Mrs. ") and "Doe" not in found[2]


def test_long_words_and_addresses_take_no_long_time(spark):
    texts = ["a@b" + ".b1" * 6000, "x" * 1_000_000 + "1", "a." * 200_000 + "1", "1" * 200_000, "ann@mail.test " * 5000]
    rows = replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()
    found = {r.doc_id: r for r in rows}
    assert [found[i].replaced for i in range(5)] == [0, 0, 0, 0, 5000] and found[1].text == texts[1]
    assert "ann" not in found[4].text and len(set(found[4].text.split())) == 1
