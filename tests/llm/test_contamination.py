"""Questions and documents are made up for the tests."""

from carelake.llm import contamination as C

QUESTION = "Tom has 3 apples and gives 3 km of rope to Anna, then Tom buys 12 more apples for Anna today"


def test_leaks_with_other_values_are_found_when_consistent(spark):
    docs = [(1, f"Before. {QUESTION} and after"), (2, QUESTION.replace("3", "5").replace("Anna", "Olga")),
            (3, "Tim has 5 apples and gives 6 km of rope to Olga, then Bob buys 19 more apples for Eve today"),
            (4, None), (5, ""), (6, "Tom has 3 apples"), (7, QUESTION.upper()), (1, "a repeated id")]
    items = [(1, QUESTION), (2, None), (3, "too short"), (1, QUESTION)]
    got = C.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} >= {(1, 1), (2, 1)}
    assert not {r.doc_id for r in got} & {3, 4, 5, 6}
    changed = {r.doc_id: r.changed for r in got}
    assert changed[1] == 0 and changed[2] > 0


def test_names_at_sentence_starts_and_copies_in_any_case_are_found(spark):
    item = ("Tom has 5 apples. Anna has 7 apples. Tom gives 2 apples to Anna. "
            "How many apples does Anna have now?")
    renamed = "Bob has 6 apples. Olga has 9 apples. Bob gives 3 apples to Olga. How many apples does Olga have now?"
    names = "Then Tom, Anna, Olga and Peter met Maria, Paul and Eve in Rome, where Tom paid 5 coins"
    docs = [(1, renamed), (2, item.lower()), (3, names.lower()), (4, names.upper()),
            (5, "Bob has 6 pears. Olga sells 9 plums. They walk home and read about the apples of Rome.")]
    got = C.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(1, item), (2, names)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 1), (3, 2), (4, 2)}


def test_dropping_leaks_keeps_clean_rows(spark):
    docs = spark.createDataFrame([(1, QUESTION, 0), (2, "clean", 0), (None, None, 0)], "doc_id long, text string, hash int")
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert sorted(r.doc_id or 0 for r in C.drop_leaks(docs, items).collect()) == [0, 2]
    assert C.drop_leaks(docs, items.limit(0)).count() == 3


def test_numbers_alone_prove_nothing_and_values_map_one_to_one(spark):
    rope = "Tom has 3 apples and gives 12 km of rope to Anna, then Tom buys 7 more apples for Anna, who wants them all today"
    items = [(1, "1, 1, 2, 3, 5, 8, 13"), (2, rope)]
    changed = rope.replace("Tom", "Bob").replace("Anna", "Olga").replace("12", "40").replace("7", "9")
    docs = [(1, "The scores were 4, 8, 1, 9, 3, 7, 2 and no more"),
            (2, rope.replace("Tom", "Tim").replace("Anna", "Tim").replace("12", "5").replace("3", "5").replace("7", "5")),
            (3, changed), (4, changed.replace("gives", "gladly gives")), (5, "So: 1, 1, 2, 3, 5, 8, 13."),
            (6, changed + ". " + rope.replace("Tom", "Eve").replace("12", "13").replace("7", "8")),
            (7, "17 4 " * 100_000), (8, f"{'a long text ' * 50_000} {changed}")]
    got = C.find_leaks(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as words", "2 as item_id"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(3, 2), (4, 2), (5, 1), (6, 2), (8, 2)}
