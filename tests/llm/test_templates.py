from consoflow.llm import templates

# Made-up questions and documents.
QUESTION = "A train leaves Paris at 9 and travels 120 km while Anna walks 9 km to the old station near Paris today"
OTHER = "How many of the seven green boxes on the long table by the door are still empty"


def found(spark, documents, benchmark=((1, QUESTION), (2, OTHER), (3, None), (4, "too short to tell"), (None, OTHER))):
    docs = spark.createDataFrame(documents, "doc_id long, text string, item_id string")
    rows = templates.find_questions(docs, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    return sorted((row.doc_id, row.item_id, row.changed) for row in rows)


def test_questions_with_other_values(spark):
    changed = QUESTION.replace("Paris", "Rome").replace(" 9 ", " 7 ").replace("Anna", "Maria").replace("120", "95.5")
    mixed = changed.replace("near Rome", "near Oslo")  # one name became two
    documents = [
        (1, f"Some words before. {QUESTION} and after.", "x"),
        (2, f"Intro,\n\n«{changed}»?", "x"),
        (3, mixed, "x"),
        (4, OTHER.upper(), "x"),
        (5, " ".join(OTHER.split()[:9]), "x"),
        (6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16", "x"),
        (7, None, "x"), (8, "", "x"), (None, QUESTION, "x"), (9, "word " * 30_000 + OTHER, "x"), (9, "word " * 30_000 + OTHER, "x"),
    ]
    assert found(spark, documents) == [(1, 1, 0), (2, 1, 4), (4, 2, 0), (9, 2, 0)]


def test_empty_tables_and_removal(spark):
    assert found(spark, []) == [] and found(spark, [(1, OTHER, "x")], []) == []
    docs = spark.createDataFrame([(1, OTHER, "a"), (2, "clean", "b"), (2, "clean", "b"), (None, OTHER, "c")], "doc_id long, text string, found_id string")
    kept = templates.without_questions(docs, spark.createDataFrame([(2, OTHER)], "item_id long, text string"))
    assert sorted((row.doc_id or 0, row.found_id) for row in kept.collect()) == [(0, "c"), (2, "b"), (2, "b")]


def test_short_questions_word_for_word(spark):
    # Made-up questions: one of five words, one of nine, and one made mostly of numbers.
    benchmark = [(1, "Who wrote the green book?"), (2, "How many boxes are left on the long table?"), (3, "Add 3 4 5 6 7 8 9 10 now")]
    documents = [
        (1, "Quiz: so who wrote the green book? Nobody knows.", "x"),
        (2, "3) How many boxes are left on the long table?", "x"),
        (3, "Please add 3 4 5 6 7 8 9 10 now.", "x"),
        (4, "Who wrote the red book? How many boxes are left on the short table? Add 3 4 5 6 7 8 9 11 now", "x"),
        (5, "Who wrote the green", "x"), (6, "book?", "x"),
    ]
    assert found(spark, documents, benchmark) == [(1, 1, 0), (2, 2, 0), (3, 3, 0)]


def test_copies_with_other_case_and_punctuation(spark):
    # A made-up question with a name every few words, in two sentences.
    asked = "Last summer Anna met Bruno near Rome. Then Carla drove with David to Oslo, where Emma and Felix sold the boat."
    bare = asked.replace(".", "").replace(",", "")
    documents = [(1, asked.lower(), "x"), (2, asked.upper(), "x"), (3, bare, "x"), (4, asked.replace(" ", "\n"), "x"), (5, bare[:40], "x")]
    assert found(spark, documents, [(1, asked)]) == [(i, 1, 0) for i in (1, 2, 3, 4)]


def test_questions_of_one_word_stand_alone(spark):
    documents = [(1, "I said yes to that.", "x"), (2, "Yes", "x"), (3, "He asked.\n - Yes!\nThen he left.", "x"), (4, "Is it so? Yes. Good.", "x"), (5, "yes and no", "x")]
    assert found(spark, documents, [(1, "Yes")]) == [(2, 1, 0), (3, 1, 0), (4, 1, 0)]


def test_names_of_several_words(spark):
    # A made-up question of 17 words, with a name that becomes two or three words.
    asked = "On the first day of the fair Sara sold half of her boxes and then two more boxes"
    documents = [(1, asked.replace("Sara", "Mary Ann"), "x"), (2, asked.replace("Sara", "Mary Ann Lee"), "x"), (3, asked.replace("fair Sara", "fair she"), "x")]
    assert found(spark, documents, [(1, asked)])[:2] == [(1, 1, 1), (2, 1, 1)]
