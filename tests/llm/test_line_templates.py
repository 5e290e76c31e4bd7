from consoflow.llm import line_templates

# Made-up lines that sites repeat on many pages.
FOOTER = "All rights reserved by the owner of this site"
VISITS = "You are visitor number {} of this page since last {}"
LONG = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))


def run(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, places string")
    return {row.doc_id: (row.text, row.n_dropped) for row in line_templates.without_repeated_lines(table).collect()}


def test_recurring_lines_go_but_for_the_first(spark):
    days = ["monday", "tuesday", "friday", "sunday"]
    rows = [(i, f"Page {chr(97 + i)} says\n{FOOTER}\n{VISITS.format(i * 17, days[i])}\nown end {chr(97 + i)}", "x") for i in range(4)]
    rows += [(10, f"{LONG}\nten", "x"), (11, f"eleven\n\n{LONG}\n", "x"), (12, "pair line of two", "x"), (13, "pair line of two", "x")]
    got = run(spark, rows)
    assert got[0] == (rows[0][1], 0)
    for i in (1, 2, 3):
        assert got[i] == (f"Page {chr(97 + i)} says\nown end {chr(97 + i)}", 2)
    assert got[10] == (rows[4][1], 0) and got[11] == ("eleven\n\n", 1)
    assert got[12][1] == got[13][1] == 0


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "\n \n", "x"), (4, FOOTER, "x"), (5, FOOTER, "x"), (6, f"{FOOTER}\n" * 3000, "x"), (None, FOOTER, "x")]
    got = run(spark, rows)
    assert got == {1: (None, 0), 2: ("", 0), 3: ("\n \n", 0), 4: (FOOTER, 0), 5: ("", 1), 6: ("", 3000), None: (FOOTER, 0)}
    repeated = line_templates.without_repeated_lines(spark.createDataFrame([(1, FOOTER)] * 5, "doc_id long, text string"))
    assert [row.n_dropped for row in repeated.collect()] == [0] * 5
    assert run(spark, []) == {}


def test_rows_of_numbers_recur_only_as_the_same_text(spark):
    # Made-up table rows; only the last one is the same in all documents.
    values = ["12.4 13.1 9.8", "7.5 2.2 8.1", "3.3 4.0 1.9"]
    rows = [(i, f"{each}\nrate {i}5 of {i}7\n1.0 2.0 3.0", "x") for i, each in enumerate(values)]
    got = run(spark, rows)
    assert got[0] == (rows[0][1], 0)
    assert [got[i] for i in (1, 2)] == [(f"{values[i]}\nrate {i}5 of {i}7", 1) for i in (1, 2)]


def test_fields_whose_values_recur_in_many_documents(spark):
    # Made-up notices: each name and each city is in six documents, each pair in one.
    names, cities = ("anna", "bruno", "carla", "david", "emma", "felix"), ("rome", "oslo", "paris", "lima", "cairo", "quito")
    notices = [f"Last edit of page by {name} from {city} was saved by the system" for name in names for city in cities]
    got = run(spark, [(i, f"{notice}\nown {chr(97 + i % 26) * (1 + i // 26)}", "x") for i, notice in enumerate(notices)])
    assert [got[i][1] for i in range(36)] == [0] + [1] * 35


def test_passages_of_two_documents(spark):
    words = LONG.split()
    first, second, third = (" ".join(words[i : i + 20]) for i in (0, 20, 40))
    rows = [
        (1, f"one\n{first}\n{second}\n{third}\nend one", "x"),
        (2, f"two\n{first}\n\n{second}\n{third}\nend two", "x"),
        (3, f"{first}\nbetween\n{second}\n{third}", "x"),  # 40 tokens in a row, but lines of three documents
        (4, "a b c\n" + " ".join(words[:30]) + "\nfour", "x"),
        (5, " ".join(words[:30]) + "\nfive\na b c", "x"),  # 30 tokens in a row
    ]
    got = run(spark, rows[:2] + rows[3:])
    assert got == {1: (rows[0][1], 0), 2: ("two\n\nend two", 3), 4: (rows[3][1], 0), 5: (rows[4][1], 0)}
    assert run(spark, rows[:2] * 2)[2] == ("two\n\nend two", 3)
    assert run(spark, rows[:3])[3] == ("between", 3)
