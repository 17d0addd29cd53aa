"""Benchmark questions that were planted in small documents, as they are and with other values."""

import random

from ludex.llm.decontamination import benchmark_leaks

ITEMS = [
    (1, "A train leaves Paris with 120 people, and 45 of them get off after 30 km. If 120 more get on, how many people ride the train to Paris?"),
    (2, "the quick brown fox jumps over the lazy dog while seven small birds sing in the old tree by the river"),
    (3, "too short"),
    (4, None),
]


def leaks(spark, texts, given=(*ITEMS, ITEMS[1]), **options):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts], "doc_id long, text string, key string, item_id int").repartition(3)
    items = spark.createDataFrame(list(given), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items, **options).collect()}


def test_finds_copies_and_changed_questions_only(spark):
    rng = random.Random(2)
    noise = lambda n: " ".join(rng.choice("stone water light under never green paper often seven birds river tree old the".split()) for _ in range(n))
    question, plain = ITEMS[0][1], ITEMS[1][1]
    changed = question.replace("120", "77").replace("45", "8").replace("Paris", "Rome").replace("km", "miles")
    broken = question.replace("120 more", "99 more").replace("to Paris", "to Rome").replace("45 of", "120 of")
    texts = [
        (10, noise(50) + " " + question + " " + noise(500)), (11, changed), (12, noise(9) + ". " + changed + noise(5)),
        (13, noise(3000)), (14, None), (15, ""), (16, plain.upper()), (17, "!! ".join(plain.split())),
        (18, " ".join(plain.split()[:9])), (None, plain), (10, question), (19, "§ " + plain), (20, "too short"),
    ]
    assert leaks(spark, texts) == {(10, 1), (11, 1), (12, 1), (16, 2), (17, 2), (None, 2), (19, 2)}
    assert leaks(spark, [(21, broken), (22, broken + " " + changed)]) == {(22, 1)}


def test_numbers_gain_or_lose_separators(spark):
    item = "a shop sells 950 pens for 3 coins each and 1,200 books for 12.5 coins each so how much does it earn"
    changed = item.replace("950", "1,950.25").replace("for 3 ", "for 2.75 ").replace("1,200", "80").replace("12.5", "9")
    assert leaks(spark, [(1, changed)], [(1, item)]) == {(1, 1)}


def test_names_at_the_start_of_sentences_and_in_any_case(spark):
    tom = "Tom has 3 apples. Tom buys 4 more. Tom eats 2 of them. How many apples are left?"
    german = "Der Bauer bringt Äpfel, Birnen und Pflaumen zum Markt, wo Kunden Obst, Brot und Käse für Kinder suchen."
    texts = [
        (1, tom.replace("Tom", "Anna").replace("3", "7")), (2, tom.lower()), (3, tom.upper()), (4, german.lower()), (5, german.upper()),
        (6, "Tom has 3 apples. Anna buys 4 more. Eva eats 2 of them. What many apples are left?"), (7, tom.lower().replace("3", "9")),
    ]
    assert leaks(spark, texts, [(1, tom), (2, german)]) == {(1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (7, 1)}


def test_short_items_and_items_of_numbers(spark):
    short, numbers = "What is the capital of France?", "Continue: 1, 4, 9, 16, 25, 36, 49, 64, 81"
    texts = [
        (1, "He asked: what is the capital of france? Nobody knew."), (2, "the capital of France is what"), (3, "WHO IS TOM"),
        (4, "Who is Anna?"), (5, numbers), (6, "Continue: 2, 3, 5, 7, 11, 13, 17, 19, 23"), (7, "Tom is who"),
    ]
    assert leaks(spark, texts, [(1, short), (2, "Who is Tom?"), (3, numbers)]) == {(1, 1), (3, 2), (5, 3)}


def test_equal_numbers_that_have_nothing_to_do_with_each_other(spark):
    item = (
        "A shop sells 3 red pens and gives 3 blue books to each child who comes along with a parent on the first morning "
        "after the long summer holidays have ended"
    )
    one, both = item.replace("3 red", "4 red"), item.replace("3 red", "5 red").replace("3 blue", "7 blue")
    assert leaks(spark, [(1, one), (2, both), (3, item), (4, "a shop sells 3 red pens and gives 3 blue books")], [(1, item)]) == {(1, 1), (2, 1), (3, 1)}


def test_items_of_one_word_if_wanted(spark):
    texts, items = [(1, "They said: Abracadabra! Then they left."), (2, "nothing"), (3, "open  SESAME")], [(1, "abracadabra"), (2, "Open sesame"), (3, "")]
    assert leaks(spark, texts, items, least_words=1) == {(1, 1), (3, 2)} and leaks(spark, texts, items) == set()


def test_no_documents(spark):
    assert leaks(spark, []) == set()
