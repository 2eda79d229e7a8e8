"""A small corpus, all made up for the tests, with the rows that real ones hold too: nulls, copies, odd characters."""

import random

import pytest

NAMES = "doc_id long, text string, score double, n_words string, kept string, license int, place int, runs int"


def rows() -> list[tuple[int | None, str | None]]:
    chance = random.Random(5)
    stock = ["".join(chance.choices("abcdefghijklmnop", k=chance.randint(2, 9))) for _ in range(900)]
    sentence = lambda n: " ".join(chance.choices(stock, k=n))
    page = lambda n: "\n".join(sentence(9) for _ in range(n))
    shared, long = page(7), page(700)
    near = page(30)
    texts = [
        None, "", " \n\t ", "one", "One two", "one TWO", "it's 12 o'clock  \n\n we'll see", "Ünïcode ünd 日本語 emoji 🙂🙂  x y",
        shared, f"{page(3)}\n{shared}\n{page(2)}", f"{page(4)}\n{shared}", near, near.replace(" ", "  ", 3), f"{near} end",
        near.upper(), near[: len(near) * 9 // 10], near[len(near) // 2 :], long, f"x{long[5000:9000]}y", "ab" * 400, "ba" * 90, "same line here\n" * 6,
        f"<|endoftext|> {sentence(40)} <s> </s>", "###$$$ " * 12, sentence(19), sentence(20), f"{sentence(8)} " * 5,
    ]
    return [*((i * 3, t) for i, t in enumerate(texts)), (33, near), (None, page(5))]


@pytest.fixture(scope="session")
def made() -> list[tuple[int | None, str | None]]:
    return rows()


@pytest.fixture(scope="session")
def docs(spark, made):
    return spark.createDataFrame([(i, t, 0.5, "x", "y", 1, 2, 3) for i, t in made], NAMES).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], NAMES)
