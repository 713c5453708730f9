import random

import pytest

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="session")
def texts():
    """Texts made up for the tests, odd ones included: id -> text."""
    draw = random.Random(5)
    found = {}
    for i in range(60):
        words = draw.choices(WORDS, k=draw.randint(60, 160))
        found[i] = " ".join(words)
        if i % 4 == 0:
            words[draw.randrange(len(words))] = "changed"
            found[100 + i] = " ".join(words)
        if i % 6 == 0:
            found[200 + i] = found[i].replace(" ", "\n\t")
            found[300 + i] = " ".join(draw.choices(WORDS, k=20) + found[i].split()[:55] + ["tail", "é" * 3])
    found |= {400: None, 401: "", 402: " \n ", 403: "one", 404: "one", 405: "One Two", 406: "long " * 30_000}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names clash with those that operators use inside."""
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, i, "x", "y") for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, id string, digest string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
