"""Small tables for the tests, made up here."""

import random

DOCUMENTS = "doc_id long, text string, source string, n long, bits long, hash long, score double"
ODD_TEXTS = [None, "", " \t\n", "one", "a b", "ÄÖ ß x 漢字 😀", "same same same same same same " * 12, "x" * 70_000, "w " * 30_000]


def documents(spark, texts, ids=None):
    """A documents table with the given texts, and extra columns with names that operators use."""
    rows = [(i, t, "s", 1, 2, 3, 0.5) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def sentences(seed: int, words: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))
