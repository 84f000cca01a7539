import random

import pytest

from ledgerloom.llm.repeated_passages import remove_repeated_passages
from tests.llm.rows import ODD_TEXTS, documents, sentences


def by_windows(texts, length):
    split = [(t or "").encode().split() for t in texts]
    seen = {}
    for words in split:
        for i in range(len(words) - length + 1):
            key = tuple(words[i : i + length])
            seen[key] = seen.get(key, 0) + 1
    kept = []
    for words in split:
        gone = set()
        for i in range(len(words) - length + 1):
            if seen[tuple(words[i : i + length])] > 1:
                gone.update(range(i, i + length))
        kept.append(b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return kept


@pytest.mark.parametrize("length", [35, 6])
def test_equals_a_count_of_all_windows(spark, length):
    draw = random.Random(length)
    shared = [sentences(i, n, 9999) for i, n in enumerate((34, 35, 36, 60, 200))]
    texts = [*ODD_TEXTS[:7], "a b " * 60, " ".join(["loop"] * 50)]
    for i in range(60):
        texts.append(" ".join([sentences(100 + i, draw.randrange(80), 9999), draw.choice(shared), sentences(300 + i, draw.randrange(80), 9999), draw.choice(shared)]))
    texts += texts[-3:]
    rows = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts), length).collect()}
    wanted = by_windows(texts, length)
    assert [rows[i]["text"] for i in range(len(texts))] == wanted
    assert all(rows[i]["n_words"] - rows[i]["n_removed"] == len(t.encode().split()) for i, t in enumerate(wanted))


def test_repeated_ids_and_no_rows(spark):
    text = sentences(1, 40)
    rows = remove_repeated_passages(documents(spark, [text, text, text, "x"], [1, 1, None, 1])).collect()
    assert sorted(r["n_removed"] for r in rows) == [0, 40, 40, 40]
    assert remove_repeated_passages(documents(spark, [])).count() == 0
