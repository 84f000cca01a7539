import re

from ledgerloom.llm.contamination import contaminated
from tests.llm.rows import ODD_TEXTS, documents, sentences


def parts(text):
    words = [w for w in re.split(r"[^\w]+|_", (text or "").lower()) if w]
    return {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_finds_every_item_at_or_above_the_threshold(spark):
    items = [sentences(i, n, 5000) for i, n in enumerate((5, 8, 12, 24, 40, 41, 90, 300))] + [None, "", "one", "a b"]
    texts = list(ODD_TEXTS)
    for i, item in enumerate(items[:8]):
        words = item.split()
        for share in (1.0, 0.9, 0.82, 0.78, 0.5):
            texts.append(" ".join([sentences(90 + i, 400, 5000), *words[: int(len(words) * share)], sentences(50 + i, 2000, 5000)]))
        texts.append(item.upper().replace(" ", ", "))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in contaminated(documents(spark, texts), table).collect()}
    inside = [parts(t) for t in texts]
    wanted = {(d, i): len(p & inside[d]) / len(p) for i, t in enumerate(items) if (p := parts(t)) for d in range(len(texts)) if len(p & inside[d]) / len(p) >= 0.8}
    assert found == wanted and len(wanted) > 20


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contaminated(documents(spark, []), items).count() == 0
    assert contaminated(documents(spark, ["a b c d e f"] * 2, [1, None]), items).count() == 1
    assert contaminated(documents(spark, ["a"]), items.limit(0)).count() == 0


def test_short_items_are_found_as_phrases(spark):
    items = spark.createDataFrame([(1, "One"), (2, "b, c"), (3, "c d e f"), (4, "a b c d e f"), (5, "x"), (6, "")], "item_id long, text string")
    texts = ["a b c d e f g", "zero one two three four five", "c b", "b c", "ones", None]
    found = {(r["doc_id"], r["item_id"], r["n_shingles"], r["containment"]) for r in contaminated(documents(spark, texts), items).collect()}
    assert found == {(0, 2, 1, 1.0), (0, 3, 1, 1.0), (0, 4, 2, 1.0), (1, 1, 1, 1.0), (3, 2, 1, 1.0)}
