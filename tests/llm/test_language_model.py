from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import language_model
from tests.llm.rows import ODD_TEXTS, documents, sentences


@pytest.mark.parametrize(("order", "chunk_tokens", "range_bytes"), [(3, 500_000, 1 << 24), (3, 40, 700), (2, 1, 5000), (4, 300, 1 << 24)])
def test_scores_equal_counts_and_probabilities_sum_to_one(spark, scratch, order, chunk_tokens, range_bytes):
    """Against a model of all n-grams in dictionaries, for any division into chunks and ranges."""
    train = [*ODD_TEXTS[:7], *(f"The cat w{i % 9} sat on the mat {sentences(i, 12)}" for i in range(80))]
    texts = [*train, *train[7:20], "new words only", "the cat w1 SAT on the mat", *ODD_TEXTS[7:]]
    documents(spark, texts).write.parquet(f"{scratch}/documents")
    found = language_model.language_model_scores(spark.read.parquet(f"{scratch}/documents"), F.col("doc_id") < len(train), order, chunk_tokens, range_bytes)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(texts)
    seen = Counter(t for text in train for t in language_model.tokens(text))
    total = seen.total()

    after = defaultdict(Counter)
    for text in train:
        read = language_model.tokens(text)
        for i in range(len(read)):
            for k in range(1, min(i, order - 1) + 1):
                after[tuple(read[i - k : i])][read[i]] += 1

    def chance(context, token):
        if not context:
            return (seen[token] + 1) / (total + len(seen) + 1)
        counts = after.get(context, Counter())
        return (counts[token] + language_model.PRIOR * chance(context[1:], token)) / (counts.total() + language_model.PRIOR)

    for context in [(), *list(after)[:200]]:
        assert sum(chance(context, t) for t in [*seen, b"unseen word"]) == pytest.approx(1)
    for i, text in enumerate(texts):
        read = language_model.tokens(text)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(read), sum(t in seen for t in read), total)
        assert rows[i]["learned"] == (i < len(train))
        assert rows[i]["base_score"] == pytest.approx(sum(log10((seen[t] + 1) / (total + len(seen) + 1)) for t in read))
        assert rows[i]["score"] == pytest.approx(sum(log10(chance(tuple(read[max(0, j - order + 1) : j]), t)) for j, t in enumerate(read)))
    assert rows[len(train) + 14]["score"] > rows[len(train) + 14]["base_score"]


def test_no_training_texts(spark):
    rows = language_model.language_model_scores(documents(spark, ["a b", None]), F.lit(False)).collect()
    assert [(r["n_known"], r["base_score"], r["score"]) for r in rows] == [(0, 0.0, 0.0)] * 2
    assert language_model.language_model_scores(documents(spark, []), F.lit(None).cast("boolean")).count() == 0
