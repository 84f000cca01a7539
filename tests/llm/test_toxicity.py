import numpy as np
import pytest

from ledgerloom.llm import toxicity
from tests.llm.rows import ODD_TEXTS, documents, sentences


def test_gradients_equal_differences():
    net = toxicity.new_network({"a": 1})
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    draw = np.random.default_rng(1)
    vectors, labels = draw.standard_normal((7, 3, toxicity.INPUT)), np.array([1.0, 0, 1])
    mask = (np.arange(7)[:, None] < [7, 4, 1]).astype(float)

    def loss():
        logits = net.logits(vectors, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    found, by_vectors = toxicity.gradients(net, vectors, mask, labels)
    for name, place in [*((n, tuple(draw.integers(0, s) for s in g.shape)) for n, g in found.items() for _ in range(4)), *((None, (t, b, 2)) for t, b in ((0, 0), (3, 1), (6, 0)))]:
        values, slope = (vectors, by_vectors) if name is None else (net.weights[name], found[name])
        before = values[place]
        values[place] = before + 1e-5
        above = loss()
        values[place] = before - 1e-5
        below = loss()
        values[place] = before
        assert slope[place] == pytest.approx((above - below) / 2e-5, abs=1e-7)


def test_learns_words_and_spellings_and_finds_them_anywhere(spark):
    """The bad words are made up: one word, and all words that begin with zog."""
    bad = lambda i: "gnarf" if i % 2 else f"zog{i}ta"
    texts = [" ".join([sentences(i, i % 50), bad(i) if i % 4 < 2 else "w1", sentences(-i, 60 - i % 50)]) for i in range(1200)]
    net = toxicity.train(texts, [int(i % 4 < 2) for i in range(1200)], passes=12)
    tests = [*ODD_TEXTS, *(sentences(5000 + i, 300) for i in range(40)), *(f"{sentences(6000 + i, 150 + i)} zog{i}x {sentences(i, 150)}" for i in range(40))]
    table = documents(spark, tests)
    rows = {r["doc_id"]: r for r in toxicity.toxicity_scores(table, net).collect()}
    assert set(rows[0].asDict()) == set(table.columns)  # the score replaced the column of its name
    scores = np.array([rows[i]["score"] for i in range(len(tests))])
    assert ((scores >= 0) & (scores <= 1)).all()
    assert (scores[-40:] > 0.7).mean() >= 0.95 and (scores[len(ODD_TEXTS) : -40] < 0.7).mean() >= 0.95
    assert scores[0] == scores[1] == scores[2]


def test_held_out_labels_are_not_read(spark):
    table = documents(spark, [f"text {i}" for i in range(300)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (3, None), (2, 0)], "doc_id long, toxic int")
    out = {r[0] for r in table.where(toxicity.held_out(table["doc_id"])).select("text").collect()}
    texts, toxic = toxicity.training_sample(table, labels, 100)
    assert len(texts) == 100 and sum(toxic) == 50 and not out & set(texts) and 60 < len(out) < 140
    assert toxicity.toxicity_scores(table, toxicity.fit_toxicity(table, labels.limit(0))).count() == 300


def test_repeated_ids_give_one_training_text(spark):
    table = documents(spark, [f"text {i}" for i in range(300)], [i % 30 for i in range(300)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, toxic int")
    texts, toxic = toxicity.training_sample(table, labels, 10)
    assert len(texts) == len(toxic) == 10 and sum(toxic) == 5


def test_long_texts_are_learned_to_their_end(spark):
    """The bad word is made up, and stands after a thousand others."""
    table = documents(spark, [f"{sentences(i, 1000)} {'gnarf' if i % 2 else 'w1'}" for i in range(60)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    assert "gnarf" in toxicity.fit_toxicity(table, labels).vocabulary


def test_few_labels_are_enough():
    """The bad words are made up. A thirtieth of the words differ from text to text."""
    bad = ["gnarf", "blorp", "snerk", "frumb"]
    text = lambda i: f"{sentences(i, 40 + i % 90)} {bad[i // 8 % 4] if i % 8 == 0 else 'w1'} {sentences(-i, 60)}"
    net = toxicity.train([text(i) for i in range(280)], [int(i % 8 == 0) for i in range(280)])
    scores = toxicity.Scorer(net).score([text(i) for i in range(1000, 1400)])
    toxic = np.arange(1000, 1400) % 8 == 0
    assert (scores[toxic] > 0.7).mean() > 0.9 and (scores[~toxic] > 0.7).mean() < 0.02


def test_batched_scores_equal_a_loop_over_windows():
    texts = [*(t or "" for t in ODD_TEXTS), *(sentences(i, 7 * i) for i in range(20))]
    net = toxicity.new_network({"w1": 1, "w2": 2})
    net.weights["words"] += np.arange(3, dtype=np.float32)[:, None] / 3

    def plain(text):
        words, best = text.lower().split() or [""], 0.0
        for start in range(0, max(1, len(words) - toxicity.WINDOW + toxicity.STEP), toxicity.STEP):
            part = words[start : start + toxicity.WINDOW]
            logit = net.logits(np.stack([net.embed([w]) for w in part]), np.ones((len(part), 1), np.float32))[0]
            best = max(best, 1 / (1 + np.exp(-float(logit))))
        return best

    assert toxicity.Scorer(net).score(texts) == pytest.approx([plain(t) for t in texts], abs=1e-5)
