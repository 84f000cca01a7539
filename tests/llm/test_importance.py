import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

from ledgerloom.llm.importance import resample, word_run_buckets
from tests.llm.rows import ODD_TEXTS, documents, sentences


def buckets(text):
    """The same runs, made of word lists."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def plain(texts, target):
    source, wanted = (Counter(b for t in rows for b in buckets(t)[0]) for rows in (texts, target))
    s_all, t_all = source.total(), wanted.total()
    gain = {b: floor(1000 * log((wanted[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000)))) for b in source}
    rows = {}
    for i, text in enumerate(texts):
        found, words = buckets(text)
        weight = sum(gain[b] for b in found)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None, words]
    long = sorted((i for i in rows if rows[i][4] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(long[: 5 * len(long) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


def test_runs_of_words_are_those_of_a_word_list():
    for text in [*ODD_TEXTS, "It's A-B_c  ÀÉ é١٢ x\x7fy\x00Z 9", "Kelvin İ", "a " * 3, "«quoted» words… here"]:
        found, words = word_run_buckets(text)
        expected, n = buckets(text)
        assert (sorted(found.tolist()), words) == (sorted(expected), n)


def test_draw_equals_plain_python(spark):
    texts = [*ODD_TEXTS, *(sentences(i, 10 + i % 40) for i in range(200)), *[sentences(7, 50)] * 40]
    target = [sentences(i, 30, 60) for i in range(20)] + [None]
    rows = resample(documents(spark, texts), documents(spark, target)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == plain(texts, target) and len(rows) == len(texts)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = documents(spark, [sentences(1, 30)] * 40, [3] * 20 + [None] * 20)
    rows = resample(docs, documents(spark, [])).collect()
    assert len(rows) == 40 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert resample(documents(spark, []), docs).count() == 0
