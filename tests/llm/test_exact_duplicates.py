import re
from hashlib import sha256

import pytest

from ledgerloom.llm.exact_duplicates import exact_duplicates
from tests.llm.rows import ODD_TEXTS, documents, sentences


@pytest.mark.parametrize("buckets", [2**47, 3])
def test_groups_equal_a_dictionary(spark, buckets):
    """Also with three buckets, where most different blocks share one."""
    long = sentences(1, 90)
    texts = [*ODD_TEXTS[:7], long, long.replace(" ", "\n\t"), long + "x", "x" + long, long, long[:128], long[:256], "é" * 64, "é" * 64 + "a", None, "a  b"]
    rows = {r["doc_id"]: r for r in exact_duplicates(documents(spark, texts), block_bytes=64, buckets=buckets).collect()}
    assert len(rows) == len(texts)
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", t or ""), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            r = rows[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (ids[0], len(ids), i == ids[0])
            assert r["text_sha256"] == sha256(text.encode()).hexdigest()


def test_repeated_and_missing_ids_keep_one_row(spark):
    rows = exact_duplicates(documents(spark, ["a", "a", "a", "b", "b", None], [5, 5, None, None, None, None])).collect()
    assert sum(r["kept"] for r in rows) == 3
    assert {r["keep_id"] for r in rows} == {5, None}
    assert exact_duplicates(documents(spark, [])).count() == 0
