import os
import random
import struct

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import packing
from tests.llm.rows import ODD_TEXTS, documents, sentences


def test_words_are_tokenized_like_whole_texts():
    draw = random.Random(1)
    tokens = packing.TokenBytes(packing.read_ranks(None))
    letters = "ab1  \t\n\r\x0b\x1c\x1f\x85 　é½²漢'sS!_-́​😀"
    texts = ["".join(draw.choice(letters) for _ in range(40)) for _ in range(300)] + [sentences(1, 300), "a <|endoftext|> b", ""]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text, found in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert tokens.text(text) == struct.pack(f"<{len(found.ids)}I", *found.ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_bounds_hold_and_bins_are_full(lengths):
    lengths = np.array(sorted(lengths, reverse=True))
    bins, offsets = packing.best_fit_decreasing(lengths, 20)

    def fewest(rest, rooms):
        if not rest:
            return len(rooms)
        options = [fewest(rest[1:], [r - rest[0] if j == i else r for j, r in enumerate(rooms)]) for i in {r: i for i, r in enumerate(rooms) if r >= rest[0]}.values()]
        return min([*options, fewest(rest[1:], [*rooms, 20 - rest[0]])])

    assert packing.bins_needed(lengths, 20) <= fewest(lengths.tolist(), []) <= bins.max() + 1
    for b in set(bins):
        inside = sorted(zip(offsets[bins == b], lengths[bins == b], strict=True))
        assert all(o == sum(n for _, n in inside[:i]) for i, (o, _) in enumerate(inside)) and sum(n for _, n in inside) <= 20


def test_sequences_hold_all_tokens_once(spark):
    texts = [*ODD_TEXTS, *(sentences(i, 5 + i * 7) for i in range(150)), None]
    ranks = packing.read_ranks(spark)
    pieces = packing.stored(packing.token_pieces(documents(spark, texts), ranks, capacity=256), "pieces")
    places = packing.stored(packing.pack_sequences(pieces, 256, partition_pieces=150), "places")
    sequences = {r["sequence_id"]: r["ids"] for r in packing.token_sequences(pieces, places).collect()}
    assert all(len(ids) <= 4 * 256 for ids in sequences.values())
    read = {}
    for r in pieces.join(places, ["row", "piece"]).collect():
        assert sequences[r["sequence_id"]][4 * r["offset"] : 4 * (r["offset"] + r["length"])] == r["ids"]
        read.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"])))
    tokens = packing.TokenBytes(ranks)
    for i, text in enumerate(texts):
        assert b"".join(ids for _, ids in sorted(read[i])) == tokens.text(text or "") + struct.pack("<I", 2)
    total = sum(map(len, sequences.values())) / 4
    assert len(sequences) <= total / 256 * 1.02 + 2
    assert packing.packed_documents(documents(spark, []), ranks).count() == 0
