"""Hard negatives, byte-pair encoding and conversation repair against plain versions of themselves.

All vectors, texts and chat turns here are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridledger.llm import byte_pairs, conversation_repair, hard_negatives
from gridledger.llm.token_files import vocabulary_path


def plain_negatives(rows, every):
    once = {}
    for i, vector, label, *_ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            once[i] = min(once.get(i, (label, vector)), (label, vector))
    ids = sorted(once)
    width = max((len(once[i][1]) for i in ids), default=0)
    m = np.array([[*np.floor(256 * np.array(once[i][1])), *[0] * (width - len(once[i][1]))] for i in ids], dtype=int).reshape(len(ids), width)
    out = set()
    for k, anchor in enumerate(ids):
        if anchor % every:
            continue
        score = dict(zip(ids, (m @ m[k]).tolist()))
        order = sorted(ids, key=lambda i: (-score[i], i))
        for p in [i for i in order if once[i][0] == once[anchor][0] and i != anchor][:5]:
            found = [i for i in order if once[i][0] != once[anchor][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out |= {(anchor, p, rank, n, score[p], score[n]) for rank, n in enumerate(found, 1)}
    return out


def test_hard_negatives_match_a_full_search(spark, monkeypatch):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 8))
    rows = [(i, (centres[i % 4] + 0.3 * draw.normal(size=8)).tolist(), int(i % 3), "x") for i in range(600)]
    # A third of all rows are copies; then odd ones: repeats, gaps, other lengths, nothing at all.
    rows = [(i, rows[0][1] if i % 3 == 1 else v, label, x) for i, v, label, x in rows]
    rows += [rows[7], (7, rows[8][1], 0, "x"), (None, rows[1][1], 1, "x"), (700, None, 1, "x"), (701, rows[1][1], None, "x"), (702, [0.0] * 8, 1, "x")]
    rows += [(703, [1.0, None] + [0.5] * 6, 1, "x"), (704, [float("nan")] * 8, 1, "x"), (705, [1.0, 2.0], 1, "x"), (706, [], 2, "x"), (710, [-3.0] * 8, 0, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, length string")
    want = plain_negatives(rows, 10)
    assert len(want) > 500
    for cell in (hard_negatives.CELL_ROWS, 200):
        monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell)
        assert {tuple(r) for r in hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()} == want
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_coordinate_lists_leave_out_only_rows_that_score_too_low():
    draw = np.random.default_rng(9)
    vectors = np.round(100 * draw.normal(size=(400, 4)) ** 3).astype(np.int64)
    bucket = hard_negatives.Bucket(np.arange(400), np.zeros(400), vectors)
    for anchor in vectors[:60]:
        scores = vectors @ anchor
        for least in np.sort(scores)[[-3, -40, 50]]:
            queries = hard_negatives.Queries(anchor[None], np.array([-1]), np.array([0]), np.array([float(least)]), np.array([np.inf]))
            _, rows, found = bucket.scores(queries, np.array([0]), float)
            assert set(np.flatnonzero(scores >= least)) <= set(rows) and (found == scores[rows]).all()


TEXTS = [
    "It's a fine day, isn't it?  Yes\n\n it is.\t", "Ünï cödé 日本語のテキスト \U0001f600\U0001f600 ½ ٣٤", "", None, "   ", "a\x00b\x1cc\xa0d e",
    "'s's 'll'LL 123456 __init__ <|endoftext|>", "\U00016ea0\U00016ebbx՘ \U00010ec5", "repeat " * 3_000, "x" * 5_000,
]


def test_encoding_by_distinct_words_equals_encoding_whole_texts(spark, monkeypatch):
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    whole = byte_pairs.byte_pair_encoder(byte_pairs.read_ranks(path))
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (0, TEXTS[0], "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, words string")
    for words, long in ((byte_pairs.BLOCK_WORDS, byte_pairs.LONG_TEXT), (20, 100)):
        monkeypatch.setattr(byte_pairs, "BLOCK_WORDS", words)
        monkeypatch.setattr(byte_pairs, "LONG_TEXT", long)
        decoded = byte_pairs.decode_documents(byte_pairs.encode_documents(frame, path), path).collect()
        got = sorted((str(r["doc_id"]), r["ids"], bytes(r["data"])) for r in decoded)
        assert got == sorted((str(i), whole.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
    digest = byte_pairs.round_trip_digest(frame.where("doc_id = 2"), path).first()
    assert tuple(digest) == (2, 0, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
    assert byte_pairs.encode_documents(frame.limit(0), path).count() == 0


NEXT = {0: 2, 1: 2, 2: 3, 3: 2}


def plain_repair(marks):
    """The least (cost, edits) by comparing all continuations of every state, from the last turn back."""
    def with_inserts(left):
        for _ in range(4):
            left = [min(filter(None, (left[s], left[NEXT[s]] and (left[NEXT[s]][0] + 3, "I" + left[NEXT[s]][1]))), default=None) for s in range(4)]
        return left

    left = with_inserts([(0, ""), None, None, (0, "")])
    for letter, fault in reversed(marks):
        options = [[(left[s][0] + 4, "D" + left[s][1])] for s in range(4)]
        for s in range(4) if fault in "t." else ():
            extra = 3 * (fault == "t")
            after = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}.get((s, letter))
            if after:
                options[s].append((left[after][0] + extra, "K" + left[after][1]))
            options[s].append((left[NEXT[s]][0] + 3 + extra, "R" + left[NEXT[s]][1]))
        left = with_inserts([min(o) for o in options])
    return left[0]


def test_auction_finds_the_first_cheapest_repair():
    random.seed(1)
    for n in (0, 1, 2, 3, 5, 15, 16, 17, 33, 60) * 60:
        marks = [random.choice("suuaa-") + random.choice("....tbd") for _ in range(n)]
        assert conversation_repair.cheapest_edits(marks) == plain_repair(marks)


def test_conversations_are_repaired_as_reported(spark):
    turns = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi! "), (1, 3, "assistant", "Hi! "), (1, 4, "user", "And"), (1, 5, "assistant", " \n"),
        (2, None, "assistant", "Well."), (2, 7, "tool", None), (3, 0, "system", "Be kind."), (None, 0, "user", "Lost?"), (4, 1, None, "Who?"), (4, 1, None, "Who?"),
    ]
    turns += [(5, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 300)]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, mark string")
    got = {r["conv_id"]: r for r in conversation_repair.repair_digest(frame).collect()}
    assert set(got) == {1, 2, 3, 4, 5, None}
    first = got[1]
    assert tuple(first)[1:6] == (1, 1, 1, 1, 1)
    repaired = conversation_repair.repaired_turns(frame, conversation_repair.structure_report(frame)).collect()
    for conversation, row in got.items():
        lines = sorted((r["place"], r["role"], r["text"]) for r in repaired if r["conv_id"] == conversation)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in lines))
        assert hashlib.sha256("\n".join(f"{role}:{text}" for _, role, text in lines).encode()).hexdigest() == row["repaired_sha256"]
    assert conversation_repair.repair_digest(frame.limit(0)).count() == 0
