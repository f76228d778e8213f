"""Importance resampling against plain Python over small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from paddock.llm.importance import BUCKETS, importance_ranks, resample

WORD = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(WORD, lowered)
    return words, Counter(zlib.crc32(" ".join(words[i:i + n]).encode()) % BUCKETS
                          for n in (1, 2, 3) for i in range(len(words) - n + 1))


def _brute_force(rows, target, percent):
    corpus, wanted = Counter(), Counter()
    for _, text, *_ in rows:
        corpus += _features(text)[1]
    for text in target:
        wanted += _features(text)[1]
    s_all, t_all = sum(corpus.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    scored = []
    for doc_id, text, *_ in rows:
        words, own = _features(text)
        weight = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b, n in own.items())
        draw = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
        scored.append((doc_id, sum(own.values()), weight, weight + noise, len(words)))
    able = sorted((s for s in scored if s[4] >= 20), key=lambda s: (-s[3], s[0]))
    rank = {s[0]: place for place, s in enumerate(able[:len(able) * percent // 100], 1)}
    return sorted((*s[:4], rank.get(s[0])) for s in scored)


@pytest.fixture(scope="module")
def rows():
    # Made-up words, among them long ones, digits, letters beyond ASCII and capitals.
    draw = random.Random(8)
    vocabulary = ["Alpha", "beta", "été", "42", "x" * 70, "y" * 200, "naïve", "O", "delta9"] + [f"w{i}" for i in range(60)]
    glue = [" ", "\n", ", ", "\n\n", " - ", "\r\n"]
    texts = ["".join(draw.choice(vocabulary) + draw.choice(glue) for _ in range(draw.randrange(60))) for _ in range(120)]
    return [(i, t, "s", "en") for i, t in enumerate(texts + texts[:20] + [None, "", "one", "two words", "same line\n" * 500])]


def test_ranks_match_plain_python(spark, frame, rows):
    target = ["alpha beta w1 w2\nw3", "W4 été", None, "w5\nw6\nw7"]
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    got = sorted(tuple(r) for r in importance_ranks(frame(rows).repartition(5), bench, percent=30).collect())
    assert got == _brute_force(rows, target, 30)


def test_long_texts_are_read_in_blocks(spark, frame, rows, monkeypatch):
    from paddock.llm import importance
    import pyarrow as pa
    texts = pa.array([r[1] for r in rows])

    def all_runs(crossing):
        return Counter((int(r), int(b)) for own, buckets in importance.word_runs(texts, crossing) for r, b in zip(own, buckets))

    whole = all_runs(False), all_runs(True)
    monkeypatch.setattr(importance, "BLOCK_WORDS", 7)
    assert (all_runs(False), all_runs(True)) == whole
    assert whole[0] == Counter({(i, b): n for i, r in enumerate(rows) for b, n in _features(r[1])[1].items()})


def test_importance_of_odd_rows(spark, odd):
    bench = spark.createDataFrame([("word word",)], "text string")
    assert importance_ranks(odd, bench).count() == odd.count()
    assert importance_ranks(odd.where("false"), bench).count() == 0
    assert importance_ranks(odd, bench.where("false")).count() == odd.count()
    drawn = resample(odd, bench, percent=100)
    assert drawn.columns == odd.columns and [r.doc_id for r in drawn.collect()] == [3]
