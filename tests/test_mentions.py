"""Mentions of names against a plain search over made-up texts."""

import re

from paddock.operators.mentions import name_mentions

NAMES = [("horse", "Late Oak"), ("horse", " late  OAK "), ("horse", "Oak"), ("horse", "Oak Oak"), ("horse", "(Go!)"),
         ("horse", "Rock & Roll"), ("horse", "Été"), ("horse", "123"), ("horse", None), ("horse", ". a ."),
         ("trainer", "J. Orr"), ("jockey", "J. Orr"), ("jockey", "J. Orr Jr."), ("horse", "O'Hara's Own")]
TEXTS = ["Late oak beat LATE\n OAK; lateoak and late-oak did not.", "Oak oak oak oak oak", "(go!)(go!) x(go!) (Go!)x (go!)",
         "rock &  roll, rock and roll", "été ete Étés", "J. Orr Jr. met J. Orr, J.Orr and j. orr jr.x", None, "", "...!",
         ". a . a . a .", ". a .. a .", "123 oak1 1oak _oak_", "O'Hara's own o’hara's own", "oak", "(go!)"]


def _plain(text):
    return re.sub(r"\s+", " ", text.lower()).strip()


def _count(text, name):
    at = n = 0
    while (at := text.find(name, at)) >= 0:
        end = at + len(name)
        if text[at - 1:at].isalnum() or text[end:end + 1].isalnum():
            at += 1
        else:
            at, n = end, n + 1
    return n


def test_mentions_equal_a_plain_search(spark):
    texts = spark.createDataFrame(list(enumerate(TEXTS)), "news_key long, content string")
    names = spark.createDataFrame(NAMES, "kind string, name string")
    got = {(r.news_key, r.kind, r.name): r.mentions for r in name_mentions(texts, names, "news_key").collect()}
    known = {(k, _plain(n)) for k, n in NAMES if n and re.search(r"[^\W\d_]", n)}
    want = {(i, k, n): _count(_plain(t), n) for i, t in enumerate(TEXTS) if t for k, n in known}
    assert got == {key: n for key, n in want.items() if n}


def test_no_names(spark):
    texts = spark.createDataFrame([(1, "some text")], "news_key long, content string")
    assert name_mentions(texts, spark.createDataFrame([], "kind string, name string"), "news_key").count() == 0
