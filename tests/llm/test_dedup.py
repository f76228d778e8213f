"""Exact and near duplicates against plain Python over small made-up texts."""

import hashlib
import random

import numpy as np

from corpus_pipeline import drop_near_copies
from paddock.llm import near_dedup
from paddock.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from paddock.llm.near_dedup import band_shape, drop_near_duplicates, near_duplicates, signature


def test_equal_texts_keep_the_largest_id(frame):
    rows = [(i, t, "s", "en") for i, t in enumerate(["Ab", "aB", "É", "é", None, "", "ab"])]
    for fan_in in (2, 16):
        got = {r.doc_id: r for r in exact_duplicates(frame(rows).repartition(5), fan_in=fan_in).collect()}
        assert {i: r.keep_id for i, r in got.items()} == {0: 6, 1: 6, 2: 2, 3: 3, 4: 5, 5: 5, 6: 6}
        assert [got[i].group_size for i in range(7)] == [3, 3, 1, 1, 2, 2, 3]
        assert got[0].text_sha256 == hashlib.sha256(b"ab").hexdigest()
        assert sorted(i for i, r in got.items() if r.kept) == [2, 3, 5, 6]


def test_exact_duplicates_of_odd_rows(odd):
    assert exact_duplicates(odd).count() == odd.count()
    stays = drop_exact_duplicates(odd)
    assert stays.columns == odd.columns
    assert sorted(str(r.doc_id) for r in stays.collect()) == ["2", "3", "4", "5", "6", "None"]
    assert exact_duplicates(odd.where("false")).count() == 0


def _brute_force(rows, percent):
    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(frame):
    draw = random.Random(5)
    rows = []
    for base in range(12):
        words = [f"w{draw.randrange(500)}" for _ in range(120)]
        for _ in range(6):
            words = [f"w{draw.randrange(500)}" if draw.random() < 0.01 else w for w in words]
            rows.append((len(rows), " ".join(words), "s", "en"))
    rows += [(100, "few words", "s", "en"), (101, "Few  words", "s", "en"), (102, "", "s", "en"), (103, " ", "s", "en")]
    for percent in (85, 80, 40):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(rows), percent).collect()}
        assert got == _brute_force(rows, percent)


def test_large_clusters_match_all_pairs(frame, monkeypatch):
    """Made-up near copies of three texts, of which one changes step by step, in blocks of a few."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 5)
    monkeypatch.setattr(near_dedup, "LEADERS", 2)
    draw, rows = random.Random(8), []
    first = [f"w{i}" for i in range(120)]
    for copies, chain in ((60, False), (25, True), (20, False)):
        words = first = [f"v{draw.randrange(9000)}" if draw.random() < 0.2 else w for w in first]
        for _ in range(copies):
            words = list(words if chain else first)
            words[draw.randrange(120)] = f"u{draw.randrange(9000)}"
            rows.append((len(rows), " ".join(words), "s", "en"))
    draw.shuffle(rows)
    for percent in (90, 60):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(rows), percent).collect()}
        assert got == _brute_force(rows, percent)


def test_near_copies_of_one_text_are_placed_once(spark):
    """Made-up clusters: what the first blocks have linked is not compared again."""
    members = spark.range(5000).selectExpr("0L root", "id first_id", "cast(cast(id as string) as binary) set_id", "100L n")
    first = near_dedup._first_blocks(members)
    assert 5000 <= first.count() < 5000 + 13 * 4 * near_dedup.LEADERS
    groups = members.where("first_id > 0").selectExpr("first_id node", "0L root")
    assert near_dedup._other_blocks(members, groups).count() == 0
    # Ten texts without a link meet all others in one block pair for each block.
    assert near_dedup._other_blocks(members, groups.where("node > 10")).count() <= 5000 + 10 * 14


def test_bands_find_texts_at_the_limit():
    for percent in (100, 85, 80, 50, 10):
        bands, size = band_shape(percent)
        assert (1 - (percent / 100) ** size) ** bands < 1e-4


def test_the_pipeline_drops_texts_that_agree_to_80_per_cent(spark, frame):
    words = [f"w{i}" for i in range(104)]       # 100 shingles, of which each text lacks 10 of the other's
    rows = [(1, " ".join(words[:94]), "s", "en"), (2, " ".join(words[10:]), "s", "en")]
    assert near_duplicates(frame(rows), percent=85).where("kept").count() == 2
    assert [r.doc_id for r in drop_near_copies(spark, frame(rows), "").collect()] == [1]


def test_near_duplicates_of_odd_rows(odd):
    got = near_duplicates(odd).collect()
    assert len(got) == odd.count()
    assert all(r.component_id == r.doc_id and r.kept for r in got)
    assert drop_near_duplicates(odd).columns == odd.columns
    assert near_duplicates(odd.where("false")).count() == 0


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(3)
    same = draw.integers(0, 2**63, 900).astype(np.uint64)
    own = [np.concatenate([same, draw.integers(0, 2**63, 100).astype(np.uint64)]) for _ in range(2)]
    assert abs(np.mean(signature(own[0]) == signature(own[1])) - 900 / 1100) < 0.1
