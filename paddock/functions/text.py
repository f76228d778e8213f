"""Text measures and lexicon matching as native column expressions.

The lexicons are plain data; every function takes them as arguments with
these defaults.  Matching is by substring on lower-cased text unless noted,
so `twin` counts as an occurrence of `win`: that is the scoring rule, not
an accident to be fixed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment terms counted by occurrence.
POSITIVE_TERMS = ["win", "victory", "champion", "excellent", "outstanding"]
NEGATIVE_TERMS = ["injury", "failed", "disappointing", "poor", "struggled"]

# Racing terms counted by presence, with weights.
RACING_POSITIVE = [("stakes", 1), ("grade 1", 2), ("grade 2", 1), ("grade 3", 1),
                   ("favorite", 1), ("record", 1)]
RACING_NEGATIVE = [("scratch", 1), ("pulled up", 2), ("fall", 2), ("breakdown", 3),
                   ("retirement", 2), ("suspended", 2)]

# Terms whose presence makes up `racing_terms_count`.
RACING_TERMS = ["furlong", "length", "odds", "purse", "breeder"]

# Major tracks: a word starting with one of these names.
MAJOR_TRACK_PATTERN = r"\b(churchill|keeneland|belmont|saratoga|del mar|santa anita|gulfstream)"

# Racing vocabulary for the entity relevance measures (presence of each).
RACING_VOCABULARY = ["furlong", "length", "nose", "head", "neck", "photo finish", "wire",
                     "stretch", "gate", "odds", "favorite", "longshot", "exacta", "trifecta",
                     "superfecta", "purse", "earnings", "sire", "dam", "bloodstock"]

# Entity rules: (label, Java regex on lower-cased text); the first match wins.
TRACK_RULES = [
    ("Churchill Downs", r"churchill\s+downs?"),
    ("Keeneland", r"keeneland"),
    ("Belmont Park", r"belmont\s+park?"),
    ("Saratoga", r"saratoga"),
    ("Del Mar", r"del\s+mar"),
    ("Santa Anita", r"santa\s+anita"),
    ("Gulfstream Park", r"gulfstream"),
    ("Oaklawn Park", r"oaklawn"),
    ("Fair Grounds", r"fair\s+grounds?"),
    ("Aqueduct", r"aqueduct"),
]
RACE_TYPE_RULES = [
    ("Grade 1", r"grade\s+1|grade\s+i\b"),
    ("Grade 2", r"grade\s+2|grade\s+ii\b"),
    ("Grade 3", r"grade\s+3|grade\s+iii\b"),
    ("Stakes", r"stakes"),
    ("Handicap", r"handicap"),
    ("Allowance", r"allowance"),
    ("Maiden", r"maiden"),
    ("Claiming", r"claiming"),
]
STAKES_RACE_RULES = [
    ("Kentucky Derby", r"kentucky\s+derby"),
    ("Preakness Stakes", r"preakness\s+stakes"),
    ("Belmont Stakes", r"belmont\s+stakes"),
    ("Breeders Cup", r"breeders.?\s+cup"),
    ("Dubai World Cup", r"dubai\s+world\s+cup"),
    ("Santa Anita Derby", r"santa\s+anita\s+derby"),
    ("Florida Derby", r"florida\s+derby"),
    ("Arkansas Derby", r"arkansas\s+derby"),
    ("Wood Memorial", r"wood\s+memorial"),
    ("Blue Grass Stakes", r"blue\s+grass\s+stakes"),
]
SURFACE_RULES = [
    ("Dirt", r"dirt(?<=\bdirt)\b"),
    ("Turf", r"turf(?<=\bturf)\b|grass(?<=\bgrass)\b"),
    ("Synthetic", r"synthetic|polytrack|tapeta"),
    ("All Weather", r"all\s+weather"),
]

# Mentions of people, matched case-sensitively on the article text.
REFERENCE_PATTERNS = {
    "trainer": r"(trainer?|trained by)",
    "jockey": r"(jockey|ridden by|rider)",
    "owner": r"(owner|owned by)",
    "breeder": r"(breeder|bred by)",
}

# What articles call the people whose names they give.
TRAINER_ROLES = ["trainer", "trained by"]
JOCKEY_ROLES = ["jockey", "ridden by", "rider"]

HORSE_KEYWORDS = ["horse", "colt", "filly", "mare", "gelding"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Blank to NULL; else trim, drop tags, collapse whitespace, keep word
    characters, whitespace and `. ! ? , ; : - ( )`, in that order."""
    c = _c(c)
    t = F.trim(c)
    no_tags = F.regexp_replace(t, r"<[^>]*>", "")
    spaced = F.regexp_replace(no_tags, r"\s+", " ")
    kept = F.regexp_replace(spaced, r"[^\p{L}\p{Nd}_\s.!?,;:\-()]", "")
    return F.when(c.isNotNull() & (t != ""), kept)


def word_count(c) -> Column:
    """Pieces of the trimmed text split on single spaces (empty pieces count)."""
    return F.size(F.split(F.trim(_c(c)), " ", -1))


def sentence_count(c) -> Column:
    """Dots plus one."""
    c = _c(c)
    return F.length(c) - F.length(F.replace(c, F.lit("."), F.lit(""))) + 1


def count_occurrences(c, terms) -> Column:
    """Sum of non-overlapping substring occurrences of each term."""
    c = _c(c)
    return sum((F.regexp_count(c, F.lit(re.escape(t))) for t in terms), F.lit(0))


def weighted_presence(c, weights) -> Column:
    """Sum of the weights of the terms present as substrings."""
    c = _c(c)
    return sum((F.when(c.contains(t), w).otherwise(0) for t, w in weights), F.lit(0))


def count_present(c, terms) -> Column:
    return weighted_presence(c, [(t, 1) for t in terms])


def first_match(c, rules) -> Column:
    """Label of the first rule whose pattern is found, else NULL."""
    c = _c(c)
    out = None
    for label, pattern in rules:
        cond = c.rlike(pattern)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def flag(c, pattern) -> Column:
    return F.coalesce(_c(c).rlike(pattern).cast("int"), F.lit(0))


def names_person_as(c, roles) -> Column:
    """1 where one of `roles` (in any case, as a word's start) stands before two capitalised names."""
    return flag(c, rf"(?<![\p{{L}}\p{{Nd}}_])(?i:{'|'.join(roles)}) [A-Z][a-z]+ [A-Z][a-z]")


def horse_names(c, keywords=HORSE_KEYWORDS) -> Column:
    """Up to three capitalised words after the last horse keyword, joined by `, `.

    The keyword may be in any case; the names must be capitalised.  NULL
    when no keyword is followed by a capitalised word.
    """
    kw = "|".join(keywords)
    pattern = rf"(?s)^.*(?i:{kw})\s+([A-Z][a-z]+(?:\s[A-Z][a-z]+){{0,2}})"
    found = F.regexp_extract(_c(c), pattern, 1)
    return F.when(found != "", F.array_join(F.split(found, r"\s+"), ", "))


def capitalized_count(c) -> Column:
    """Whitespace-separated tokens of the form `Xxxx` longer than three characters."""
    return F.coalesce(F.regexp_count(_c(c), F.lit(r"[A-Z](?<!\S[A-Z])[a-z]{3,}+(?!\S)")), F.lit(0))


def distance_mention(c) -> Column:
    """Number before `furlong`, else decimal before `mile`, else integer before `mile`."""
    c = _c(c)

    def grab(pattern):
        v = F.regexp_extract(c, pattern, 1)
        return F.when(v != "", v)

    return F.coalesce(grab(r"([0-9]+)\s+furlong"), grab(r"([0-9]+\.[0-9]+)\s+mile"),
                      grab(r"([0-9]+)\s+mile"))
