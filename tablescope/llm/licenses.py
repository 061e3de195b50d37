"""Licence mentions in texts, found through a positional index of rare words.

Every licence has a key phrase that a mention must contain, within a usual notice.
Of a phrase's words, the one that is rarest in the corpus is looked up in each
text. Where it stands fixes where the phrase would begin; the other words must then
stand at their places. All of it runs as column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Licence:
    """A label, the key phrase in lower case, and a usual notice that contains the phrase."""

    label: str
    phrase: str
    notice: str

    @property
    def words(self) -> list[str]:
        return self.phrase.split()

    @property
    def offset(self) -> int:
        """Words of the notice before the phrase."""
        return len(self.notice[: self.notice.index(self.phrase)].split())


#: Phrases that are counted place by place.
BASE = [
    Licence("gpl", "gnu general public license", "licensed under the gnu general public license version"),
    Licence("apache", "apache license", "licensed under the apache license version 2 0"),
    Licence("cc-by", "cc by", "licensed under cc by"),
    Licence("mit", "mit license", "released under the mit license"),
]
#: Phrases that only add labels.
FURTHER = [
    Licence("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license version"),
    Licence("agpl", "gnu affero general public license", "licensed under the gnu affero general public license version"),
    Licence("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Licence("bsd", "bsd license", "released under the bsd license"),
    Licence("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Licence("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    Licence("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Licence("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    Licence("all-rights-reserved", "all rights reserved", "all rights reserved"),
]

#: A run of digits, letters and other characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rarest_words(docs: DataFrame, licences: list[Licence], text_column: str = "text") -> dict[str, str]:
    """For each key phrase, its word with the highest inverse document frequency in ``docs``.

    A document counts if it has the word, also within a longer one. One pass over the
    texts counts all words; of words that are equally rare, the longest is taken.
    """
    words = sorted({word for licence in licences for word in licence.words})
    texts = docs.select(F.lower(F.col(text_column).cast("string")).alias("text"))
    counts = texts.agg(*(F.count(F.when(F.contains("text", F.lit(word)), 1)).alias(word) for word in words)).first().asDict()
    return {licence.phrase: min(licence.words, key=lambda word: (counts[word], -len(word), word)) for licence in licences}


def _starts(words: Column, hits: Column, licence: Licence, rare: str) -> Column:
    """Where the key phrase begins: at the rare word's places, with all other words in theirs."""
    before = licence.words.index(rare)
    begins = F.transform(F.filter(hits, lambda hit: hit["word"] == rare), lambda hit: hit["place"] - before)
    in_place = lambda start: reduce(
        Column.__and__, [start >= 0] + [F.coalesce(F.get(words, start + i) == word, F.lit(False)) for i, word in enumerate(licence.words) if i != before]
    )
    return F.filter(begins, in_place)


def _agreement(words: Column, starts: Column, licence: Licence) -> Column:
    """The largest share of the notice's words that stand in their places around a phrase."""
    notice = licence.notice.split()
    found = lambda start: sum(
        (F.when((start + i >= licence.offset) & (F.get(words, start + (i - licence.offset)) == word), 1).otherwise(0) for i, word in enumerate(notice)), F.lit(0)
    )
    return F.coalesce(F.array_max(F.transform(starts, lambda start: found(start) / len(notice))), F.lit(0.0))


def _scan(words: Column, rare: dict[str, str]) -> Column:
    looked_up = sorted(set(rare.values()))
    hits = F.filter(F.transform(words, lambda word, i: F.struct(word.alias("word"), i.alias("place"))), lambda hit: hit["word"].isin(looked_up))
    every = BASE + FURTHER

    def inspect(hits: Column) -> Column:
        return F.struct(*(_starts(words, hits, licence, rare[licence.phrase]).alias(f"s{i}") for i, licence in enumerate(every)))

    def judge(found: Column) -> Column:
        starts = [found[f"s{i}"] for i in range(len(every))]
        places = F.concat(*starts[: len(BASE)])
        labels = lambda chosen: F.array_join(
            F.array_sort(F.array_distinct(F.array_compact(F.array(*(F.when(F.size(s) > 0, F.lit(x.label)) for s, x in chosen))))), ","
        )
        pairs = list(zip(starts, every))
        return F.struct(
            F.size(places).cast("long").alias("n_base"),
            F.array_min(places).cast("long").alias("first_word"),
            F.array_max(places).cast("long").alias("last_word"),
            labels(pairs[: len(BASE)]).alias("base_labels"),
            labels(pairs).alias("labels"),
            F.greatest(*(_agreement(words, s, x) for s, x in pairs)).alias("score"),
        )

    # One-element arrays bind what is used many times, so that it is computed once.
    return F.transform(F.transform(F.array(hits), inspect), judge)[0]


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find licence mentions in every whole text.

    docs: an id and a text per row; other columns are ignored. Words are runs of
    digits, letters and characters beyond ASCII, with A-Z lower-cased. Returns, one row
    per input row:

    - the id column and n_words
    - n_base: places of the ``BASE`` phrases
    - first_word, last_word: smallest and largest start of such a place, in words from 0
    - base_labels: their distinct labels, sorted, joined by commas
    - labels: the same with those of ``FURTHER``
    - score: how much of a usual notice stands around a mention, 0 to 1

    Null and empty texts have 0 words, no labels (an empty string), null places and
    score 0. Rows with null or repeated ids are scanned like others. An empty table
    gives an empty result. Only texts that have one of the rare words are split into
    words; nothing is shuffled.
    """
    rare = rarest_words(docs, BASE + FURTHER, text_column)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column), text.alias("_text"))
    lowered = F.lower("_text")
    possible = reduce(Column.__or__, [F.contains(lowered, F.lit(word)) for word in sorted(set(rare.values()))])
    words = F.regexp_extract_all(F.translate("_text", _UPPER, _LOWER), F.lit(WORD), F.lit(0))
    found = F.when(possible, F.transform(F.array(words), lambda w: _scan(w, rare))[0])
    scanned = rows.select(id_column, F.regexp_count("_text", F.lit(WORD)).cast("long").alias("n_words"), found.alias("found"))
    return scanned.select(
        id_column,
        "n_words",
        F.coalesce("found.n_base", F.lit(0).cast("long")).alias("n_base"),
        "found.first_word",
        "found.last_word",
        F.coalesce("found.base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("found.labels", F.lit("")).alias("labels"),
        F.coalesce("found.score", F.lit(0.0)).alias("score"),
    )
