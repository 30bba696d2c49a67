"""The divergence of sources against plain counting, on made-up documents."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanlens.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def expected(rows):
    counts, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in TERM.findall(text or "")]
        counts[lang, source].update(words)
        holders[lang].update(set(words))
        sources[lang].add(source)
    result = set()
    for lang, names in sources.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]

        def chances(parts):
            own = {t: sum(counts[lang, s][t] for s in parts) for t in kept}
            total = sum(own.values()) + len(kept)
            return own, {t: 1 + 10**9 * (n + 1) // total for t, n in own.items()}

        _, overall = chances(names)
        for source in names:
            own, p = chances([source])
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), s) for s in names - {source} for q in [chances([s])[1]]]
            terms = [(-((p[t] - overall[t]) ** 2 // overall[t]), t) for t in kept if own[t] and p[t] > overall[t]]
            for part, items, top in (("pair", pairs, None), ("term", terms, 200)):
                ordered = sorted(items, key=lambda x: (x[0], x[1].encode()))[:top]
                result |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return result


@pytest.mark.parametrize("columns, terms", [(1024, 4096), (12, 50)])
def test_divergence_of_sources(spark, monkeypatch, columns, terms):
    monkeypatch.setattr(divergence, "_COLUMNS", columns)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", terms)
    rnd = random.Random(7)
    words = ["".join(rnd.choice("abcDEéßя𝒳") for _ in range(rnd.randint(1, 4))) for _ in range(400)]
    rows = []
    for i in range(300):
        source = rnd.choice(["s1", "s1", "s1", "s2", "s3", None])
        start = {"s1": 0, "s2": 100}.get(source, 200)
        text = rnd.choice([" ", "-", "3", "\r\n"]).join(rnd.choices(words[start : start + 200], k=rnd.randint(0, 60)))
        rows.append((i, text, rnd.choice(["en", "en", "de", None]), source))
    rows += [(900, None, "en", "quiet"), (901, "alone", "xx", "s1"), (902, "", "xx", "s2"), (901, "alone", "xx", "s1")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("term", F.lit("clash")).withColumn("n", F.lit(3))
    got = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_divergence_of_an_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "_SLICE_BYTES", 10)
    text = "Alpha beta, GAMMA-delta 12 épsilon " * 20
    assert [w for part in divergence._words(text.encode()) for w in part] == [w.lower().encode() for w in TERM.findall(text)]


def test_pair_values_of_equal_sources_are_zero():
    counts = np.array([[3, 3, 0], [0, 0, 5]])
    value = divergence.pair_values(counts, [5, 5, 7])
    assert value[0, 1] == value[1, 0] == 0 and value[0, 2] > 0
