"""The comparison of sources against a brute-force version, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from storepulse.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def brute_force(rows, min_documents):
    rows = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))
            for _, text, lang, source in rows]
    out = []
    for lang in {r[0] for r in rows}:
        documents = Counter(t for own, _, terms in rows if own == lang for t in set(terms))
        kept = [t for t, n in documents.items() if n >= min_documents]

        def shares(among):
            count = Counter(t for own, source, terms in rows if own == lang and source in among for t in terms)
            total = sum(count[t] for t in kept)
            return {t: (1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)), count[t]) for t in kept}

        sources = {r[1] for r in rows if r[0] == lang}
        by_source, overall = {s: shares({s}) for s in sources}, shares(sources)
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s, own in by_source.items():
            pairs = [(-sum(apart(own[t][0], by_source[o][t][0]) for t in kept), o) for o in sources - {s}]
            terms = [(-apart(own[t][0], overall[t][0]), t) for t in kept if own[t][1] and own[t][0] > overall[t][0]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    words = ["Tea", "tea", "jam", "bun", "\u00c9t\u00e9", "\u4e2d", "x1y", "rare"] + [f"w{chr(97 + i)}" for i in range(15)]
    rows = [(i, " ".join(rng.choices(words[i % 4:], k=rng.randint(0, 40))), rng.choice(["en", "a b", None]), rng.choice(["s", "t", "u", None]))
            for i in range(150)]
    rows += [(1, "jam " * 30000, "en", "s"), (1, "jam", "en", "s"), (2, None, "en", "none"), (3, "", "lone", "s"), (None, "tea", "few", "s"),
             (4, "tea", "few", "t")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    assert sorted(tuple(r) for r in divergence.audit(docs, min_documents=3).collect()) == brute_force(rows, 3)
    assert divergence.audit(docs.limit(0)).count() == 0
