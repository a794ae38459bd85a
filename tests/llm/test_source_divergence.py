import random
import re
from collections import Counter, defaultdict

from clickstar.llm.source_divergence import source_divergence


def brute(rows, min_docs, top):
    docs, groups = defaultdict(list), defaultdict(Counter)
    for _, text, lang, source in rows:
        folded = "".join(c.lower() if c < "\x80" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded)
        docs[lang or ""].append(set(terms))
        groups[lang or "", source or ""].update(terms)
    out = []
    for lang, sets in docs.items():
        spread = Counter(t for s in sets for t in s)
        kept = sorted(t for t, n in spread.items() if n >= min_docs)

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: c for (g, s), c in groups.items() if g == lang}
        p = {s: shares(c) for s, c in own.items()}
        usual = shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(usual[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, k) for k, (v, item) in enumerate(ranked, 1)]
    return out


def corpus():
    """Sources that share most words, one that holds a third of all rows, and odd rows."""
    rng = random.Random(3)
    pool = [f"{a}{b}" for a in "abcdéß" for b in "KLMnopü"]
    rows = []
    for i in range(600):
        source = "hot" if i % 3 == 0 else f"s{rng.randrange(7)}"
        own = rng.sample(pool, 12) if rng.random() < 0.4 else pool[hash_of(source):][:15]
        rows.append((i, " ".join(rng.choices(own, k=rng.randrange(1, 40))), "en" if i % 5 else "fr", source))
    return rows + [(None, None, None, None), (1, "", "en", "silent"), (1, "aK 1aK-aK", "xx", ""), (2, "aK", "xx", None)]


def hash_of(source):
    return sum(map(ord, source)) % 25


def result(df):
    return sorted(map(tuple, df.collect()))


def test_matches_brute_force(docs_of):
    rows = corpus()
    for min_docs, top in ((1, 3), (30, 50)):
        assert result(source_divergence(docs_of(rows), min_docs, top)) == sorted(brute(rows, min_docs, top))


def test_without_terms(docs_of):
    rows = [(1, "a", "en", "x"), (2, None, "en", "y")]
    assert result(source_divergence(docs_of(rows))) == [("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]
    assert source_divergence(docs_of([])).count() == 0
