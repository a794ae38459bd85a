import numpy as np
import pyarrow as pa

from clickstar.llm.languages import fit_languages, gram_buckets, predict_languages

TALK = {
    "en": "the house and the garden were quiet when they came back from the long walk with their friends",
    "fr": "la maison et le jardin étaient calmes quand ils sont revenus de la longue promenade avec leurs amis",
    "de": "das haus und der garten waren ruhig als sie von dem langen spaziergang mit ihren freunden kamen",
}


def some(lang, seed, n=40):
    return " ".join(np.random.default_rng(seed).choice(TALK[lang].split(), n))


def test_grams_see_their_own_text_only():
    together, offsets = gram_buckets(pa.array(["ab", None, "Cde fg", "é"]))
    alone = [gram_buckets(pa.array([t]))[0].tolist() for t in ("ab", "", "cde.fg", "é")]
    assert [together[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == alone


def test_held_out_texts_and_mixtures(docs_of):
    taught = docs_of([(i, some(lang, i), lang) for i in range(60) for lang in TALK] + [(None, None, "en"), (1, "x", None)])
    model = fit_languages(taught)
    assert model.names == ["de", "en", "fr"]
    new = [(k * 100 + i, some(lang, 1000 + i)) for i in range(30) for k, lang in enumerate(TALK)]
    new += [(900, some("fr", 1, 200) + " " + some("en", 2, 80)), (901, None), (902, "123 .."), (903, ""), (904, "the " * 99_999)]
    got = {r["doc_id"]: r for r in predict_languages(docs_of(new), model).collect()}
    assert len(got) == len(new)
    assert all(got[k * 100 + i]["lang_pred"] == lang for i in range(30) for k, lang in enumerate(TALK))
    assert got[900]["languages"] == "fr,en" and 0.6 < got[900]["score"] < 0.85
    assert [tuple(got[i])[1:3] for i in (901, 902, 903)] == [("und", 0.0)] * 3
    assert got[904]["lang_pred"] == "en"


def test_a_language_with_very_little_text_is_known(docs_of):
    talk = "talo ja puutarha olivat hiljaisia kun he palasivat pitkältä kävelyltä ystäviensä kanssa".split()
    rows = [(i, some(lang, i, 5000), lang) for i in range(8) for lang in TALK] + [(99, " ".join(talk), "fi")]
    assert 1000 * len(rows[-1][1]) < sum(len(text) for _, text, _ in rows)
    model = fit_languages(docs_of(rows))
    assert model.names == ["de", "en", "fi", "fr"]
    new = [(0, " ".join(talk[::-1])), *((k, some(lang, 2000 + k)) for k, lang in enumerate(TALK, 1))]
    got = {r["doc_id"]: r["languages"] for r in predict_languages(docs_of(new), model).collect()}
    assert got == {0: "fi", 1: "en", 2: "fr", 3: "de"}


def test_nothing_to_learn_from(docs_of):
    model = fit_languages(docs_of([]))
    assert [r["lang_pred"] for r in predict_languages(docs_of([(1, "hello")]), model).collect()] == ["und"]
    assert predict_languages(docs_of([]), model).count() == 0
