"""Languages and toxicity: held-out accuracy on invented words, and odd rows."""

import random

from reelforge.llm import languages, toxicity
from tests.llm.odd_rows import no_documents, odd_documents

SYLLABLES = {"aa": ["ba", "do", "ki", "mo"], "bb": ["schu", "fer", "gen", "lich"], "cc": ["ção", "nha", "eiro", "os"]}


def made_up_texts(n, seed):
    draw = random.Random(seed)
    for i in range(n):
        lang = draw.choice(sorted(SYLLABLES))
        yield i, " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(20)), lang


def test_languages_of_unseen_texts(spark):
    train = spark.createDataFrame(list(made_up_texts(200, 1)), "doc_id long, text string, lang string")
    model = languages.fit(train)
    test = list(made_up_texts(60, 2))
    found = {r["doc_id"]: r for r in languages.identify(spark.createDataFrame(test, "doc_id long, text string, lang string"), model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in test) >= 58
    assert all(0 <= r["score"] <= 1 and not r["rejected"] for r in found.values())


def test_texts_in_an_unlearned_language_are_rejected(spark):
    train = [(i, " ".join(text.split()[: (2, 5, 20)[i % 3]]), lang) for i, text, lang in made_up_texts(900, 3)]
    test = [(3 * i + j, " ".join(text.split()[:n]), lang) for i, text, lang in made_up_texts(90, 4) for j, n in enumerate((2, 5, 20))]
    for unlearned in SYLLABLES:
        model = languages.fit(spark.createDataFrame([r for r in train if r[2] != unlearned], "doc_id long, text string, lang string"))
        docs = spark.createDataFrame(test, "doc_id long, text string, lang string")
        kept = {r["doc_id"] for r in languages.drop_unidentified(docs, model).collect()}
        assert kept == {r["doc_id"] for r in languages.identify(docs, model).where("not rejected").collect()}
        assert kept >= {i for i, _, lang in test if lang != unlearned}
        assert not kept & {i for i, text, lang in test if lang == unlearned and len(text.split()) == 20}


def test_languages_of_odd_rows(spark):
    docs = odd_documents(spark)
    model = languages.fit(docs)
    rows = languages.identify(docs, model).collect()
    assert len(rows) == docs.count()
    unknown = [r for r in rows if r["doc_id"] in (3, 4, 5, 12)]
    assert all(r["lang_pred"] == "und" and r["score"] == 0 and r["rejected"] for r in unknown)
    kept = languages.drop_unidentified(docs, model)
    assert kept.columns == docs.columns and kept.where("text is null").isEmpty()
    nothing = languages.fit(no_documents(spark))
    assert {r["lang_pred"] for r in languages.identify(docs, nothing).collect()} == {"und"}
    assert languages.identify(no_documents(spark), model).collect() == []


def test_toxicity_learns_pairs_of_terms(spark):
    """Invented: 'zorp' and 'glim' are harmless alone and bad together."""
    draw = random.Random(4)
    rows = []
    for i in range(3000):
        marks = [w for w in ("zorp", "glim") if draw.random() < 0.5]
        words = [draw.choice(["tree", "river", "stone", "cloud", "bird"]) for _ in range(6)] + marks
        rows.append((i, " ".join(words), int(len(marks) == 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 2400"), docs.select("doc_id", "toxic"))
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs.where("doc_id >= 2400"), model).collect()}
    assert sum((found[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[2400:]) >= 590


def test_toxicity_learns_pairs_with_a_term_that_is_equally_common_under_both_labels(spark):
    """Invented: 'zorp' is bad only beside 'glim', which half of the bad and half of the harmless texts hold; 'vrak' is always bad."""
    draw = random.Random(6)
    rows = []
    for i in range(3000):
        zorp, glim = draw.random() < 0.5, draw.random() < 0.5
        vrak = not glim and draw.random() < 0.5
        words = [draw.choice(["tree", "river", "stone", "cloud", "bird"]) for _ in range(6)] + ["zorp"] * zorp + ["glim"] * glim + ["vrak"] * vrak
        rows.append((i, " ".join(words), int(vrak or (zorp and glim))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 2400"), docs.select("doc_id", "toxic"))
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs.where("doc_id >= 2400"), model).collect()}
    assert sum((found[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[2400:]) >= 590


def test_toxicity_of_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(0, 1), (6, 0), (None, 1), (7, None), (99, 0)], "doc_id long, toxic int")
    rows = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    untrained = toxicity.fit(docs, labels.limit(0))
    assert {r["score"] for r in toxicity.score(docs, untrained).collect()} == {0.5}
    assert toxicity.score(no_documents(spark), untrained).collect() == []
