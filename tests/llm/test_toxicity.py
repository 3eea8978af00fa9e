"""Held-out accuracy of the toxicity classifier, and odd rows."""

from __future__ import annotations

import random

from ragspark.llm.toxicity import Model, fit, score, train

DOCS, LABELS = "doc_id long, text string, toxic string", "doc_id long, toxic int, text string"


def test_learns_from_toxic_and_unlabelled_texts(spark):
    rng = random.Random(2)
    plain = [f"{a}{b}" for a in ("stone", "river", "cloud", "table", "green") for b in "abcdefghijkl"]
    bad = ["gruntish", "gruntly", "gruntoid", "vexen", "vexer"]  # made-up insults
    docs, truth = [], {}
    for i in range(1500):
        words = rng.choices(plain, k=rng.randint(5, 80))
        if truth.setdefault(i, i % 7 == 0):
            words[1:3] = [w.upper() + "!!" if i % 2 else w for w in rng.choices(bad, k=3)]
        docs.append((i, " ".join(words), "x"))
    labels = [(i, int(truth[i]), "") for i in range(0, 1000, 2)] + [(None, 1, ""), (3, None, "")]
    docs += [(2000, None, "x"), (2001, "", "x"), (None, "river", None)]
    df = spark.createDataFrame(docs, DOCS)
    model = train(df.where("doc_id < 1000"), spark.createDataFrame(labels, LABELS))
    got = {r.doc_id: r.score for r in score(df, model).collect()}
    assert len(got) == len(docs) and all(0 <= s <= 1 for s in got.values())
    held_out = [i for i in range(1000, 1500)]
    assert sum((got[i] >= 0.3) == truth[i] for i in held_out) >= 0.98 * len(held_out)
    assert got[2000] == got[2001] < 0.3


def test_learns_from_few_examples():
    import numpy as np

    rng = random.Random(4)

    def text(toxic):
        common = {rng.randrange(100, 3000) for _ in range(60)}
        return np.array(sorted(common | ({rng.randrange(4)} if toxic else set())))

    unlabelled = [text(i % 10 == 0) for i in range(600)]
    model = fit([text(True) for _ in range(40)], unlabelled, 0.1)
    flagged = [[1 / (1 + np.exp(-model.bias - sum(model.weight_of.get(f, 0) for f in text(toxic).tolist()))) >= 0.3 for _ in range(300)]
               for toxic in (True, False)]
    assert sum(flagged[0]) >= 250 and sum(flagged[1]) <= 9


def test_without_examples_every_text_gets_the_prior(spark):
    docs, labels = spark.createDataFrame([(1, "a", "")], DOCS), spark.createDataFrame([], LABELS)
    assert abs(score(docs, train(docs, labels)).first().score - 0.001) < 1e-9
    assert score(docs.limit(0), train(docs.limit(0), labels, prior=0.2)).count() == 0


def test_risk_of_unlabelled_texts_is_corrected_by_the_prior():
    import numpy as np

    toxic, clean = np.array([7]), np.array([9])
    model = fit([toxic] * 50, [toxic] * 30 + [clean] * 70, 0.3)
    assert isinstance(model, Model)
    at = dict(zip(model.features.tolist(), model.weights.tolist()))
    assert at[7] + model.bias > 1 and at[9] + model.bias < -1
