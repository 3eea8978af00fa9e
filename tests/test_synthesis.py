"""Answers folded from several texts per question."""

from __future__ import annotations

from ragspark.operators.chunking import sentence_spans
from ragspark.operators.generation import SENTENCE_GAP_RE, extractive_answer
from ragspark.operators.synthesis import fold_packs, refine, template, tree_summarize


def test_questions_are_answered_in_rows_not_in_groups_of_their_own(spark, capsys):
    def answer(prompt: str) -> str:
        if "broken" in prompt:
            raise ValueError("no answer")
        return prompt.split("\n\nQuery: ")[0].removeprefix("Context information:\n").replace("\n\n", "+")

    rows = [("a", "who", 2, "y"), ("a", "who", 1, "x"), ("a", "who", 3, "z"), ("b", "why", 1, "broken"), ("b", "why", 2, "w")]
    hits = spark.createDataFrame(rows, "query_id string, question string, rank int, text string")
    packs = hits.withColumnsRenamed({"rank": "pack_no", "text": "context"})
    failed = "ValueError: no answer"
    for made, steps in ((refine(hits, answer), 2), (fold_packs(packs, answer), 2), (tree_summarize(hits, answer), 0)):
        assert sorted(map(tuple, made.collect())) == [("a", "x+y+z", None, 3), ("b", None, failed, steps)]
        made.explain()
        assert "FlatMapGroups" not in capsys.readouterr().out


def test_sentences_of_an_answer_are_told_apart_without_a_span_for_every_token():
    context = "  One fish.Two  \u2003fish! red\n \nBlue FISH swims\nfar\n\n\n"
    toks, sentences = sentence_spans(context)
    expected = [context[toks[a][0]:toks[b][1]] for a, b in sentences]
    assert expected == ["One fish.Two  \u2003fish!", "red", "Blue FISH swims\nfar"]
    assert [s.strip() for s in SENTENCE_GAP_RE.split(context) if s.strip()] == expected
    assert extractive_answer(template(context, "which fish swims")) == expected[2]
    assert extractive_answer(template(context, "nothing shared")) == expected[0]
