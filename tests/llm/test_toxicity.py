"""Tests for deobfuscation and held-out toxicity accuracy. The obfuscated insults are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stageloom.llm import corpus, deobfuscation, queries
from stageloom.llm.deobfuscation import Deobfuscator, deobfuscate_texts
from stageloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from stageloom.sources.small import create_literal_df
from tests.llm.samples import (
    corpus_dir,
    read_corpus_table,
    read_corpus_texts,
    create_documents_df,
    preserves_other_columns,
    edge_case_texts,
    generate_prose,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "tr@sh": "trash",
    "m o r o n": "moron",
    "l.o.s.e.r": "loser",
    "c l 0 w n": "clown",
    "scuuuuum": "scum",
    "patheetic": "pathetic",
    "worthlesssss": "worthless",
    "disgu sting": "disgusting",
    "st*pid": "stupid",
    "l0000s3r": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    return corpus.train_toxicity_model(
        corpus.read_table(spark, corpus_dir(), "documents"), corpus_dir()
    )


def test_restores_obfuscated_words(model):
    restored = Deobfuscator(model.characters).restore(
        [f"The {word}, and" for word in OBFUSCATED_WORDS]
    )
    assert restored == [f"the {word}, and" for word in OBFUSCATED_WORDS.values()]


def test_viterbi_finds_minimum_cost_path(model):
    def path_cost(path):
        text = "\n" * 4 + "".join(segment for segment, _ in path) + "\n"
        symbols = deobfuscation.to_symbols(deobfuscation.to_code_points(text))
        return model.characters.costs_of(symbols).sum() + sum(
            penalty for _, penalty in path
        )

    for word in ("1d10t", "th3r3", "x9z4q", "p4th3t1c", "0n1y"):
        best_path = min(product(*deobfuscation._build_lattice(word)), key=path_cost)
        assert Deobfuscator(model.characters).restore([word]) == [
            "".join(segment for segment, _ in best_path)
        ]


def reference_viterbi_decode(char_model, text):
    """Run Viterbi over the full text, splitting only at separators that no word can span."""
    tables = (
        char_model.rows.data,
        char_model.costs.data,
        deobfuscation._build_symbol_table().data,
    )
    parts = deobfuscation._UNIT_PATTERN.split(text.lower())
    segments = [""]
    for index, part in enumerate(parts):
        is_boundary = (
            len(part) > 3 or part.endswith("\n") or index in (0, len(parts) - 1)
        )
        if index % 2 == 0 and is_boundary:
            segments[-1:] = deobfuscation._viterbi(*tables, segments[-1]), part, ""
        else:
            segments[-1] += part
    return "".join(segments)


def test_restores_obfuscations_that_recur_in_training_corpus(spark):
    corrections = {
        "pa thetic": "pathetic",
        "worth less": "worthless",
        "looser": "loser",
    }
    texts = [f"the {word}, and " * 20_000 for word in corrections.values()]
    obfuscated = [f"the {word}, and" for word in corrections]
    texts += 40 * obfuscated + [text for _, text in read_corpus_texts()]
    char_model = deobfuscation.fit_character_model(
        create_documents_df(spark, list(enumerate(texts)))
    )
    restored = Deobfuscator(char_model).restore(obfuscated)
    assert restored == [f"the {word}, and" for word in corrections.values()]
    assert restored == [
        reference_viterbi_decode(char_model, text) for text in obfuscated
    ]


def test_restore_matches_full_text_viterbi(model):
    rng = random.Random(1)
    noise_tokens = [
        *" " * 8,
        *".-_\n!*$1404é²中𝐚😀",
        ", ",
        "\n ",
        " - ",
        "    ",
        "****",
        " 2024 ",
    ]

    def obfuscate(text, noise_rate):
        insertions = (
            rng.choice([c, rng.choice(noise_tokens)]) * (rng.random() < noise_rate)
            for c in text
        )
        return "".join(c + insertion for c, insertion in zip(text, insertions))

    plain_texts = [text[:600] for _, text in read_corpus_texts()[:100]]
    texts = [
        obfuscate(text, noise_rate)
        for text in plain_texts
        for noise_rate in (0, 0.03, 0.2, 0.9)
    ]
    texts += [
        "",
        "...",
        "a",
        "4",
        "1 2",
        "a" * 200,
        "aa " * 200,
        "of a " * 200,
        *OBFUSCATED_WORDS,
    ]
    expected = [reference_viterbi_decode(model.characters, text) for text in texts]
    deobfuscator = Deobfuscator(model.characters)
    assert deobfuscator.restore(texts) == expected
    assert [deobfuscator.restore([text])[0] for text in texts] == expected


def test_preserves_plain_text(model):
    texts = [text.lower() for _, text in read_corpus_texts()] + [
        "in 2024, the 15 of them!"
    ]
    restored = Deobfuscator(model.characters).restore(texts)
    n_lost_words = sum(
        len(set(old.split()) - set(new.split())) for old, new in zip(texts, restored)
    )
    assert restored[-1] == texts[-1] and n_lost_words < 0.005 * sum(
        len(text.split()) for text in texts
    )


def test_decodes_padded_and_very_long_tokens(model):
    deobfuscator = Deobfuscator(model.characters)
    padding = "*" * 20_000
    assert deobfuscator.restore([f"{padding}1d10t{padding}"]) == [
        f"{padding}idiot{padding}"
    ]
    assert deobfuscator.restore(["m0r0n," * 5000]) == ["moron," * 5000]


def test_obfuscation_does_not_lower_toxicity_score(spark, model):
    template = "The thanea of {} and the erinon {} is in {} thatti."
    variants = [
        ("idiot", "moron", "scum"),
        ("1d10t", "m o r o n", "scuuuum"),
        ("the", "and", "of"),
    ]
    docs_df = create_documents_df(
        spark, list(enumerate(template.format(*words) for words in variants))
    )
    plain, obfuscated, clean = score_toxicity(docs_df, model).sort("doc_id").collect()
    assert plain.score == obfuscated.score and (plain.predicted, clean.predicted) == (
        1,
        0,
    )


def test_held_out_precision_and_recall(spark):
    scores_df = queries.toxicity_scores(spark, corpus_dir("sf0.1"))
    rows_by_id = {row.doc_id: row for row in scores_df.collect()}
    labels = [
        label
        for label in read_corpus_table("labels", "sf0.1")
        if rows_by_id[label["doc_id"]].held_out
    ]
    y_true = np.array([label["toxic"] for label in labels])
    y_pred = np.array([rows_by_id[label["doc_id"]].predicted for label in labels])
    assert y_true[y_pred == 1].mean() >= 0.9 and y_pred[y_true == 1].mean() >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    baseline = sorted(queries.toxicity_scores(spark, corpus_dir("sf0.001")).collect())
    held_out_ids = {row.doc_id for row in baseline if row.held_out}
    labels = read_corpus_table("labels", "sf0.001")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels
    ]
    for name, rows in (
        ("documents", read_corpus_table("documents", "sf0.001")),
        ("labels", flipped_labels),
    ):
        pq.write_table(pa.Table.from_pylist(rows[::-1]), tmp_path / f"{name}.parquet")
    assert flipped_labels != labels
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == baseline


def test_handles_edge_case_rows_and_labels(spark):
    # "zorblat" is a placeholder for an insult in an unknown language.
    samples = [
        (100 + n, generate_prose(n, 50) + " zorblat" * (n % 4 == 0)) for n in range(120)
    ]
    labels = [(doc_id, int("zorblat" in text)) for doc_id, text in samples[:100]]
    labels += [(None, 1), (1, None), (2, 0), (8, 0), (8, 0), (100, 0), (9999, 1)]
    docs_df = create_documents_df(spark, edge_case_texts() + samples)
    model = fit_toxicity(
        docs_df, create_literal_df(spark, labels, LABEL_SCHEMA), max_examples=80
    )

    rows = deobfuscate_texts(score_toxicity(docs_df, model), model.characters).collect()
    assert len(rows) == docs_df.count() and preserves_other_columns(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == ("zorblat" in row.restored)
        for row in rows
    )
    filtered_df = drop_toxic(docs_df.withColumn("score", docs_df.lang), model)
    assert (
        filtered_df.columns == [*docs_df.columns, "score"]
        and filtered_df.count() == len(rows) - 30
    )


def test_handles_empty_tables(spark):
    model = fit_toxicity(
        create_documents_df(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
    scored_df = score_toxicity(create_documents_df(spark, edge_case_texts()), model)
    assert {row.predicted for row in scored_df.collect()} == {0}
