"""Integration tests that run the corpus pipeline stages in sequence."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from stageloom.llm import corpus
from stageloom.llm.frames import stored
from stageloom.sources.small import create_literal_df
from tests.llm.samples import (
    corpus_dir,
    read_corpus_table,
    create_documents_df,
    preserves_other_columns,
    edge_case_texts,
)
from tests.llm.test_bpe import build_reference_encoder
from tests.llm.test_repeated_spans import reference_remaining_texts
from tests.llm.test_simhash import reference_duplicate_groups


def test_each_stage_processes_previous_stage_output(spark):
    docs = input_df = corpus.read_table(spark, corpus_dir(), "documents")
    results = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, corpus_dir()), name)
        assert docs.dtypes == input_df.dtypes
        assert docs.filter(F.length("text") != F.col("n_chars")).isEmpty()
        results.append([tuple(row) for row in docs.select("doc_id", "text").collect()])
    non_toxic, deduplicated, cleaned, mixed = results

    non_toxic_by_id = dict(non_toxic)
    outcomes = Counter(
        (label["toxic"], label["doc_id"] in non_toxic_by_id)
        for label in read_corpus_table("labels")
    )
    assert (
        outcomes[1, False] > 5 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )
    assert sorted(dict(deduplicated)) == sorted(
        {min_id for _, _, min_id in reference_duplicate_groups(non_toxic)}
    )

    remaining_by_text = reference_remaining_texts(deduplicated, 400, 50)
    remaining_by_id = {doc_id: remaining_by_text[text] for doc_id, text in deduplicated}
    assert dict(cleaned) == {
        doc_id: remaining
        for doc_id, remaining in remaining_by_id.items()
        if remaining.strip()
    }
    assert dict(cleaned) != dict(deduplicated)
    assert set(mixed) < set(cleaned) and set(Counter(mixed).values()) == {1, 2}

    encode = build_reference_encoder(corpus.load_byte_vocabulary())
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir()).collect()
    assert sorted((row.doc_id, row.ids) for row in rows) == sorted(
        (d, encode(t)) for d, t in mixed
    )
    assert all(row.is_lossless for row in rows)


def test_removes_repeated_passage_of_short_words(spark):
    passage = [f"p{n}" for n in range(50)]
    short_passage = " ".join(f"s{n}" for n in range(49))
    texts = [
        (1, " ".join(["one", *passage, "end"])),
        (2, "\n".join(["two", *passage, "stop"])),
        (3, " ".join(passage)),
        (4, f"four {short_passage} end"),
        (5, f"five {short_passage} stop"),
    ]
    assert all(len(text) < 400 for _, text in texts)
    rows = corpus_pipeline.cut_repeated_spans(
        spark, create_documents_df(spark, texts), ""
    ).collect()
    assert {row.doc_id: row.text for row in rows} == {
        1: "one  end",
        2: "two\n\nstop",
        **dict(texts[3:]),
    }
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize("texts", [edge_case_texts(), []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables(spark, tmp_path, texts):
    conflicting_columns = {
        name: F.lit(name) for name in ("domain", "epoch", "score", "fingerprint")
    }
    create_documents_df(spark, texts).withColumns(conflicting_columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_literal_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(rows) == bool(texts) and preserves_other_columns(rows)
    assert all(
        row.is_lossless and all(row[name] == name for name in conflicting_columns)
        for row in rows
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    create_documents_df(spark, [(1, "a"), (2, "bc")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    output_dir, calls = tmp_path / "output", []

    def double_text(spark, docs, sf_dir):
        calls.append("double")
        return docs.withColumn("text", F.repeat("text", 2))

    def count_tokens(spark, docs, sf_dir):
        n_tokens = (
            F.length("text")
            if "count" in calls
            else F.raise_error("stopped").cast("int")
        )
        calls.append("count")
        return docs.withColumn("n_tokens", n_tokens)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("double", double_text), ("count", count_tokens)]
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert [path.name for path in output_dir.glob("[!.]*")] == ["double"]

    corpus_pipeline.main([str(tmp_path), str(output_dir)])
    assert calls == ["double", "count", "count"]
    assert json.loads(capsys.readouterr().out) == {"documents": 2, "tokens": 6}
