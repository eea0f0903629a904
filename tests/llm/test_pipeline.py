"""End-to-end tests for the corpus pipeline. The low-quality and toxic examples are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_valid_sequences
from tickloom import scratch

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {i: generate_text(rng, 300) for i in range(200)}
    low_quality = {
        i: generate_text(rng, 100).upper().replace(" ", "!! ") for i in range(200, 240)
    }
    toxic = {
        i: f"{generate_text(rng, 150)} idiot {generate_text(rng, 150)} moron"
        for i in range(240, 280)
    }
    duplicates = {280 + i: clean[i].replace(" ", "  ") for i in range(20)}
    rows = [
        (i, text, "big" if i % 4 else "small")
        for i, text in (clean | low_quality | toxic | duplicates).items()
    ]
    labels = table(
        spark,
        [(i, int(i not in low_quality), int(i in toxic)) for i in range(0, 300, 2)],
        LABEL_SCHEMA,
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    edge_cases = [(doc_id, text, "big") for doc_id, text in make_edge_case_documents()]
    docs = with_conflicting_columns(
        table(spark, rows + edge_cases, DOCUMENT_SCHEMA),
        "score",
        "copy",
        "component_id",
        "length",
    )

    id_counts = {}
    *selection_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in selection_stages:
        result = scratch.materialize(stage(spark, docs, str(tmp_path)), name)
        assert result.dtypes == docs.dtypes
        docs, id_counts[name] = result, Counter(
            row.doc_id for row in result.select("doc_id").collect()
        )
    generated_ids = set(range(300))
    assert generated_ids & set(id_counts["quality"]) == generated_ids - set(low_quality)
    assert generated_ids & set(id_counts["toxicity"]) == {*clean, *duplicates}
    assert generated_ids & set(id_counts["simhash_near_dedup"]) == set(clean)
    assert set(id_counts["mixing"]) < set(id_counts["simhash_near_dedup"])
    assert max(id_counts["mixing"].values()) > 1

    packed = pack(spark, docs, str(tmp_path)).collect()
    assert (
        Counter(row.doc_id for row in packed if row.piece == 0) == id_counts["mixing"]
    )
    assert count_valid_sequences(packed, 2048) < len(packed)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        table(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
