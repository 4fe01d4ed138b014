from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import create_df
from tickloom.llm.jobs import default_tokenizer_file

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 60) for doc_id in range(120)}
    # Add a fake password, an exact duplicate, a near duplicate and two texts that fail the quality rules.
    texts[0] += " password=nonsense42"
    texts |= {200: texts[1], 201: f"{texts[2]} more", 202: "spam " * 60, 203: None}
    rows = [
        (doc_id, text, "north", "books" if doc_id < 20 else "web", None)
        for doc_id, text in texts.items()
    ]
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    counts = Counter(row.doc_id for row in result)
    assert max(counts) < 200
    assert {counts[doc_id] for doc_id in range(20)} == {2, 3} and {
        counts[doc_id] for doc_id in range(20, 120)
    } == {0, 1}
    reference = Tokenizer.from_file(default_tokenizer_file())
    for row in result:
        expected = reference.encode(
            texts[row.doc_id].replace("nonsense42", "[SECRET]"),
            add_special_tokens=False,
        )
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected.ids


@pytest.mark.parametrize(
    "name, rows_out",
    [
        ("quality_rules", 5),
        ("near_duplicates", 11),
        ("secret_scan", 12),
        ("source_mixing", 12),
        ("bpe_encoding", 12),
    ],
)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, name, rows_out
):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000)])
    ]
    rows += [(50, generate_text(1, 30), "north", None, 1)] * 2 + [
        (None, generate_text(2, 30), None, None, None)
    ]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["kept", "masked_text", "n_tokens"], F.lit("?"))
    )

    result = STAGES[name](spark, docs, "")
    assert len(result.collect()) == rows_out
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes[:5]
    assert STAGES[name](spark, docs.limit(0), "").collect() == []
