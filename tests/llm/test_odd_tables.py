"""Test each operator on nulls, long texts, duplicate rows, empty tables and conflicting column names."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import create_df
from tickloom.llm.bpe import encode_documents
from tickloom.llm.fingerprints import add_fingerprints
from tickloom.llm.jobs import default_tokenizer_file
from tickloom.llm.language_id import fit_language_model, identify_language
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.main_text import extract_main_text
from tickloom.llm.mixing import mix_sources
from tickloom.llm.near_duplicates import find_near_duplicates
from tickloom.llm.repetition import apply_quality_rules
from tickloom.llm.secret_scan import scan_secrets
from tickloom.llm.toxicity import fit_toxicity_model, score_toxicity

# Each entry is (operator, an output column, its expected value for null or empty text).
OPERATORS = {
    "language": (
        lambda df: identify_language(df, fit_language_model(df)),
        "lang_pred",
        "und",
    ),
    "main_text": (lambda df: extract_main_text(df, "text"), "n_chars", 0),
    "toxicity": (
        lambda df: score_toxicity(df, fit_toxicity_model(df, toxic="n_chars")),
        "mean_ratio",
        0.0,
    ),
    "quality": (apply_quality_rules, "kept", False),
    "secrets": (scan_secrets, "secrets", []),
    "fingerprints": (
        lambda df: add_fingerprints(df).withColumn("k", F.length("fingerprint")),
        "k",
        512,
    ),
    "mixing": (lambda df: mix_sources(df, min_entropy=0), "n_tokens", 0),
    "licenses": (scan_licenses, "licenses", []),
    "bpe": (
        lambda df: encode_documents(df, default_tokenizer_file(), decode=True),
        "decoded",
        "",
    ),
    "near_duplicates": (find_near_duplicates, "n_shingles", 0),
}

CONFLICTING_COLUMNS = """lang_pred Score predicted KEPT n_words secrets fingerprint n_tokens epoch position licenses decoded
    token_ids component_id id key label weight lot fold draw payload root result"""


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        (doc_id, text, "north", "web", doc_id % 2)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(20, generate_text(1, 40), None, None, None)] * 2
    rows += [
        (None, generate_text(2, 40), "north", "web", 0),
        (21, generate_text(3, 200_000), "north", "web", 0),
    ]
    extra_columns = [
        F.create_map(F.lit(1), F.lit(2)).alias(name)
        for name in (*CONFLICTING_COLUMNS.split(), "odd.`name")
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA).select("*", *extra_columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, name):
    operator, output_column, empty_text_value = OPERATORS[name]
    result_df = operator(odd_docs)
    rows = result_df.toArrow().to_pylist()

    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row.doc_id for row in odd_docs.select("doc_id").collect()
    )
    assert [row[output_column] for row in rows if row["doc_id"] in (0, 1)] == [
        empty_text_value
    ] * 2
    first, duplicate = (row for row in rows if row["doc_id"] == 20)
    assert first == duplicate
    assert name == "near_duplicates" or first["odd.`name"] == first["result"] == [
        (1, 2)
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, output_column, _ = OPERATORS[name]
    assert (
        operator(create_df(spark, [], DOCUMENTS_SCHEMA)).select(output_column).collect()
        == []
    )


@pytest.mark.parametrize("operator", [add_fingerprints, scan_licenses])
def test_native_operators_avoid_python_udfs_and_shuffles(spark, sample_dir, operator):
    plan = (
        operator(spark.read.parquet(f"{sample_dir}/documents.parquet"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        node in plan.toString() for node in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_filter_on_udf_output_evaluates_udf_once(spark, sample_dir):
    filtered_df = (
        apply_quality_rules(spark.read.parquet(f"{sample_dir}/documents.parquet"))
        .where("kept")
        .select("doc_id")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
