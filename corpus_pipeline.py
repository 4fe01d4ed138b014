"""Pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)`` that takes the full output of the previous stage. All but the last
return the ``documents`` schema. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.bpe import encode_documents
from tickloom.llm.jobs import default_tokenizer_file, read_table
from tickloom.llm.mixing import mix_sources
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.repetition import apply_quality_rules
from tickloom.llm.secret_scan import scan_secrets
from tickloom.sources.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are repetitive or too short, including those with null or empty text."""
    return apply_quality_rules(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest ``doc_id`` per group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``. No rows are dropped, and documents without secrets are unchanged."""
    masked = {
        "text": F.coalesce("masked_text", "text"),
        "n_chars": F.coalesce(F.length("masked_text"), "n_chars"),
    }
    return scan_secrets(docs).withColumns(masked).select(*DOCUMENT_COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and upsample small ones, returning one row each time a document is sampled."""
    return mix_sources(docs).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids and a SHA-256 digest of the decoded text for later validation."""
    encoded_df = encode_documents(docs, default_tokenizer_file(), decode=True)
    decoded_digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", decoded_digest
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_one_of_each),
    ("secret_scan", mask_secrets),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``, writing each result as Parquet below ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
