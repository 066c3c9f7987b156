"""The corpus operators applied to the tables of a folder, with production settings.

Every function takes a session and the folder that holds ``documents.parquet``, ``embeddings.parquet``,
``pages.parquet`` and ``labels.parquet``, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm import byte_bpe, language_id, mixing, pseudo_likelihood, quality, warc
from grantlens.llm.chunk_dedup import without_repeated_passages
from grantlens.llm.filter_audit import audit_filters
from grantlens.llm.jaccard_join import similar_documents
from grantlens.llm.licences import scan_licences
from grantlens.llm.vector_dedup import near_duplicate_vectors
from grantlens.llm.vector_search import nearest_neighbours as search
from grantlens.llm.whitening import whitened_embeddings

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(folder: str | None = None) -> list[bytes]:
    """The tokens of the multilingual vocabulary in ``folder``, by default that in TOKENIZER_DIR."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose id is divisible by 100."""
    return search(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model of the corpus itself."""
    return pseudo_likelihood.score_documents(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), threshold=0.93)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    return warc.archived_pages(_table(spark, folder, "pages"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the token ids and of the decoded text of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.with_token_digests(docs, vocabulary()).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to 85 hundredths."""
    return similar_documents(_table(spark, folder, "documents"), percent=85, width=4)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_passages(docs, passage_words=50)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    quarter = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return language_id.identify_languages(
        _table(spark, folder, "documents"), F.coalesce(quarter != 2, F.lit(False)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half corpus sizes takes."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, max_epochs=2)
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("repetitions")).alias("taken"), "source", "repetitions")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document and whether it is kept."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs, _table(spark, folder, "labels"))
    return quality.scored_quality(docs, model).select("doc_id", "quality.*")


def licence_scans(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return scan_licences(docs).select("doc_id", "licences.*")


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the first 8 whitened components, with the share of the variance of each."""
    found, model = whitened_embeddings(_table(spark, folder, "embeddings"), components=8)
    shares = F.array(*(F.lit(float(e / model.trace)) for e in model.eigenvalues)).cast("array<double>")
    return (found.select("vec_id", "whitened.deviation", F.posexplode("whitened.along").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, "at").alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    return audit_filters(spark, f"{folder}/documents.parquet", _table(spark, folder, "labels"))
