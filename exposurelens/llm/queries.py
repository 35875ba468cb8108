"""Ready-made runs of the operators over the corpus tables of one folder.

Each takes the session and a folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``labels.parquet``, and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelens.llm.byte_bpe import decoded, encoded
from exposurelens.llm.embedding_dedup import embedding_links
from exposurelens.llm.license_scan import find_licenses
from exposurelens.llm.ngram_join import ngram_links
from exposurelens.llm.packing import pack
from exposurelens.llm.permutation_index import nearest
from exposurelens.llm.secret_scan import KINDS, find_secrets
from exposurelens.llm.site_quality import score_quality
from exposurelens.llm.spelling_variants import spelling_variants
from exposurelens.llm.token_counts import token_count
from exposurelens.llm.toxicity import learn_toxicity, score_toxicity
from exposurelens.llm.vector_codes import compressed, with_label_error

CONTEXT_TOKENS = 4096


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(folds: int) -> F.Column:
    """Stable fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    text = F.coalesce("text", F.lit(""))
    return (read(spark, folder, "documents")
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    token_count(F.col("text")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its tokens."""
    pieces = pack(read(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's identifiers and of the text they decode to."""
    ids = read(spark, folder, "documents").select("doc_id", encoded(F.col("text")).alias("ids"))
    sha = lambda column: F.sha2(column.cast("binary"), 256)
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      sha(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                      sha(decoded(F.col("ids"))).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = read(spark, folder, "documents")
    model = learn_toxicity(docs, read(spark, folder, "labels").where(fold(5) != 0))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return ngram_links(read(spark, folder, "documents"), words=4, similarity="0.85")


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 or more, and their groups."""
    return embedding_links(read(spark, folder, "embeddings"), cosine=0.95)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, neighbours=20)


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, by kind, with a checksum of those of known form."""
    found = find_secrets(read(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source and its language section."""
    scored = score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"),
                           site=F.col("source"), section=F.col("lang"))
    return scored.select("doc_id", "source", "lang", "quality", (F.col("quality") >= 0.5).alias("accepted"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word with its usual form and the root that its forms lead to."""
    return spelling_variants(read(spark, folder, "documents")).select("word", "form", "root", "n", "n_near", "form_n")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, with what is lost for it and for its label."""
    codes = with_label_error(compressed(read(spark, folder, "embeddings")))
    return codes.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, by exact phrases and by similar notices."""
    found = find_licenses(read(spark, folder, "documents"))
    starts, own = F.col("phrases.start"), F.col("phrases.label")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).cast("long").alias("first_word"),
                        F.array_max(starts).cast("long").alias("last_word"), listed(own).alias("base_labels"),
                        listed(F.concat(own, "notices.label")).alias("labels"), score.alias("score"))
