"""Jobs over the corpus tables: each reads whole tables, applies one operator with
its production settings, and returns one row for each document, page or vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm import decontamination, embeddings, exact_substrings, language_model, lexical_search, passages, pieces, sharding, simhash, surrogates, text_scores, vector_codes, warc
from cuvee.llm.storage import stored
from cuvee.sources.tables import new_work_dir, read_table

SHARDS = 24


def place_documents_on_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give every document a shard, and show where it would go with one more shard."""
    tree = sharding.regular_tree(SHARDS)
    return sharding.place_documents(read_table(spark, base_dir, "documents"), tree, sharding.with_new_region(tree))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, storing repeated payloads once, and list what the archives hold."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(warc.plan_records(read_table(spark, base_dir, "pages")), path)
    records = warc.read_archives(spark, path, payloads=False).where("kind = 'record'")
    return records.select(
        warc.page_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_of("refers_to").alias("refers_to"),
        "target_uri",
    )


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mark every document that holds ten words in a row of a benchmark item."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_words(documents, read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "hit_items",
    )


def group_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and name the group of near copies that it belongs to."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def judge_text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a language model of trusted text, and accept those that read like it."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "lang", "text")
    quality = language_model.QualityFilter(documents, read_table(spark, base_dir, "labels"), keep_text=False)
    return quality.judge(documents)


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document into pieces, decode it again and tell whether the text came back."""
    model = pieces.Pieces(pieces.model_path())
    encoded = pieces.encode(read_table(spark, base_dir, "documents").select("doc_id", "text"), model)
    return pieces.decode(encoded, model).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), F.col("text").eqNullSafe(F.col("decoded")).alias("restored"), "piece_ids"
    )


def replace_personal_data(spark: SparkSession, base_dir: str, key: str = "corpus") -> DataFrame:
    """Replace the personal data and secrets of every document; ``key`` should come from a secret store."""
    return surrogates.replace_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"), key)


def group_similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link all embeddings at a cosine of 0.9 or more, and keep the first vector of each group."""
    return embeddings.similar_vectors(read_table(spark, base_dir, "embeddings"))


def remove_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut every string of 100 bytes that also starts earlier in the corpus out of the documents."""
    done = exact_substrings.remove_repeats(read_table(spark, base_dir, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the passages of 50 words or more that nearly recur in the corpus."""
    return passages.near_duplicate_passages(read_table(spark, base_dir, "documents"))


def compress_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code every embedding in 16 bytes, and sum the coding errors of each label."""
    coded, books = vector_codes.compress(read_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding"))
    coded = stored(coded.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.concat_ws("", F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"),
    )


def rank_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that share most weighted terms with each benchmark item."""
    index = lexical_search.build_index(read_table(spark, base_dir, "documents"))
    return lexical_search.search(index, read_table(spark, base_dir, "benchmark"))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log probability of every document under a model of six sevenths of them.

    The last seventh, by a checksum of the id, is held out to judge the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    documents = read_table(spark, base_dir, "documents")
    scored = text_scores.score_texts(documents, F.coalesce(~held_out, F.lit(True)), pieces.model_path())
    return scored.select(
        F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), *(c for c in scored.columns if c not in ("id", "learned"))
    )
