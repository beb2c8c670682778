"""The corpus operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)`` and reads ``documents``,
``embeddings``, ``pages`` or ``labels`` there. Token-based ones find their
vocabulary in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm import (
    bpe,
    centroids,
    near_vectors,
    neighbours,
    packing,
    personal,
    secret_scan,
    sharding,
    similarity,
    token_counts,
    urls,
    whitening,
)
from flowmetrics.llm import toxicity as tox
from flowmetrics.llm.storage import read_table, saved


def byte_bpe_path() -> str:
    """Path of the byte-level BPE vocabulary of 50,257 tokens."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text they decode to."""
    coded = bpe.encode(read_table(spark, data_dir, "documents"), byte_bpe_path())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_corpus(read_table(spark, data_dir, "documents"))


def pack_corpus(docs: DataFrame) -> DataFrame:
    """``docs`` packed into sequences of 1024 tokens, with a checksum for each piece's ids."""
    pieces = packing.token_pieces(docs, byte_bpe_path())
    placed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def held_out(key: str = "doc_id"):
    """The fifth of all documents whose labels no model may learn from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> tox.ToxicityModel:
    """A model trained on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return tox.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score between 0 and 1, and the label that it predicts."""
    scored = tox.toxicity(read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of similar documents, by the smallest id in it."""
    return similarity.similar_documents(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links to near copies of it, and the one vector kept of each group."""
    return near_vectors.near_duplicates(read_table(spark, data_dir, "embeddings"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has in its most likely unigram segmentation."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), byte_bpe_path())


def _named(kind: str, column: str | None = None):
    """Spans as an array of ``kind:start:end``."""
    return F.transform(column or kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by format, a digest of those spans, and all spans."""
    found = personal.personal_data(read_table(spark, data_dir, "documents"))
    known = F.concat(*[_named(k) for k in personal.KINDS])
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in personal.KINDS],
        F.sha2(F.array_join(known, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(known, _named("other")), ",").alias("spans"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by format, a digest of those spans, and all spans."""
    found = secret_scan.secrets(read_table(spark, data_dir, "documents"))

    def ordered(kinds: list[str]):
        """Spans of several kinds by start, then in the order of the kinds."""
        placed = [F.transform(k, _placed(k, i)) for i, k in enumerate(kinds)]
        return F.array_join(F.transform(F.array_sort(F.concat(*placed)), lambda s: s["name"]), ",")

    kinds = [*secret_scan.KINDS]
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(ordered(kinds), 256).alias("base_sha256"),
        ordered([*kinds, "random"]).alias("spans"),
    )


def _placed(kind: str, place: int):
    return lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("name"))


URL_RULES = [
    urls.Rule("net", "/", allow=False),
    urls.Rule("example.net", "/en/", allow=True),
    urls.Rule("example.com", "/de/", allow=False),
    urls.Rule("org", "/fr/", allow=True),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return urls.url_verdicts(read_table(spark, data_dir, "pages"), URL_RULES)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in 16 shards that hold all sources in proportion."""
    text = F.coalesce("text", F.lit(""))
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.interleaved(sizes, 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's place along the 8 main directions in which the vectors differ, scaled to variance 1."""
    rows = saved(whitening.whole_numbers(read_table(spark, data_dir, "embeddings")), "whole-numbers")
    whitener = whitening.fit(rows)
    white = saved(whitening.whiten(rows, whitener), "whitened")
    error = whitening.identity_error(white, len(whitener.explained))
    explained = F.array(*map(F.lit, whitener.explained)).cast("array<double>")
    each = white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitener.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's cluster of 16, its squared distance to the centroid, and what these distances add up to."""
    assigned, found = centroids.cluster(read_table(spark, data_dir, "embeddings"))
    assigned = saved(assigned, "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.tolist()]

    def of_cluster(values: list, kind: str):
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return assigned.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([inertia.get(i, 0) for i in range(len(found))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
        "compared",
    )
