"""Ready-made jobs over a folder of corpus tables, each on whole tables and whole texts.

A folder holds ``documents.parquet`` (doc_id, text), ``pages.parquet`` (page_id, url,
html) and ``labels.parquet`` (doc_id, quality).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import (
    byte_bpe,
    fill_middle,
    fingerprints,
    html_text,
    licenses,
    near_dedup,
    packing,
    periodic_runs,
    personal_data,
    quality_classifier,
    quality_rules,
    token_files,
    warc,
)
from tablescope.llm.storage import saved
from tablescope.plans.tables import load
from tablescope.workspace import work_path

#: A fifth of all documents, by checksum of the id, is held out from training.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies, by sets of four-word shingles with a similarity of 0.8 or more."""
    return near_dedup.near_duplicates(load(spark, folder, "documents"), width=4)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list what the archives hold."""
    index = warc.write_archives(load(spark, folder, "pages"), work_path(spark, "archives"))
    return warc.read_archives(index, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence mentions in every document."""
    return licenses.scan_licences(load(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens, piece by piece, with any number of pieces each."""
    tokens = packing.Limits().tokens
    return packing.pack(load(spark, folder, "documents"), limits=packing.Limits(segments=tokens), with_ids=False)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's quality score of every document, learned from labels that are not held out."""
    docs = load(spark, folder, "documents")
    model = quality_classifier.fit(docs, load(spark, folder, "labels").where(f"not {HELD_OUT}"))
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(load(spark, folder, "pages"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files and list what the files hold."""
    files = token_files.write_tokens(load(spark, folder, "documents"), work_path(spark, "token-files"))
    return token_files.read_tokens(files, with_ids=False)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents that reviewers marked as good."""
    return load(spark, folder, "labels").where("quality = 1").select("doc_id")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return quality_rules.quality_rules(load(spark, folder, "documents"), trusted_documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, measured against edited texts and neighbours."""
    return fingerprints.compare_neighbours(load(spark, folder, "documents"))


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with byte-level BPE, decode them again, and give digests of both."""
    docs = byte_bpe.decode(byte_bpe.encode(load(spark, folder, "documents")))
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def summarised_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words per document: their number, the strongest one, and digests.

    The strongest run has most rounds; of equal ones, the first, with the smaller period.
    runs_sha256 covers a line ``start,length,period`` per run, collapsed_sha256 the text
    without the repeats.
    """
    found = periodic_runs.periodic_runs(docs)
    # Compared as fractions, so that equal ones are equal.
    rounds = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    order = lambda a, b: F.signum(F.when(rounds(a, b) != 0, rounds(a, b)).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])).cast("int")
    best = F.get(F.array_sort("runs", order), F.lit(0))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    rows = found.select("doc_id", "runs", best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    milli = F.floor(1000 * F.col("best.length") / F.col("best.period"))
    return rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*", milli.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands as ``kind:start:end``.

    base_sha256 covers only what is found by its form, without the words that reveal it.
    """
    found = personal_data.sanitise(load(spark, folder, "documents"), with_text=False)
    of = lambda kind: F.filter("spans", lambda x: x["kind"] == kind)
    listed = lambda kinds: F.array_join(F.transform(F.concat(*map(of, kinds)), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    base = listed(list(personal_data.FORMS))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(personal_data.KINDS).alias("spans"))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-middle examples of all documents: their form, lengths, and digests of result and restored text."""
    stored = saved(fill_middle.store_frames(load(spark, folder, "documents")), "text-frames")
    found = fill_middle.digests(fill_middle.fill_in_middle(stored))
    return found.withColumnsRenamed({"id": "doc_id", "n_tokens": "n"})
