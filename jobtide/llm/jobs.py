"""One ready-to-run function per job: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.bpe import round_trip, tokenizer_definition
from jobtide.llm.exact_dedup import exact_duplicates
from jobtide.llm.licenses import scan_licenses
from jobtide.llm.line_dedup import drop_repeated_lines
from jobtide.llm.ngram_join import near_duplicates
from jobtide.llm.packing import pack_texts
from jobtide.llm.periodic import find_periodic_runs
from jobtide.llm.quality import score_quality
from jobtide.llm.simhash import simhash_duplicates
from jobtide.llm.toxicity import score_toxicity
from jobtide.llm.vector_codes import codebooks_digest, compress_vectors
from jobtide.llm.vector_search import top_products
from jobtide.llm.warc import archived_pages, delete_archives, read_archives, write_archives
from jobtide.operators.ranking import scratch_folder
from jobtide.sources.stages import read_table


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labelled ones is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    return score_toxicity(read_table(spark, tables_dir, "documents"), labels) \
        .select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and whether it is kept."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    return score_quality(read_table(spark, tables_dir, "documents"), trusted)


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of identical texts that every document belongs to."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def ngram_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 85% or more common four-word n-grams."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def vector_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every 50th embedding."""
    return top_products(read_table(spark, tables_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``, read on the driver.
    """
    return round_trip(read_table(spark, tables_dir, "documents"), tokenizer_definition(tokenizer))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into training sequences, measured in tokens of ``tokenizer``, as in :func:`bpe_round_trip`."""
    return pack_texts(read_table(spark, tables_dir, "documents"), tokenizer_definition(tokenizer))


def archived_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored web page, written to WARC archives and read back; the archives are deleted afterwards."""
    files = write_archives(read_table(spark, tables_dir, "pages"), scratch_folder(spark, "warc"))
    found = archived_pages(read_archives(spark, files))
    delete_archives(files)
    return found


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of four-word shingles differ in at most four bits."""
    return simhash_duplicates(read_table(spark, tables_dir, "documents"), words=4, bits=4)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The number of periodic runs of every row of ``docs(doc_id, text)``, its longest one, and digests of all and of the collapsed text.

    Of runs of equal length the first counts, then the one of shorter period.
    """
    found = find_periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run["length"]).alias("minus"), run["start"], run["period"])))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("top.minus")
    return found.select("doc_id", "n_runs", "top.start", length.alias("length"), "top.period",
                        F.floor(1000 * length / F.col("top.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of 8 bytes for every embedding, its error, the total error of its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    codes = codes.checkpoint()
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of")), "left") \
        .select("vec_id", "code", "error", "label_error",
                F.lit(codebooks_digest(codebooks) if codebooks is not None else None).cast("string").alias("codebooks_sha256"))
