"""Structured Streaming versions of the ingest, de-duplication, state and profile jobs.

Every stream keeps a checkpoint, so a stopped query restarts where it left
off. Sinks are exactly-once:

* append streams write to Spark's file sink, whose own log ignores a
  re-run micro-batch;
* streams that maintain a keyed table (latest crawl per article, first
  occurrence of an export line) merge each micro-batch in ``foreachBatch``
  into a log-structured table whose parts are named by the batch id, so a
  re-run batch is skipped and late rows never overwrite newer ones;
* running aggregates keep their state in Spark's state store (complete
  mode) and each micro-batch writes a snapshot named by its batch id.

The replay de-duplication keeps one key per distinct record in the state
store for the life of the stream (later copies are dropped however late they
come); for very large streams use the RocksDB state store provider.

``run`` drives a query until the source has nothing more to read
(``availableNow``), which is also how the tests replay a table as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regresskit.functions.columns import nan_to_null
from regresskit.operators import prepare as prep
from regresskit.plans import scoring
from regresskit.plans import state_table
from regresskit.plans.article_data import measure_columns
from regresskit.session import stored
from regresskit.sources import exports


#: Files that one micro-batch reads at most, so that a backlog is worked off in parts.
BATCH_FILES = 1000
#: Where the source of a stream stores a row, and the order in which rows arrive.
STORED_AT = ("file_modification_time", "file_path", "row_index")
ARRIVAL = ("batch", *STORED_AT)
#: Size of a quantile sketch. Ranks are then off by about 0.15% of the rows, and seldom by twice that.
SKETCH_SIZE = 2000


def read_stream(spark: SparkSession, path: str, batch_files: int = BATCH_FILES) -> DataFrame:
    """A file stream over a Parquet folder, or over one Parquet file in a folder."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", batch_files)
    fs, hpath, _ = state_table._fs(spark, path)
    if fs.isFile(hpath):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run(writer) -> None:
    """Start a configured ``DataStreamWriter`` and process everything available."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedupe_stream(stream: DataFrame, key: str = prep.RECORD_KEY) -> DataFrame:
    """Each key once, at its first arrival; the seen keys live in the state store."""
    return stream.dropDuplicates([key])


def dedupe_records_stream(spark: SparkSession, source: str, output: str, checkpoint: str, batch_files: int = BATCH_FILES) -> str:
    out = dedupe_stream(read_stream(spark, source, batch_files))
    run(out.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint))
    return output


def latest_article_state_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str, batch_files: int = BATCH_FILES) -> str:
    """Upsert each micro-batch into the keyed latest-crawl table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        state_table.merge_batch(batch, table_root, f"{batch_id:012d}")
        state_table.compact(spark, table_root)

    run(read_stream(spark, source, batch_files).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))
    return table_root


def score_fresh_stream(spark: SparkSession, source: str, model_path: str, output: str, checkpoint: str, batch_files: int = BATCH_FILES) -> str:
    """Score fresh articles with a model fitted in batch, each fresh_id once."""
    fit, features = scoring.load_model(spark, model_path)
    fresh = dedupe_stream(read_stream(spark, source, batch_files), scoring.FRESH_KEY)
    scored = scoring.score(fresh, fit, features)
    run(scored.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint))
    return output


def saved_header(spark: SparkSession, output_root: str) -> list[str] | None:
    """Column names that an earlier run of an export stream found, if any."""
    parts = state_table.part_paths(spark, f"{output_root}/header")
    return [r["name"] for r in spark.read.parquet(parts[0]).orderBy("position").collect()] if parts else None


def ingest_exports_stream(spark: SparkSession, source: str, output_root: str, checkpoint: str, names: list[str] | None = None, batch_files: int = BATCH_FILES) -> dict[str, str]:
    """Parse export lines as they arrive; keep each distinct data line where it first arrived.

    Each micro-batch writes its quarantined lines, and merges its data lines
    into a table keyed by line text that keeps the first arrival: the
    earliest micro-batch, and there the first row as the source stores it. Header names come from the first header in the stream, or
    ``names`` when given. They are kept beside the output for a restart, and a
    header that names other columns stops the stream.
    """
    paths = {"typed": f"{output_root}/typed", "quarantine": f"{output_root}/quarantine"}
    saved = saved_header(spark, output_root)
    header = {"names": names or saved}

    def handle(batch: DataFrame, batch_id: int) -> None:
        with stored(exports.classify_lines(batch), "export-lines") as classified:
            write(classified, batch_id)

    def write(classified: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        if not classified.where(F.col("kind") == "header").isEmpty():
            found, _ = exports.header_names(classified)
            if header["names"] not in (None, found):
                raise ValueError("export headers name different columns")
            header["names"] = found
            kept = spark.createDataFrame(list(enumerate(found)), "position int, name string")
            state_table.write_part(kept, f"{output_root}/header", f"batch-{tag}")
        bad = classified.where(F.col("kind") == "bad")
        reason = F.when(F.col("n_fields") != exports.N_FIELDS, "field_count").otherwise("bad_value").alias("reason")
        rejected = bad.select("file_name", "line_no", "line", reason, "bad_field")
        state_table.write_part(rejected, paths["quarantine"], f"batch-{tag}")
        data = classified.where(F.col("kind") == "data").select("text", "file_name", "line_no", F.lit(batch_id).alias("batch"), *STORED_AT)
        state_table.merge_batch(data, paths["typed"] + "_lines", tag, key="text", order=ARRIVAL, smallest=True)
        state_table.compact(spark, paths["typed"] + "_lines", key="text", order=ARRIVAL, smallest=True)

    place = [F.col(f"_metadata.{c}").alias(c) for c in STORED_AT]
    lines = read_stream(spark, source, batch_files).select("*", *place)
    run(lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    if header["names"] is None:
        raise ValueError("the stream carried no header line")
    paths["names"] = header["names"]
    return paths


def ingested_table(spark: SparkSession, paths: dict) -> DataFrame:
    """The typed table of a stream ingest: first position of each distinct data line, parsed."""
    lines = state_table.read_state(spark, paths["typed"] + "_lines", key="text", order=ARRIVAL, smallest=True)
    names = paths["names"]
    fields = exports._fields(F.col("text")).alias("fields")
    parsed = lines.select("file_name", "line_no", fields)
    return parsed.select(
        "file_name",
        "line_no",
        F.trim(F.coalesce(F.col("fields.f1"), F.lit(""))).alias(names[0]),
        *[F.trim(F.col(f"fields.f{i}")).cast("double").alias(names[i - 1]) for i in range(2, exports.N_FIELDS + 1)],
    )


def _snapshot_sink(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        state_table.write_part(batch.coalesce(1), root, f"epoch-{batch_id:012d}")

    return write


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    parts = state_table.part_paths(spark, root)
    if not parts:
        raise ValueError(f"no snapshot under {root}")
    return spark.read.parquet(parts[-1])


def running_profile(stream: DataFrame, cols: list[str]) -> DataFrame:
    """Running count, mean, sample stddev, min and max per column (NaN is missing)."""
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"), nan_to_null(c).alias("value")) for i, c in enumerate(cols)]
    long = stream.select(F.inline(F.array(*entries)))
    return long.groupBy("position", "column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def running_quartiles(stream: DataFrame, cols: list[str], k: int = SKETCH_SIZE) -> DataFrame:
    """Running count and approximate quartiles per column (NaN is missing).

    The stream's state holds one KLL sketch for each column, which takes in new values
    and stays the same size, so no value is read twice.
    """
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"), nan_to_null(c).alias("value")) for i, c in enumerate(cols)]
    sketches = stream.select(F.inline(F.array(*entries))).groupBy("position", "column").agg(
        F.count("value").alias("count"), F.kll_sketch_agg_double("value", F.lit(k)).alias("sketch")
    )
    known = F.when(F.col("count") > 0, F.col("sketch"))
    quartiles = [F.kll_sketch_get_quantile_double(known, F.lit(q / 100)).alias(f"q{q}") for q in (25, 50, 75)]
    return sketches.select("position", "column", "count", *quartiles)


def running_label_covariance(stream: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Running pairwise-complete covariance of each column with ``label``."""
    entries = [F.struct(F.lit(c).alias("column"), nan_to_null(c).alias("x"), nan_to_null(label).alias("y")) for c in cols]
    long = stream.select(F.inline(F.array(*entries))).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return long.groupBy("column").agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("cov"))


def running_profile_stream(spark: SparkSession, source: str, output_root: str, checkpoint: str, batch_files: int = BATCH_FILES) -> str:
    stream = read_stream(spark, source, batch_files)
    cols = measure_columns(stream)
    agg = running_profile(dedupe_stream(stream), cols)
    run(agg.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(output_root)).option("checkpointLocation", checkpoint))
    return output_root


def running_quartiles_stream(spark: SparkSession, source: str, output_root: str, checkpoint: str, batch_files: int = BATCH_FILES) -> str:
    stream = read_stream(spark, source, batch_files)
    agg = running_quartiles(dedupe_stream(stream), measure_columns(stream))
    run(agg.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(output_root)).option("checkpointLocation", checkpoint))
    return output_root


def label_covariance_stream(spark: SparkSession, source: str, output_root: str, checkpoint: str, batch_files: int = BATCH_FILES) -> str:
    stream = read_stream(spark, source, batch_files)
    cols = measure_columns(stream)
    agg = running_label_covariance(dedupe_stream(stream), cols, prep.SHARES)
    run(agg.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(output_root)).option("checkpointLocation", checkpoint))
    return output_root

