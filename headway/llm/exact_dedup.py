"""Incremental exact deduplication of documents, using only Spark SQL.

A streaming query keeps one RocksDB entry per digest, with no expiry: the id of the first document
with that digest and its locator (file path and row index). A later document with the same digest
is a duplicate candidate. Both texts are then fetched and compared in full, so a hash collision
never merges different texts. Ingested files must therefore not be moved or modified.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from headway.llm.corpus import text_or_empty, anti_join
from headway.operators.joins import (
    HOT_KEY_ROWS,
    N_SALTS,
    null_safe_join,
    prepare_lookup_table,
)
from headway.session import spark_settings
from headway.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    stage,
    write_scratch,
)
from headway.sources.tables import stream_files
from headway.storage.stored import StoredTable
from headway.streaming.batches import FILES_PER_BATCH, run_batches

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each partition's state store preallocates 4 MB of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# ``collision`` holds a document's text if it differs from the first text with the same digest.
_SEEN_SCHEMA = """
    digest STRING, doc_id BIGINT, file STRING, row_no BIGINT, first_id BIGINT, collision STRING
"""


def normalise_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace runs to one space. The regex skips single spaces, the usual case."""
    return regexp_replace(text, r"\s{2,}|[\t-\r]", " ")


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class DuplicateIndex:
    """An incremental index of duplicate texts in a Parquet file or an append-only directory.

    Texts are compared after whitespace normalisation, with null treated as empty. Identical rows
    count as ordinary duplicates. A row with a null id is kept only if no row with an id has the
    same text. Texts are never truncated, other columns are ignored, and empty input yields no
    groups. The index is persisted in ``state_dir`` and can be reopened to ingest new files.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str | None = None,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark, self._source = spark, source
        self._schema = spark.read.parquet(source).schema
        self._state_dir = state_dir or create_scratch_folder(spark)
        self._seen = StoredTable(spark, f"{self._state_dir}/seen", _SEEN_SCHEMA)
        self._doc_id = col(id_column).cast("bigint").alias("doc_id")
        self._text = text_or_empty(text_column)
        self._digest = digest

    def update(
        self, files_per_batch: int = FILES_PER_BATCH, poll_seconds: int | None = None
    ) -> None:
        """Ingest files added since the last call, and keep polling if ``poll_seconds`` is set."""
        stream = stream_files(self._spark, self._source, self._schema, files_per_batch)
        locator = (
            column.alias(name) for name, column in _row_locator_columns().items()
        )
        new_docs = stream.select(
            self._digest(normalise_whitespace(self._text)).alias("digest"),
            # This is the micro-batch timestamp, which stays the same when a batch is replayed.
            struct(current_timestamp().alias("arrived"), self._doc_id, *locator).alias(
                "copy"
            ),
        )
        # Both branches below reuse this small shuffle, so the texts are read and hashed only once.
        new_docs = new_docs.repartition("copy")
        first_seen = new_docs.groupBy("digest").agg(F.min("copy").alias("first"))
        docs_and_state = new_docs.unionByName(first_seen, allowMissingColumns=True)

        def process_batch(batch: DataFrame, batch_id: str) -> None:
            with scratch_scope(self._spark):
                self._record(batch, batch_id)

        with spark_settings(self._spark, _ROCKSDB_STATE_CONF):
            run_batches(
                docs_and_state,
                process_batch,
                f"{self._state_dir}/stream",
                poll_seconds,
                "update",
            )

    def decisions(self) -> DataFrame:
        """Return one row per ingested document, marking the smallest id per group as ``kept``.

        ``keep_id`` is that id, and may decrease as new files arrive. ``first_id`` is the id of the
        first document with the ``digest`` and never changes. ``file`` and ``row_no`` locate the row.
        """
        seen = self._seen.read()
        group_keys = ["digest", "collision"]
        sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, file, row_no)"
        groups = seen.groupBy(*group_keys).agg(
            expr(f"min({sort_key}) AS keeper"), expr("count(*) AS group_size")
        )
        return null_safe_join(seen, stage(groups), group_keys).selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "keeper.file = file AND keeper.row_no = row_no AS kept",
            "digest",
            "first_id",
            "file",
            "row_no",
        )

    def _record(self, batch: DataFrame, batch_id: str) -> None:
        """Index a micro-batch, which contains new documents and the state rows for their digests."""
        # Materialise even an already committed batch: state is only saved when it is computed.
        batch_rows = self._spark.read.schema(batch.schema).parquet(write_scratch(batch))
        if self._seen.commit.mark == batch_id:
            return
        new_docs = batch_rows.filter("copy IS NOT NULL").select("digest", "copy")
        first_seen = batch_rows.filter("first IS NOT NULL").select("digest", "first")
        matched = stage(new_docs.join(first_seen, "digest"))
        verified = matched.filter("copy = first").unionByName(
            self._compare(matched.filter("copy != first")), allowMissingColumns=True
        )
        index_rows = verified.selectExpr(
            "digest", "copy.*", "first.doc_id AS first_id", "collision"
        )
        self._seen.append(index_rows, mark=batch_id)

    def _compare(self, candidates: DataFrame) -> DataFrame:
        """Add ``collision`` by comparing each candidate with the first text for its digest.

        Candidates are salted by file and row range, and the first text is replicated once per salt
        that needs it. This spreads a skewed duplicate group across many tasks.
        """
        # Force a sort-merge join: duplicates compress so well that Spark would broadcast them.
        texts = self._texts_of(candidates).hint("merge")

        def join_text(df: DataFrame, side: str) -> DataFrame:
            join_condition = expr(f"{side}.file = file AND {side}.row_no = row_no")
            return df.join(texts, join_condition).selectExpr(
                *df.columns, f"text AS {side}_text"
            )

        salt = expr(f"pmod(hash(copy.file, copy.row_no DIV {HOT_KEY_ROWS}), {N_SALTS})")
        salted = candidates.withColumn("salt", salt)
        first_texts = join_text(salted.select("first", "salt").distinct(), "first")
        return (
            join_text(salted, "copy")
            .join(first_texts, ["first", "salt"])
            .selectExpr(
                "digest", "copy", "first", "nullif(copy_text, first_text) AS collision"
            )
        )

    def _texts_of(self, candidates: DataFrame) -> DataFrame:
        """Fetch both texts of each candidate pair by locator, reading only the files needed."""
        locators = candidates.selectExpr("inline(array(copy, first))")
        files = [row.file for row in locators.select("file").distinct().collect()]
        source_rows = (
            self._spark.read.schema(self._schema)
            .parquet(self._source)
            .select(*_row_locator_columns().values(), self._text)
            .toDF("file", "row_no", "text")
            .filter(col("file").isin(files))
        )
        # The locator's hash is a smaller join key. False positives only add texts that go unused.
        locator_hash = xxhash64("file", "row_no").alias("place")
        hash_lookup = prepare_lookup_table(locators.select(locator_hash).distinct())
        texts = source_rows.select("*", locator_hash).join(hash_lookup, "place", "semi")
        return stage(
            texts.select(
                "file", "row_no", normalise_whitespace(col("text")).alias("text")
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` with a ``DuplicateIndex``, preserving all columns regardless of name.

    The rows are first written to the shared scratch folder, since locators must point into a file.
    """
    spark = docs.sparkSession
    source = write_scratch(docs.select(struct("*").alias("doc")))
    index = DuplicateIndex(
        spark, source, id_column="doc.doc_id", text_column="doc.text"
    )
    index.update()
    duplicates = index.decisions().filter("NOT kept")
    return anti_join(
        spark.read.parquet(source), _row_locator_columns(), duplicates
    ).select("doc.*")


def _row_locator_columns() -> dict[str, Column]:
    return {"file": col("_metadata.file_path"), "row_no": col("_metadata.row_index")}
