"""Token totals by source, language and tokenizer version, updated incrementally.

The journal holds a signed entry for every count that was recorded or reversed. A document's
entries sum to its current counts, and all entries sum to the totals. Each batch therefore
tokenizes only its own texts and applies the sum of its entries to the totals as a delta.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, to_json, xxhash64
from pyspark.sql.types import DataType

from pacemill.llm.tables import deduplicate_by_id
from pacemill.llm.texts import Batches, iter_text_slices
from pacemill.llm.tokens import ENCODING_SLICE_BYTES, Encoder, Vocabulary
from pacemill.operators.joins import BroadcastKeySet, union_all
from pacemill.sources.warehouse import Warehouse

ROLLUP_KEY = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")

_JOURNAL = "token_journal"
_TOTALS = "token_totals"
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"
_ENTRY_SCHEMA = f"doc_id long, revision long, {_TOTALS_SCHEMA}"


def _build_entries(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the documents and return a positive journal entry for each."""

    def count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch, texts in iter_text_slices(batches, ENCODING_SLICE_BYTES):
            with_sizes = batch.drop_columns("text").append_column(
                "n_bytes", pa.array(texts.lengths)
            )
            yield with_sizes.append_column(
                "n_tokens", encoder.encode(texts).value_lengths()
            )

    dimensions = [col(name).cast("string") for name in ("source", "lang")]
    revision = xxhash64("text", to_json(array(*dimensions))).alias("revision")
    schema = "doc_id long, revision long, source string, lang string, n_bytes long, n_tokens long"
    return (
        docs.select(col("doc_id").cast("long"), revision, *dimensions, "text")
        .mapInArrow(count_tokens, schema)
        .withColumns(
            {"tokenizer": lit(vocabulary.version), "n_docs": lit(1).cast("long")}
        )
    )


def _compute_balances(entries: DataFrame, *group_columns: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in MEASURES)
    return entries.groupBy(*group_columns).agg(*sums).filter("n_docs != 0")


class TokenLedger:
    """A token journal and its totals, stored under ``root``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_bytes`` and ``n_tokens`` by ``source``, ``lang`` and ``tokenizer``.

        A null source or language forms its own group. Groups without documents are omitted.
        """
        return self._open()[_TOTALS]

    def journal(self) -> DataFrame:
        """Return all signed journal entries."""
        return self._open()[_JOURNAL]

    def commit(
        self,
        batch_id: str,
        vocabulary: Vocabulary,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Commit a batch atomically and idempotently.

        Args:
            upserts: New or updated documents with ``doc_id``, ``text``, ``source`` and ``lang``.
                Their counts replace existing counts for this vocabulary. Counts for other
                vocabularies are kept if the document is unchanged and reversed otherwise. Texts
                are not truncated, and a null or empty text counts as a document with zero tokens.
                IDs are handled by :func:`deduplicate_by_id`, and other columns are ignored.
            deletes: The ``doc_id`` of documents to reverse across all vocabularies. Unknown, null
                and duplicate IDs are tolerated. An ID that is also upserted is deleted first.

        Returns:
            True if the batch was applied, or False if ``batch_id`` was already committed.
        """
        warehouse = self._open()
        committed_batch_ids = warehouse.notes.setdefault("token_batches", [])
        if batch_id in committed_batch_ids:
            return False
        prior_journal = warehouse[_JOURNAL]
        deltas = []
        affected_docs = []
        if upserts is not None:
            docs = deduplicate_by_id(upserts.select("doc_id", "text", "source", "lang"))
            deltas.append(warehouse.append(_JOURNAL, _build_entries(docs, vocabulary)))
            affected_docs.append(
                deltas[0].select("doc_id", col("revision").alias("now"))
            )
        if deletes is not None:
            affected_docs.append(
                deletes.select("doc_id", lit(None).cast("long").alias("now"))
            )
        if affected_docs and committed_batch_ids:
            reversals = self._reversals(
                prior_journal, union_all(affected_docs), vocabulary
            )
            deltas.append(warehouse.append(_JOURNAL, reversals.hint("rebalance")))
        warehouse.write(
            _TOTALS,
            _compute_balances(union_all([warehouse[_TOTALS], *deltas]), *ROLLUP_KEY),
        )
        committed_batch_ids.append(batch_id)
        warehouse.compact()
        warehouse.commit()
        return True

    @staticmethod
    def _reversals(
        journal: DataFrame, affected_docs: DataFrame, vocabulary: Vocabulary
    ) -> DataFrame:
        """Return a negative entry for each current balance invalidated by ``affected_docs``."""
        entries = BroadcastKeySet(affected_docs.select("doc_id")).inside(journal)
        same_tokenizer = col("tokenizer") == vocabulary.version
        is_stale = same_tokenizer | ~col("revision").eqNullSafe(col("now"))
        join_condition = (col("doc_id") == col("touched_id")) & is_stale
        return (
            _compute_balances(entries, "doc_id", "revision", *ROLLUP_KEY)
            .join(
                affected_docs.withColumnRenamed("doc_id", "touched_id"),
                join_condition,
                "left_semi",
            )
            .withColumns({name: -col(name) for name in MEASURES})
        )

    def _open(self) -> Warehouse:
        warehouse = Warehouse(self._spark, self._root)
        for name, schema in ((_JOURNAL, _ENTRY_SCHEMA), (_TOTALS, _TOTALS_SCHEMA)):
            if name not in warehouse:
                warehouse.clear(name, DataType.fromDDL(schema))
        return warehouse
