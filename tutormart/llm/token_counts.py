"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch appends signed deltas to a journal: a positive entry for each new count, and a retraction
for each count it updates or deletes. Only those deltas are applied to the totals, so unchanged text
is never re-tokenised or re-aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.llm.corpus import read_table, make_text_udf
from tutormart.llm.tokenization import ID_TYPE, Tokenizer, get_word_tokenizer
from tutormart.operators.frames import align_schema, create_literal_df
from tutormart.operators.lookup import broadcast_if_small
from tutormart.storage.scratch import Scratch, new_scratch_path
from tutormart.storage.table import Table

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")

_COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer_version string, n_tokens long"
)
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_docs long, n_tokens long"
)


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return the untruncated ``n_tokens`` per input row and tokenizer. Null text counts as 0."""

    def count_per_tokenizer(text: str) -> list[tuple[str, int]]:
        return [
            (tok.version, len(tok.encode(text)) // ID_TYPE.itemsize)
            for tok in tokenizers
        ]

    count_udf = make_text_udf(
        count_per_tokenizer, "array<struct<tokenizer_version: string, n_tokens: long>>"
    )
    return docs.select("doc_id", "source", "lang", F.inline_outer(count_udf("text")))


class TokenLedger:
    """Journal and totals tables stored in ``folder``, by default a new path on shared storage.

    A batch is committed when its entries are published together with its id. The totals record how
    many batches they include, so if a job fails between the two writes, the next run catches up.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "tokens")

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently and return whether its ``batch_id`` was new.

        First deletes all counts for the ids in ``deleted``, ignoring unknown ids. Then upserts
        ``counts`` (as returned by ``count_tokens``) by document id and tokenizer version. Rows with
        duplicate ids within a batch are all counted, and null is treated as a regular id.
        """
        journal = self.journal()
        batch_ids = journal.notes.get("batch_ids", [])
        is_new = batch_id not in batch_ids
        if is_new:
            empty_df = create_literal_df(self.spark, [], _COUNTS_SCHEMA)
            counts, deleted = (
                empty_df if df is None else df for df in (counts, deleted)
            )
            with Scratch(self.spark) as scratch:
                upserts = scratch.keep(align_schema(counts, empty_df.schema))
                entries = upserts.selectExpr("*", "1L AS n_docs")
                if journal.exists:
                    affected_keys = scratch.keep(_get_affected_keys(upserts, deleted))
                    entries = entries.unionByName(
                        _build_retractions(journal.read(), affected_keys)
                    )
                journal = journal.append(
                    entries.withColumn("batch_no", F.lit(len(batch_ids)))
                )
                journal.with_notes(batch_ids=[*batch_ids, batch_id]).publish()
        self._advance_totals()
        return is_new

    def journal(self) -> Table:
        """Open the table of signed deltas, partitioned by batch number."""
        return Table.open(self.spark, f"{self.folder}/journal", partition_by="batch_no")

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty group. Grouping keys may be null."""
        table = self._totals_table()
        return (
            table.read()
            if table.exists
            else create_literal_df(self.spark, [], _TOTALS_SCHEMA)
        )

    def _totals_table(self) -> Table:
        return Table.open(self.spark, f"{self.folder}/totals")

    def _advance_totals(self) -> None:
        journal = self.journal()
        table = self._totals_table()
        pending = range(table.notes.get("batches", 0), len(journal.notes["batch_ids"]))
        if pending:
            current_totals = self.totals()
            combined = current_totals.union(
                journal.read(pending).select(current_totals.columns)
            )
            table.overwrite(_aggregate_net_counts(combined, *GROUP_COLUMNS)).with_notes(
                batches=pending.stop
            ).publish()


def get_default_tokenizers(
    spark: SparkSession, folder: str | None = None
) -> list[Tokenizer]:
    """Return the tokenizer used for sequence packing and a byte-level one for comparison."""
    return [
        get_word_tokenizer(spark, folder),
        Tokenizer(spark, "byte_bpe_50k.tiktoken", folder),
    ]


def token_totals(
    spark: SparkSession,
    input_dir: str,
    ledger_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Idempotently commit a batch of new and updated documents and return the ledger's totals."""
    ledger = TokenLedger(spark, ledger_dir)
    counts = count_tokens(
        read_table(spark, input_dir, "documents"), get_default_tokenizers(spark)
    )
    ledger.commit(batch_id or input_dir, counts)
    return ledger.totals()


def _aggregate_net_counts(entries: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(measure).alias(measure) for measure in ("n_docs", "n_tokens")]
    return entries.groupBy(*keys).agg(*sums).filter("n_docs != 0")


def _get_affected_keys(upserts: DataFrame, deleted: DataFrame) -> DataFrame:
    """Return a batch's distinct ``(id, version)`` keys. A null version matches all tokenizers."""
    upsert_keys = upserts.selectExpr("doc_id AS id", "tokenizer_version AS version")
    return upsert_keys.union(
        deleted.selectExpr("doc_id", "CAST(NULL AS STRING)")
    ).distinct()


def _build_retractions(journal: DataFrame, affected_keys: DataFrame) -> DataFrame:
    """Build entries that negate the current counts of updated and deleted documents."""
    join_condition = F.expr("doc_id <=> id AND nvl(version = tokenizer_version, true)")
    affected_entries = journal.join(
        broadcast_if_small(affected_keys), join_condition, "left_semi"
    )
    negated = {measure: -F.col(measure) for measure in ("n_docs", "n_tokens")}
    return _aggregate_net_counts(
        affected_entries, "doc_id", *GROUP_COLUMNS
    ).withColumns(negated)
