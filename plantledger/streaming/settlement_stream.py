"""The monthly euro and energy ledgers kept current while settlement files keep arriving.

Arriving files are read as a stream with the declared settlement schema. A stateful
streaming aggregation keeps, per month, unit, company, technology and market, the
running sums and line counts of both measures (the state store is checkpointed, so a
restart resumes exactly where it stopped and counts no line twice). In update mode
each micro-batch emits the groups it changed with their new totals; they replace the
rows of those groups in the ledger table, which is written as a new version. A replayed
batch starts again from the version before it, so it changes nothing. A line arriving
late for a month already reported simply updates that month's group.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from plantledger.plans.settlements import (
    LEDGER_KEYS,
    SETTLEMENT_SCHEMA,
    amounts_from_totals,
    conform_lines,
    energy_from_totals,
    monthly_totals,
    studied_lines,
)
from plantledger.schemas import schema
from plantledger.sources import fs

TOTAL_COLUMNS = ["euros", "euro_lines", "mwh", "mwh_lines"]


class SettlementStreamLedger:
    def __init__(self, spark: SparkSession, source: str, ledger_path: str, checkpoint: str,
                 file_format: str = "parquet", files_per_batch: int | None = None):
        self.spark = spark
        self.source = source
        self.ledger_path = ledger_path.rstrip("/")
        self.checkpoint = checkpoint
        self.file_format = file_format
        self.files_per_batch = files_per_batch

    def _lines(self) -> DataFrame:
        reader = self.spark.readStream.schema(schema(SETTLEMENT_SCHEMA)).format(self.file_format)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.file_format == "csv":
            reader = reader.options(sep=";", header=True, nullValue="NA", quote='"', escape='"')
        return studied_lines(conform_lines(reader.load(self.source)))

    def _version(self, before: int | None = None) -> str | None:
        """The folder of the latest complete version, or of the latest before a batch."""
        if not fs.exists(self.spark, self.ledger_path):
            return None
        for path in reversed(fs.list_dirs(self.spark, self.ledger_path)):
            batch = int(path.rsplit("/v", 1)[1].split("-")[0])
            if (before is None or batch < before) and fs.exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def _merge_changes(self, changes: DataFrame, batch_id: int) -> None:
        changes = changes.persist()
        current = self._version(before=batch_id)
        ledger = changes
        if current:
            kept = changes.sparkSession.read.parquet(current).join(changes.select(*LEDGER_KEYS), LEDGER_KEYS, "left_anti")
            ledger = kept.unionByName(changes)
        ledger.write.parquet(f"{self.ledger_path}/v{batch_id:012d}-{uuid.uuid4().hex[:8]}")
        changes.unpersist()

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start the stream; with ``available_now`` it processes the files present and stops."""
        totals = monthly_totals(self._lines())
        writer = (totals.writeStream.outputMode("update")
                  .option("checkpointLocation", self.checkpoint)
                  .foreachBatch(self._merge_changes))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def totals(self) -> DataFrame:
        """Current totals per ledger key."""
        current = self._version()
        if current is None:
            return self.spark.createDataFrame([], "month int, unit string, company string, technology string, "
                                                  "market string, euros decimal(29,2), euro_lines long, "
                                                  "mwh decimal(29,3), mwh_lines long")
        return self.spark.read.parquet(current).select(*LEDGER_KEYS, *TOTAL_COLUMNS)

    def ledger(self) -> DataFrame:
        """Both ledgers, euros and MWh, as one table; the market rule is applied on read."""
        totals = self.totals()
        return (amounts_from_totals(totals).unionByName(energy_from_totals(totals))
                .select(*LEDGER_KEYS, "measure", F.col("value").cast("decimal(29,3)").alias("value")))
