"""Writers for the tables and files the jobs produce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.bars import CANDLE_FILE_COLUMNS

# Candle file timestamps: ISO-8601 UTC with seven fraction digits and 'Z'.
_ISO_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'0Z'"


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table; overwriting replaces all of it, whatever partitions `df` has."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_catalog_export(export: DataFrame, path: str) -> None:
    """Headered CSV exchange,id,data_start, replacing the previous export."""
    export.select("exchange", "id", "data_start").write.mode("overwrite") \
        .option("header", True).csv(path)


def candle_texts() -> list[Column]:
    """The ten columns of a candle file, as text, from typed bars."""
    times = zip(("bar_start", "bar_end", "first_trade_at", "last_trade_at"), CANDLE_FILE_COLUMNS[:4])
    numbers = zip(("open", "high", "low", "close", "volume", "trades"), CANDLE_FILE_COLUMNS[4:])
    return [*[F.date_format(c, _ISO_TS).alias(n) for c, n in times], *[F.col(c).cast("string").alias(n) for c, n in numbers]]


def write_candle_files(bars: DataFrame, folder: str) -> None:
    """One headered candle CSV per symbol_id, oldest bar first, in candle file column order.

    Files land in <folder>/symbol_id=<id>/. With dynamic partition overwrite
    only the symbols present in `bars` are replaced; other symbols' files stay.
    A symbol's rows are bounded by the download limit, so one task per symbol is fine.
    """
    as_text = bars.select("symbol_id", *candle_texts(), F.col("bar_start").alias("_order"))
    (as_text.repartition("symbol_id").sortWithinPartitions("symbol_id", "_order").drop("_order")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("symbol_id").option("header", True).csv(folder))


def write_line_files(rows: DataFrame, folder: str, columns: dict[str, str]) -> None:
    """One headered CSV per source_file, lines in line_no order; files of other sources in the folder stay.

    `columns` maps header names to the text columns of `rows`. Files land in <folder>/source_file=<name>/.
    A long file is written in several parts, which follow each other in name order. Line breaks
    inside a field become spaces, since a line is a row.
    """
    texts = [F.translate(c, "\r\n", "  ").alias(header) for header, c in columns.items()]
    parts = rows.repartitionByRange("source_file", "line_no").sortWithinPartitions("source_file", "line_no")
    (parts.select("source_file", *texts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .partitionBy("source_file").csv(folder))


def save_catalog_responses(catalog: DataFrame, folder: str) -> None:
    """One JSON array of catalog records per exchange, in pos order, below <folder>/exchange=<id>/.

    Fields that are null are left out of their record. One task writes a venue's file, since it is one array.
    """
    order = Window.partitionBy("exchange").orderBy("pos")
    record = F.to_json(F.struct(*[c for c in catalog.columns if c not in ("exchange", "pos")]))
    lines = catalog.select("exchange", "pos", F.concat(
        F.when(F.row_number().over(order) == 1, "[").otherwise(","), record,
        F.when(F.lead("pos").over(order).isNull(), "]").otherwise("")).alias("value"))
    (lines.sortWithinPartitions("exchange", "pos").select("exchange", "value").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("exchange").text(folder))


def save_history_responses(responses: DataFrame, folder: str) -> None:
    """One file per history response holding its body as it came, and a table of the other fields beside them."""
    writer = responses.select("response_id", "body").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("response_id").text(f"{folder}/bodies")
    write_table(responses.drop("body"), f"{folder}/requests")


def write_staged_quotes(staged: DataFrame, folder: str, mode: str) -> None:
    """One staged CSV folder per instrument (symbol=<name>/), lines in file order.

    Range partitioning on (symbol, idx) lets a long history span several
    tasks; each writes an ordered run of lines into the instrument's folder.
    """
    (staged.repartitionByRange("symbol", "idx").sortWithinPartitions("symbol", "idx")
     .write.mode(mode).option("partitionOverwriteMode", "static")
     .partitionBy("symbol").option("header", True).csv(folder))
