"""Scans of raw feed files into the same line tables the jobs consume.

Candle and quote CSV folders are read as splittable text and numbered so
each line keeps its 1-based position (line_no), which the de-duplication
rules rely on. JSON payload files are arrays, which cannot be split, so they
are read whole; one payload is bounded by the service's page size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.operators.bars import CANDLE_FILE_COLUMNS
from candela.operators.history import BAR_OBJECTS
from candela.session import materialize

# Quote file headers (Spanish) and the raw column names they map to.
QUOTE_HEADERS = {
    "Fecha": "fecha",
    "Último": "ultimo",
    "Apertura": "apertura",
    "Máximo": "maximo",
    "Mínimo": "minimo",
    "% var.": "var_pct",
    "Vol.": "vol",
}

# Fields of a line beyond this number are ignored, as is everything beyond them.
MAX_FIELDS = 20_000
_CSV = {"escape": '"', "maxColumns": str(MAX_FIELDS + 1)}


def file_name():
    """The scanned file's name as stored on disk (metadata names arrive URL-encoded)."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a folder's files with their source_file and place: file path, split and row id.

    Files lie in the folder itself, or in a folder per source that names it: source_file=<name>/, or
    symbol_id=<id>/ for <id>.csv. Such names stay text, so 007 isn't taken for a number.
    """
    raw = spark.read.text(folder)
    named = next((c for c in ("source_file", "symbol_id") if c in raw.columns), None)
    if named:
        raw = spark.read.schema(f"value string, {named} string").text(folder)
    source = (file_name() if named is None else
              F.col("source_file") if named == "source_file" else F.concat("symbol_id", F.lit(".csv")))
    return raw.select(source.alias("source_file"), F.col("_metadata.file_path").alias("_path"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_rid"), F.col("value").alias("_line"))


def _csv_fields(line: Column, width: int) -> Column:
    """The first `width` fields of a CSV line as an array; empty ones are null."""
    names = [f"_{i}" for i in range(width)]
    parsed = F.from_csv(F.substring_index(line, ",", MAX_FIELDS), F.lit(", ".join(f"{n} string" for n in names)), _CSV)
    # Inside transform the line is parsed once; taken field by field, it would be parsed anew for each.
    return F.transform(F.array(parsed), lambda fields: F.array(*[F.nullif(fields[n], F.lit("")) for n in names]))[0]


def scan_csv_lines(spark: SparkSession, folder: str, columns: dict[str, str]) -> DataFrame:
    """source_file, line_no and the text of the wanted columns for every data line of a folder of CSV files.

    `columns` maps header names to column names; each file's own header tells where they stand. A name that
    repeats means its first column, one that is missing gives null. Data lines are numbered from 1 (blank
    ones count but give no row); the parts of a source follow each other in name order.

    The folder is read twice, as splittable text, so one large file spreads over many tasks. The first pass
    leaves one small row per split: its number of lines and, for a file's first split, the header. Those rows
    are stored, so their size is known when they meet the lines. Like any numbering of rows
    this relies on a repeatable scan: the folder must not change meanwhile. A line break inside quotes ends a line.
    """
    lines = _text_lines(spark, folder)
    place = ["source_file", "_path", "_block"]
    splits = materialize(spark, lines.groupBy(*place).agg(
        F.count("*").alias("_n"), F.min("_rid").alias("_first"), F.min_by("_line", "_rid").alias("_header")), "csv_splits")
    headers = splits.where("_block = 0")
    commas = headers.agg(F.max(F.length("_header") - F.length(F.replace("_header", F.lit(","), F.lit(""))))).first()[0]
    width = min((commas or 0) + 1, MAX_FIELDS)

    source = Window.partitionBy("source_file")
    names = _csv_fields(F.regexp_replace("_header", "^\ufeff", ""), width)
    columns_at = headers.select("source_file", "_path", names.alias("_names")).select(
        "source_file", "_path",
        (F.row_number().over(source.orderBy("_path"))).alias("_file"),
        F.array(*[F.array_position("_names", name).cast("int") for name in columns]).alias("_at"))
    earlier = source.orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    # A line's number: all lines of the source before it, without the headers.
    offset = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")
    starts = splits.withColumn("_offset", offset).join(columns_at, ["source_file", "_path"]).select(
        *place, "_at", (F.col("_offset") - F.col("_file") + 1).alias("_offset"),
        F.when(F.col("_block") == 0, F.col("_first")).alias("_header_rid"))
    data = lines.join(starts, place).where((F.col("_line") != "") & ~F.col("_rid").eqNullSafe(F.col("_header_rid")))
    return data.select("source_file", (F.col("_offset") + F.col("_rid")).alias("line_no"), "_at",
                       _csv_fields(F.col("_line"), width).alias("_values")).select(
        "source_file", "line_no", *[F.when(F.col("_at")[i] > 0, F.get("_values", F.col("_at")[i] - 1)).alias(c)
                                    for i, c in enumerate(columns.values())])


def scan_candle_csv(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of candle CSV files as candle line rows (source_file, line_no, ten text fields)."""
    return scan_csv_lines(spark, folder, {c: c for c in CANDLE_FILE_COLUMNS})


def scan_quote_csv(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of Spanish-locale quote CSV files as quote line rows, bound by header name."""
    return scan_csv_lines(spark, folder, QUOTE_HEADERS)


def _payloads(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Whole files as (name, value), from <name>.json files or from a folder <name column>=<name>/ for each."""
    if name in spark.read.text(folder, wholetext=True).columns:
        return spark.read.schema(f"value string, {name} string").text(folder, wholetext=True)
    return spark.read.text(folder, wholetext=True).select("value", F.regexp_replace(file_name(), r"\.json$", "").alias(name))


def scan_catalog_json(spark: SparkSession, folder: str) -> DataFrame:
    """Saved catalog responses, one <exchange>.json array per venue, as catalog records.

    Array order becomes `pos`; a record missing a field keeps nulls there
    instead of hiding the rest of its venue.
    """
    record = ("array<struct<symbol_id:string, exchange_id:string, symbol_type:string, "
              "asset_id_base:string, asset_id_quote:string, data_start:string, data_end:string, "
              "volume_1day_usd:double>>")
    files = _payloads(spark, folder, "exchange").select(
        "exchange", F.when(F.json_array_length("value").isNotNull(), F.from_json("value", record)).alias("_a"))
    return files.select("exchange", F.posexplode("_a").alias("pos", "_r")).select(
        "exchange", F.col("pos").cast("bigint").alias("pos"), "_r.*")


def scan_candle_json(spark: SparkSession, folder: str) -> DataFrame:
    """Saved candle history arrays, one <symbol_id>.json each, as candle line rows.

    Numbers are read as decimals (every digit kept) and written back as text,
    so the rows look like candle file lines.
    """
    files = _payloads(spark, folder, "symbol_id").select(
        F.concat("symbol_id", F.lit(".csv")).alias("source_file"),
        F.when(F.json_array_length("value").isNotNull(),
               F.from_json("value", BAR_OBJECTS)).alias("_a"))
    return files.select("source_file", F.posexplode("_a").alias("_p", "_r")).select(
        "source_file", (F.col("_p") + 1).cast("bigint").alias("line_no"),
        *[F.col(f"_r.{c}").cast("string").alias(c) for c in CANDLE_FILE_COLUMNS])


def scan_history_json(spark: SparkSession, folder: str) -> DataFrame:
    """History responses saved by save_history_responses: each body from its file, the other fields from beside it."""
    bodies = _payloads(spark, f"{folder}/bodies", "response_id").select(
        F.col("response_id").cast("bigint"),
        F.expr("left(value, length(value) - 1)").alias("body"))  # the writer ends a file with a line break
    requests = spark.read.parquet(f"{folder}/requests")
    return requests.join(bodies, "response_id")


STAGED_QUOTE_SCHEMA = ("idx bigint, fecha string, ultimo string, apertura string, maximo string, "
                       "minimo string, var string, year int, month int, day int")


def scan_staged_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read back staged quote files written per instrument (symbol=<name>/ folders).

    The instrument comes from the folder name, so a query for one instrument
    reads only its folder.
    """
    return (spark.read.schema(f"{STAGED_QUOTE_SCHEMA}, symbol string").option("header", True)
            .csv(folder)
            .select("symbol", *[c.split()[0] for c in STAGED_QUOTE_SCHEMA.split(", ")]))
