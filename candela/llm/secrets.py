"""Secrets in texts, with weak parts of credentials reported only where they complete each other.

Three kinds are reported wherever they stand: assignments to secret names, access
identifiers and long hex runs. A bare 40-character key or an endpoint proves nothing
alone. A key counts when an access identifier stands within its scope, and an endpoint when
both an identifier and a counted key do. Everything is an expression on the row's text, so
a scan needs no shuffle, and texts without a kind's cheap mark skip its patterns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.tables import read_table

# In the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "key", "endpoint")
_ASSIGN = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_NAMES = "(?i)password|passwd|secret|token|api_?key"
_ACCESS = "AKIA[A-Z0-9]{14,}"
_HEX = "[0-9a-f]{16,}"
_KEY = "(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
_ENDPOINT = r"https?://[^\s\"'<>]+"
MIN_ASSIGNED = 12
# Code points between the parts of one credential.
SCOPE = 400
REDACTED = "[secret]"

_SPAN = "array<struct<start:int,stop:int>>"
# Items of a long array that are walked at once, and code points of a long text that are cut at once.
_STRETCH = 256
_BLOCK = 1024


def _walk(items: Column, kind: str, step: Callable[[Column, Column], Column]) -> Column:
    """(at, out) after a step for each item, which may move `at` and append to `out`, an array of `kind`.

    Appending copies an array, so every stretch of items fills one of its own and all are joined once.
    """
    def stretch(held: Column, state: Column, number: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(kind).alias("out"))
        return F.aggregate(F.slice(held, number * _STRETCH + 1, F.lit(_STRETCH)), start, step, lambda s: F.struct(
            s["at"].alias("at"), F.concat(state["outs"], F.array(s["out"])).alias("outs")))

    def walk(held: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("outs"))
        numbers = F.sequence(F.lit(0), F.floor(F.size(held) / _STRETCH).cast("int"))
        return F.aggregate(numbers, start, lambda state, number: stretch(held, state, number), lambda s: F.struct(
            s["at"].alias("at"), F.flatten(s["outs"]).alias("out")))

    return _once(items, walk)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Places of all matches whose `group` has at least so many characters.

    Splitting at the matches gives the lengths between them, whose running sum places them.
    """
    p = F.lit(pattern)
    found = F.zip_with(F.regexp_extract_all(text, p, F.lit(0)), F.regexp_extract_all(text, p, F.lit(group)),
                       lambda m, g: F.struct(F.length(m).alias("size"), F.length(g).alias("part")))
    steps = F.zip_with(F.transform(F.split(text, pattern, -1), F.length), found,
                       lambda gap, m: F.struct(gap.alias("gap"), m["size"].alias("size"), m["part"].alias("part")))
    placed = _walk(F.filter(steps, lambda s: s["size"].isNotNull()), _SPAN, lambda a, s: F.struct(
        (a["at"] + s["gap"] + s["size"]).alias("at"),
        F.when(s["part"] >= least, F.concat(a["out"], F.array(F.struct(
            (a["at"] + s["gap"]).alias("start"), (a["at"] + s["gap"] + s["size"]).alias("stop")))))
        .otherwise(a["out"]).alias("out")))
    return placed["out"]


def _near(a: Column, b: Column) -> Column:
    return (a["start"] <= b["stop"] + SCOPE) & (b["start"] <= a["stop"] + SCOPE)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (start, kind, stop) by start and then kind, to every row.

    Positions are code points and stops are exclusive. Null and empty texts have none. `kind` counts
    from 0 in KINDS. A column named secrets is replaced; all others stay.
    """
    none = F.array().cast(_SPAN)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))

    def when(test: Column, spans: Column) -> Column:
        return F.when(test, spans).otherwise(none)

    found = (docs.withColumn("_assign", when(content.rlike(_NAMES), _spans(content, _ASSIGN, 2, MIN_ASSIGNED)))
             .withColumn("_access", when(content.contains("AKIA"), _spans(content, _ACCESS)))
             .withColumn("_hex", when(content.rlike(_HEX), _spans(content, _HEX)))
             .withColumn("_weak", when(F.size("_access") > 0, _spans(content, _KEY)))
             .withColumn("_key", F.filter("_weak", lambda k: F.exists("_access", lambda a: _near(a, k))))
             .withColumn("_place", when(F.size("_key") > 0, _spans(content, _ENDPOINT)))
             .withColumn("_endpoint", F.filter("_place", lambda e: F.exists("_access", lambda a: _near(a, e))
                                               & F.exists("_key", lambda k: _near(k, e)))))

    def of_kind(kind: int) -> Column:
        return F.transform(f"_{KINDS[kind]}", lambda s: F.struct(s["start"], F.lit(kind).alias("kind"), s["stop"]))

    return found.withColumn("secrets", F.array_sort(F.concat(*map(of_kind, range(len(KINDS)))))) \
        .drop("_weak", "_place", *[f"_{k}" for k in KINDS])


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with every span of a secret replaced by a mark; spans that overlap get one mark."""
    found = find_secrets(docs.withColumn("_text", F.col(text).cast("string")), "_text")

    def cut(blocks: Column, start: Column, stop: Column) -> Column:
        # Finding a place in a text takes longer the further back it is, so only the blocks around it are searched.
        first = F.floor(start / _BLOCK).cast("int")
        near = F.slice(blocks, first + 1, F.floor(stop / _BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start % _BLOCK + 1, stop - start)

    blocks = F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
    pieces = _once(blocks, lambda b: _walk(F.col("secrets"), "array<string>", lambda a, s: F.struct(
        F.greatest(a["at"], s["stop"]).alias("at"),
        F.when(s["start"] >= a["at"], F.concat(a["out"], F.array(cut(b, a["at"], s["start"]), F.lit(REDACTED))))
        .otherwise(a["out"]).alias("out"))))
    clean = found.withColumn("_pieces", pieces).withColumn("_clean", F.when(F.size("secrets") > 0, F.concat(
        F.array_join("_pieces.out", ""), F.expr("substring(_text, _pieces.at + 1)"))).otherwise(F.col("_text")))
    return clean.select(*[F.col("_clean").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in the documents table: counts per kind and all spans as kind:start:stop."""
    found = find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", *map(count, range(3)), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
