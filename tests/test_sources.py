"""Raw file scans and writers: CSV and JSON folders round-trip into the line tables."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from candela.operators import bars as B
from candela.sources import files, sinks
from tests.compare import bag


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


HEADER = ",".join(B.CANDLE_FILE_COLUMNS)


def _candle_line(day: str, price: str) -> str:
    t = f"2021-01-{day}T00:00:00.0000000Z"
    return f"{t},{t},{t},{t},{price},{price},{price},{price},13980116.0,42"


def test_candle_csv_folder_reads_like_candle_rows(spark, scratch):
    folder = f"{scratch}/candles"
    # Invented files: a name with a space and a BOM, and a stray header line.
    _write(f"{folder}/BINANCE_SPOT_AB C_USDT.csv",
           "﻿" + HEADER + "\n" + _candle_line("01", "7e-05") + "\n" + _candle_line("02", "1.5") + "\n")
    _write(f"{folder}/BINANCE_SPOT_D_BUSD.csv",
           HEADER + "\r\n" + _candle_line("03", "2") + "\r\n" + HEADER + "\r\n")
    rows = files.scan_candle_csv(spark, folder)
    got = {(r.source_file, r.line_no): r.price_close for r in rows.collect()}
    assert got == {("BINANCE_SPOT_AB C_USDT.csv", 1): "7e-05", ("BINANCE_SPOT_AB C_USDT.csv", 2): "1.5",
                   ("BINANCE_SPOT_D_BUSD.csv", 1): "2", ("BINANCE_SPOT_D_BUSD.csv", 2): "price_close"}
    bars = B.candle_bars(rows).collect()
    assert sorted((b.symbol, str(b.close)) for b in bars) == [
        ("AB C_USDT", "0.00007000"), ("AB C_USDT", "1.50000000"), ("D_BUSD", "2.00000000")]


def test_quote_csv_folder_binds_columns_by_header(spark, scratch):
    folder = f"{scratch}/quotes"
    # Invented quote file with quoted fields and a column order of its own.
    _write(f"{folder}/Índice Prueba - Datos históricos.csv",
           '"Fecha","Último","Apertura","Máximo","Mínimo","Vol.","% var."\n'
           '"02.02.2020","1.100,0","1.300,0","1.350,0","1.050,0","62,51K","-15,38%"\n'
           '"01.02.2020","1.300,0","1.000,0","1.400,5","990,0","-","30,00%"\n')
    rows = files.scan_quote_csv(spark, folder)
    bars = {r.bar_start.day: r for r in B.quote_bars(rows).collect()}
    assert bars[2].close == 1100 and bars[1].high == 1400.5 and bars[2].change_text == "-15,38%"
    assert bars[1].symbol == "Índice Prueba - Datos históricos"


def test_staged_quotes_round_trip_and_fail_if_exists(spark, scratch):
    rows = spark.createDataFrame(
        [("A b.csv", 1, "02.02.2020", "1,5", "1,0", "2,0", "0,5", "1%", "1K"),
         ("C.csv", 1, "31.02.2020", "-", "1", "1", "1", "0%", "-")],
        "source_file string, line_no bigint, fecha string, ultimo string, apertura string, maximo string, "
        "minimo string, var_pct string, vol string")
    staged = B.staged_quote_lines(rows)
    sinks.write_staged_quotes(staged, f"{scratch}/staged", mode="errorifexists")
    back = files.scan_staged_quotes(spark, f"{scratch}/staged")
    assert bag(back.collect()) == bag(staged.collect())
    assert {r.symbol: (r.year, r.month, r.day) for r in back.collect()}["C"] == (2020, 2, 31)
    try:
        sinks.write_staged_quotes(staged, f"{scratch}/staged", mode="errorifexists")
        raise AssertionError("a second stage-one write must fail")
    except Exception as err:  # the writer refuses an existing target
        assert "already exists" in str(err).lower() or "PATH_ALREADY_EXISTS" in str(err)


def test_catalog_and_candle_json_payloads(spark, scratch):
    # Invented saved responses: one venue with an incomplete record, one error payload.
    _write(f"{scratch}/catalog/BINANCE.json", json.dumps([
        {"symbol_id": "BINANCE_SPOT_A_USDT", "asset_id_base": "A", "asset_id_quote": "USDT",
         "data_start": "2021-02-01"},
        {"symbol_id": "BINANCE_SPOT_B_USDT", "asset_id_base": "B", "asset_id_quote": "USDT"},
        {"symbol_id": "BINANCE_SPOT_C_USDT", "asset_id_base": "C", "asset_id_quote": "USDT",
         "data_start": "2021-03-01"}]))
    _write(f"{scratch}/catalog/OTHER.json", '{"error": "Too many requests"}')
    catalog = files.scan_catalog_json(spark, f"{scratch}/catalog")
    got = sorted((r.exchange, r.pos, r.symbol_id, r.data_start) for r in catalog.collect())
    assert got == [("BINANCE", 0, "BINANCE_SPOT_A_USDT", "2021-02-01"),
                   ("BINANCE", 1, "BINANCE_SPOT_B_USDT", None),
                   ("BINANCE", 2, "BINANCE_SPOT_C_USDT", "2021-03-01")]
    bar = {c: "2021-01-01T00:00:00.0000000Z" for c in B.CANDLE_FILE_COLUMNS[:4]}
    bar.update(price_open=1.5, price_high=2, price_low=7e-05, price_close=1.75, volume_traded=10.0,
               trades_count=3)
    _write(f"{scratch}/history/BINANCE_SPOT_A_USDT.json", json.dumps([bar]))
    _write(f"{scratch}/history/BINANCE_SPOT_B_USDT.json", "[]")
    rows = files.scan_candle_json(spark, f"{scratch}/history")
    bars = B.candle_bars(rows).collect()
    assert [(b.symbol, str(b.low), b.trades) for b in bars] == [("A_USDT", "0.00007000", 3)]


def test_quote_stages_chain_through_written_files(spark, data_root, scratch):
    from candela.plans import quotes

    data = f"{data_root}/odd"
    quotes.stage_quote_files(spark, data, out_dir=scratch)
    chained = quotes.convert_staged_files(spark, f"{scratch}/staged", f"{scratch}/second")
    direct = quotes.convert_quote_numbers(spark, data, out_dir=f"{scratch}/direct")
    assert bag(chained.collect()) == bag(direct.collect())


def test_line_numbers_stay_exact_when_a_file_is_split(spark, scratch):
    folder = f"{scratch}/big"
    # Invented candle file long enough to span many small splits.
    lines = [_candle_line(f"{1 + i % 28:02d}", f"{i}.5") for i in range(400)]
    _write(f"{folder}/BINANCE_SPOT_BIG_USDT.csv", HEADER + "\n" + "\n".join(lines) + "\n")
    _write(f"{folder}/BINANCE_SPOT_SMALL_USDT.csv", HEADER + "\n" + _candle_line("01", "7") + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        splits = spark.read.text(folder).select("_metadata.file_block_start").distinct().count()
        assert splits > 5
        rows = files.scan_candle_csv(spark, folder)
        got = {(r.source_file, r.line_no): r.price_close for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {("BINANCE_SPOT_BIG_USDT.csv", i + 1): f"{i}.5" for i in range(400)}
    want[("BINANCE_SPOT_SMALL_USDT.csv", 1)] = "7"
    assert got == want


def _write_line_table(rows, folder: str, header: list[str], columns: list[str]) -> None:
    """Write line rows back out as one CSV file per source_file, lines in line_no order."""
    import csv

    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    for name, lines in by_file.items():
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            out = csv.writer(fh, quoting=csv.QUOTE_ALL, lineterminator="\n")
            out.writerow(header)
            for r in sorted(lines, key=lambda r: r["line_no"]):
                out.writerow(["" if r[c] is None else r[c] for c in columns])


def test_scans_round_trip_the_given_line_tables(spark, data_root, scratch):
    from candela.sources.tables import read_table

    data = f"{data_root}/odd"
    candle = read_table(spark, data, "candle_rows")
    cols = list(B.CANDLE_FILE_COLUMNS)
    _write_line_table(candle.collect(), f"{scratch}/candles", cols, cols)
    back = files.scan_candle_csv(spark, f"{scratch}/candles")
    want = candle.select("source_file", "line_no", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cols])
    assert bag(back.collect()) == bag(want.collect())

    quote = read_table(spark, data, "quote_rows")
    names = list(files.QUOTE_HEADERS)
    qcols = list(files.QUOTE_HEADERS.values())
    _write_line_table(quote.collect(), f"{scratch}/quotes", names, qcols)
    back = files.scan_quote_csv(spark, f"{scratch}/quotes")
    want = quote.select("source_file", "line_no", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in qcols])
    assert bag(back.collect()) == bag(want.collect())


def test_stage_one_job_refuses_an_existing_target(spark, data_root, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from candela.plans import quotes

    data = f"{data_root}/sf0.001"
    quotes.stage_quote_files(spark, data, out_dir=scratch)
    names = sorted(n for n in os.listdir(f"{scratch}/staged") if n.startswith("symbol="))
    assert len(names) == read_symbols(spark, data)
    with pytest.raises(AnalysisException):
        quotes.stage_quote_files(spark, data, out_dir=scratch)
    # The second stage overwrites its own output when run again.
    first = quotes.convert_quote_numbers(spark, data, out_dir=scratch).count()
    assert quotes.convert_quote_numbers(spark, data, out_dir=scratch).count() == first


def read_symbols(spark, data: str) -> int:
    from candela.sources.tables import read_table

    return read_table(spark, data, "quote_rows").select("source_file").distinct().count()


def test_partitioned_layout_numbers_lines_across_parts(spark, scratch):
    folder = f"{scratch}/parts"
    # Invented part files of one symbol, each starting with its own header.
    _write(f"{folder}/symbol_id=BINANCE_SPOT_P_USDT/part-00000.csv",
           HEADER + "\n" + _candle_line("01", "1") + "\n" + _candle_line("02", "2") + "\n")
    _write(f"{folder}/symbol_id=BINANCE_SPOT_P_USDT/part-00001.csv",
           HEADER + "\n" + _candle_line("03", "3") + "\n")
    _write(f"{folder}/symbol_id=BINANCE_SPOT_Q_USDT/part-00000.csv", HEADER + "\n" + _candle_line("01", "9") + "\n")
    got = sorted((r.source_file, r.line_no, r.price_close) for r in files.scan_candle_csv(spark, folder).collect())
    assert got == [("BINANCE_SPOT_P_USDT.csv", 1, "1"), ("BINANCE_SPOT_P_USDT.csv", 2, "2"),
                   ("BINANCE_SPOT_P_USDT.csv", 3, "3"), ("BINANCE_SPOT_Q_USDT.csv", 1, "9")]


def test_folder_names_stay_text(spark, scratch):
    # Invented symbols whose names look like numbers, quoted fields, a repeated header and a line of many fields.
    for name in ("007", "1E3"):
        _write(f"{scratch}/n/symbol_id={name}/part-0.csv", HEADER + "\n" + _candle_line("01", "1") + "\n")
    assert {r.source_file for r in files.scan_candle_csv(spark, f"{scratch}/n").collect()} == {"007.csv", "1E3.csv"}
    _write(f"{scratch}/q/a,b.csv", 'b,a,a\n"x ""1"", y",2,3\n\n,"",5\n' + "," * 30_000 + "\n")
    rows = files.scan_csv_lines(spark, f"{scratch}/q", {"a": "first", "b": "second", "c": "none"}).collect()
    assert sorted(map(tuple, rows)) == [("a,b.csv", 1, "2", 'x "1", y', None), ("a,b.csv", 3, None, None, None),
                                        ("a,b.csv", 4, None, None, None)]


def test_line_files_round_trip_and_leave_others_alone(spark, scratch):
    rows = [("007", 2, "b,\"c", "1"), ("007", 1, " a ", ""), ("x é.csv", 1, "one\ntwo", "2"), ("x é.csv", 2, None, None)]
    table = spark.createDataFrame(rows, "source_file string, line_no long, text string, more string")
    headers = {"El texto.": "text", "Más": "more"}
    sinks.write_line_files(table, f"{scratch}/f", headers)
    sinks.write_line_files(table.where("line_no = 1 and source_file = '007'"), f"{scratch}/f", headers)
    back = files.scan_csv_lines(spark, f"{scratch}/f", headers).collect()
    assert sorted(map(tuple, back), key=str) == [("007", 1, " a ", None), ("x é.csv", 1, "one two", "2"), ("x é.csv", 2, None, None)]


def test_a_csv_line_is_parsed_once(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b,c\n1,"2,5",\n')
    lines = files.scan_csv_lines(spark, str(tmp_path), {c: c for c in "abc"})
    assert [tuple(r) for r in lines.collect()] == [("x.csv", 1, "1", "2,5", None)]
    # Once in the lines, once in the headers.
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") <= 2
