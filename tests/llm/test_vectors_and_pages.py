"""Vector search against all pairs, and archives against the records they were made of."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.llm import vector_groups, vector_top, web_archive
from candela.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, id int, rows int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(40, 16))
    near = [c + rng.normal(size=16) * 0.05 for c in centers[:10] for _ in range(12)]
    found = [*centers, *near, *([rng.normal(size=16)] * 30), *rng.normal(size=(300, 16))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.1]]
    return [(i, [float(np.float32(x)) for x in v], 0, 1, 2) for i, v in enumerate(found)] \
        + [(1000 + i, v, None, 1, 2) for i, v in enumerate(odd)]


def test_groups_against_all_pairs(spark, rows):
    found = {r["vec_id"]: r for r in vector_groups.group_vectors(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    good = [(i, np.array(v)) for i, v, *_ in rows if i < 1000 or i > 1005]
    links = {i: [j for j, w in good if i != j and len(v) == len(w)
                 and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.9] for i, v in good}
    least = {i: i for i in found}
    for _ in range(20):
        least = {i: min([least[i], *(least[j] for j in links.get(i, []))]) for i in found}
    assert {i: r["n_links"] for i, r in found.items()} == {i: len(links.get(i, [])) for i in found}
    assert {i: r["component_id"] for i, r in found.items()} == least
    assert vector_groups.group_vectors(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_large_group_hides_no_small_ones():
    # Made-up vectors of one shard: unrelated ones, pairs just above the bound among them, and one large group.
    rng = np.random.default_rng(6)

    def near(v, cosine):
        side = rng.normal(size=v.shape)
        side -= (side * v).sum(axis=1, keepdims=True) * v
        return cosine * v + np.sqrt(1 - cosine ** 2) * side / np.linalg.norm(side, axis=1, keepdims=True)

    unit = rng.normal(size=(8000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    vectors = np.concatenate([unit, near(unit[:500], 0.905), near(np.repeat(unit[-1:], 1500, axis=0), 0.97)])
    ids = np.arange(len(vectors))
    found = vector_groups._linked(ids, np.ones(len(ids), int), vectors, 0.9)(ids, vectors).to_pandas().groupby("id")["links"].sum()
    pairs = np.r_[0:500, 8000:8500]
    assert (found.reindex(pairs).fillna(0) >= 1).mean() >= 0.99
    assert (found.reindex(np.r_[7999, 8500:10000]) >= 1499).mean() > 0.99


def test_top_vectors_against_all_scores(spark, rows):
    found = vector_top.top_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 7 == 0).collect()
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v, *_ in rows if i < 1000 or i > 1005}
    for q in (i for i in whole if i % 7 == 0):
        scores = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
        assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] \
            == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert vector_top.top_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (601, 600), (600, 601)], "a long, b long")
    found = dict(connected_components(spark, links).collect())
    assert found == {**{i: 0 for i in range(201)}, 600: 600, 601: 600}


def test_archive_gives_the_records_back(spark, scratch):
    # Invented pages; the last two repeat a row as a whole.
    pages = [(1, "u1", "same"), (2, "u2", "é other"), (3, "u3", "same"), (4, None, None), (5, "u5", ""), (6, "u6", "twice"), (6, "u6", "twice")]
    web_archive.write_web_archive(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    index = web_archive.read_payload_index(spark, scratch).collect()
    assert sorted((r["page_id"], r["record_type"], r["refers_to"]) for r in index if r["page_id"] < 6) == [
        (1, "revisit", 3), (2, "response", None), (3, "response", None), (4, "revisit", 5), (5, "response", None)]
    assert sorted(r["record_type"] for r in index if r["page_id"] == 6) == ["response", "revisit"]
    payload = dict((i, (h or "").encode()) for i, _, h in pages)
    for r in index:
        digest = base64.b32encode(hashlib.sha1(payload[r["page_id"]]).digest()).decode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload[r["page_id"]]), digest)
    assert spark.read.parquet(f"{scratch}/payloads").count() == 4
    for r in web_archive.read_records(spark, scratch).collect():
        head, block = bytes(r["record"]).split(b"\r\n\r\n", 1)
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert block[length:] == b"\r\n\r\n"
        assert block[:length].split(b"\r\n\r\n", 1)[1] == (payload[r["page_id"]] if r["record_type"] == "response" else b"")


def test_archive_of_odd_pages(spark, scratch):
    # Invented pages: line breaks in URLs, one of them posing as a header field, a null key and clashing column names.
    pages = [(1, "a\r\nWARC-Type: revisit\r\nb", "x", "?"), (2, "c\n", "x", "?"), (None, "d", "y", "?"), (None, None, "y", "?")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, record_type string").withColumn("address", F.lit(1))
    web_archive.write_web_archive(spark, table, f"{scratch}/odd")
    found = [(r["page_id"], r["record_type"], r["refers_to"]) for r in web_archive.read_payload_index(spark, f"{scratch}/odd").collect()]
    assert sorted(found, key=str) == [(1, "revisit", 2), (2, "response", None), (None, "response", None), (None, "revisit", None)]
    heads = [bytes(r["record"]).split(b"\r\n\r\n")[0] for r in web_archive.read_records(spark, f"{scratch}/odd").collect()]
    assert sum(b"WARC-Target-URI: a%0D%0AWARC-Type: revisit%0D%0Ab\r\n" in h for h in heads) == 1

    web_archive.write_web_archive(spark, table.limit(0), f"{scratch}/empty")
    assert web_archive.read_payload_index(spark, f"{scratch}/empty").count() == 0


def test_damaged_headers_stop_the_reader(spark, scratch):
    pages = spark.createDataFrame([(1, "u1", "same"), (2, "u2", "same")], "page_id long, url string, html string")
    web_archive.write_web_archive(spark, pages, scratch)
    headers, text = spark.read.parquet(f"{scratch}/headers"), F.decode("header", "UTF-8")
    for name, message in (("WARC-Refers-To: <urn:uuid:", "refers to no response"), ("WARC-Payload-Digest: sha1:", "digest does not match")):
        # The header is damaged on purpose.
        broken = headers.withColumn("header", F.encode(F.replace(text, F.lit(name), F.lit(f"{name}0")), "UTF-8"))
        folder = f"{scratch}/{message.split()[0]}"
        broken.write.parquet(f"{folder}/headers")
        spark.read.parquet(f"{scratch}/payloads").write.parquet(f"{folder}/payloads")
        with pytest.raises(Exception, match=message):
            web_archive.read_payload_index(spark, folder).collect()
