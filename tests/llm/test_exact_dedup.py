"""The index of arrived texts against brute force. All texts are made up for these tests."""

import hashlib
import string

import pytest
from pyspark.sql import functions as F

from txrisk.llm import exact_dedup

SCHEMA = "doc_id long, text string, digest string, place int"
TEXTS = ["One text", "one TEXT", "one text ", None, "", "É b", "é b", "É B", "x" * 200_000, "X" * 200_000, "other"]
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _expected(rows):
    texts = [(r[0], (r[1] or "").translate(LOWER)) for r in rows]
    found = []
    for doc_id, text in texts:
        same = [i for i, t in texts if t == text]
        keep = max((i for i in same if i is not None), default=None)
        found.append((doc_id, keep, len(same), hashlib.sha256(text.encode()).hexdigest()))
    return sorted(found, key=repr)


def _find(spark, folder, index, **options):
    arriving = spark.readStream.schema(SCHEMA).parquet(folder)
    exact_dedup.start_index(arriving, index, **options).awaitTermination()
    return exact_dedup.find_copies(spark, spark.read.parquet(folder), exact_dedup.read_index(spark, index), **options).collect()


def _check(found, rows):
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found), key=repr) == _expected(rows)
    stay = [(r["keep_id"], r["text_sha256"]) for r in found if r["kept"]]
    assert len(stay) == len(set(stay)) == len({r["text_sha256"] for r in found})  # one row of each text stays
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_copies_match_brute_force_also_where_digests_clash(spark, tmp_path, digest):
    rows = [(i, t, "d", 1) for i, t in enumerate(TEXTS * 3)]
    rows += [rows[4], (None, "other", None, None), (None, "no id", None, None), (None, "no id", None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/docs")
    _check(_find(spark, f"{tmp_path}/docs", f"{tmp_path}/index", digest=digest), rows)


def test_later_files_join_the_index_and_displace_the_kept_document(spark, tmp_path):
    first, later = [(1, "a", "", 0), (2, "A", "", 0), (5, "b", "", 0)], [(3, "a", "", 0), (4, "b", "", 0)]
    spark.createDataFrame(first, SCHEMA).write.parquet(f"{tmp_path}/docs")
    _check(_find(spark, f"{tmp_path}/docs", f"{tmp_path}/index"), first)
    spark.createDataFrame(later, SCHEMA).write.mode("append").parquet(f"{tmp_path}/docs")
    found = _find(spark, f"{tmp_path}/docs", f"{tmp_path}/index")
    _check(found, first + later)
    assert {r["doc_id"] for r in found if r["kept"]} == {3, 5}


def test_an_empty_table_has_no_copies(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/docs")
    assert _find(spark, f"{tmp_path}/docs", f"{tmp_path}/index") == []
