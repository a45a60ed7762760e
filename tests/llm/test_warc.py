import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dewline.bounded import create_local_dataframe
from dewline.llm import queries, queries_sql, warc
from tests.compare import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import to_row_counter

LARGE = "é" * 500
SMALL = "x" * 999
HUGE = "\r\n\r\nWARC/1.1\r\n😀" * 100_000
PAGES = [
    *[(n, f"http://example.com/{n}", LARGE) for n in (1, 9, 4, None, 9)],
    *[(n, "http://example.com/", SMALL) for n in (10, 11)],
    (12, None, None),
    (13, "http://example.com/\r\n\r\nWARC-Type: forged", ""),
    (14, "http://example.com/é", HUGE),
]


def create_pages_df(spark, rows=PAGES):
    return create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def test_archive_deduplicates_payloads_and_round_trips_losslessly(spark, tmp_path):
    records = warc.page_records(corpus.with_colliding_columns(create_pages_df(spark)))
    warc.write_archive(records, str(tmp_path))
    restored = warc.read_archive(spark, str(tmp_path))
    assert to_row_counter(restored) == to_row_counter(records)
    payloads = to_row_counter(spark.read.parquet(str(tmp_path / "payloads")), "payload")
    assert payloads == Counter((text.encode(),) for text in ("", LARGE, SMALL, HUGE))

    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 9) if html == LARGE and page_id != 9 else ("response", None)
        )
        expected[
            page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref
        ] += 1
    assert to_row_counter(warc.list_pages(restored)) == expected


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_files_round_trip(spark, tmp_path, compression):
    records = warc.page_records(create_pages_df(spark))
    warc.write_warc_files(records, str(tmp_path / "files"), compression)
    assert to_row_counter(
        warc.read_warc_files(spark, str(tmp_path / "files"))
    ) == to_row_counter(records)


def test_preserves_exact_headers_of_external_records(spark, tmp_path):
    raw_records = [
        b"WARC/1.0\r\nwarc-type:  warcinfo\r\nX-Odd: \xff\r\ncontent-length: 4\r\n\r\n\x00\xff\r\n",
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\n"
        b"Content-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\n\x00\xff\r\n",
    ]
    gzip_members = (gzip.compress(record + b"\r\n\r\n") for record in raw_records)
    (tmp_path / "in.warc.gz").write_bytes(b"".join(gzip_members))
    warc.write_archive(
        warc.read_warc_files(spark, str(tmp_path / "in.warc.gz")), str(tmp_path)
    )
    restored = warc.read_archive(spark, str(tmp_path))
    result_df = restored.select(
        F.concat("head", "payload"), warc.header("WARC-Type").alias("type")
    )
    assert to_row_counter(result_df) == Counter(
        zip(raw_records, ["warcinfo", "response"], strict=True)
    )
    assert spark.read.parquet(str(tmp_path / "payloads")).count() == 1


def test_read_archive_raises_on_corrupt_payload(spark, tmp_path):
    warc.write_archive(
        warc.page_records(create_pages_df(spark)), str(tmp_path / "good")
    )
    headers, payloads = (
        spark.read.parquet(f"{tmp_path}/good/{t}") for t in ("heads", "payloads")
    )
    headers.write.parquet(f"{tmp_path}/bad/heads")
    # Simulate corruption by truncating the payloads.
    truncated_df = payloads.withColumn("payload", F.substring("payload", 1, 999))
    truncated_df.write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, f"{tmp_path}/bad").collect()


def test_handles_empty_input(spark, tmp_path):
    warc.write_archive(warc.page_records(create_pages_df(spark, [])), str(tmp_path))
    assert warc.list_pages(warc.read_archive(spark, str(tmp_path))).collect() == []


def test_warc_round_trip_query_matches_sql(spark, medium_dir):
    expected = corpus.run_sql(queries_sql.ARCHIVED_PAGES, medium_dir)
    assert_same_rows(queries.warc_round_trip(spark, medium_dir), expected)
