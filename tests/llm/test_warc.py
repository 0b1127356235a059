"""Round-trip tests for WARC archives. All pages and corrupted inputs are synthetic test data."""

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpus import generate_text, table, with_clashing_columns
from tests.support.comparing import bag
from tillbook.llm import warc

PAGE_SCHEMA = "page_id bigint, url string, html string"
FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"


def compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_test_archives(spark, output_dir, rows, min_revisit_bytes=0, **write_options):
    pages_df = with_clashing_columns(table(spark, rows, PAGE_SCHEMA))
    chunks_df = warc.build_page_chunks(pages_df, min_revisit_bytes, chunk_bytes=1000)
    return warc.write_archives(chunks_df, str(output_dir), **write_options)


def test_payloads_round_trip_in_bounded_chunks(spark, tmp_path):
    payloads = [
        "",
        FAKE_WARC_HEADER,
        "x" * 700,
        "y" * 1000,
        "z" * 1401,
        generate_text(1, 150_000),
    ]
    rows = [
        (n, f"http://a.test/{n}\r\nWARC-Type: forged", html)
        for n, html in enumerate(payloads)
    ]

    archives_df = write_test_archives(
        spark, f"file:{tmp_path}/with space", rows, file_bytes=1
    )
    chunks = (
        warc.read_chunks(archives_df, chunk_bytes=700).orderBy("chunk_no").collect()
    )

    reassembled = defaultdict(bytes)
    for chunk in chunks:
        reassembled[chunk.record_id] = payload = (
            reassembled[chunk.record_id] + chunk.data
        )
        assert len(chunk.data) <= 700 and chunk.bytes_so_far == len(payload)
        assert chunk.chunk_no > 2 or chunk.digest_so_far == compute_digest(payload)
        assert chunk.is_last == (f"sha1:{chunk.digest_so_far}\r\n" in chunk.warc_head)
        assert chunk.warc_head.count("\nWARC-Type") == 1
    assert sorted(reassembled.values()) == sorted(html.encode() for html in payloads)
    assert archives_df.count() == len(payloads)


def test_each_record_is_one_well_formed_gzip_member(spark, tmp_path):
    archives_df = write_test_archives(
        spark, tmp_path, [(n, None, FAKE_WARC_HEADER * (n % 2 * 99)) for n in range(4)]
    )

    type_counts = Counter()
    for archive in archives_df.collect():
        remaining = Path(archive.path).read_bytes()
        assert len(remaining) == archive.bytes
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\n(.*?): ([^\r]*)", header.decode()))
            remaining = decompressor.unused_data
            assert header.startswith(b"WARC/1.1\r\n") and "WARC-Date" in fields
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            type_counts[fields["WARC-Type"], "WARC-Profile" in fields] += 1
    assert type_counts == {("response", False): 2, ("revisit", True): 2}


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, min_revisit_bytes
):
    rows = [(1, "u", "same"), (9, "u", "same"), (9, "u", "same"), (None, None, "same")]
    rows += [(2, "u", None), (3, "u", ""), (None, "u", "other")]

    archives_df = write_test_archives(spark, tmp_path, rows, min_revisit_bytes)
    index_df = warc.build_record_index(warc.read_chunks(archives_df, keep_data=False))

    duplicate_key = (4, compute_digest(b"same"))
    empty_key = (0, compute_digest(b""))
    assert bag(index_df) == Counter(
        [
            (9, *duplicate_key, "response", None),
            *((page_id, *duplicate_key, "revisit", 9) for page_id in (1, 9, None)),
            (3, *empty_key, "response", None),
            (
                (2, *empty_key, "response", None)
                if min_revisit_bytes
                else (2, *empty_key, "revisit", 3)
            ),
            (None, 5, compute_digest(b"other"), "response", None),
        ]
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = write_test_archives(spark, tmp_path, [])

    assert (
        archives_df.isEmpty()
        and warc.build_record_index(warc.read_chunks(archives_df)).isEmpty()
    )


def test_copies_external_archives_and_rejects_truncated_ones(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length:5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record)
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record[:-6]))

    def read_archive_chunks(filename: str):
        return warc.read_chunks(
            table(spark, [(str(tmp_path / filename),)], "path string"), 2
        )

    (copy,) = warc.write_archives(
        read_archive_chunks("plain.warc"), str(tmp_path / "copy")
    ).collect()
    assert gzip.decompress(Path(copy.path).read_bytes()) == record
    with pytest.raises(PythonException, match="ends inside record"):
        read_archive_chunks("cut.warc.gz").collect()


def test_write_rejects_missing_or_corrupted_chunks(spark, tmp_path):
    chunks_df = warc.build_page_chunks(
        table(spark, [(1, "u", "abcdef")], PAGE_SCHEMA), chunk_bytes=2
    )

    with pytest.raises(Exception, match="missing or out of order"):
        warc.write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path))
    with pytest.raises(Exception, match="stated digest"):
        warc.write_archives(chunks_df.withColumn("data", lit(b"xx")), str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))


def test_full_payloads_are_never_shuffled_or_sorted(spark, capsys):
    warc.build_page_chunks(
        table(spark, [(1, "u", "abcdef"), (2, "u", "g")], PAGE_SCHEMA)
    ).explain("formatted")

    plan_nodes = re.findall(
        r"\(\d+\) (?:\w*Exchange|Sort)\b.*\nInput.*", capsys.readouterr().out
    )
    assert any("data#" in node for node in plan_nodes)
    assert not any(re.search("(payload|html)#", node) for node in plan_nodes)
