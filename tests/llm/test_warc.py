import datetime as dt
import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from trivane.llm.queries import read_corpus_table, warc_round_trip
from trivane.llm.queries_sql import ARCHIVED_PAGES_SQL
from trivane.llm.warc import read_warc, resolve_revisits, write_warc
from trivane.llm.warc_format import Capture, encode_record, read_archive, write_archive

PAGE_SCHEMA = "page_id bigint, url string, html string"


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(warc_round_trip(spark, data_dir), ARCHIVED_PAGES_SQL, data_dir)


def test_file_has_dictionary_frame_then_one_zstd_frame_per_record(
    spark, data_dir, output
):
    capture_time = dt.datetime(2024, 5, 6, 7, 8, 9, tzinfo=dt.UTC)
    entry = write_warc(
        read_corpus_table(spark, data_dir, "pages"),
        output,
        capture_time,
        sample_records=100,
    ).first()
    data = Path(output, entry.file).read_bytes()
    magic, size = struct.unpack("<II", data[:8])
    assert (magic, len(data)) == (0x184D2A5D, entry.bytes)
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    remaining, records = data[8 + size :], []
    while remaining:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(records) == entry.records
    assert all(
        r.startswith(b"WARC/1.1\r\n") and b"WARC-Date: 2024-05-06T07:08:09Z\r\n" in r
        for r in records
    )
    assert len(data) - size < 0.8 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_round_trip_preserves_edge_case_pages_and_revisits(spark, frame, tmp_path):
    # The third payload is crafted to look like the start of another record.
    large = "é" * 500
    small = "x" * 999
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    huge = generate_text(700_000, "huge")
    cases = [
        ((9, "http://a.test/9", large), "response", None),
        ((9, "http://a.test/9", large), "response", None),
        ((9, "http://a.test/0", large), "revisit", 9),
        ((-3, "http://a.test/ü ", large), "revisit", 9),
        ((None, None, large), "revisit", 9),
        ((4, None, small), "response", None),
        ((5, "http://a.test/5", small), "response", None),
        ((6, "http://a.test/6", fake_header), "response", None),
        ((7, "http://a.test/7", None), "response", None),
        ((8, "http://a.test/8", huge), "response", None),
    ]
    pages = frame(
        PAGE_SCHEMA,
        [*[page for page, _, _ in cases], (0, "http://a.test/\r\nWARC-Type: x", "")],
    )
    warc_dir = str(tmp_path / "two wörds")
    write_warc(
        with_conflicting_columns(pages)
        .selectExpr("*", "1 AS payload", "2 AS sha1")
        .repartition(3),
        warc_dir,
    )
    expected = [
        (n, url, warc_type, original_id, (html or "").encode())
        for (n, url, html), warc_type, original_id in cases
    ]
    expected.append((0, "http://a.test/%0D%0AWARC-Type: x", "response", None, b""))
    assert_same_rows(resolve_revisits(read_warc(spark, warc_dir)), expected)
    assert read_warc(spark, warc_dir).filter("payload IS NULL").count() == 3
    with pytest.raises(FileExistsError):
        write_warc(pages, warc_dir)


def test_handles_empty_table(spark, frame, output):
    assert write_warc(frame(PAGE_SCHEMA, []), output).collect() == []
    assert resolve_revisits(read_warc(spark, output)).collect() == []


@pytest.mark.parametrize(
    ("payload", "cut", "complaint"),
    [(b"page", 5, "middle of a frame"), (b"forged", 0, "declared digest")],
)
def test_rejects_corrupt_archive(payload, cut, complaint):
    capture = Capture(1, "http://a.test/", hashlib.sha1(b"page").digest())
    record = encode_record(capture, payload, "2024-01-01T00:00:00Z")
    stream = io.BytesIO()
    write_archive(stream, [record, record], b"", 3)
    with pytest.raises(ValueError, match=complaint):
        list(read_archive(io.BytesIO(stream.getvalue()[: stream.tell() - cut])))
