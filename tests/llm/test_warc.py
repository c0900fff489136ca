import base64
import gzip
import hashlib
import tracemalloc
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallystream.llm.warc import read_archives, resolve_revisits, write_archives
from tallystream.llm.warc_records import Gap, Record, encode_record, salvage
from tests.llm.corpora import documents, many_examples, generate_prose
from tests.support import assert_same_rows, collect_rows

SCHEMA = "page_id long, url string, html string"
BLOCKS = [generate_prose(60, i).encode() for i in range(6)]


def make_warc_record(index, level, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{index}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return encode_record(headers, BLOCKS[index] if block is None else block, level)


def read(data, max_record_bytes=2**20):
    entries = list(salvage(pa.BufferReader(data), max_record_bytes))
    return [entry.block for entry in entries if isinstance(entry, Record)], [
        e for e in entries if isinstance(e, Gap)
    ]


@pytest.mark.parametrize("level", [3, None], ids=["gzip", "plain"])
def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path, level):
    nested_record = make_warc_record(0, None).decode()
    long_text = generate_prose(900_000, "long")
    pages = [
        (9, "http://a.example/ü b\r\nX: y", "é"),
        (2, None, "é"),
        (None, "u", "é"),
        (3, "u", None),
        (4, "u", ""),
    ]
    pages += [
        (5, "http://a.example/WARC/1.0", nested_record),
        (6, "u", long_text),
        (7, "u", "twice"),
        (7, "u", "twice"),
    ]
    output_dir = str(tmp_path / "a b%20c")
    files_df = write_archives(
        documents(spark, pages, SCHEMA).repartition(3),
        output_dir,
        compression_level=level,
    )
    assert sum(row.records for row in files_df.collect()) == len(pages)
    records_df, gaps_df = read_archives(spark, output_dir)
    assert gaps_df.isEmpty()

    def build_expected_row(page_id, html):
        body = (html or "").encode()
        refers_to = {9: "2", None: "2", 4: "3"}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        return (
            page_id and str(page_id),
            "revisit" if refers_to else "response",
            refers_to,
            len(body),
            digest,
            b"" if refers_to else body,
        )

    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    assert_same_rows(
        resolve_revisits(records_df).select(*columns),
        [build_expected_row(page_id, html) for page_id, _, html in pages],
    )
    assert (
        records_df.filter("page_id = '9'").first().url
        == "http://a.example/%C3%BC%20b%0D%0AX:%20y"
    )
    with pytest.raises(FileExistsError):
        write_archives(documents(spark, pages, SCHEMA), output_dir)


def test_small_payloads_skip_deduplication_and_output_is_standard_gzip(
    skewed_spark, tmp_path
):
    pages = [
        (page_id, "u", "tiny" if page_id < 2 else "large enough")
        for page_id in range(100)
    ]
    write_archives(
        documents(skewed_spark, pages, SCHEMA), str(tmp_path), min_revisit_bytes=5
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        content.count(b"WARC-Type: response"),
        content.count(b"WARC-Type: revisit"),
    ) == (3, 97)


# These tests use synthetic corruption: bytes are removed and replaced with others.
@many_examples
@given(
    st.sampled_from([3, None]),
    st.floats(0, 1),
    st.integers(0, 700),
    st.sampled_from(
        [
            b"",
            b"\0" * 40,
            b"\x1f\x8b\x08 false start",
            b"WARC/1.0\r\nfalse start",
            b"x" * 40_000,
        ]
    ),
)
def test_records_outside_corrupt_range_are_recovered(
    level, offset_fraction, num_deleted, inserted
):
    records = [make_warc_record(i, level) for i in range(6)]
    archive = b"".join(records)
    end_offsets = list(accumulate(map(len, records)))
    start = int(offset_fraction * len(archive))
    blocks, _ = read(archive[:start] + inserted + archive[start + num_deleted :])
    intact = [
        block
        for block, record, end in zip(BLOCKS, records, end_offsets)
        if end <= start or end - len(record) >= start + num_deleted
    ]
    assert [block for block in blocks if block in intact] == intact
    assert set(blocks) <= set(BLOCKS)


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"noise" * 9000, "no version line"),
        (make_warc_record(1, 3)[:-8] + bytes(8), "corrupt gzip member"),
        (make_warc_record(1, None)[:60], "malformed header"),
        (make_warc_record(1, None)[:-30], "wrong content length"),
        (
            make_warc_record(1, None).replace(b".\r\n\r\n", b"!\r\n\r\n"),
            "wrong block digest",
        ),
        (
            make_warc_record(1, None).replace(b"Length: ", b"Length: 99"),
            "truncated record",
        ),
        (make_warc_record(1, 3, bytes(2**21)), "oversized record"),
        (gzip.compress(b"not a record"), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_matches_corrupt_byte_range(damaged, reason):
    first_record = make_warc_record(0, 3)
    assert read(first_record + damaged + make_warc_record(2, None)) == (
        [BLOCKS[0], BLOCKS[2]],
        [Gap(len(first_record), len(damaged), reason)],
    )


def test_corrupt_record_does_not_affect_others_in_same_gzip_member():
    first_record = make_warc_record(0, 3)
    corrupt_record = make_warc_record(2, None)[:-30]
    member = gzip.compress(
        make_warc_record(1, None) + corrupt_record + make_warc_record(3, None)
    )
    blocks, gaps = read(first_record + member + make_warc_record(4, 3))
    assert blocks == [BLOCKS[i] for i in (0, 1, 3, 4)]
    assert gaps == [Gap(len(first_record), len(corrupt_record), "wrong content length")]


@many_examples
@given(st.sampled_from([0, 6]), st.floats(0.4, 0.8), st.booleans())
def test_truncated_gzip_member_yields_leading_records_exactly_once(
    level, keep_fraction, has_next_member
):
    member = gzip.compress(
        b"".join(make_warc_record(i, None) for i in range(5)), level, mtime=0
    )
    truncated = member[: int(keep_fraction * len(member))]
    num_complete = (
        zlib.decompressobj(zlib.MAX_WBITS | 16)
        .decompress(truncated)
        .count(b"WARC/1.1\r\n")
        - 1
    )
    blocks, [gap] = read(truncated + make_warc_record(5, 3) * has_next_member)
    assert blocks[:num_complete] == BLOCKS[:num_complete]
    assert blocks == sorted(set(blocks), key=BLOCKS.index)
    assert (BLOCKS[5] in blocks) == has_next_member
    assert gap.offset + gap.length == len(truncated)
    assert gap.reason.endswith("gzip member")


@pytest.mark.parametrize("level", [0, 1, 6])
def test_next_gzip_member_is_recovered_after_truncation_at_any_offset(level):
    member = gzip.compress(b"".join(make_warc_record(i, None) for i in range(5)), level)
    next_member = make_warc_record(5, 3)
    for length in range(1, len(member)):
        blocks, gaps = read(member[:length] + next_member)
        assert blocks == [*BLOCKS[: len(blocks) - 1], BLOCKS[5]]
        assert gaps


def test_gzip_checksum_failure_keeps_only_digest_verified_records():
    record_without_digest = make_warc_record(1, None).replace(
        b"WARC-Block-Digest", b"Comment"
    )
    member = gzip.compress(
        make_warc_record(0, None) + record_without_digest + make_warc_record(2, None)
    )
    assert read(member) == (BLOCKS[:3], [])
    blocks, [gap] = read(member[:-8] + bytes(8))
    assert (blocks, gap.offset + gap.length, gap.reason) == (
        BLOCKS[:1],
        len(member),
        "corrupt gzip member",
    )


def test_large_gzip_member_is_read_in_bounded_memory():
    large_record = make_warc_record(0, None, BLOCKS[0] * 500)
    corrupt_record = make_warc_record(1, None)[:-30]
    archive = pa.BufferReader(
        gzip.compress((large_record * 100 + corrupt_record) * 3, 1)
    )
    tracemalloc.start()
    entry_types = [type(entry) for entry in salvage(archive, 2**20)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert entry_types == ([Record] * 100 + [Gap]) * 3
    assert peak_bytes < 100 * len(large_record)


def test_gaps_are_returned_and_logged(spark, tmp_path, caplog):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_warc_record(0, 3) + make_warc_record(1, 3)[:50]
    )
    (tmp_path / "one-member.warc.gz").write_bytes(
        gzip.compress(make_warc_record(2, None) + make_warc_record(3, None))
    )
    (tmp_path / "empty.warc").touch()
    records_df, gaps_df = read_archives(spark, str(tmp_path))
    assert_same_rows(records_df.select("payload"), [(BLOCKS[i],) for i in (0, 2, 3)])
    assert collect_rows(gaps_df) == [
        (
            f"file:{tmp_path}/cut.warc.gz",
            len(make_warc_record(0, 3)),
            50,
            "truncated gzip member",
        )
    ]
    assert "quarantined 50 bytes in 1 gaps" in caplog.text


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(documents(spark, [], SCHEMA), str(tmp_path / "new")).isEmpty()
    assert (
        collect_rows(
            resolve_revisits(read_archives(spark, str(tmp_path / "new")).records)
        )
        == []
    )
