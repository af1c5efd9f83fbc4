from fundspark.llm.warc import SEGMENT_BYTES, add_revisits, read_archives, write_archives

SCHEMA = "place long, record_id string, uri string, payload binary, digest string"


def test_archives_give_back_every_payload(spark, out_dir):
    # Made-up payloads, some of which look like parts of an archive.
    payloads = [
        "x" * (3 * SEGMENT_BYTES), "a WARC/1.1\r\nWARC-Type: response\r\n\r\n b WARC/1.1", "é" * SEGMENT_BYTES, "", None,
        "\r\n\r\n", "WARC/1.1", "0\r\n\r\n", "x" * (3 * SEGMENT_BYTES), "", "y" * 99, "y" * 99, "z" * 100, "z" * 100,
    ]
    rows = [(k, f"urn:r:{k}", "http://a/b c\r\nd", None if p is None else p.encode()) for k, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "place long, record_id string, uri string, payload binary")
    write_archives(add_revisits(records, "place"), f"{out_dir}/archives")
    got = {int(r.record_id.split(":")[-1]): r for r in read_archives(spark, f"{out_dir}/archives").collect()}
    assert len(got) == len(payloads) and all(r.complete for r in got.values())
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {8: "urn:r:0", 13: "urn:r:12"}
    assert all(bytes(r.payload) == (payloads[k] or "").encode() for k, r in got.items() if r.record_type == "response")


def test_missing_segments_are_noticed(spark, out_dir):
    records = spark.createDataFrame([(1, "urn:r:1", "http://a", b"x" * (3 * SEGMENT_BYTES))], "place long, record_id string, uri string, payload binary")
    write_archives(add_revisits(records, "place"), f"{out_dir}/whole")
    lines = spark.read.option("lineSep", "WARC/1.1\r\n").text(f"{out_dir}/whole").where("value not like '%Segment-Number: 2%' and value <> ''")
    lines.selectExpr("concat('WARC/1.1\r\n', trim(TRAILING '\r\n' FROM value)) as value").write.option("lineSep", "\r\n\r\n").text(f"{out_dir}/broken")
    assert [r.complete for r in read_archives(spark, f"{out_dir}/broken").collect()] == [False]
