"""CSV feed scanning, validation and the CSV round trips."""

from estately.plans import feeds as P
from estately.sources.feeds import file_records, scan_records
from estately.sources.listings_csv import read_csv_strings, write_listings_csv
from oracle import assert_same_rows

HEADER = "location,price,property_type,size,construction_type,year_built,floor_number,floor_type"


def test_scanner_quotes_newlines_crlf_bom():
    text = "﻿a,b\r\n\"x, \"\"y\"\"\",\"line\nbreak\"\r\n\r\nplain,\n"
    recs = scan_records(text)
    assert recs[0] == (["a", "b"], True, "a,b")
    assert recs[1][0] == ['x, "y"', "line\nbreak"] and recs[1][1]
    assert recs[2][0] == ["plain", ""] and recs[2][1]
    assert len(recs) == 3


def test_records_validation_and_binding():
    reordered = "price,location,size,property_type,construction_type,year_built,floor_number,floor_type"
    # A made-up feed file: one good record, one short, one long, and a cut-off last record.
    text = (reordered + "\n"
            + "125 000 €,\"Лозенец, София\",85 кв.м,N/A,,2008 г.,3 етаж,Първи\n"
            + "1,2,3\n"
            + "1,2,3,4,5,6,7,8,9\n"
            + "9 €,\"cut off")
    recs = file_records(7, text)
    assert [r["reason"] for r in recs] == [None, "too_few_fields", "too_many_fields", "truncated"]
    first = recs[0]
    assert first["location"] == "Лозенец, София" and first["price"] == "125 000 €"
    assert first["property_type"] is None and first["construction_type"] is None
    assert [r["record_no"] for r in recs] == [1, 2, 3, 4] and recs[3]["field_count"] == 2
    assert file_records(8, HEADER + "\n") == []


def test_feed_jobs_partition_every_record(spark, odd_dir):
    valid = P.ingest_feed_files(spark, odd_dir)
    bad = P.feed_file_rejects(spark, odd_dir)
    keys = {(r[0], r[1]) for r in valid.select("file_id", "record_no").collect()}
    rejected = {(r[0], r[1]) for r in bad.select("file_id", "record_no").collect()}
    assert keys and not keys & rejected
    every = keys | rejected
    for fid in {k[0] for k in every}:
        numbers = sorted(n for f, n in every if f == fid)
        assert numbers == list(range(1, len(numbers) + 1))


def test_csv_writer_keeps_text(spark, tmp_path):
    # Made-up values exercising quoting, spaces and line breaks.
    values = ['a "quoted", value', "  lead and trail  ", "line\nbreak", "tab\there", " nbsp ", "", None, "NA"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i bigint, v string")
    path = str(tmp_path / "feed")
    write_listings_csv(df, path)
    write_listings_csv(df, path)
    back = {int(r["i"]): r["v"] for r in read_csv_strings(spark, path, ["v", "i"]).collect()}
    want = {i: (None if v == "" else v) for i, v in enumerate(values)}
    assert back == want


def test_roundtrips_against_equivalent_sql(spark, odd_dir):
    assert assert_same_rows(P.raw_csv_roundtrip(spark, odd_dir), odd_dir, P.RAW_CSV_ROUNDTRIP_SQL) > 0
    assert assert_same_rows(P.clean_csv_roundtrip(spark, odd_dir), odd_dir, P.CLEAN_CSV_ROUNDTRIP_SQL) > 0


def test_corrected_feed_replaces_its_rejects(spark, tmp_path):
    """Made-up feed: a record with a field too many is ingested, then corrected."""
    from estately.plans.feeds import ingest_feeds
    from estately.schema import RAW_FIELDS

    head, good = ",".join(RAW_FIELDS), ",".join("a" * len(RAW_FIELDS))
    feed = lambda *lines: spark.createDataFrame([(1, "\n".join(lines) + "\n")], "file_id long, content string")
    valid, rejects = ingest_feeds(feed(head, good, good + ",b"), str(tmp_path))
    assert (valid.count(), rejects.count()) == (1, 1)
    valid, rejects = ingest_feeds(feed(head, good, good), str(tmp_path))
    assert (valid.count(), rejects.count()) == (2, 0)


def test_cleaning_stage_keeps_valid_records(spark, odd_dir, tmp_path):
    """The clean CSV holds every valid record, typed; the second feed is made up."""
    from estately.functions.cleaning import clean_fields
    from estately.schema import RAW_FIELDS

    key = ["file_id", "record_no", *RAW_FIELDS]
    rows = lambda df: sorted(map(str, df.select(*key).collect()))
    want = clean_fields(P.ingest_feed_files(spark, odd_dir), RAW_FIELDS)
    assert rows(P.preprocess_raw_feed(spark, odd_dir)) == rows(want) != []

    content = HEADER + "\n\"Лозенец, София\",125 000 €,Двустаен апартамент,85 кв.м,Тухла,2008 г.,3 етаж,N/A\n1,2\n"
    spark.createDataFrame([(5, content)], "file_id long, content string").write.parquet(str(tmp_path / "feed_files.parquet"))
    row, = P.preprocess_raw_feed(spark, str(tmp_path)).collect()
    assert (row["record_no"], row["price"], row["size"], row["year_built"], row["floor_number"]) == (1, 125000, 85, 2008, 3)
    assert row["construction_type"] == "Тухла" and row["floor_type"] is None
