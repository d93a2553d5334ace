import hashlib

from pyspark.sql import functions as F

from panelcast.llm import warc

LONG = "long payload é " * 100


def rows_of(df):
    return sorted(((r.page_id, r.url, r.record_type, r.refers_to, r.payload, r.payload_bytes, r.payload_digest) for r in df.collect()), key=str)


def test_pages_come_back_from_archives(spark, tmp_path):
    fake = f"{warc.MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 60\r\n\r\n" + "x" * 60 + warc.END
    pages = [(1, "http://a/", "short"), (2, None, "short"), (3, "u\r\nWARC-Type: x", LONG), (9, "b", LONG), (4, "c", LONG),
             (5, "d", None), (6, "e", ""), (7, "f", f"quotes {fake}{fake} twice {warc.MAGIC}"), (8, "g", fake * 9), (None, None, "no id"),
             (10, "h", "\r\n\r\n" * 3), (11, "i", warc.MAGIC), (12, "j", "tail\n"), (13, "k", "y" * 200_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    for name, compression in (("plain", "none"), ("packed", "gzip")):
        path = str(tmp_path / name)
        warc.write_archives(df.coalesce(2), path, compression=compression)
        expected = []
        for i, url, html in pages:
            html = html or ""
            copy = html == LONG and i != 9
            expected.append((i, url and url.replace("\r", "%0D").replace("\n", "%0A"), "revisit" if copy else "response", 9 if copy else None,
                             "" if copy else html, len(html.encode()), hashlib.sha1(html.encode()).hexdigest()))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # several tasks a file
        try:
            assert rows_of(warc.read_archives(spark, path)) == sorted(expected, key=str)
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_no_pages(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(empty, str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []
