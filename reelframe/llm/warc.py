"""WARC archives compressed record by record with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary, as in the
published .warc.zst layout; each record follows as a frame of its own, so one
record can be read without the others.  The dictionary is trained on a bounded
sample of the records to be archived.

Spark's text writer puts the frames into files, with an empty skippable frame
as line end.  Files can thus live in any storage that Spark reaches, their
bytes are a valid Zstandard stream, and reading splits them between frames.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.storage import shared_path
from reelframe.sources.tables import load

# An empty skippable frame: its magic number 0x184D2A50 and a length of 0.
FRAME_END = "P*M\x18\x00\x00\x00\x00"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
DICTIONARY_BYTES = 1 << 16
# The dictionary is trained on at most this many records, of this many bytes at most.
SAMPLE_RECORDS, SAMPLE_BYTES = 1000, 1 << 14
LEVEL = 6
# Smaller payloads are archived again instead of being referred to.
REVISIT_BYTES = 1000


def _record(row) -> bytes:
    """A WARC record: of type response with its payload, or revisit with the payload's headers only."""
    payload = bytes(row.payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.bytes}\r\n\r\n".encode()
    block = http + (b"" if row.refers_to is not None else payload)
    head = ["WARC/1.1", "WARC-Type: " + ("response" if row.refers_to is None else "revisit"),
            f"WARC-Record-ID: <urn:page:{'' if row.page_id is None else row.page_id}>",
            "WARC-Target-URI: " + " ".join((row.url or "").split()),
            f"WARC-Payload-Digest: sha1:{row.digest}"]
    if row.refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{row.refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _typed(pages: DataFrame) -> DataFrame:
    """Each page's payload and digest, and the page that a repeated payload refers to."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                        F.length(payload).cast("long").alias("bytes"))
    last = (rows.filter(F.col("bytes") >= REVISIT_BYTES).groupBy("digest")
            .agg(F.max("page_id").alias("last"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    revisit = F.col("page_id").isNull() | (F.col("page_id") < F.col("last"))
    typed = rows.join(last, "digest", "left").withColumn("refers_to", F.when(revisit, F.col("last"))).drop("last")
    # Ids go to the tasks as strings: a long column with nulls would arrive as floats.
    return (typed.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
            .withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")}))


def _sample(pages: DataFrame) -> list[bytes]:
    """Records for the dictionary: those of pages with the smallest hashes."""
    place = F.xxhash64("page_id", "url")
    last = pages.select(place.alias("place")).orderBy("place").limit(SAMPLE_RECORDS).agg(F.max("place")).first()[0]
    payload = F.substring(F.coalesce("html", F.lit("")), 1, SAMPLE_BYTES)
    rows = (pages.filter(place <= F.lit(last)).limit(SAMPLE_RECORDS)
            .select(F.col("page_id").cast("long"), "url", payload.alias("html")))
    return [_record(r) for r in _typed(rows).withColumn("refers_to", F.lit(None)).toLocalIterator()]


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary of the records; empty if they are too few or too short to train one.

    Like every frame, it must not hold the bytes that end a line.
    """
    end = FRAME_END.encode()
    try:
        found = zstandard.train_dictionary(DICTIONARY_BYTES, [r for r in records if end not in r], level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""
    return b"" if end in found else found


def _frame(packer: zstandard.ZstdCompressor, record: bytes) -> bytes:
    """The record as one frame; as several where one would hold the bytes that end a line."""
    end = FRAME_END.encode()
    frame = packer.compress(record)
    if end not in frame or len(record) < 2:
        return frame
    at = record.find(end)
    cut = at + len(end) // 2 if at >= 0 else len(record) // 2
    return _frame(packer, record[:cut]) + _frame(packer, record[cut:])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html), one archive for each partition.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the largest
    page_id keeps the payload and the others refer to it; repeated rows of
    that page all keep it.  A null html is an empty payload.
    """
    dictionary = pages.sparkSession.sparkContext.broadcast(train_dictionary(_sample(pages)))

    def frames(batches):
        data = dictionary.value
        options = {"dict_data": zstandard.ZstdCompressionDict(data)} if data else {}
        packer = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True, **options)
        if data:
            yield pd.DataFrame({"frame": [DICTIONARY_MAGIC + len(data).to_bytes(4, "little") + data]})
        for pdf in batches:
            for at in range(0, len(pdf), 256):
                yield pd.DataFrame({"frame": [_frame(packer, _record(r)) for r in _rows(pdf.iloc[at:at + 256])]})

    (_typed(pages).mapInPandas(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", FRAME_END).option("compression", "none").text(path))


def _rows(pdf: pd.DataFrame):
    return pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)


def _read(record: bytes) -> tuple:
    """(page_id, url, type, refers_to, payload length, digest, payload), the digest taken from real payloads."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, refers = (fields.get(k, "<urn:page:>")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    kind, digest, size = fields["WARC-Type"], fields["WARC-Payload-Digest"][5:], int(http.rsplit(b" ", 1)[1])
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of page {page} does not match its headers")
    return (int(page) if page else None, fields["WARC-Target-URI"], kind, int(refers) if refers else None,
            size, digest, payload if kind == "response" else None)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of every record.

    A response whose payload does not match its headers fails the read.
    """
    frames = (spark.read.option("lineSep", FRAME_END).schema("value string").text(path)
              .select(F.col("value").cast("binary").alias("frame")))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    # One dictionary for each write, however many archives hold a copy.
    found = [bytes(r[0])[8:] for r in frames.filter(is_dictionary).distinct().collect()]
    known = spark.sparkContext.broadcast({zstandard.ZstdCompressionDict(d).dict_id(): d for d in found})

    def unpack(batches):
        unpackers = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d)) for k, d in known.value.items()}
        unpackers.setdefault(0, zstandard.ZstdDecompressor())
        for pdf in batches:
            for at in range(0, len(pdf), 256):
                frames = [bytes(x) for x in pdf.frame.iloc[at:at + 256]]
                rows = [_read(unpackers[zstandard.get_frame_parameters(x).dict_id]
                              .stream_reader(x, read_across_frames=True).read()) for x in frames]
                yield pd.DataFrame(rows, columns=COLUMNS).astype({"page_id": "Int64", "refers_to": "Int64"})

    return frames.filter(~is_dictionary).mapInPandas(
        unpack, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                "payload_digest string, payload binary")


COLUMNS = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives in the shared folder and read back."""
    path = shared_path(spark, "archives")
    write_archives(load(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
