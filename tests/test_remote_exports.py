"""Exports that are addressed by a URI, as on object storage."""

from __future__ import annotations

from cellarhouse.session import source_path
from cellarhouse.sources.exports import read_source
from cellarhouse.streaming import streams
from tests.helpers import data_dir


def test_every_kind_of_export_is_found_by_uri(spark, scratch):
    bank = spark.read.parquet(f"{data_dir('sf0.001')}/bank_feed.parquet").limit(20)
    uri = f"file://{scratch}"
    bank.write.parquet(f"{scratch}/plain/bank_feed")
    bank.write.csv(f"{scratch}/text/bank_feed.csv", header=True)
    assert source_path(spark, f"{uri}/plain", "bank_feed") == f"{uri}/plain/bank_feed"
    assert source_path(spark, f"{uri}/text", "bank_feed") == f"{uri}/text/bank_feed.csv"
    assert read_source(spark, f"{uri}/plain", "bank_feed").count() == 20
    assert read_source(spark, f"{uri}/text", "bank_feed").exceptAll(bank).count() == 0


def test_a_stream_over_a_folder_goes_on_when_files_arrive(spark, scratch):
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/order_details.parquet")
    uri, first = f"file://{scratch}", orders.where("order_num % 2 = 0")
    first.write.parquet(f"{scratch}/order_details.parquet")
    root = streams.stream_root(spark, "orders", uri, "order_details")
    assert streams.dedup_order_lines_stream(spark, uri, root).count() == first.distinct().count()
    orders.where("order_num % 2 = 1 OR order_num IS NULL").write.mode("append").parquet(f"{scratch}/order_details.parquet")
    assert streams.stream_root(spark, "orders", uri, "order_details") == root
    assert streams.dedup_order_lines_stream(spark, uri, root).count() == orders.distinct().count()
