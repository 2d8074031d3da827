"""Kafka options of the message log, checked on a stand-in reader (no broker needed)."""

from __future__ import annotations

from fleetlake.sources.message_log import KafkaLog, _kafka_reader, _kafka_writer


class FakeReader:
    def __init__(self):
        self.options: dict[str, str] = {}
        self.source = None

    def format(self, name):
        self.source = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self


def test_kafka_reader_subscribes_from_earliest():
    log = KafkaLog("b1:9092,b2:9092", {"kafka.security.protocol": "SSL"}, min_partitions=64)
    reader = _kafka_reader(FakeReader(), log, ["vehicle_data", "gps_data"])
    assert reader.source == "kafka"
    assert reader.options == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "vehicle_data,gps_data",
        "startingOffsets": "earliest", "kafka.security.protocol": "SSL", "minPartitions": "64"}


def test_kafka_writer_waits_for_all_replicas():
    log = KafkaLog("b1:9092", {"kafka.compression.type": "zstd"})
    writer = _kafka_writer(FakeReader(), log)
    assert writer.source == "kafka"
    assert writer.options == {"kafka.bootstrap.servers": "b1:9092", "kafka.acks": "all",
                              "kafka.compression.type": "zstd"}
