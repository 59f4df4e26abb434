"""Kafka topic tests that do not require a broker. The bootstrap server address is a placeholder."""

from tests.building import BASE_MONDAY, columns, make_df, message
from tests.comparing import assert_rows_equal, assert_same_result
from tillstream.sources.datasets import TOPIC_MESSAGES
from tillstream.sources.topics import (
    EARLIEST,
    LATEST,
    KafkaTopic,
    ReadPosition,
    from_kafka_records,
    get_or_store_start_position,
    to_kafka_records,
)

TOPIC = KafkaTopic("kafka.invalid:9092", "shop", messages_per_batch=500)


def test_reader_options_for_each_start_position():
    common_options = {
        "kafka.bootstrap.servers": "kafka.invalid:9092",
        "subscribe": "shop",
        "maxOffsetsPerTrigger": "500",
    }
    assert TOPIC.reader_options(LATEST) == {
        **common_options,
        "startingOffsets": "latest",
    }
    assert TOPIC.reader_options(EARLIEST) == {
        **common_options,
        "startingOffsets": "earliest",
    }
    timestamp_options = {
        "startingTimestamp": "1739750400000",
        "startingOffsetsByTimestampStrategy": "latest",
    }
    assert TOPIC.reader_options(BASE_MONDAY) == {**common_options, **timestamp_options}


def test_converts_kafka_records_to_messages(spark):
    records_df = columns(
        spark,
        key=[b"d1"],
        value=[b"{}"],
        topic=["shop"],
        partition=[3],
        offset=[7],
        timestamp=[BASE_MONDAY],
    )
    expected_df = make_df(
        spark, TOPIC_MESSAGES, [message(7, b"{}", partition_no=3, msg_key="d1")]
    )
    assert_same_result(from_kafka_records(records_df), expected_df)


def test_to_kafka_records_orders_by_offset_within_key(spark):
    messages_df = make_df(
        spark,
        TOPIC_MESSAGES,
        [message(offset, str(offset), msg_key="k") for offset in (2, 0, 1)],
    )
    assert [record.value for record in to_kafka_records(messages_df).collect()] == [
        b"0",
        b"1",
        b"2",
    ]
    assert_rows_equal(to_kafka_records(messages_df).select("key").distinct(), [("k",)])


def test_backlog_is_lag_behind_latest_offsets(spark):
    progress = {
        "latestOffset": {"shop": {"0": 50, "1": 9}},
        "endOffset": '{"shop": {"0": 20, "1": 9}}',
    }
    assert TOPIC.backlogs(spark, [ReadPosition(progress, messages_read=0)]) == [30]


def test_initial_start_position_is_persisted(spark, tmp_path):
    stored_position = get_or_store_start_position(spark, str(tmp_path), LATEST)
    assert stored_position > BASE_MONDAY
    assert (
        get_or_store_start_position(spark, str(tmp_path), EARLIEST) == stored_position
    )
