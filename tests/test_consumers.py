"""Each consumer of the file topic keeps its own place and output."""

import os

from logscope.streaming.consumers import FileConsumer, read_text, write_text
from logscope.streaming.log_stream import FILES_SCHEMA
from logscope.streaming.storage import BatchTables


def publish(spark, topic, batch_id, *apps):
    # Made up for the test: one short log file for each application.
    rows = [(f"logs/{app}.2026-05-04.1.log", app, f"12:0{batch_id}:00.000 [t] WARN a.B - x\nnot a line\n") for app in apps]
    files = spark.createDataFrame(rows, "object_key string, app string, content string").selectExpr(
        "object_key", "app", f"timestamp'2026-05-04 13:0{batch_id}:00' as landed_at", "content")
    topic.write("files", files.select(*FILES_SCHEMA.fieldNames()), batch_id)


def test_a_stopped_consumer_catches_up_alone(spark, scratch):
    topic = BatchTables(spark, os.path.join(scratch, "topic"))

    def consumer(name):
        return FileConsumer(spark, topic.path("files"), os.path.join(scratch, "consumers"), name)

    def received(name):
        return sorted(r.app for r in consumer(name).received().collect())
    publish(spark, topic, 0, "a", "b")
    for name in ("printer", "audit", "statistics"):
        consumer(name).run()
    publish(spark, topic, 1, "c")
    consumer("printer").run()  # the other two are down
    assert (received("printer"), received("audit"), received("statistics")) == (["a", "b", "c"], ["a", "b"], ["a", "b"])
    publish(spark, topic, 2, "d")
    for name in ("audit", "statistics", "printer", "audit"):
        consumer(name).run()
    assert received("audit") == received("statistics") == received("printer") == ["a", "b", "c", "d"]
    assert consumer("audit").audit().count() == consumer("printer").printed().count() == 4
    assert consumer("printer").printed().where("text like 'Message is: %not a line\n'").count() == 4


def test_text_of_several_lines_survives(spark, scratch):
    # Made up for the test: line ends of all kinds, and blanks at both ends.
    texts = ["a\nb\n", "", "\n", " a\r\nb ", "x\r", "é 東京\n\n", "\x1e"]
    write_text(spark.createDataFrame([(t,) for t in texts], "text string"), os.path.join(scratch, "text"))
    assert sorted(r.text for r in read_text(spark, os.path.join(scratch, "text")).collect()) == sorted(texts)
