"""One stream writes the labels of valid messages and the rejected messages, each once.

All messages are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime

from burstguard.sources.tables import CLICK_MESSAGES_SCHEMA
from burstguard.streaming import sliding, sources


def test_one_stream_accounts_for_every_message(spark, tmp_path):
    click = json.dumps({"type": "click", "ip": "a", "event_time": 5, "url": "u"})
    log, sink, rejects, ckpt = (str(tmp_path / name) for name in ("log", "sink", "rejects", "ckpt"))
    steps = [[(1, click), (1, click), (2, "{"), (2, "{")], [(1, click), (2, "{"), (3, click), (4, None)]]
    for step in steps:
        rows = [("t", 0, offset, datetime(2025, 1, 1), None, value) for offset, value in step]
        spark.createDataFrame(rows, CLICK_MESSAGES_SCHEMA).write.mode("append").parquet(log)
        clicks = sources.strict_click_stream(sources.message_file_stream(spark, log), with_rejects=True)
        sliding.start_label_stream(clicks, sink, ckpt, rejects_path=rejects).awaitTermination()
    labels = spark.read.parquet(sink)
    assert "reason" not in labels.columns
    assert sorted((r.kafka_offset, r.ip, r.is_bot) for r in labels.collect()) == [(1, "a", False), (3, "a", False)]
    found = sorted((r.kafka_offset, r.original_message, r.reason) for r in spark.read.parquet(rejects).collect())
    assert found == [(2, "{", "malformed JSON"), (4, None, "null message")]
