"""The merge of a change feed into the store, and which documents count as usable, on rows made up for the tests."""

import datetime as dt

from shelfmatch.operators import parsing
from shelfmatch.sources import store as store_src


def _time(hour: int) -> dt.datetime:
    return dt.datetime(2023, 6, 30, hour, tzinfo=dt.timezone.utc)


def _tables(spark):
    store = [("a", _time(1), b"old"), ("b", _time(5), b"newer"), ("c", _time(1), b"gone"), ("d", _time(1), b"kept"), ("t", _time(1), b"m")]
    feed = [
        ("a", "upsert", _time(2), b"new"), ("a", "upsert", _time(2), b"new"), ("b", "upsert", _time(4), b"late"), ("c", "delete", _time(3), None),
        ("n", "upsert", _time(2), b"added"), ("m", "upsert", _time(2), b"x"), ("m", "delete", _time(2), None), ("t", "upsert", _time(1), b"z"),
    ]
    return (
        spark.createDataFrame(store, "path string, modified timestamp, content binary"),
        spark.createDataFrame(feed, "path string, op string, modified timestamp, content binary"),
    )


def test_merge_keeps_the_newest_version(spark):
    merged = store_src.store_upsert(*_tables(spark))
    assert {r.path: bytes(r.content) for r in merged.collect()} == {"a": b"new", "b": b"newer", "d": b"kept", "n": b"added", "t": b"z"}


def test_merging_again_changes_nothing(spark):
    store, feed = _tables(spark)
    once = store_src.store_upsert(store, feed)
    assert sorted(map(str, store_src.store_upsert(once, feed).collect())) == sorted(map(str, once.collect()))


def test_a_past_instant_does_not_depend_on_the_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        past = store_src.store_as_of(*_tables(spark), "2023-06-30 02:00:00+00:00")
        results.append({r.path: bytes(r.content) for r in past.collect()})
    spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == {"a": b"new", "c": b"gone", "d": b"kept", "n": b"added", "t": b"z"}


def test_only_text_ids_in_real_json_count(spark):
    texts = {
        "good": '{"volumeIdentifier": "a.1", "title": "T"}', "number": '{"volumeIdentifier": 123}', "array": '{"volumeIdentifier": ["a.1"]}',
        "quotes": "{'volumeIdentifier': 'a.1'}", "constant": '{"title": NaN, "volumeIdentifier": "a.1"}', "null": '{"volumeIdentifier": null}',
    }
    docs = spark.createDataFrame([(k, bytearray(v.encode())) for k, v in texts.items()], "path string, content binary")
    usable = {r.path: r.volumeIdentifier for r in parsing.usable_documents(docs).collect()}
    assert usable.pop("good") == "a.1"
    assert not usable.keys() & {"number", "array", "quotes", "null"}
    assert "constant" not in usable
