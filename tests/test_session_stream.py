"""How the stream of web sessions is started."""

from custlake.streaming import jobs


def test_views_are_merged_before_they_go_to_their_customers_task(spark, monkeypatch):
    name = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(name)
    monkeypatch.setattr(jobs, "session_stream", lambda feed, *_: feed)
    monkeypatch.setattr(jobs, "_start", lambda *_: spark.conf.get(name))
    assert jobs.web_sessions(spark.range(1), "table", "checkpoint") == "true"
    assert spark.conf.get(name) == before
