"""Stall alerts over restarts, read from the stored notices."""

import datetime as dt

from proglens.sources.schemas import TEST_RESULTS
from proglens.streaming import stalls
from tests.support import plain_session, state_of


def _at(month, day):
    return dt.datetime(2019, month, day, 12)


def _result(result_id, student_id, school_id, loaded_at, test_type=" summative"):
    row = {"result_id": result_id, "student_id": student_id, "school_id": school_id, "test_year": 2019, "test_type": test_type, "loaded_at": loaded_at}
    return tuple(row.get(c) for c in TEST_RESULTS.names)


def test_each_alert_is_sent_once_over_restarts(spark, tmp_path):
    roster = spark.createDataFrame([(s, s // 10, 2019, "el ") for s in (11, 12, 13, 13, 21, 22, 31)] + [(32, 3, 2019, "EO")],
                                   "student_id long, school_id long, school_year int, el_status string")
    out = str(tmp_path / "alerts")

    def deliver(*rows):
        spark.createDataFrame(list(rows), TEST_RESULTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        stalls.start_stall_alerts(spark, str(tmp_path / "landing"), roster, out, str(tmp_path / "checkpoint")).awaitTermination()
        return sorted((r.school_id, r.last_arrival_at, r.n_missing) for r in stalls.stall_notices(spark, out).collect() if r.n_missing)

    # School 2 is back after exactly 14 days, school 3 has tested all its learners, and a second copy is no sign of life.
    assert deliver(_result(1, 11, 1, _at(3, 1)), _result(2, 21, 2, _at(3, 1)), _result(3, 31, 3, _at(3, 1)), _result(4, 21, 2, _at(3, 15))) == []
    sent = [(1, _at(3, 1), 2)]
    assert deliver(_result(1, 11, 1, _at(3, 15)), _result(5, 12, 1, _at(3, 16), "INITIAL")) == sent
    # The stop came after the batch was written, before it was committed.
    for name in ("1", ".1.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink(missing_ok=True)
    stalls.start_stall_alerts(spark, str(tmp_path / "landing"), roster, out, str(tmp_path / "checkpoint")).awaitTermination()
    # School 2 never delivers again; the last silence of school 1 ends after the testing window.
    assert deliver(_result(6, 12, 1, _at(5, 20)), _result(7, None, None, _at(7, 1))) == [*sent, (2, _at(3, 15), 1)]
    assert sorted(map(tuple, stalls.stall_alerts_table(spark, out).collect())) == [
        (1, 2019, _at(3, 1), _at(3, 15), 2, _at(5, 20)), (2, 2019, _at(3, 15), _at(3, 29), 1, None)]


def test_alerts_keep_state_on_disk_and_read_only_their_years(spark, tmp_path, monkeypatch):
    session, base = plain_session(spark), str(tmp_path)
    roster = session.createDataFrame([(s, 1, year, "EL") for s in (11, 12) for year in (2018, 2019)],
                                     "student_id long, school_id long, school_year int, el_status string")
    session.createDataFrame([_result(1, 11, 1, _at(3, 1)), _result(2, None, None, _at(4, 1))], TEST_RESULTS).coalesce(1).write.parquet(f"{base}/landing")
    years, with_untested = [], stalls.with_untested

    def recording(due, arrivals, enrollments):
        years.extend(r.school_year for r in enrollments.collect())
        return with_untested(due, arrivals, enrollments)

    monkeypatch.setattr(stalls, "with_untested", recording)
    query = stalls.start_stall_alerts(session, f"{base}/landing", roster, f"{base}/alerts", f"{base}/checkpoint")
    query.awaitTermination()
    assert [tuple(r) for r in stalls.stall_alerts_table(spark, f"{base}/alerts").collect()] == [(1, 2019, _at(3, 1), _at(3, 15), 1, None)]
    assert years == [2019, 2019] and state_of(query) == (True, 8)
    assert "SortAggregate" not in query._jsq.explainInternal(False)
