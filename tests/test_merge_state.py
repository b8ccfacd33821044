"""The corrections merge keeps its state off the heap and works through each batch once."""

import datetime as dt

from proglens.sources.schemas import SCORE_CORRECTIONS
from proglens.streaming import merges
from tests.support import plain_session, state_of


def test_a_batch_of_corrections_is_read_once(spark, tmp_path):
    session, base = plain_session(spark), str(tmp_path)
    feed = [(10 + i, i, "INVALIDATE", None, None, dt.datetime(2019, 5, 1), None) for i in (1, 2, 9)]
    session.createDataFrame(feed, SCORE_CORRECTIONS).coalesce(1).write.parquet(f"{base}/landing")
    query = merges.start_corrections_merge(session, f"{base}/landing", session.range(5).toDF("result_id"), f"{base}/ov", f"{base}/un", f"{base}/ck")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsUpdated"] == 3
    assert state_of(query) == (True, 8)
    assert [sorted(r.result_id for r in spark.read.parquet(f"{base}/{t}").collect()) for t in ("ov", "un")] == [[1, 2], [9]]
    assert session.conf.get("spark.sql.shuffle.partitions") == "200"
    assert session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
