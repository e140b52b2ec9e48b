"""Steps of the modelling jobs that are to read long feeds once, and to search only where it is needed."""

from parkflow.operators import knn, split


def test_points_with_enough_rows_answer_their_own_queries(spark, monkeypatch):
    points = spark.createDataFrame([("a", 8, 100, 9.0, 18.0), ("a", 9, 100, 2.0, 8.0)], "period string, hour int, grid_key long, n double, s double")
    queries = spark.createDataFrame([("a", 8, 100), ("a", 9, 100)], "period string, q_hour int, q_key long")
    searched, candidates = [], knn._candidates

    def noted(pending, *more):
        searched.extend(row.q_hour for row in pending.collect())
        return candidates(pending, *more)

    monkeypatch.setattr(knn, "_candidates", noted)
    found = knn.knn_predict_points(queries, points, ["period"], [2, 5])
    assert sorted((r.q_hour, r.pred_2, r.pred_5) for r in found.collect()) == [(8, 2.0, 2.0), (9, 4.0, 26 / 11)]
    assert set(searched) == {9}


def test_kept_test_rows_are_not_joined_again(spark):
    rows = spark.createDataFrame([("a", 1, 8, False), ("a", 2, 8, True), ("a", 3, 9, True), ("a", 4, None, True)], "period string, row_id long, hour int, is_test boolean")
    covered = split.drop_unseen(rows, ["hour"], ["period"])
    assert sorted(r.row_id for r in covered.collect()) == [1, 2]
    assert "Join" not in covered._jdf.queryExecution().optimizedPlan().toString()
