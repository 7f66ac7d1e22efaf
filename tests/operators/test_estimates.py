import pytest

from snapflow.operators.estimates import ShrunkenMedians
from tests.builders import values


def fit_and_predict(spark, training_rows: list[tuple]) -> dict:
    train_df = spark.createDataFrame(training_rows, "route string, seconds bigint")
    model = ShrunkenMedians.fit(train_df, train_df.seconds, ["route"], prior=1)
    test_df = spark.createDataFrame(
        [("busy",), ("rare",), ("unseen",), (None,)], "route string"
    )
    return dict(values(model.predict(test_df, "estimate", default=7)))


def test_smaller_groups_shrink_more_toward_global_median(spark):
    training_rows = [
        *[("busy", 100)] * 200,
        ("busy", 10**9),
        ("rare", 300),
        *[(None, 20)] * 99,
    ]
    expected = {"busy": 100, "rare": 200, "unseen": 100, None: 20.8}
    assert fit_and_predict(spark, training_rows) == pytest.approx(expected, rel=0.01)


def test_predicts_default_without_training_data(spark):
    assert set(fit_and_predict(spark, []).values()) == {7}
