import random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from snapflow.operators.quantiles import lower_medians, integer_quantile
from tests.builders import in_order, values


@pytest.mark.parametrize("bin_width", [0.5, 7, 10**12])
def test_medians_are_exact_for_any_bin_width(spark, bin_width):
    rng = random.Random(4)
    groups = {
        "one": [3],
        "two": [10**10, -1],
        "tied": [2, 2, 2, 9],
        None: [rng.randint(-40, 40) for _ in range(300)],
    }
    pairs = [(key, number) for key, numbers in groups.items() for number in numbers]
    df = spark.createDataFrame(pairs, "key string, number bigint")
    measures = {"middle": df.number, "middle_size": F.abs(df.number)}
    medians_df = lower_medians(
        df, ["key"], measures, bin_width, counts={"positive": df.number > 0}
    )
    assert values(medians_df) == in_order(
        (
            key,
            sum(n > 0 for n in numbers),
            median_low(numbers),
            median_low(map(abs, numbers)),
        )
        for key, numbers in groups.items()
    )


def test_integer_quantile_does_not_interpolate(spark):
    quantiles = [
        integer_quantile("id", probability) for probability in (0.5, 0.9, 0.91)
    ]
    assert spark.range(1, 11).agg(*quantiles).first() == (5, 9, 10)
