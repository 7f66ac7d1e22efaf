from datetime import datetime
from functools import partial
from zoneinfo import ZoneInfo

import pytest

from snapflow.functions.times import (
    epoch_seconds,
    local_day,
    local_hour,
    utc_day,
    wall_clock,
)
from snapflow.session import session_settings
from tests.builders import apply_column_function, at

SPRING_GAP = 1_710_061_200
AUTUMN_FOLD = 1_730_620_800
EPOCHS = [
    -1,
    0,
    2**31,
    *(t + d for t in (SPRING_GAP, AUTUMN_FOLD) for d in (-7_201, -1, 0, 3_599)),
]


def test_epoch_seconds_accepts_only_one_to_ten_ascii_digits(spark):
    valid = {"0": 0, "007": 7, "2147483648": 2**31, "9999999999": 10**10 - 1}
    invalid = [
        None,
        "",
        "soon",
        "-5",
        "+5",
        " 5",
        "5\n",
        "5.0",
        "1e3",
        "٥",
        "17306208000",
    ]
    assert apply_column_function(spark, epoch_seconds, valid) == list(valid.values())
    assert apply_column_function(spark, epoch_seconds, invalid) == [None] * len(invalid)


@pytest.mark.parametrize("session_zone", ["UTC", "America/Edmonton"])
@pytest.mark.parametrize("zone", ["America/Edmonton", "Australia/Lord_Howe"])
def test_local_time_is_independent_of_session_time_zone(spark, session_zone, zone):
    local_times = [
        at(epoch).astimezone(ZoneInfo(zone)).replace(tzinfo=None) for epoch in EPOCHS
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        actual = [
            apply_column_function(spark, partial(function, zone=zone), EPOCHS, "bigint")
            for function in (wall_clock, local_day, local_hour)
        ]
    assert actual == [
        local_times,
        [dt.date() for dt in local_times],
        [dt.hour for dt in local_times],
    ]


def test_wall_clock_is_ambiguous_when_dst_ends(spark):
    instants = [AUTUMN_FOLD - 1_800, AUTUMN_FOLD + 1_800]
    assert (
        apply_column_function(spark, wall_clock, instants, "bigint")
        == [datetime(2024, 11, 3, 1, 30)] * 2
    )


def test_utc_day_rounds_down(spark):
    assert apply_column_function(spark, utc_day, EPOCHS, "bigint") == [
        at(epoch).date() for epoch in EPOCHS
    ]
