"""The kept profile of a changing folder against one made afresh."""

from __future__ import annotations

import os

from wideprep.plans import explore
from wideprep.plans.export_profile import STATE, current_profile


def test_profile_follows_added_replaced_and_withdrawn_files(spark, scratch):
    """The exports are made up for the test."""
    folder, state, header = os.path.join(scratch, "in"), os.path.join(scratch, "state"), "id,a b,n,text,none,y"
    os.makedirs(folder)

    def deliver(name: str, *lines: str) -> None:
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join((header, *lines)) + "\n")

    def checked() -> int:
        found = sorted(map(tuple, current_profile(spark, folder, state).collect()))
        fresh = explore.explore_csv(spark, folder, os.path.join(scratch, f"typed-{len(os.listdir(scratch))}")).profile
        assert found == sorted(map(tuple, fresh.collect())) and len(found) == 6
        return spark.read.schema(STATE).parquet(state).where("pos = -1").count()

    deliver("one.csv", "1,0,5,x,,0", "2,1,-0.0,,,1", header, "", "3,,7.50,0,,")
    deliver("two.csv", f"{2**53 + 1},1,1e3,a,,1", "4,0")
    deliver("empty.csv")
    assert checked() == 3
    assert checked() == 3  # nothing new was read
    deliver("three.csv", "9,12,word,zz,,2")
    deliver("two.csv", "5,1,2,b,,1")
    assert checked() == 5
    os.remove(os.path.join(folder, "three.csv"))
    os.remove(os.path.join(folder, "one.csv"))
    assert checked() == 5
