"""Streaming loads over landing folders the tests fill with made-up log files."""

import json
import os
import tempfile
import time

from builders import USER_DIM_SCHEMA, events, play, record, records
from starforge.plans import relational as rel
from starforge.specs import EVENT_FIELDS, struct
from pyspark.sql.types import IntegerType, StringType

LANDED = struct(("source_file", StringType()), ("line_in_file", IntegerType()),
                *[(f.name, f.dataType) for f in EVENT_FIELDS.fields])


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(root, rows, age):
    """Write rows as JSON Lines files named by source_file; older files get older times."""
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    for name in sorted(by_file):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join(json.dumps(r) for r in sorted(by_file[name], key=lambda r: r["line_in_file"])))
        os.utime(path, (time.time() - age, time.time() - age))
        age -= 1


DAY1 = [play("log/d1.json", 0, level="free"), play("log/d1.json", 1, song="Nope"), play("log/d1.json", 2, userId="8")]
DAY2 = [play("log/d2.json", 0, level="paid"), play("log/d2.json", 1, level="free", length=200.4)]


def test_merging_files_again_or_out_of_order_changes_nothing(spark):
    dim = spark.createDataFrame([], USER_DIM_SCHEMA)
    first, second = (rel.play_user_marks(events(spark, day), rel.newest_file()) for day in (DAY1, DAY2))
    want = sorted(rel.build_users(events(spark, DAY1 + DAY2), dim).collect())
    assert sorted(rel.merge_marks(first.union(second), dim).collect()) == want
    assert sorted(rel.merge_marks(second.union(first).union(first), dim).collect()) == want
