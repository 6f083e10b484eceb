import glob
import os
import time

from spokeline.operators.components import connected_components
from spokeline.session import checkpoint_root
from spokeline.sources.outputs import FREE_SHUFFLES, discard, stored


def _tables(spark, job):
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "spokeline", job)
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_only_discarded_tables_are_deleted(spark):
    before = _tables(spark, "numbers")
    kept, spent = stored(spark.range(5), "numbers"), stored(spark.range(7), "numbers")
    derived = kept.where("id > 2")
    discard(spent, derived, spark.range(3))
    assert len(_tables(spark, "numbers") - before) == 1
    assert derived.count() == 2
    discard(kept, kept)
    assert _tables(spark, "numbers") == before


def test_components_leave_one_table(spark):
    before = _tables(spark, "components")
    chain = spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(chain, "a", "b")
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)}
    assert len(_tables(spark, "components") - before) == 1


def test_stored_tables_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files():
        return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    before, setting = files(), spark.conf.get(FREE_SHUFFLES)
    assert stored(spark.range(1000).repartition(3, "id"), "numbers").count() == 1000
    until = time.time() + 20
    while (left := [f for f in files() - before if os.path.getsize(f) > 1000]) and time.time() < until:
        time.sleep(0.2)
    assert not left and spark.conf.get(FREE_SHUFFLES) == setting
