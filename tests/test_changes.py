import pytest


def test_upsert_deletes_keys_and_writes_only_what_changes(spark):
    import os

    from laneway.session import unique_name
    from laneway.sinks.state import upsert_latest
    name, columns = unique_name("state"), "id int, v string, ts int, deleted boolean"

    def upsert(*rows):
        return sorted(map(tuple, upsert_latest(spark.createDataFrame(list(rows), columns), name, ["id"], ["ts"]).collect()))

    def files():
        return {f.split("/")[-1] for f in spark.table(name).inputFiles()}

    assert upsert(*[(i, "a", 1, False) for i in range(40)]) == [(i, "a", 1) for i in range(40)]
    before = files()
    assert len(upsert(*[(i, "a", 1, False) for i in range(40)])) == 40 and files() == before
    assert upsert((3, "b", 2, True), (4, "c", 2, False)) == [(i, "a", 1) if i != 4 else (4, "c", 2) for i in range(40) if i != 3]
    assert len(before & files()) >= len(before) - 2
    assert spark.table(name).where("id = 3").count() == 0
    assert len(upsert((3, "late", 1, False))) == 39
    assert (3, "back", 3) in upsert((3, "back", 3, False))
    assert spark.table(f"{name}_deleted").count() == 0
