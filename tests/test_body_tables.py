"""Bodies stored by file id are joined where they lie."""

from __future__ import annotations

from civicsift.plans import jobs
from civicsift.sources.body_tables import open_bodies, store_bodies
from civicsift.sources.tables import read_table


def _moved_columns(plan) -> list[str]:
    """Columns of every shuffle in a physical plan, cached parts included."""
    found, waiting = [], [plan]
    while waiting:
        node = waiting.pop()
        if node.getClass().getSimpleName() == "ShuffleExchangeExec":
            found.append(node.output().toString())
        if node.getClass().getSimpleName() == "InMemoryTableScanExec":
            waiting.append(node.relation().cachedPlan())
        waiting += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_final_lists_do_not_shuffle_stored_bodies(spark, sf_small, tmp_path):
    where = ("bodies_by_id", str(tmp_path / "bodies"), 8)
    store_bodies(read_table(spark, sf_small, "csv_bodies"), *where)
    spark.sql("DROP TABLE bodies_by_id")  # as in a new session; the files stay
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    spark.catalog.clearCache()  # records kept from earlier jobs were planned with other settings
    try:
        moved = {}
        for name, bodies in (("plain", None), ("stored", open_bodies(spark, *where))):
            records = jobs._merge_records(spark, sf_small, bodies=bodies)
            moved[name] = [c for c in _moved_columns(records._jdf.queryExecution().executedPlan()) if "content#" in c]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert moved["plain"] and not moved["stored"]
    lists = jobs.finalize_site_lists(spark, sf_small, out_dir=str(tmp_path / "lists"), bodies=open_bodies(spark, *where))
    expected = jobs.finalize_site_lists(spark, sf_small, out_dir=str(tmp_path / "others"))
    assert sorted(map(tuple, lists.collect())) == sorted(map(tuple, expected.collect()))
