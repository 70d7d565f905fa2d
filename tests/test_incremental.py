from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dunlake.operators.frames import create_local_df
from dunlake.plans.cleaning import load_current
from dunlake.plans.incremental import (
    ClientMartStore,
    IncrementalSilverTable,
    gold_incremental_refresh,
)
from dunlake.plans.marts import CLIENT_MART_TABLES, build_client_mart
from dunlake.sources.keyed import BatchLog, KeyedTable
from dunlake.storage import Storage, materialize, shared_root
from tests.support import (
    bronze,
    sort_rows,
    rows_of,
    measure_shuffle_write,
    make_snapshot,
)

KEY_VALUE_SCHEMA = "key string, value int"
MAY, JUNE = date(2025, 5, 31), date(2025, 6, 30)


def test_keyed_table_upserts_match_dict_across_compactions(spark, tmp_path):
    expected = {}
    for batch_id, keys in enumerate(["abc", "b", ["c", None], "", "ad", [None], "e"]):
        table = KeyedTable(
            spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
        )
        table.upsert(
            create_local_df(spark, [(key, batch_id) for key in keys], KEY_VALUE_SCHEMA)
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert rows_of(table.read()) == sort_rows(expected.items())
    assert len(list(tmp_path.glob("*-full"))) > 1


def test_small_upsert_writes_only_upserted_rows(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
    )
    table.upsert(spark.range(50_000).selectExpr("md5(string(id)) AS key", "0 AS value"))
    for value in (1, 2):
        table.upsert(create_local_df(spark, [("a", value)], KEY_VALUE_SCHEMA))
    assert spark.read.parquet(*map(str, tmp_path.glob("*-changes"))).count() == 2
    assert table.read().agg(F.count("*"), F.sum("value")).first() == (50_001, 2)


def test_batch_log_append_unseen_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA))
    log.append_unseen(
        create_local_df(spark, [("a", None), ("a", None)], KEY_VALUE_SCHEMA), 0
    )
    for _ in range(2):
        assert rows_of(
            log.append_unseen(
                create_local_df(spark, [("a", None), ("b", 1)], KEY_VALUE_SCHEMA), 1
            )
        ) == [("b", 1)]
    assert rows_of(log.read()) == [("a", None), ("b", 1)]


def test_batch_log_compaction_reduces_directories_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dunlake.sources.keyed._BUNDLED_BATCHES", 2)
    log = BatchLog(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA))
    for batch_id in range(7):
        log.append(
            create_local_df(spark, [("a", batch_id)], KEY_VALUE_SCHEMA), batch_id
        )
    assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) == 3
    for before_batch_id in (0, 3, 4, 7):
        assert rows_of(log.read(before_batch_id), "value") == [
            (value,) for value in range(before_batch_id)
        ]


def test_late_arriving_valid_version_does_not_restore_rejected_record(spark, tmp_path):
    table = "mouvements_financiers"
    newer_batch = make_snapshot(
        table, "2025-06-30", ["M1", "1", -5.0], ["M2", "1", 2.0]
    )
    late_batch = make_snapshot(
        table,
        "2025-03-31",
        ["M1", "1", 5.0],
        ["M2", "1", 1.0],
        ["M3", "1", 3.0],
        landed="2025-07-02",
    )
    silver_table = IncrementalSilverTable(spark, str(tmp_path), table)
    for batch in (newer_batch, late_batch, late_batch, late_batch):
        silver_table.merge(bronze(spark, table, batch))
    assert rows_of(silver_table.read(), "mouvement_id", "montant", "snapshot_date") == [
        ("M2", 2.0, date(2025, 6, 30)),
        ("M3", 3.0, date(2025, 3, 31)),
    ]


def test_incremental_refresh_matches_full_rebuild(spark, odd_archive, tmp_path):
    gold_incremental_refresh(spark, odd_archive, folder=str(tmp_path))
    store = ClientMartStore(spark, str(tmp_path))
    rebuilt = build_client_mart(**load_current(spark, odd_archive, *CLIENT_MART_TABLES))
    assert rows_of(store.read().drop("eventdate")) == rows_of(rebuilt)
    assert store.refresh({}, date(2025, 8, 2)).isEmpty()


def make_populated_store(spark, base_dir, n_clients):
    store = ClientMartStore(spark, str(base_dir))
    ids = list(map(str, range(n_clients)))
    rows = {
        "clients": [[client] for client in ids],
        "factures": [[f"F{client}", client, "5"] for client in ids],
    }
    store.refresh(
        {
            table: bronze(
                spark, table, make_snapshot(table, "2025-05-31", *rows[table])
            )
            for table in rows
        },
        MAY,
    )
    return store


def make_reassigned_invoice(spark):
    updated_snapshot = make_snapshot(
        "factures", "2025-06-30", ["F1", "2", "5"], ["F3", "3", "5"]
    )
    return {"factures": bronze(spark, "factures", updated_snapshot)}


@pytest.mark.parametrize("killed_after", ["silver/factures", "gold_recouvrement"])
def test_reassigned_invoice_reports_both_clients_after_crash_recovery(
    spark, tmp_path, monkeypatch, killed_after
):
    store = make_populated_store(spark, tmp_path, 5)
    original_move = Storage.move

    def move_then_fail(storage, source, target):
        original_move(storage, source, target)
        if killed_after in target:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "move", move_then_fail)
        store.refresh(make_reassigned_invoice(spark), JUNE)
    changes = store.refresh(make_reassigned_invoice(spark), JUNE).selectExpr(
        "id_client", "old.montant_du AS was", "montant_du"
    )
    assert rows_of(changes) == [("1", 5, 0), ("2", 5, 10)]


def test_refresh_shuffles_only_affected_clients(spark, spread_out, tmp_path):
    store = make_populated_store(spark, tmp_path, 3000)
    assert (
        measure_shuffle_write(
            spark, lambda: store.refresh(make_reassigned_invoice(spark), JUNE).collect()
        )[0]
        < 100
    )


def test_materialize_writes_to_shared_root(spark):
    assert all(
        shared_root(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_move_fails_if_target_exists(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        Storage(spark, str(tmp_path)).move(str(tmp_path / "a"), str(tmp_path / "b"))
