"""Streaming jobs for reminders. Snapshots repeat every reminder, so each job first deduplicates against past events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dunlake.analytics.documents import get_valid_reminders
from dunlake.functions.casts import as_date
from dunlake.functions.dates import period_number
from dunlake.operators.frames import union_by_name
from dunlake.operators.joins import among, prepare_join_side
from dunlake.plans.cleaning import clean_columns, filter_valid_clients
from dunlake.sources.keyed import BatchLog, KeyedTable
from dunlake.streaming.job import SnapshotJob

MATCH_DAYS = 14
BURST_GAP_DAYS = 7


def match_events(events: DataFrame) -> DataFrame:
    """Join reminders to payments on the same invoice up to ``MATCH_DAYS`` later, where at least one ``is_new``.

    The range join is binned by calendar period: a reminder joins only payments in the same or the next period,
    which avoids a cross product over the invoice's full history.
    """
    events = events.withColumn("period", period_number("day", MATCH_DAYS + 1))
    reminders = events.filter("is_reminder").selectExpr(
        "facture_id",
        "id AS relance_id",
        "day AS date_relance",
        "is_new AS new_reminder",
        "explode(array(period, period + 1)) AS period",
    )
    payments = events.filter("NOT is_reminder").selectExpr(
        "facture_id",
        "id AS paiement_id",
        "day AS date_paiement",
        "period",
        # Existing payments were already joined to existing reminders in earlier batches.
        "explode(IF(is_new, array(true, false), array(true))) AS new_reminder",
    )
    return (
        reminders.join(payments, ["facture_id", "period", "new_reminder"])
        .withColumn("delai_jours", F.datediff("date_paiement", "date_relance"))
        .filter(F.col("delai_jours").between(0, MATCH_DAYS))
    )


class ReminderPaymentMatches(SnapshotJob):
    """Appends matches between reminders and subsequent payments on the same invoice, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        inputs = {
            "relances": ("relance_id", "date_relance", "facture_id", "client_id"),
            "paiements": ("paiement_id", "date_paiement", "facture_id", "client_id"),
        }
        super().__init__(spark, folder, inputs)
        events_ddl = "is_reminder boolean, id string, facture_id string, day date"
        matches_ddl = (
            "relance_id string, paiement_id string, facture_id string, "
            "date_relance date, date_paiement date, delai_jours int"
        )
        self._events = BatchLog(
            spark, f"{folder}/events", StructType.fromDDL(events_ddl)
        )
        self._matches = BatchLog(
            spark, f"{folder}/matches", StructType.fromDDL(matches_ddl)
        )

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        reminders = streams["relances"].withColumnsRenamed(
            {"relance_id": "id", "date_relance": "day"}
        )
        payments = streams["paiements"].withColumnsRenamed(
            {"paiement_id": "id", "date_paiement": "day"}
        )
        event_dfs = [
            reminders.withColumn("is_reminder", F.lit(True)),
            payments.withColumn("is_reminder", F.lit(False)),
        ]
        return (
            filter_valid_clients(clean_columns(union_by_name(event_dfs)))
            .withColumn("day", as_date("day"))
            .dropna()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._events.append_unseen(batch_df, batch_id).withColumn(
            "is_new", F.lit(True)
        )
        existing_df = among(
            self._events.read(before=batch_id),
            prepare_join_side(new_df.select("facture_id")),
        )
        self._matches.append(
            match_events(new_df.union(existing_df.withColumn("is_new", F.lit(False)))),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._matches.read()


def bursts_per_client(daily_contacts: DataFrame) -> DataFrame:
    """Sessionize ``contacts`` per ``client_id`` and ``date_relance`` into one row per client with a ``bursts`` array.

    Window and array sizes are bounded by the number of distinct days, regardless of a client's reminder count.
    """
    client_window = Window.partitionBy("client_id").orderBy("date_relance")
    return (
        daily_contacts.withColumn(
            "gap", F.datediff("date_relance", F.lag("date_relance").over(client_window))
        )
        .withColumn(
            "burst", F.count_if(F.col("gap") > BURST_GAP_DAYS).over(client_window)
        )
        .groupBy("client_id", "burst")
        .agg(
            F.min("date_relance").alias("first_date"),
            F.max("date_relance").alias("last_date"),
            F.sum("contacts").alias("nb_relances"),
        )
        .groupBy("client_id")
        .agg(
            F.collect_list(F.struct("first_date", "last_date", "nb_relances")).alias(
                "bursts"
            )
        )
    )


class ReminderBursts(SnapshotJob):
    """Maintains each client's bursts: sequences of reminders sent at most a week apart.

    A late-arriving reminder can merge two bursts, so all bursts are recomputed for each client with a new contact.
    Other clients' bursts are unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, {"relances": ("relance_id", "date_relance", "client_id")}
        )
        contacts_ddl = "client_id string, relance_id string, date_relance date"
        bursts_ddl = "client_id string, bursts array<struct<first_date date, last_date date, nb_relances bigint>>"
        self._contacts = BatchLog(
            spark, f"{folder}/contacts", StructType.fromDDL(contacts_ddl)
        )
        self._bursts = KeyedTable(
            spark, f"{folder}/bursts", StructType.fromDDL(bursts_ddl), ["client_id"]
        )

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return get_valid_reminders(
            filter_valid_clients(clean_columns(streams["relances"]))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_contacts = self._contacts.append_unseen(batch_df, batch_id)
        contacts = among(
            self._contacts.read(),
            prepare_join_side(new_contacts.select("client_id").distinct()),
        )
        daily_contacts = contacts.groupBy("client_id", "date_relance").agg(
            F.count("*").alias("contacts")
        )
        self._bursts.upsert(bursts_per_client(daily_contacts))

    def read(self) -> DataFrame:
        return self._bursts.read().select("client_id", F.inline("bursts"))


def stream_reminder_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived snapshots and return reminders matched to payments made within the next two weeks."""
    return ReminderPaymentMatches.replay(spark, data_dir)


def stream_reminder_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived snapshots and return each client's reminder bursts, a measure of contact frequency."""
    return ReminderBursts.replay(spark, data_dir)
