"""Invoice settlement, payment allocation, duplicate payment detection and instalment schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.analytics.documents import (
    get_disputed_invoices,
    parse_invoices,
    parse_payments,
)
from dunlake.functions.casts import (
    AMOUNT_TYPE,
    GRAND_TOTAL_TYPE,
    as_amount,
    as_date,
    as_int,
)
from dunlake.operators.frames import union_by_name
from dunlake.operators.joins import among, prepare_join_side
from dunlake.operators.running import (
    OrderedSlices,
    preceding_max,
    running_max,
    running_sum,
)
from dunlake.plans.cleaning import load_current
from dunlake.storage import materialize

DUPLICATE_WINDOW_DAYS = 3
# Plans with more monthly instalments than this (ten years) are treated as data entry errors.
MAX_INSTALMENTS = 120


def settle_invoices(
    factures: DataFrame, paiements: DataFrame, litiges: DataFrame
) -> DataFrame:
    """Match payments on ``facture_id`` and return each invoice's remaining balance, status and dispute flag."""
    payment_totals = (
        parse_payments(paiements)
        .groupBy("facture_id")
        .agg(
            F.count("*").alias("payments"),
            F.sum("montant_paye").alias("paid"),
            F.max("date_paiement").alias("last"),
        )
    )
    return (
        parse_invoices(factures)
        .filter("facture_id IS NOT NULL")
        .join(payment_totals, "facture_id", "left")
        .join(get_disputed_invoices(litiges).distinct(), "facture_id", "left")
        .withColumn(
            "reste", F.expr("montant_total - coalesce(paid, 0)").cast(GRAND_TOTAL_TYPE)
        )
        .selectExpr(
            "facture_id",
            "client_id",
            "montant_total",
            "coalesce(payments, 0) AS nb_paiements",
            "coalesce(paid, 0) AS montant_paye",
            "last AS dernier_paiement",
            "reste",
            """CASE WHEN reste IS NULL THEN 'INCONNU' WHEN reste < 0 THEN 'TROP_PERCU' WHEN reste = 0 THEN 'SOLDEE'
                    WHEN paid > 0 THEN 'PARTIELLE' ELSE 'IMPAYEE' END AS statut""",
            "disputed IS NOT NULL AS en_litige",
        )
    )


def allocate_payments_fifo(factures: DataFrame, paiements: DataFrame) -> DataFrame:
    """Allocate each client's payments, in date order, to its oldest open invoices.

    Separate running totals map a client's invoices and payments to cumulative amount intervals. The amount allocated
    from a payment to an invoice is the overlap of their intervals. Every overlap begins at the start of one of the
    two intervals, so a single sweep-line pass finds them all without joining invoices to payments.
    """
    invoices = parse_invoices(factures).selectExpr(
        "client_id",
        "true AS is_invoice",
        "date_emission AS day",
        "facture_id AS id",
        "montant_total AS amount",
    )
    payments = parse_payments(paiements).selectExpr(
        "client_id",
        "false AS is_invoice",
        "date_paiement AS day",
        "paiement_id AS id",
        "montant_paye AS amount",
    )
    documents = union_by_name([invoices, payments]).filter(
        "id IS NOT NULL AND day IS NOT NULL AND amount > 0"
    )
    intervals = (
        OrderedSlices(documents, ["client_id", "is_invoice"], ["day", "id"])
        .add(finish=running_sum("amount"))
        .rows.selectExpr(
            "client_id", "is_invoice", "finish - amount AS start", "finish", "day", "id"
        )
    )
    interval = F.struct("start", "finish", "day", "id")
    overlap_candidates = OrderedSlices(
        intervals, ["client_id"], ["start", "is_invoice"]
    ).add(
        invoice=running_max(F.when(F.col("is_invoice"), interval)),
        payment=running_max(F.when(~F.col("is_invoice"), interval)),
    )
    return overlap_candidates.rows.filter(
        "invoice.finish > start AND payment.finish > start"
    ).selectExpr(
        "client_id",
        "payment.id AS paiement_id",
        "invoice.id AS facture_id",
        f"CAST(least(invoice.finish, payment.finish) - start AS {AMOUNT_TYPE}) AS montant_affecte",
        "datediff(payment.day, invoice.day) AS delai_jours",
    )


def find_duplicate_payments(
    paiements: DataFrame, within_days: int = DUPLICATE_WINDOW_DAYS
) -> DataFrame:
    """Find payments made at most ``within_days`` days after another with the same client, invoice and amount."""
    match_keys = ["client_id", "facture_id", "montant_paye"]
    order_cols = ["date_paiement", "paiement_id"]
    payments = materialize(
        parse_payments(paiements)
        .select(*match_keys, *order_cols)
        .dropna()
        .filter("montant_paye > 0")
    )
    duplicate_keys = (
        payments.groupBy(*match_keys).count().filter("count > 1").drop("count")
    )
    return (
        OrderedSlices(
            among(payments, prepare_join_side(duplicate_keys)), match_keys, order_cols
        )
        .add(previous=preceding_max(F.struct(*order_cols)))
        .rows.selectExpr(
            "paiement_id",
            "previous.paiement_id AS previous_paiement_id",
            *match_keys,
            "date_paiement",
            "datediff(date_paiement, previous.date_paiement) AS ecart_jours",
        )
        .filter(F.col("ecart_jours") <= within_days)
    )


def expand_plans(echeanciers: DataFrame) -> DataFrame:
    """Explode each valid plan into one row per monthly instalment. The last includes the rounding remainder."""
    plans = echeanciers.select(
        "echeancier_id",
        "client_id",
        as_date("date_debut").alias("first_due"),
        (as_amount("montant") * 100).cast("bigint").alias("cents"),
        as_int("nb_echeances").alias("parts"),
    )
    valid_plans = plans.dropna().filter(
        f"cents > 0 AND parts BETWEEN 1 AND {MAX_INSTALMENTS}"
    )
    return valid_plans.selectExpr(
        "*", "cents DIV parts AS each", "explode(sequence(1, parts)) AS numero"
    ).selectExpr(
        "echeancier_id",
        "numero",
        "client_id",
        "add_months(first_due, numero - 1) AS date_echeance",
        f"CAST(0.01 * IF(numero < parts, each, cents - each * (parts - 1)) AS {AMOUNT_TYPE}) AS montant_echeance",
        f"CAST(0.01 * IF(numero < parts, cents - each * numero, 0) AS {AMOUNT_TYPE}) AS reste_apres",
    )


def invoice_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the settlement status of every invoice."""
    return settle_invoices(
        **load_current(spark, data_dir, "factures", "paiements", "litiges")
    )


def payment_fifo_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount of each payment allocated to each invoice, oldest invoices first."""
    return allocate_payments_fifo(
        **load_current(spark, data_dir, "factures", "paiements")
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely duplicate payments with different ids, which key-based deduplication cannot detect."""
    return find_duplicate_payments(**load_current(spark, data_dir, "paiements"))


def instalment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the due date and amount of every instalment in each payment plan."""
    return expand_plans(**load_current(spark, data_dir, "echeanciers"))
